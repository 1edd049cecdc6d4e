"""Respondent demographics: the labor force filter and the employment, sex and age labels.

Missing or out-of-range responses default to "not working", "female" or "elder".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

GROUP = ("working", "sex", "age")
GROUP_SOURCE_COLUMNS = ("telfs", "tesex", "teage")


def in_labor_force() -> Column:
    """Check whether a respondent is in the labor force. Excludes null statuses and statuses of 5 and above."""
    return F.col("telfs") <= 4


def is_employed() -> Column:
    return (F.col("telfs") >= 1) & (F.col("telfs") < 3)


def is_male() -> Column:
    return F.col("tesex") == 1


def is_weekend() -> Column:
    return F.col("tudiaryday").isin(1, 7)


def working_label() -> Column:
    return F.when(is_employed(), "working").otherwise("not working").alias("working")


def sex_label() -> Column:
    return F.when(is_male(), "male").otherwise("female").alias("sex")


def age_label() -> Column:
    age = F.col("teage")
    return (
        F.when(age.between(15, 22), "young")
        .when(age.between(23, 55), "active")
        .otherwise("elder")
        .alias("age")
    )


def day_label() -> Column:
    return F.when(is_weekend(), "weekend").otherwise("weekday").alias("day")


def group_labels() -> list[Column]:
    """Return the three label columns in the same order as `GROUP` and `GROUP_SOURCE_COLUMNS`."""
    return [working_label(), sex_label(), age_label()]
