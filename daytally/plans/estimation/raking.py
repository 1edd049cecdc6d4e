"""Raking (iterative proportional fitting) of weights to yearly population totals by sex, age and day type.

Respondents with the same year and all three categories share a scaling factor. Fitting therefore runs on each year's
twelve weight totals and needs only two passes over the respondents, regardless of the number of iterations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.respondents import age_label, day_label, sex_label
from daytally.functions.wide import array_sum
from daytally.operators.skew import lookup_join
from daytally.plans.estimation.weights import WEIGHT_COLUMN
from daytally.sources.tables import read_table

MARGINS = ("sex", "age", "day")
SWEEPS = 20


def rake(
    diaries: DataFrame, population_totals: DataFrame, num_iterations: int = SWEEPS
) -> DataFrame:
    """Rake each respondent's weight over all margins `num_iterations` times. Categories with no target are skipped."""
    respondents = (
        diaries.where((F.col(WEIGHT_COLUMN) > 0) & F.col("tuyear").isNotNull())
        .select(
            "tucaseid", "tuyear", WEIGHT_COLUMN, sex_label(), age_label(), day_label()
        )
        .distinct()
    )
    cells = respondents.groupBy("tuyear", *MARGINS).agg(
        F.sum(WEIGHT_COLUMN).alias("weight")
    )
    with_factors = lookup_join(
        respondents,
        _fit_factors(cells, population_totals, num_iterations),
        ["tuyear", *MARGINS],
    )
    return with_factors.select(
        "tucaseid",
        "tuyear",
        (F.col(WEIGHT_COLUMN) * F.col("factor")).alias("raked_weight"),
    )


def _fit_factors(
    cells: DataFrame, population_totals: DataFrame, num_iterations: int
) -> DataFrame:
    for margin in MARGINS:
        targets = population_totals.where(F.col("margin") == margin).select(
            "tuyear",
            F.col("category").alias(margin),
            F.col("person_days").alias(f"{margin}_target"),
        )
        cells = cells.join(targets, ["tuyear", margin], "left")
    all_targets = F.array(*[f"{margin}_target" for margin in MARGINS])
    cell = F.struct(
        F.array(*MARGINS).alias("categories"), all_targets.alias("targets"), "weight"
    )
    cells_by_year = cells.groupBy("tuyear").agg(
        F.sort_array(F.collect_list(cell)).alias("cells")
    )

    margin_indices = F.flatten(
        F.array_repeat(F.sequence(F.lit(0), F.lit(len(MARGINS) - 1)), num_iterations)
    )
    fitted = cells_by_year.withColumn(
        "fitted", F.aggregate(margin_indices, F.col("cells.weight"), _scale_to_margin)
    )
    return fitted.select("tuyear", F.inline(F.arrays_zip("cells", "fitted"))).select(
        "tuyear",
        *[
            F.col("cells.categories")[index].alias(margin)
            for index, margin in enumerate(MARGINS)
        ],
        (F.col("fitted") / F.col("cells.weight")).alias("factor"),
    )


def _scale_to_margin(weights: Column, margin: Column) -> Column:
    """Scale the weights of a year's `cells` so that each category of the given margin sums to its target."""

    def scale_weight(cell: Column, weight: Column) -> Column:
        def is_same_category(_: Column, index: Column) -> Column:
            return (
                F.col("cells")[index]["categories"][margin]
                == cell["categories"][margin]
            )

        category_weights = F.filter(weights, is_same_category)
        return weight * F.coalesce(
            cell["targets"][margin] / array_sum(category_weights), F.lit(1.0)
        )

    return F.zip_with("cells", weights, scale_weight)


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate weights to each year's population totals by sex, age and day type."""
    return rake(
        read_table(spark, data_dir, "diaries"),
        read_table(spark, data_dir, "population_totals"),
    )
