"""Deterministic train/test split of respondents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TEST_ONE_IN = 5


def split_label(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled rows to 'test' if the id is divisible by five, else 'train'. Others get `unlabelled_split`."""
    is_test = F.col("tucaseid") % TEST_ONE_IN == 0
    return (
        F.when(has_label, F.when(is_test, TEST).otherwise(TRAIN))
        .otherwise(unlabelled_split)
        .alias("split")
    )
