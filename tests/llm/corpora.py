"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from daytally.sources.tables import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

# Column names that the operators use themselves, for testing name collisions.
CLASHING_NAMES = (
    "_held0 _salt band block component_id count document fingerprint firsts id kept label line member n_lines n_tokens "
    "n_words near node number place position rank score shard slot token_ids turn vector weight license findings"
).split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
            for _ in range(num_words)
        ).capitalize()
        + "."
    )


def random_text(rng: random.Random, num_lines: int = 4, num_words: int = 20) -> str:
    return "\n".join(
        random_sentence(rng, rng.randint(num_words // 2, 2 * num_words))
        for _ in range(num_lines)
    )


def create_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(2)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_NAMES, "with.dot"]}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, Row]:
    return {row[id_column]: row for row in df.collect()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
