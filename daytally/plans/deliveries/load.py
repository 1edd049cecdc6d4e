"""Load deliveries into a typed Parquet table partitioned by year, keeping each respondent's latest record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.wide import sum_ignoring_nulls
from daytally.operators.csv_rows import (
    HEADER,
    is_well_formed_fast,
    is_well_formed,
    validate_lines,
    parse_numeric_field,
    respondent_id,
    parse_typed_rows,
)
from daytally.operators.rows import get_latest_records
from daytally.operators.skew import lookup_join
from daytally.sources.intake import new_rows
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.stored import KeyedTable, YearPartitionedTable
from daytally.sources.tables import DECLARED_SCHEMAS, diary_columns

FIRST_YEAR = 1900
LAST_YEAR = 2100
UNKNOWN_YEAR = -1
RECENCY_COLUMNS = ("received_at", "line_id")
INVALID_SCHEMA = (
    DECLARED_SCHEMAS["diary_lines"]
    + ", field_count int, reason string, bad_column string"
)


class DiaryArchive:
    """Storage for loaded diaries and for invalid lines that could not be loaded.

    A record replaces a stored one only if it is newer, so loads are idempotent. Files can be loaded in any order or
    across several runs, and an interrupted run can simply be restarted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = YearPartitionedTable(spark, f"{path}/records", "survey_year")
        self._invalid = KeyedTable(
            spark, f"{path}/invalid", INVALID_SCHEMA, "line_id", ["received_at"]
        )

    def records(self) -> DataFrame:
        """Return each respondent's typed fields, with `survey_year` and source line metadata."""
        return self._records.read()

    def invalid_lines(self) -> DataFrame:
        return self._invalid.read()

    def load(self, lines: DataFrame, columns: Sequence[str]) -> None:
        """Upsert `lines`, whose fields are `columns`, into the archive. Only changed year partitions are rewritten."""
        passes_fast_check = is_well_formed_fast(columns)
        slow_path_lines = materialize(
            validate_lines(lines.where(~passes_fast_check), columns)
        )
        self._invalid.merge(
            slow_path_lines.where(~is_well_formed() & (F.col("reason") != HEADER))
        )
        valid_lines = lines.where(passes_fast_check).union(
            slow_path_lines.where(is_well_formed()).select(lines.columns)
        )

        # Shuffle lines as raw text, a quarter of the size of their 454 doubles, and parse them only when writing.
        latest = get_latest_records(
            valid_lines.select(
                respondent_id(columns), *RECENCY_COLUMNS, "file_name", "raw_line"
            ),
            columns[:1],
            RECENCY_COLUMNS,
        )
        latest = latest.withColumn("survey_year", _year_of_line(columns))
        if self._records.exists():
            self._merge(latest, columns)
        else:
            self._records.replace(_parse_and_partition_by_year(latest, columns))

    def _merge(self, latest: DataFrame, columns: Sequence[str]) -> None:
        stored = self._records.read()
        stored_versions = stored.select(
            columns[0],
            F.struct(*RECENCY_COLUMNS).alias("stored"),
            F.col("survey_year").alias("stored_year"),
        )
        should_upsert = F.col("stored").isNull() | (
            F.struct(*RECENCY_COLUMNS) > F.col("stored")
        )
        changes = materialize(
            latest.join(stored_versions, columns[0], "left").where(should_upsert)
        )
        # Safe to collect: `_year_of_line` returns at most 202 distinct values.
        years = (
            changes.select(
                F.explode(F.array_compact(F.array("survey_year", "stored_year")))
            )
            .distinct()
            .collect()
        )
        if affected_years := [year for (year,) in years]:
            unchanged = stored.where(F.col("survey_year").isin(affected_years))
            unchanged = lookup_join(
                unchanged, changes.select(columns[0]), columns[:1], "left_anti"
            )
            self._records.replace_years(
                _parse_and_partition_by_year(changes, columns).unionByName(unchanged),
                cleared=affected_years,
            )

    def yearly_counts(self) -> DataFrame:
        """Return the respondent count, source file count and total minutes for each stored year."""
        records = self.records()
        minutes = sum_ignoring_nulls(activity_columns(records.columns))
        per_file = (
            records.select("survey_year", "file_name", minutes.alias("minutes"))
            .groupBy("survey_year", "file_name")
            .agg(F.count("*").alias("respondents"), F.sum("minutes").alias("minutes"))
        )
        return per_file.groupBy("survey_year").agg(
            F.sum("respondents").alias("respondents"),
            F.count("*").alias("files"),
            F.sum("minutes").alias("total_minutes"),
        )


def _year_of_line(columns: Sequence[str]) -> Column:
    year = parse_numeric_field(columns, "tuyear")
    is_valid_year = year.between(FIRST_YEAR, LAST_YEAR) & (year == F.rint(year))
    return F.when(is_valid_year, year.try_cast("int")).otherwise(UNKNOWN_YEAR)


def _parse_and_partition_by_year(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by year and parse for writing: a small year goes to one file, a large one is split across tasks."""
    rebalanced = lines.hint("rebalance", "survey_year").sortWithinPartitions(
        "survey_year"
    )
    return parse_typed_rows(
        rebalanced, columns, "survey_year", "file_name", *RECENCY_COLUMNS
    )


def csv_load_by_year(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the deliveries into a typed table partitioned by year and return its yearly counts."""
    store = store or new_scratch_path(spark, "diary-archive")
    archive = DiaryArchive(spark, store)
    with new_rows(spark, data_dir, "diary_lines", store) as lines:
        if lines is not None:
            archive.load(lines, diary_columns(spark, data_dir))
    return archive.yearly_counts()
