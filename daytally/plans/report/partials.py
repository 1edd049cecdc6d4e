"""Cumulative reports from yearly partial aggregates, so adding a year never rescans older diaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.respondents import GROUP
from daytally.operators.skew import lookup_join
from daytally.operators.summary import summarize
from daytally.operators.totals import accumulate_years, mean_hours, aggregate_totals
from daytally.sources.intake import Arrivals, arrivals
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.stored import YearPartitionedTable
from daytally.sources.tables import create_literal_df, table_path


class YearlyTotals:
    """Persisted totals per year, source file and group."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = YearPartitionedTable(spark, path, "tuyear")

    def store(self, diaries: DataFrame, years: Sequence[int] | None = None) -> None:
        """Overwrite the partitions for `years` (default: all years in `diaries`), leaving the others unchanged."""
        year_filter = (
            F.col("tuyear").isNotNull()
            if years is None
            else F.col("tuyear").isin(list(years))
        )
        self._table.replace_years(
            _totals(diaries.where(year_filter), F.lit("")), cleared=years or ()
        )

    def add_files(self, diaries: DataFrame, files: Arrivals) -> None:
        """Idempotently merge in the totals of `diaries`, the rows read from the new `files`.

        Affected years retain totals from unchanged files, so late-arriving rows add to them, and drop totals from
        deleted files, so a rewritten table isn't double-counted. Other years are kept even if their files were deleted.
        """
        new_totals = _totals(
            diaries.where(F.isnotnull("tuyear")), F.col("_metadata.file_path")
        )
        if not self._table.exists():
            self._table.replace_years(new_totals)
            return
        new_totals = materialize(new_totals)
        file_states = [(file.uri, True) for file in files.new] + [
            (file.uri, False) for file in files.unchanged
        ]
        file_states = create_literal_df(
            diaries.sparkSession, file_states, "file string, is_new boolean"
        )
        stored_totals = lookup_join(self._table.read(), file_states, ["file"], "left")
        affected_years = (
            new_totals.select("tuyear")
            .union(stored_totals.where("is_new").select("tuyear"))
            .distinct()
        )
        years = [year for (year,) in affected_years.collect()]
        retained_totals = stored_totals.where(
            F.col("tuyear").isin(years) & ~F.col("is_new")
        ).drop("is_new")
        self._table.replace_years(
            new_totals.unionByName(retained_totals), cleared=years
        )

    def cumulative_report(self) -> DataFrame:
        """Return each group's unrounded mean hours over all rows up to and including each stored year."""
        totals = accumulate_years(self._table.read(), "tuyear", self._table.years())
        return totals.select(
            F.col("tuyear").alias("through_year"), *GROUP, "diary_rows", *mean_hours()
        )


def _totals(diaries: DataFrame, file_col: Column) -> DataFrame:
    return aggregate_totals(
        summarize(diaries, F.col("tuyear").cast("int"), file_col.alias("file")),
        ["tuyear", "file", *GROUP],
    )


def report_from_partials(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Build the cumulative report through each year from stored yearly totals."""
    store = store or new_scratch_path(spark, "yearly-totals")
    totals = YearlyTotals(spark, store)
    with arrivals(
        spark, table_path(data_dir, "diaries"), f"{store}/taken/diaries"
    ) as files:
        if files.new:
            totals.add_files(files.rows(spark, data_dir, "diaries"), files)
    return totals.cumulative_report()
