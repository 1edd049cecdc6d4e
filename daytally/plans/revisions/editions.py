"""Report editions: one snapshot for each year in which revisions were received."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.respondents import GROUP
from daytally.operators.rows import get_latest_records
from daytally.operators.skew import lookup_join
from daytally.operators.totals import accumulate_years, mean_hours, aggregate_totals
from daytally.plans.revisions.entries import (
    PRECEDENCE_COLUMNS,
    entry_struct,
    build_original_entries,
    build_revision_entries,
    compute_signed_deltas,
)
from daytally.sources.intake import new_rows
from daytally.sources.scratch import new_scratch_path
from daytally.sources.stored import YearPartitionedTable

YEAR = "edition_year"
# Sentinel edition year for the unrevised diaries, which sorts before any calendar year.
ORIGINAL_EDITION_YEAR = -1_000_000


class ReportEditions:
    """Persisted report editions and the entries received in each year.

    Refreshes are incremental: only revised respondents have their old entries subtracted from the totals and their new
    ones added. Each refresh starts from the edition preceding the batch's first year, which makes it idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._entries = YearPartitionedTable(spark, f"{path}/entries", YEAR)
        self._totals = YearPartitionedTable(spark, f"{path}/editions", YEAR)

    def add_diaries(self, diaries: DataFrame) -> None:
        """Upsert unrevised diary summaries. Must run before the first refresh; later calls backfill every edition."""
        entries = build_original_entries(diaries).withColumn(
            YEAR, F.lit(ORIGINAL_EDITION_YEAR)
        )
        is_original = F.col(YEAR) == ORIGINAL_EDITION_YEAR
        if self._entries.exists():
            existing_entries = self._entries.read().where(is_original)
            entries = entries.unionByName(
                existing_entries.join(entries, "tucaseid", "left_anti")
            )
        self._entries.replace_years(entries)
        self._totals.replace_years(
            aggregate_totals(self._entries.read().where(is_original), [YEAR, *GROUP])
        )
        if edition_years := set(self._entries.years()) - {ORIGINAL_EDITION_YEAR}:
            self._store_editions_from(min(edition_years))

    def refresh(self, revisions: DataFrame) -> None:
        """Merge `revisions` and recompute editions from the earliest year received. Earlier editions are unchanged."""
        received_year = F.year("received_at").alias(YEAR)
        years = [
            year for (year,) in revisions.select(received_year).distinct().collect()
        ]
        if not years:
            return
        entries = build_revision_entries(revisions, received_year).unionByName(
            self._entries.read().where(F.col(YEAR).isin(years))
        )
        self._entries.replace_years(
            get_latest_records(entries, ["tucaseid", YEAR], PRECEDENCE_COLUMNS).hint(
                "rebalance", YEAR
            )
        )
        self._store_editions_from(min(years))

    def _store_editions_from(self, first_year: int) -> None:
        entries = self._entries.read()
        years = self._entries.years()
        is_affected = F.col(YEAR) >= first_year
        revised = lookup_join(
            entries,
            entries.where(is_affected).select("tucaseid").distinct(),
            ["tucaseid"],
            "left_semi",
        )
        # Each respondent has at most one entry per year, so the window partitions are small.
        prior_window = (
            Window.partitionBy("tucaseid")
            .orderBy(YEAR)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        pairs = revised.select(
            YEAR,
            F.max(entry_struct()).over(prior_window).alias("old"),
            entry_struct().alias("new"),
        )
        deltas = aggregate_totals(
            compute_signed_deltas(pairs.where(is_affected), YEAR),
            [YEAR, *GROUP],
            F.col("sign"),
        )

        base_year = max(
            (year for year in years if year < first_year), default=ORIGINAL_EDITION_YEAR
        )
        base_totals = (
            self._totals.read()
            .where(F.col(YEAR) == base_year)
            .withColumn(YEAR, F.lit(first_year))
        )
        affected_years = [year for year in years if year >= first_year]
        self._totals.replace_years(
            accumulate_years(base_totals.unionByName(deltas), YEAR, affected_years),
            cleared=affected_years,
        )

    def read(self) -> DataFrame:
        """Return the respondent count and unrounded mean hours per edition and group."""
        editions = self._totals.read().where(F.col(YEAR) != ORIGINAL_EDITION_YEAR)
        return editions.select(
            YEAR, *GROUP, F.col("diary_rows").alias("respondents"), *mean_hours()
        )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally build the report as of each year's batch of revisions."""
    store = store or new_scratch_path(spark, "report-editions")
    editions = ReportEditions(spark, store)
    for table_name, ingest in (
        ("diaries", editions.add_diaries),
        ("diary_revisions", editions.refresh),
    ):
        with new_rows(spark, data_dir, table_name, store) as batch:
            if batch is not None:
                ingest(batch)
    return editions.read()
