"""Maintain copies of the survey tables with all data from withdrawn respondents removed."""

from collections.abc import Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.rows import get_latest_records
from daytally.operators.skew import Lookup, lookup_join
from daytally.plans.disclosure.suppression import DisclosureError
from daytally.plans.revisions.entries import PRECEDENCE_COLUMNS
from daytally.sources.intake import arrivals
from daytally.sources.scratch import new_scratch_path
from daytally.sources.stored import SnapshotTable
from daytally.sources.tables import read_table, table_path

TABLES = ("diaries", "episodes", "replicate_factors", "diary_revisions")


class ErasedCopies:
    """Filtered table snapshots with an audit table of erased respondents. Erased rows are never written to the store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.copies = {name: SnapshotTable(spark, f"{path}/{name}") for name in TABLES}
        self.record = SnapshotTable(spark, f"{path}/erased")

    def erase(self, tables: Mapping[str, DataFrame]) -> None:
        """Write `tables`, excluding respondents whose latest revision is a withdrawal. Safe to retry if interrupted."""
        revisions = tables["diary_revisions"].select(
            "tucaseid", *PRECEDENCE_COLUMNS, "withdrawn"
        )
        withdrawn = Lookup.of(
            get_latest_records(revisions, ["tucaseid"], PRECEDENCE_COLUMNS)
            .where("withdrawn")
            .select("tucaseid")
        )
        for name, snapshot in self.copies.items():
            snapshot.replace(
                withdrawn.join(tables[name], ["tucaseid"], "left_anti").select(
                    tables[name].columns
                )
            )
        erased_ids = withdrawn.join(_union_ids(tables), ["tucaseid"], "left_semi")
        self.record.replace(erased_ids.groupBy("table_name", "tucaseid").count())

    def check_nothing_remains(self) -> None:
        """Raise `DisclosureError` if a superseded snapshot contains a respondent who has since withdrawn.

        The library never deletes data, so the error lists the directories that the store's owner must delete.
        """

        def contains_erased_ids(directory: str) -> bool:
            stored_ids = (
                self._spark.read.schema("tucaseid bigint")
                .option("recursiveFileLookup", True)
                .parquet(directory)
            )
            return not lookup_join(
                stored_ids,
                self.record.read().select("tucaseid"),
                ["tucaseid"],
                "left_semi",
            ).isEmpty()

        if stale_paths := [
            path
            for snapshot in self.copies.values()
            for path in snapshot.superseded_paths()
            if contains_erased_ids(path)
        ]:
            raise DisclosureError(
                f"delete these superseded folders to finish the erasure: {' '.join(stale_paths)}"
            )

    def account(self) -> DataFrame:
        """Return the number of erased and retained rows and respondents for each table."""
        retained_counts = (
            _union_ids(
                {name: snapshot.read() for name, snapshot in self.copies.items()}
            )
            .groupBy("table_name", "tucaseid")
            .count()
        )
        summary = self._spark.range(1).select(
            F.explode(F.lit(list(TABLES))).alias("table_name")
        )
        for status, counts in (
            ("erased", self.record.read()),
            ("kept", retained_counts),
        ):
            agg_exprs = F.sum("count").alias(f"{status}_rows"), F.count("*").alias(
                f"{status}_respondents"
            )
            summary = summary.join(
                counts.groupBy("table_name").agg(*agg_exprs), "table_name", "left"
            )
        return summary.fillna(0)


def _union_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    id_dfs = [
        tables[name].select(F.lit(name).alias("table_name"), "tucaseid")
        for name in TABLES
    ]
    return reduce(DataFrame.union, id_dfs)


def withdrawal_erasure(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the tables without withdrawn respondents and return an erasure summary."""
    store = store or new_scratch_path(spark, "erased-copies")
    copies = ErasedCopies(spark, store)
    with ExitStack() as stack:
        file_trackers = [
            arrivals(spark, table_path(data_dir, name), f"{store}/taken/{name}")
            for name in TABLES
        ]
        file_changes = list(map(stack.enter_context, file_trackers))
        if any(changes.new or changes.any_gone for changes in file_changes):
            copies.erase({name: read_table(spark, data_dir, name) for name in TABLES})
    copies.check_nothing_remains()
    return copies.account()
