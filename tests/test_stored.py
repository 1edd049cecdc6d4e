"""Tests for persisted tables and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from daytally.sources.folders import Folder
from daytally.sources.scratch import materialize, new_scratch_path, get_checkpoint_dir
from daytally.sources.sinks import write_and_read
from daytally.sources.stored import KeyedTable, SnapshotTable, YearPartitionedTable
from tests.comparing import collect_sorted_rows
from tests.stopping import stopped_at_write


def test_snapshot_reads_are_isolated_from_later_and_interrupted_writes(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(table.read()) == []
    table.replace(spark.range(1))
    snapshot = table.read()

    with stopped_at_write(1):
        table.replace(spark.range(5))
    assert collect_sorted_rows(table.read()) == [(0,)]

    table.replace(spark.range(2))
    assert (snapshot.count(), table.read().count()) == (1, 2)


def test_snapshot_table_resolves_latest_version(spark, tmp_path):
    for batch_id in range(1, 6):
        SnapshotTable(spark, str(tmp_path)).replace(spark.range(1), batch_id=batch_id)
        assert SnapshotTable(spark, str(tmp_path)).version().batch_id == batch_id


def test_reading_unwritten_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_second_writer_cannot_overwrite_published_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_year_partitions_are_overwritten_and_dropped_independently(spark, tmp_path):
    table = YearPartitionedTable(spark, str(tmp_path), "year")
    schema = "value string, year int"
    table.replace(
        spark.createDataFrame([("old", -1), ("old", 2020), ("old", 2021)], schema)
    )
    table.replace_years(spark.createDataFrame([("new", 2021)], schema), cleared=[2020])

    assert table.years() == [-1, 2021]
    assert collect_sorted_rows(table.read()) == [("new", 2021), ("old", -1)]


def test_compaction_preserves_latest_row_per_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "MAX_BATCHES", 2)
    schema = "key int, stamp int"
    table = KeyedTable(spark, str(tmp_path), schema, "key", ["stamp"])
    for batch in ([(1, 5), (2, None)], [(1, 3)], [(2, 1), (2, 1), (3, 0)]):
        table.merge(spark.createDataFrame(batch, schema))

    assert len(table.live_paths()) == 1
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 1), (3, 0)]


def test_small_batches_never_rewrite_a_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint, stamp int", "key", ["stamp"])
    table.merge(spark.range(200_000).selectExpr("id AS key", "0 AS stamp"))
    (large_batch_path,) = table.live_paths()
    for version in range(1, 21):
        table.merge(
            spark.range(version, version + 2, numPartitions=1).selectExpr(
                "id AS key", f"{version} AS stamp"
            )
        )
    matched_df = table.rows_for(
        spark.createDataFrame([(5,), (199_999,), (200_000,)], "key bigint")
    )

    assert (
        large_batch_path in table.live_paths()
        and len(table.live_paths()) < KeyedTable.MAX_BATCHES
    )
    assert collect_sorted_rows(matched_df) == [(5, 5), (199_999, 0)]
    assert (
        "LessThanOrEqual(key,5)"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_write_and_read_does_not_overwrite_existing_path(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_and_read(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_scratch_files_are_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    materialize(spark.range(3))

    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert Path(new_scratch_path(spark, "notes")).parent == checkpoint_dir


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
