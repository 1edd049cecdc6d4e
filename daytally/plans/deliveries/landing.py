"""Ingest CSV files into the raw lines table that the other delivery jobs read."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.operators.ordered import rank_histogram
from daytally.operators.skew import lookup_join
from daytally.sources.intake import arrivals
from daytally.sources.scratch import materialize
from daytally.sources.tables import has_table, read_table, table_path


def land_files(
    spark: SparkSession, csv_path: str, data_dir: str, table: str = "diary_lines"
) -> int:
    """Append the files at `csv_path` to a raw lines table and return the number of lines added.

    The same directory can be ingested incrementally. Files with unchanged size and modification time are skipped. If a
    file has grown, only its new lines are added; if ingested lines were changed or removed, `ValueError` is raised. A
    file's modification time, in the session's time zone, becomes the `received_at` of the lines added.
    """
    with arrivals(spark, csv_path, f"{data_dir}/_landed/{table}") as files:
        if not files.new:
            return 0
        splits = materialize(_read_splits(spark, [file.pattern for file in files.new]))
        _require_distinct_names(splits)
        if has_table(spark, data_dir, table):
            existing = read_table(spark, data_dir, table)
            lines = _filter_new_lines(
                _number_lines(splits, existing.agg(F.max("line_id")).first()[0] or 0),
                existing,
            )
        else:
            lines = _number_lines(splits, 0)
        lines.write.mode("append").parquet(table_path(data_dir, table))
        return lines.count()


def _filter_new_lines(lines: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `lines` past each file's high-water mark. Raise `ValueError` if ingested lines have changed."""
    checksum = F.bit_xor(F.xxhash64("line_no", "raw_line"))
    file_state = lookup_join(
        existing, lines.select("file_name").distinct(), ["file_name"], "left_semi"
    )
    file_state = materialize(
        file_state.groupBy("file_name").agg(
            F.max("line_no").alias("landed"), checksum.alias("digest")
        )
    )
    lines = lookup_join(lines, file_state.drop("digest"), ["file_name"], "left")
    is_new = F.col("line_no") > F.coalesce("landed", F.lit(0))
    current_checksums = (
        lines.where(~is_new).groupBy("file_name").agg(checksum.alias("digest"))
    )
    if changed := file_state.join(
        current_checksums, ["file_name", "digest"], "left_anti"
    ).first():
        raise ValueError(
            f"{changed.file_name} has changed since it was landed; deliver it under a new name"
        )
    return lines.where(is_new).select(existing.columns)


def _read_splits(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line with its file metadata, its input `split` offset and a `serial` that increases per line."""
    return spark.read.text(paths).select(
        "_metadata.file_name",
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("received_at"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_line"),
    )


def _require_distinct_names(lines: DataFrame) -> None:
    path_counts = lines.groupBy("file_name").agg(
        F.count_distinct("file_path").alias("paths")
    )
    if duplicate := path_counts.where(F.col("paths") > 1).first():
        raise ValueError(
            f"{duplicate.paths} of the files to land are called {duplicate.file_name}"
        )


def _number_lines(lines: DataFrame, last_id: int) -> DataFrame:
    """Assign per-file line numbers and global line IDs. Only the per-split counts are sorted, never the lines."""
    sizes = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("count"), F.min("serial").alias("first_serial")
    )
    splits = rank_histogram(
        sizes.withColumn("place", F.struct("file_name", "split")), [], "place"
    )
    splits = splits.withColumn(
        "before_file", F.min("below").over(Window.partitionBy("file_name"))
    )
    row_number = F.col("below") + F.col("serial") - F.col("first_serial") + 1
    return lookup_join(lines, splits, ["file_name", "split"]).select(
        (row_number + last_id).alias("line_id"),
        "file_name",
        (row_number - F.col("before_file")).alias("line_no"),
        "received_at",
        "raw_line",
    )
