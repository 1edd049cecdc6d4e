"""Bootstrap resampling of a mean, using histograms instead of individual rows."""

import json
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType


def compute_bootstrap_means(
    histogram: DataFrame, keys: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Return one row per key and resample, with the key's `count` and `mean` and the `resampled_mean`.

    `histogram` holds the `count` of each `value` per key. Values must have low cardinality, such as minutes in a day.
    Sampling n rows with replacement is a multinomial draw over the distinct values, so the cost of a resample does not
    depend on the row count.
    """

    def resample(group: pa.Table) -> pa.Table:
        group = group.sort_by("value")
        values = group["value"].to_numpy()
        counts = group["count"].to_numpy()
        group_key = json.dumps(group.select(keys)[:1].to_pylist())
        rng = np.random.default_rng([seed, zlib.crc32(group_key.encode())])
        size = int(counts.sum())
        means = [
            rng.multinomial(size, counts / size) @ values / size
            for _ in range(num_resamples)
        ]
        key_columns = {key: group[key][:1] for key in keys}
        return pa.table(
            {
                **key_columns,
                "count": [size],
                "mean": [counts @ values / size],
                "means": [means],
            }
        )

    schema = StructType([histogram.schema[key] for key in keys])
    schema.add("count", LongType()).add("mean", DoubleType()).add(
        "means", ArrayType(DoubleType())
    )
    # Histograms are small but slow to resample. Repartition explicitly so Spark does not coalesce them into one task.
    num_partitions = histogram.sparkSession.sparkContext.defaultParallelism
    resampled = (
        histogram.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(resample, schema)
    )
    return resampled.select(
        *keys, "count", "mean", F.explode("means").alias("resampled_mean")
    )
