"""Join group aggregates back to rows under heavy skew, where one key may account for a third of all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 4096


def join_group_totals(
    df: DataFrame, key: str, salt_by: str, *aggs: Column, min_rows: int = 1
) -> DataFrame:
    """Return the rows whose `key` occurs at least `min_rows` times, with the per-key aggregates `aggs` added.

    Equivalent to a window over the key, without shuffling all of a key's rows to one task. Aggregates are combined
    map-side and joined back on the key and a salt hashed from `salt_by`. They are replicated only to the salts present
    for each key, so replicas never outnumber rows. `df` is read twice; stage it if it is expensive to compute.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(NUM_SALTS)))
    agg_df = salted_df.groupBy(key).agg(
        F.count("*").alias("_rows"), F.collect_set("_salt").alias("_salt"), *aggs
    )
    replicated_df = agg_df.where(F.col("_rows") >= min_rows).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt", "_rows")
