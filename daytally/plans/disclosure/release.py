"""Build the public-use diaries by pseudonymizing IDs and suppressing quasi-identifiers to achieve k-anonymity."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.activities import activity_columns
from daytally.functions.respondents import age_label
from daytally.notices import notify
from daytally.operators.cells import (
    to_sparse_days,
    unzip_cells,
    to_wide_days,
    zip_cells,
)
from daytally.operators.skew import lookup_join
from daytally.plans.disclosure.suppression import DisclosureError
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.sinks import write_and_read
from daytally.sources.tables import read_table

K_ANONYMITY_THRESHOLD = 5
# Each suppression level nulls out one more of these columns.
SUPPRESSION_ORDER = ("teage", "ptdtrace", "trchildnum", "peeduca", "tuyear")
NEVER_SUPPRESSED = ("age", "telfs", "tesex")
QUASI_IDENTIFIERS = (*NEVER_SUPPRESSED, *SUPPRESSION_ORDER)
# Levels 0 to 3 can share a shuffle: all retain education and year, which distribute the profiles across many tasks.
_LEVELS_PER_SHUFFLE = ((0, 1, 2, 3), (4,), (5,))
# Spark redacts config values in its logs when the key contains "secret".
SECRET_SETTING = "spark.daytally.releaseSecret"


def choose_suppression_levels(
    profiles: DataFrame, min_lookalikes: int = K_ANONYMITY_THRESHOLD
) -> DataFrame:
    """Return each distinct `profile` with its `detail_level`, suppressed form (`blanked`) and group size (`lookalikes`).

    A profile gets the first level at which its equivalence class has at least `min_lookalikes` unassigned respondents.
    `detail_level` and `lookalikes` are null if no level qualifies. Profiles are pre-aggregated into counts, so even a
    frequent profile is a single row.
    """
    level = F.col("detail_level")
    counts = profiles.select("profile.*").groupBy(*QUASI_IDENTIFIERS).count()
    unassigned = counts.withColumns(
        {
            "detail_level": F.lit(None).cast("int"),
            "lookalikes": F.lit(None).cast("bigint"),
        }
    )
    assigned_dfs = []
    for levels in _LEVELS_PER_SHUFFLE:
        evaluated = materialize(_try_levels(unassigned, levels, min_lookalikes))
        assigned_dfs.append(evaluated.where(level.isNotNull()))
        unassigned = evaluated.where(level.isNull())

    masked_cols = {
        name: F.when(level <= i, F.col(name)).alias(name)
        for i, name in enumerate(SUPPRESSION_ORDER)
    }
    profile = F.struct(*QUASI_IDENTIFIERS)
    masked_profile = F.struct(
        *(masked_cols.get(name, name) for name in QUASI_IDENTIFIERS)
    )
    profile_levels = reduce(DataFrame.unionByName, assigned_dfs, unassigned)
    return profile_levels.select(
        profile.alias("profile"), level, masked_profile.alias("blanked"), "lookalikes"
    )


def _try_levels(
    counts: DataFrame, levels: Sequence[int], min_lookalikes: int
) -> DataFrame:
    """Assign each profile the first of `levels` that satisfies k-anonymity, if any, using one shuffle and one sort."""
    detail_level = F.col("detail_level")
    counts = counts.repartition(*_retained_columns(levels[-1]))
    for level in levels:
        group_size = F.sum(F.when(detail_level.isNull(), F.col("count"))).over(
            Window.partitionBy(*_retained_columns(level))
        )
        counts = counts.withColumn(
            "lookalikes",
            F.coalesce("lookalikes", F.when(group_size >= min_lookalikes, group_size)),
        )
        counts = counts.withColumn(
            "detail_level",
            F.coalesce(detail_level, F.when(F.isnotnull("lookalikes"), level)),
        )
    return counts


def _retained_columns(level: int) -> list[str]:
    """Return the columns retained at `level`. The next to be suppressed comes last, so later levels reuse the sort."""
    return [*NEVER_SUPPRESSED, *reversed(SUPPRESSION_ORDER[level:])]


def release_diaries(
    diaries: DataFrame,
    path: str,
    secret: str | None = None,
    min_lookalikes: int = K_ANONYMITY_THRESHOLD,
) -> DataFrame:
    """Write the public-use file to `<path>/released` and the confidential ID mapping to `<path>/link`.

    Returns the mapping: `tucaseid`, `detail_level`, `lookalikes` and `release_id`. The last three are null for withheld
    respondents. Release IDs are deterministic for a given `secret`. If omitted, the secret is derived from the
    confidential rows, so the IDs are stable only while those rows are unchanged.
    """
    codes = activity_columns(diaries.columns)
    sparse_days = materialize(
        to_sparse_days(
            diaries,
            codes,
            F.struct(age_label(), *QUASI_IDENTIFIERS[1:]).alias("profile"),
        )
    )
    secret = secret or str(
        sparse_days.agg(
            *(F.bit_xor(F.xxhash64("tucaseid", name)) for name in sparse_days.columns)
        ).first()[:]
    )
    with_levels = lookup_join(
        unzip_cells(sparse_days, codes),
        choose_suppression_levels(sparse_days, min_lookalikes),
        ["profile"],
    )
    release_id = _release_id(secret)
    is_released = F.isnotnull("detail_level")

    # Partition and sort by release ID so that a row's file and position don't leak its original ID. The release ID is
    # long and incompressible, so recompute it after the shuffle instead of including it in the shuffled data.
    public = (
        with_levels.where(is_released)
        .select("tucaseid", "blanked.*", "position", "value")
        .repartition(release_id)
    )
    public = public.select(
        release_id.alias("release_id"), *QUASI_IDENTIFIERS, "position", "value"
    )
    public = zip_cells(public.sortWithinPartitions("release_id"))
    validate_k_anonymity(
        write_and_read(to_wide_days(public, codes), f"{path}/released"), min_lookalikes
    )

    with_levels = with_levels.withColumn("release_id", F.when(is_released, release_id))
    id_mapping = write_and_read(
        with_levels.select("tucaseid", "detail_level", "lookalikes", "release_id"),
        f"{path}/link",
    )
    notify(
        "%d respondents were withheld from %s/released",
        id_mapping.where(F.isnull("release_id")).count(),
        path,
    )
    return id_mapping


def validate_k_anonymity(
    released: DataFrame, min_lookalikes: int = K_ANONYMITY_THRESHOLD
) -> None:
    """Raise `DisclosureError` if any combination of quasi-identifiers occurs fewer than `min_lookalikes` times."""
    if (
        violation_count := released.groupBy(*QUASI_IDENTIFIERS)
        .count()
        .where(F.col("count") < min_lookalikes)
        .count()
    ):
        raise DisclosureError(
            f"{violation_count} profiles occur fewer than {min_lookalikes} times; do not hand the file out"
        )


def _release_id(secret: str) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(secret), "tucaseid"), 224)


def public_use_file(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Release pseudonymized diaries, suppressing quasi-identifiers until every profile has at least five respondents."""
    path = store or new_scratch_path(spark, "public-use")
    secret = spark.conf.get(SECRET_SETTING, None)
    return release_diaries(read_table(spark, data_dir, "diaries"), path, secret)
