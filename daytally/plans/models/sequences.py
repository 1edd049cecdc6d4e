"""Cluster diary days by the order and timing of activities, into types such as early, late, split and night work.

Each day is encoded as a vector holding the share of every hour, starting at 04:00, spent in each of five states. Days
with the same totals but different timing are far apart in this feature space. Three more features describe the work
schedule: its start, its end, and whether it is a split shift. The vectors are clustered with k-means.
"""

from collections import Counter
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.activities import CATEGORY_LENGTH, SLEEP, classify_code
from daytally.functions.clock import (
    DAY_START_MINUTE,
    has_plausible_duration,
    minute_of_diary_day,
    minutes_in_slot,
    overlapping_slots,
)
from daytally.functions.wide import constant_array
from daytally.operators.kmeans import fit_kmeans
from daytally.operators.rows import evaluate_once
from daytally.operators.skew import HotKeys
from daytally.sources.scratch import materialize
from daytally.sources.tables import read_table, create_literal_df

TYPE_COUNT = 10
SEED = 1
HOURS = 24
FIRST_HOUR = DAY_START_MINUTE // 60
# Feature weight of each state in the distance metric. Work is weighted highest so that k-means gives rare shifts their
# own clusters instead of further subdividing non-working days.
STATE_WEIGHTS = {"sleep": 1.0, "needs": 0.5, "work": 2.0, "duties": 0.5, "leisure": 0.5}
STATES = tuple(STATE_WEIGHTS)
# Housework, care of others, education, shopping, services and civic duties.
DUTY_CATEGORIES = ("t02", "t04", "t06", "t07", "t08", "t09", "t10")
# Work start and end are encoded as offsets in hours from a standard working day, scaled by SHIFT_WEIGHT.
ORDINARY_WORK_HOURS = (8, 17)
SHIFT_WEIGHT = 0.5
# A break of at least this many hours marks a split shift, which outweighs any difference in timing.
SPLIT_BREAK_HOURS = 2
SPLIT_WEIGHT = 8.0


def _state_no(code: Column) -> Column:
    activity_class = classify_code(code)
    conditions = {
        "sleep": code.startswith(SLEEP),
        "needs": activity_class == "primary_needs",
        "work": activity_class == "work",
        "duties": F.substring(code, 1, CATEGORY_LENGTH).isin(*DUTY_CATEGORIES),
        "leisure": activity_class == "other",
    }
    return F.coalesce(
        *[F.when(conditions[state], state_no) for state_no, state in enumerate(STATES)]
    )


def sequence_vectors(episodes: DataFrame) -> DataFrame:
    """Return `id` and `vector` (weighted hourly state shares and work schedule) per respondent with a timed episode."""
    timed_episodes = episodes.where(
        F.col("started_at").isNotNull() & has_plausible_duration()
    )
    start_minute = minute_of_diary_day(F.col("started_at")).alias("start")
    state_no = _state_no(F.col("activity_code")).alias("state_no")
    deduplicated = HotKeys.find(episodes, ["tucaseid"]).distinct(
        timed_episodes.select(
            "tucaseid", "episode_id", state_no, start_minute, "duration_min"
        )
    )
    start = F.col("start")
    end = F.col("start") + F.col("duration_min")
    hour = F.col("hour")
    hourly_shares = (
        deduplicated.withColumn("hour", F.explode(overlapping_slots(start, end, 60)))
        .groupBy(
            "tucaseid",
            (F.col("state_no") * HOURS + hour % HOURS).cast("int").alias("axis"),
        )
        .agg(
            F.least(
                F.sum(minutes_in_slot(start, end, hour, 60)) / 60, F.lit(1.0)
            ).alias("share")
        )
    )
    share_entry = F.when(F.col("axis").isNotNull(), F.struct("axis", "share"))
    days = hourly_shares.groupBy("tucaseid").agg(
        F.map_from_entries(F.collect_list(share_entry)).alias("shares")
    )
    weights = constant_array(np.repeat(list(STATE_WEIGHTS.values()), HOURS), "double")
    vector = F.transform(
        weights, lambda weight, i: weight * F.coalesce(F.col("shares")[i], F.lit(0.0))
    )
    days = days.select(F.col("tucaseid").alias("id"), evaluate_once(F.col("shares")))
    work_offset = STATES.index("work") * HOURS
    work_hours = F.filter(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda hour: F.col("shares")[work_offset + hour] >= 0.5,
    )
    return days.withColumn("worked", work_hours).select(
        "id", F.concat(vector, _work_schedule_features()).alias("vector")
    )


def _work_schedule_features() -> Column:
    """Build the start, end and split-shift features from the hours in `worked`. All are zero on a non-working day.

    Gaps between worked hours wrap around the 24-hour clock: the longest is time off and the second longest is a break.
    """
    work_hours = F.col("worked")
    start = F.array_min(work_hours) + FIRST_HOUR
    end = F.array_max(work_hours) + FIRST_HOUR + 1
    gaps = F.transform(
        work_hours,
        lambda hour, i: F.coalesce(F.get(work_hours, i + 1), work_hours[0] + HOURS)
        - hour
        - 1,
    )
    is_split = F.get(F.sort_array(gaps, asc=False), 1) >= SPLIT_BREAK_HOURS
    offsets = [
        (hour - standard_hour) * SHIFT_WEIGHT
        for hour, standard_hour in zip((start, end), ORDINARY_WORK_HOURS)
    ]
    return F.array(
        *(
            F.coalesce(feature, F.lit(0.0))
            for feature in (*offsets, F.when(is_split, SPLIT_WEIGHT))
        )
    )


def typical_states(centroid: np.ndarray) -> list[str]:
    """Return the dominant state for each hour of a cluster centroid."""
    shares = (
        centroid[: len(STATES) * HOURS].reshape(-1, HOURS)
        / np.array(list(STATE_WEIGHTS.values()))[:, None]
    )
    return [
        STATES[hour_shares.argmax()] if hour_shares.any() else "unknown"
        for hour_shares in shares.T
    ]


def describe_day(states: list[str]) -> str:
    """Format hourly states as text, such as '04:00 sleep, 07:00 work, 16:00 leisure, 22:00 sleep'."""
    runs = groupby(enumerate(states, FIRST_HOUR), key=lambda entry: entry[1])
    return ", ".join(f"{next(run)[0] % HOURS:02}:00 {state}" for state, run in runs)


def name_types(centroids: np.ndarray) -> list[str]:
    """Generate a unique name for each cluster. Duplicates are disambiguated by time range, then by a numeric suffix."""
    days = [typical_states(centroid) for centroid in centroids]
    labels = [
        "split work" if centroid[-1] > SPLIT_WEIGHT / 2 else name_day(day)
        for centroid, day in zip(centroids, days)
    ]
    names = [
        f"{label}, {_describe_day_details(day)}" if labels.count(label) > 1 else label
        for label, day in zip(labels, days)
    ]
    return [
        f"{name} ({names[:i].count(name) + 1})" if name in names[:i] else name
        for i, name in enumerate(names)
    ]


def _describe_day_details(states: list[str]) -> str:
    included_states = ["work"] if "work" in states else STATES[1:]
    state_by_hour = {
        hour % HOURS: state
        for hour, state in enumerate(states, FIRST_HOUR)
        if state in included_states
    }
    if not state_by_hour:
        return "never up"
    span = f"{next(iter(state_by_hour)):02}:00 to {next(reversed(state_by_hour)) + 1:02}:00"
    return (
        span
        if "work" in states
        else f"mostly {Counter(state_by_hour.values()).most_common(1)[0][0]}, {span}"
    )


def name_day(states: list[str]) -> str:
    """Label a day without a split shift by the timing and length of its work."""
    work_hours = [
        hour for hour, state in enumerate(states, FIRST_HOUR) if state == "work"
    ]
    if not work_hours:
        return "free day"
    if 2 * sum(not 5 <= hour < 22 for hour in work_hours) >= len(work_hours):
        return "night work"
    if work_hours[0] < 7:
        return "early work"
    if work_hours[0] >= 12:
        return "late work"
    if len(work_hours) <= 6:
        return "short work"
    return "long work" if len(work_hours) >= 11 else "daytime work"


def classify_sequences(
    episodes: DataFrame, type_count: int = TYPE_COUNT, seed: int = SEED
) -> DataFrame:
    """Return each respondent's day type, numbered from 1 by descending cluster size, and `distance` to its centroid.

    `typical_day` describes the centroid as text, and `typical_tucaseid` is the respondent closest to it.
    """
    vectors = materialize(sequence_vectors(episodes))
    clusters = fit_kmeans(vectors, type_count, seed)
    assignments = materialize(clusters.assign(vectors))

    rows = []
    size_order = np.argsort(-clusters.sizes, kind="stable").tolist()
    for type_no, (cluster_no, name) in enumerate(
        zip(size_order, name_types(clusters.means[size_order])), 1
    ):
        typical_day = describe_day(typical_states(clusters.means[cluster_no]))
        rows.append(
            (cluster_no, type_no, name, int(clusters.sizes[cluster_no]), typical_day)
        )
    schema = "cluster_no int, type_no int, type_name string, type_size bigint, typical_day string"
    exemplars = assignments.groupBy("cluster_no").agg(
        F.min(F.struct("distance", "id"))["id"].alias("typical_tucaseid")
    )
    # One row per type, so small enough to broadcast.
    type_lookup = create_literal_df(episodes.sparkSession, rows, schema).join(
        exemplars, "cluster_no"
    )
    return assignments.join(F.broadcast(type_lookup), "cluster_no").select(
        F.col("id").alias("tucaseid"),
        *type_lookup.drop("cluster_no").columns,
        "distance",
    )


def day_sequence_typology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster respondents by the order and timing of their activities, and describe each cluster's typical day."""
    return classify_sequences(read_table(spark, data_dir, "episodes"))
