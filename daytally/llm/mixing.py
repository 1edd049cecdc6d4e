"""Interleave sources in proportion to target weights, using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mixture has one block per slot. Block j (zero-based) of a source
with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot gets the released block
with the earliest deadline. No deadline is missed, so after any t slots every source is less than one block away from
its share w * t (Baruah et al., 1996).

Weights are never rounded. Tasks compute the schedule in slot ranges, each starting from the block counts scheduled
before its range, so the result is identical to scheduling all slots sequentially.
"""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.llm.tables import write_staging_table
from daytally.sources.tables import create_literal_df

# Number of slots scheduled at a time. This bounds task memory and has no effect on the result.
RANGE_SLOTS = 100_000
# Capped because every task holds all source weights in memory.
MAX_SOURCES = 100_000
# Each source's shuffled order is split into 2 ** 12 hash buckets for ranking.
_SLICE_BITS = 12

Source = str | None


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float],
    block_size: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Assign documents to positions in a mixture that gives each source its target share of the blocks.

    `weights` need not sum to one, and are applied exactly however small a share is. Each block has `block_size`
    documents, except that a source's last block may have fewer. The mixture ends at the first slot whose source is
    exhausted, so no document is used twice.

    Returns `doc_id`, `source`, the source's normalized `weight`, the document's `block` within its source, that block's
    `release`, `deadline` and `slot`, the document's `position` in the mixture, and whether it is `selected`. Slot and
    position are null for unselected documents. Sources without a positive weight are never selected, and the share of
    a source with no documents is redistributed to the others. A release or deadline that overflows a bigint is null.

    A null source is a separate source with the key None, and a null id is treated like any other id. Rows are
    deduplicated by id and source. Deadline ties are broken by source name. No other columns are read, and
    empty input returns an empty DataFrame.
    """
    if block_size < 1:
        raise ValueError("a block needs at least one document")
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    spark = documents.sparkSession
    ranked = write_staging_table(
        _rank_within_source(
            _distinct_document_sources(documents, doc_id, source), seed
        ),
        "source-ranks",
    )
    block_counts = _count_blocks_by_source(ranked, block_size)
    names = sorted(
        (name for name in block_counts if weights.get(name, 0) > 0),
        key=lambda name: (name is not None, name),
    )
    parts = to_integer_weights([weights[name] for name in names])
    period = sum(parts)
    sizes = [block_counts[name] for name in names]

    @F.arrow_udf("release bigint, deadline bigint")
    def compute_slot_window(
        source_indices: pa.Array, block_indices: pa.Array
    ) -> pa.Array:
        pairs = list(zip(source_indices.to_pylist(), block_indices.to_pylist()))

        def compute_slots(slot_fn) -> pa.Array:
            slots = (
                math.inf if index is None else slot_fn(block, parts[index], period)
                for index, block in pairs
            )
            return pa.array(
                [slot if slot < 2**63 else None for slot in slots], pa.int64()
            )

        return pa.StructArray.from_arrays(
            [compute_slots(_release_slot), compute_slots(_deadline_slot)],
            ["release", "deadline"],
        )

    source_rows = [
        (name, index, parts[index] / period, sizes[index])
        for index, name in enumerate(names)
    ]
    shares = F.broadcast(
        create_literal_df(
            spark,
            source_rows,
            "name string, number bigint, share double, blocks bigint",
        )
    )
    # The mixture must end by the earliest deadline of any block past the end of its source.
    length = min(
        [
            sum(sizes),
            *(_deadline_slot(size, part, period) for size, part in zip(sizes, parts)),
        ]
    )
    schedule = write_staging_table(
        _build_schedule(spark, parts, length), "source-schedule"
    )
    block = F.col("block")
    unfilled_slots = schedule.join(shares, "number").where(block >= F.col("blocks"))
    (end,) = unfilled_slots.agg(F.coalesce(F.min("slot"), F.lit(length))).first()

    assignments = ranked.join(shares, F.col("source").eqNullSafe(F.col("name")), "left")
    assignments = assignments.withColumn(
        "block", _integer_divide(F.col("rank"), F.lit(block_size))
    )
    slot = F.col("slot")
    assignments = assignments.join(
        schedule.where(slot < end), ["number", "block"], "left"
    )
    return assignments.withColumn(
        "window", compute_slot_window("number", block)
    ).select(
        F.col("id").alias(doc_id),
        F.col("source").alias(source),
        F.coalesce("share", F.lit(0.0)).alias("weight"),
        block,
        "window.release",
        "window.deadline",
        slot.alias("slot"),
        (slot * block_size + F.col("rank") % block_size).alias("position"),
        slot.isNotNull().alias("selected"),
    )


def compute_damped_weights(
    documents: DataFrame,
    exponent: float = 0.5,
    block_size: int = 1,
    doc_id: str = "doc_id",
    source: str = "source",
) -> dict[Source, int]:
    """Compute weights that keep large sources from dominating the mixture while dropping as few documents as possible.

    Sources up to the mean size are weighted by size. Larger ones get the weight mean * (size / mean) ** `exponent`.
    """
    block_counts = _count_blocks_by_source(
        _distinct_document_sources(documents, doc_id, source), block_size
    )
    mean = sum(block_counts.values()) / max(1, len(block_counts))
    return {
        name: min(size, math.ceil(mean * (size / mean) ** exponent))
        for name, size in block_counts.items()
    }


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale positive weights to the smallest integers with the same ratios, reading floats like 1 / 3 as fractions."""

    def to_simple_fraction(weight: float) -> Fraction:
        approximation = Fraction(weight).limit_denominator()
        return approximation if float(approximation) == weight else Fraction(weight)

    def scale_to_integers(fractions: list[Fraction]) -> list[int]:
        scale = math.lcm(*(fraction.denominator for fraction in fractions))
        integers = [
            int(fraction.numerator) * scale // int(fraction.denominator)
            for fraction in fractions
        ]
        divisor = math.gcd(*integers)
        return [value // divisor for value in integers]

    return min(
        scale_to_integers(list(map(Fraction, weights))),
        scale_to_integers(list(map(to_simple_fraction, weights))),
        key=sum,
    )


def earliest_deadline_first(
    parts: Sequence[int],
    scheduled_counts: Sequence[int] | None = None,
    end: int | None = None,
) -> list[list[int]]:
    """Return each source's slots, resuming from `scheduled_counts` and stopping before `end` (default: one period)."""
    period, scheduled_counts = sum(parts), scheduled_counts or [0] * len(parts)
    slots, released = [[] for _ in parts], []
    unreleased = sorted(
        (_release_slot(scheduled_counts[source], part, period), source)
        for source, part in enumerate(parts)
    )
    for slot in range(sum(scheduled_counts), period if end is None else end):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (
                    _deadline_slot(
                        scheduled_counts[source] + len(slots[source]),
                        parts[source],
                        period,
                    ),
                    source,
                ),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        heapq.heappush(
            unreleased,
            (
                _release_slot(
                    scheduled_counts[source] + len(slots[source]), parts[source], period
                ),
                source,
            ),
        )
    return slots


def last_slots_by_backlog(parts: Sequence[int], start: int, end: int) -> np.ndarray:
    """For each n, return the last slot in (`start`, `end`] that begins with a backlog of at most n blocks, or 0 if none.

    Each slot consumes one block, so the backlog depends only on the releases, not on which blocks were scheduled.
    """
    period = sum(parts)
    block_ranges = [
        range(
            _count_released_before(start, part, period),
            _count_released_before(end, part, period),
        )
        for part in parts
    ]
    releases = [
        _release_slot(block, part, period) - start
        for part, block_range in zip(parts, block_ranges)
        for block in block_range
    ]
    arrivals = np.bincount(np.array(releases, np.int64), minlength=end - start)
    backlog = (
        sum(block_range.start for block_range in block_ranges)
        - start
        + np.cumsum(arrivals - 1)
    )
    last_slots = np.zeros(len(parts), np.int64)
    np.maximum.at(last_slots, backlog, np.arange(start + 1, end + 1))
    return np.maximum.accumulate(last_slots)


def count_scheduled_blocks(
    parts: Sequence[int], slot: int, last_slots: Sequence[int]
) -> list[int]:
    """Count each source's blocks scheduled before `slot`, given `last_slots_by_backlog` from 0 to `slot`.

    Only a source's most recently released block can still be pending. Those with the latest deadlines remain pending,
    subject to the backlog limits: at most n pending blocks were released before `last_slots[n]`.
    """
    period = sum(parts)
    counts = [_count_released_before(slot, part, period) for part in parts]
    release_cutoffs = list(last_slots[: sum(counts) - slot])
    by_deadline = sorted(
        (_deadline_slot(counts[source] - 1, part, period), source)
        for source, part in enumerate(parts)
    )
    for _, source in reversed(by_deadline):
        if insertion_point := bisect_right(
            release_cutoffs, _release_slot(counts[source] - 1, parts[source], period)
        ):
            del release_cutoffs[insertion_point - 1]
            counts[source] -= 1
    return counts


def _build_schedule(
    spark: SparkSession, parts: Sequence[int], length: int
) -> DataFrame:
    """Return one row per `slot` before `length`, with the assigned source's index (`number`) and `block`."""
    step = RANGE_SLOTS

    def compute_previous_range_backlog(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for start in (start for batch in batches for start in batch["id"].to_pylist()):
            last_slots = last_slots_by_backlog(parts, max(0, start - step), start)
            yield pa.record_batch(
                {
                    "start": np.full_like(last_slots, start),
                    "n": np.arange(len(last_slots)),
                    "lull": last_slots,
                }
            )

    def schedule_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            scheduled_counts = count_scheduled_blocks(parts, row["start"], row["lulls"])
            slots = earliest_deadline_first(
                parts, scheduled_counts, min(length, row["start"] + step)
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {"number": source_index, "block": block, "slot": slot}
                    for source_index, source_slots in enumerate(slots)
                    for block, slot in enumerate(
                        source_slots, scheduled_counts[source_index]
                    )
                ]
            )

    num_partitions = max(1, math.ceil(length / step))
    range_last_slots = spark.range(0, length, step, num_partitions).mapInArrow(
        compute_previous_range_backlog, "start long, n long, lull long"
    )
    running_last_slots = range_last_slots.withColumn(
        "lull", F.max("lull").over(Window.partitionBy("n").orderBy("start"))
    )
    by_start = running_last_slots.repartition(num_partitions, "start").groupBy("start")
    ranges = by_start.agg(F.sort_array(F.collect_list("lull")).alias("lulls"))
    return ranges.mapInArrow(schedule_ranges, "number long, block long, slot long")


def _release_slot(block: int, part: int, period: int) -> int:
    return block * period // part


def _deadline_slot(block: int, part: int, period: int) -> int:
    return -(-(block + 1) * period // part)


def _count_released_before(slot: int, part: int, period: int) -> int:
    return -(-slot * part // period)


def _distinct_document_sources(
    documents: DataFrame, doc_id: str, source: str
) -> DataFrame:
    return documents.select(
        F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source")
    ).distinct()


def _count_blocks_by_source(
    document_sources: DataFrame, block_size: int
) -> dict[Source, int]:
    sizes = (
        document_sources.groupBy("source")
        .count()
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources cannot each have a weight; group them first"
        )
    return {name: math.ceil(size / block_size) for name, size in sizes}


def _rank_within_source(document_sources: DataFrame, seed: int) -> DataFrame:
    """Rank each source's documents from 0 in shuffled order, using hash buckets so no task sorts an entire source."""
    bucketed = document_sources.withColumn("draw", F.xxhash64(F.lit(seed), "id"))
    bucketed = bucketed.withColumn(
        "slice",
        F.struct("source", F.shiftright("draw", 64 - _SLICE_BITS).alias("number")),
    )
    running_count = F.sum("count").over(
        Window.partitionBy("slice.source").orderBy("slice.number")
    )
    bucket_offsets = (
        bucketed.groupBy("slice")
        .count()
        .select("slice", (running_count - F.col("count")).alias("start"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("slice").orderBy("draw", "id")) - 1
    )
    return bucketed.join(bucket_offsets, "slice").select(
        "id", "source", (F.col("start") + rank_in_bucket).alias("rank")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
