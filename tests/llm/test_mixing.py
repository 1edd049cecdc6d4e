from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daytally.llm import mixing
from daytally.llm.mixing import (
    compute_damped_weights,
    earliest_deadline_first,
    mix_sources,
    to_integer_weights,
)
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import with_clashing_columns


def create_sources_df(spark, sizes: dict, extra: tuple = ()):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_literal_df(
        spark, [*enumerate(sources), *extra], "doc_id bigint, source string"
    ).repartition(2)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_target_share(weights):
    period = sum(weights)
    slots = earliest_deadline_first(weights)
    elapsed = np.arange(period + 1)

    assert sorted(slot for source_slots in slots for slot in source_slots) == list(
        range(period)
    )
    for weight, source_slots in zip(weights, slots):
        assert (
            np.abs(
                np.searchsorted(source_slots, elapsed) * period - elapsed * weight
            ).max()
            < period
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 3) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 40),
)
def test_block_counts_at_range_boundaries_match_full_schedule(weights, step):
    slots = earliest_deadline_first(weights, end=2 * sum(weights))
    last_slots = np.zeros(len(weights), int)
    for start in range(0, 2 * sum(weights), step):
        last_slots = np.maximum(
            last_slots,
            mixing.last_slots_by_backlog(weights, max(0, start - step), start),
        )
        assert mixing.count_scheduled_blocks(weights, start, last_slots) == [
            np.searchsorted(source_slots, start) for source_slots in slots
        ]


def test_converts_weights_to_smallest_integer_ratio():
    assert to_integer_weights([2_000_000, 376_000, 47]) == [2_000_000, 376_000, 47]
    assert to_integer_weights([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_weights([1 / 3, 2 / 3]) == to_integer_weights([7, 14]) == [1, 2]


def test_mixture_matches_sequential_schedule(spark):
    sizes = {"books": 100, "code": 61, "web": 3000}
    weights = {"books": 3, "code": 2, "web": 6}
    block_counts, expected = Counter(), []
    while True:
        released = [
            source
            for source in weights
            if block_counts[source] * 11 // weights[source] <= len(expected)
        ]
        source = min(
            released,
            key=lambda source: (
                -(-(block_counts[source] + 1) * 11 // weights[source]),
                source,
            ),
        )
        if 3 * block_counts[source] >= sizes[source]:
            break
        expected.append((len(expected), source, block_counts[source]))
        block_counts[source] += 1
    rows = mix_sources(create_sources_df(spark, sizes), weights, block_size=3).collect()
    selected_rows = [row for row in rows if row.selected]

    assert (
        sorted({(row.slot, row.source, row.block) for row in selected_rows}) == expected
    )
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert len({row.position for row in selected_rows}) == len(selected_rows)
    assert sorted(row.doc_id for row in rows) == list(range(sum(sizes.values())))
    assert set(Counter(row.block for row in rows if row.source == "web").values()) == {
        3
    }


def test_damped_weights_downsample_only_dominant_source(spark):
    input_df = create_sources_df(
        spark, {"web": 400, "books": 50, "code": 39, "rare": 1, None: 10}
    )
    weights = compute_damped_weights(input_df)
    selected_rows = mix_sources(input_df, weights).where("selected").collect()

    assert weights == {"web": 200, "books": 50, "code": 39, "rare": 1, None: 10}
    # After a full period, two more slots are filled before an exhausted source is scheduled.
    assert Counter(row.source for row in selected_rows) == weights | {"web": 202}


def test_rare_source_absent_from_a_range_is_kept_and_does_not_end_mixture(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "RANGE_SLOTS", 20)
    sizes = {"books": 400, "rare": 2, "web": 600}
    selected_rows = (
        mix_sources(create_sources_df(spark, sizes), sizes)
        .where("selected")
        .orderBy("slot")
        .collect()
    )
    slots = [
        [row.slot for row in selected_rows if row.source == source] for source in sizes
    ]

    assert Counter(row.source for row in selected_rows) == sizes
    assert slots == earliest_deadline_first(list(sizes.values()))


def test_large_mixture_fully_includes_undamped_sources_and_meets_deadlines(spark):
    source_expr = "CASE WHEN id < 3 THEN 'rare' WHEN id < 50 THEN 'small' WHEN id < 60001 THEN 'books' ELSE 'web' END"
    input_df = spark.range(260_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )
    weights = compute_damped_weights(input_df)
    slots = dict(
        mix_sources(input_df, weights)
        .groupBy("source")
        .agg({"slot": "collect_list"})
        .collect()
    )
    period = sum(weights.values())
    elapsed = np.arange(sum(map(len, slots.values())) + 1)

    assert [len(slots[source]) for source in ("rare", "small", "books")] == [
        3,
        47,
        59_951,
    ]
    for source_expr, source_slots in slots.items():
        assert (
            np.abs(
                np.searchsorted(sorted(source_slots), elapsed) * period
                - elapsed * weights[source_expr]
            ).max()
            < period
        )


def test_handles_extreme_weight_ratios(spark):
    mixture_df = mix_sources(
        create_sources_df(spark, {"a": 3, "b": 2}), {"a": 2**0.5, "b": 1e-30}
    ).orderBy("source", "block")
    windows = [(row.release, row.slot, row.deadline) for row in mixture_df.collect()]

    assert windows == [
        (0, 0, 2),
        (1, 1, 3),
        (2, 2, 4),
        (0, None, None),
        (None, None, None),
    ]


def test_handles_edge_case_rows(spark):
    input_df = create_sources_df(
        spark, {"a": 1, None: 2, "unweighted": 1}, extra=[(0, "a"), (None, "a")]
    )
    results = (
        mix_sources(with_clashing_columns(input_df), {"a": 1, None: 1, "absent": 5})
        .orderBy("slot")
        .collect()
    )

    assert [(row.slot, row.source, row.weight) for row in results] == [
        (None, "unweighted", 0),
        (0, None, 0.5),
        (1, "a", 0.5),
        (2, None, 0.5),
        (3, "a", 0.5),
    ]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = create_sources_df(spark, {})
    assert mix_sources(empty_df, compute_damped_weights(empty_df)).collect() == []
    with pytest.raises(ValueError, match="weights"):
        mix_sources(empty_df, {"a": -1})
