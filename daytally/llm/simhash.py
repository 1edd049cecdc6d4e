"""Near-duplicate detection with SimHash, using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d byte positions. The index maps each (position, byte) to
a posting list of fingerprints. Matching bytes are counted per pair, pairs with at least 8 - d matches become
candidates, and their Hamming distance is verified.

A single index over the corpus would put 1/256 of all fingerprints in each posting list, so it is split into shards of
bounded size. Near-duplicates always share a shard, because they agree on at least one of any d + 1 disjoint bit sets.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import rebatch_by_key
from daytally.llm.columns import text_or_empty
from daytally.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from daytally.llm.groups import join_group_totals
from daytally.llm.tables import write_staging_table
from daytally.operators.skew import HotKeys, Lookup

FINGERPRINT_BYTES = 8
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535
_ENTRY_BATCH_SIZE = 1024


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 512,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `fingerprint` (a signed long) and `component_id` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id in the
    row's connected component. Results are exact for any `shard_size`. Identical fingerprints are indexed once.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Text is never truncated.
    Duplicate rows are preserved. Rows with null ids are still grouped, but `component_id` is null if every id in the
    component is null. No other column is read. Empty input returns an empty DataFrame.
    """
    if not 0 <= max_distance < FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be 0 to {FINGERPRINT_BYTES - 1}, or linked fingerprints need not share a byte"
        )
    if shard_size < 2**max_distance:
        raise ValueError(
            f"shards of under {2**max_distance} fingerprints cannot always be reached by splitting"
        )
    fingerprints = documents.select(
        F.col(doc_id).alias("id"),
        fingerprint(text_or_empty(text), shingle_words).alias("node"),
    )
    fingerprints = write_staging_table(fingerprints, "fingerprints")
    roots = connected_components(
        find_near_duplicate_edges(
            fingerprints.select("node").distinct(), max_distance, shard_size
        )
    )
    with_roots = (
        HotKeys.find(fingerprints, ["node"])
        .join(fingerprints, roots, "left")
        .withColumn("root", F.coalesce("parent", "node"))
    )
    with_component_ids = join_group_totals(
        with_roots, "root", "id", F.min("id").alias("component_id")
    )
    return with_component_ids.select(
        F.col("id").alias(doc_id), F.col("node").alias("fingerprint"), "component_id"
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of non-null text: a bit is set if it is set in the XXH64 of more than half of the shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Shingles are space-joined and weighted by
    frequency. A text with fewer than `shingle_words` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(value.as_py(), shingle_words)
                for value in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(8 * FINGERPRINT_BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 8 * FINGERPRINT_BYTES).sum(
            axis=0, dtype=np.uint16
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that yield the same components as all pairs within `max_distance`."""
    bands = [
        band.tolist()
        for band in np.array_split(range(FINGERPRINT_BYTES), max_distance + 1)
    ]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in rebatch_by_key(batches, _ENTRY_BATCH_SIZE):
            yield build_star_edges(
                *_find_near_duplicate_pairs(*entries.T, bands, max_distance)
            )

    masks = F.array(*(F.lit(_byte_mask(band)).cast("long") for band in bands))
    entries = write_staging_table(nodes, "distinct-fingerprints").select(
        "node", F.posexplode(masks).alias("band", "mask")
    )
    shards = _split_oversized_shards(
        _reassign_shards(entries.withColumn("shard", F.lit(0))),
        max_distance,
        shard_size,
    )
    return (
        shards.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(find_edges, EDGE_SCHEMA)
    )


def _byte_mask(positions: list[int]) -> int:
    return int.from_bytes(
        bytes(255 * (position in positions) for position in range(FINGERPRINT_BYTES)),
        "little",
        signed=True,
    )


def _reassign_shards(entries: DataFrame) -> DataFrame:
    """Assign each entry a new shard by hashing its current `shard`, its `mask` and its masked fingerprint."""
    shard = F.xxhash64("shard", "mask", F.col("node").bitwiseAND(F.col("mask")))
    return entries.select(shard.alias("shard"), "band", "node")


def _split_oversized_shards(
    entries: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split shards until none exceeds `shard_size`, assigning their varying bits round-robin to `max_distance` + 1 masks."""

    def build_mask(mask_idx: int) -> Column:
        assigned_bits = F.filter(
            "varying", lambda _, i: i % (max_distance + 1) == mask_idx
        )
        return F.aggregate(
            assigned_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    single_bits = F.expr(
        f"transform(sequence(0, {8 * FINGERPRINT_BYTES - 1}), place -> shiftleft(1L, place))"
    )
    completed_shards = []
    while True:
        varying_mask = F.bit_or("node").bitwiseXOR(F.bit_and("node"))
        shard_stats = entries.groupBy("shard").agg(
            F.count("*").alias("size"), varying_mask.alias("differing")
        )
        varying_bits = F.filter(
            single_bits, lambda bit: bit.bitwiseAND(F.col("differing")) != 0
        )
        oversized = shard_stats.where(F.col("size") > shard_size).withColumn(
            "varying", varying_bits
        )
        splits = Lookup.of(
            oversized.select(
                "shard",
                F.array(*map(build_mask, range(max_distance + 1))).alias("masks"),
            )
        )
        if not splits:
            return reduce(DataFrame.unionByName, completed_shards, entries)
        completed_shards.append(splits.join(entries, ["shard"], "anti"))
        entries_to_reassign = splits.join(entries, ["shard"]).withColumn(
            "mask", F.explode("masks")
        )
        entries = write_staging_table(
            _reassign_shards(entries_to_reassign), "split-shards"
        )


def _find_near_duplicate_pairs(
    shard: np.ndarray,
    band: np.ndarray,
    node: np.ndarray,
    bands: list[list[int]],
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within `max_distance` in a batch of complete shards.

    All entries in a shard share the bytes of its band, so those count as matches without being indexed. At least one
    required match is always left for the index to find.
    """
    min_matches = FINGERPRINT_BYTES - max_distance
    known_matches = np.array(
        [
            np.isin(range(FINGERPRINT_BYTES), positions[: min_matches - 1])
            for positions in bands
        ]
    )[band]
    entry, position = np.nonzero(~known_matches)
    byte = (node[entry] >> (8 * position)) & 0xFF
    shard_idx = np.unique(shard, return_inverse=True)[1]
    left, right = _pairs_with_same_key(
        (shard_idx[entry] * FINGERPRINT_BYTES + position) * 256 + byte
    )

    pairs, match_counts = np.unique(
        entry[left] * len(node) + entry[right], return_counts=True
    )
    left, right = np.divmod(pairs, len(node))
    is_candidate = match_counts + known_matches.sum(axis=1)[left] >= min_matches
    left = node[left[is_candidate]]
    right = node[right[is_candidate]]
    is_near_duplicate = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return left[is_near_duplicate], right[is_near_duplicate]


def _pairs_with_same_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) where i < j and keys[i] == keys[j], as two arrays."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    pair_counts = (
        np.searchsorted(sorted_keys, sorted_keys, side="right")
        - np.arange(len(keys))
        - 1
    )
    left = np.repeat(np.arange(len(keys)), pair_counts)
    offsets = (
        np.arange(len(left))
        - np.repeat(np.cumsum(pair_counts) - pair_counts, pair_counts)
        + 1
    )
    return order[left], order[left + offsets]
