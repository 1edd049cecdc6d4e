import random

import numpy as np
import pytest
import xxhash

from daytally.llm.components import EDGE_SCHEMA, connected_components
from daytally.llm.queries import simhash_components
from daytally.llm.simhash import find_near_duplicate_edges, simhash_groups
from daytally.llm.tables import read_corpus_table
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import (
    collect_by_id,
    random_sentence,
    create_texts_df,
    with_clashing_columns,
)


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [] if root in components else [root]
        while frontier:
            components[current := frontier.pop()] = root
            neighbors = [
                node
                for node in fingerprints
                if ((fingerprints[current] ^ fingerprints[node]) % 2**64).bit_count()
                <= max_distance
            ]
            frontier += [
                node
                for node in neighbors
                if node not in components and node not in frontier
            ]
    return components


def test_simhash_components_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: plain_simhash(row.text)
        for row in read_corpus_table(spark, small_dir, "documents").collect()
    }
    components = find_connected_components(fingerprints, 3)

    actual = {
        row.doc_id: row[1:] for row in simhash_components(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: (f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    }
    assert len(set(components.values())) < len(fingerprints)


@pytest.mark.parametrize(("max_distance", "shard_size"), [(3, 30), (7, 512)])
def test_splitting_shards_preserves_connectivity(
    spark, tight_limits, max_distance, shard_size
):
    rng = random.Random(1)
    centers = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(600)
    ]
    nodes = {
        (rng.choice([centers[0], rng.choice(centers)]) ^ mask) - 2**63
        for mask in flip_masks
    }
    edges_df = find_near_duplicate_edges(
        create_literal_df(spark, zip(nodes), "node bigint"), max_distance, shard_size
    )

    expected = find_connected_components({node: node for node in nodes}, max_distance)
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in expected.items() if node != root
    }


def test_connected_components_handles_chain_spanning_multiple_tasks(spark):
    chain = random.Random(2).sample(range(300), 300)
    pairs = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1100))]
    edges_df = create_literal_df(
        spark, [(max(pair), min(pair)) for pair in pairs], EDGE_SCHEMA
    )

    expected = [(node, 0) for node in range(1, 300)] + [
        (leaf, 1000) for leaf in range(1001, 1100)
    ]
    assert (
        sorted(connected_components(edges_df, links_at_once=60).collect()) == expected
    )


def test_handles_edge_case_rows(spark, tight_limits):
    long_text = random_sentence(random.Random(3), 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\x0b",
        "É\xa0x",
        "é\xa0x",
        "a b c d",
        "A  B\nC D",
        long_text,
        long_text + " more",
    ]
    rows = [*enumerate(texts), (7, "a b c d"), (None, "one"), (None, "only me")]
    rows += [(doc_id, "flood") for doc_id in range(20, 120)]
    groups_df = simhash_groups(with_clashing_columns(create_texts_df(spark, rows)))
    results = groups_df.collect()
    results_by_id = collect_by_id(groups_df)

    assert [
        results_by_id[doc_id].fingerprint % 2**64 for doc_id in range(len(texts))
    ] == list(map(plain_simhash, texts))
    assert [
        results_by_id[doc_id].component_id for doc_id in [*range(len(texts)), 119]
    ] == [0, 0, 0, 3, 3, 5, 6, 7, 7, 9, 9, 20]
    assert len(results) == len(rows) and {
        row.component_id for row in results if row.doc_id is None
    } == {3, None}


def test_handles_empty_input_and_rejects_unsupported_max_distance(spark):
    assert simhash_groups(create_texts_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash_groups(create_texts_df(spark, []), max_distance=8)
