import random
from collections import Counter

import pytest

import corpus_pipeline
from daytally.llm.tables import DOCUMENT_COLUMNS
from daytally.sources.tables import create_literal_df
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    random_text,
    random_sentence,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    first = random_text(rng)
    second = random_text(rng)
    third = random_text(rng)
    texts = [
        first,
        "Too short.",
        f"Home | News | Sport\n{second}",
        f"{third}\n{first.splitlines()[0]}!",
        first,
        # No line is within edit distance 1 of a line in the first text, but the SimHash fingerprint ignores case.
        first.upper(),
    ]
    rows = [
        (doc_id, text, "en", "books", len(text)) for doc_id, text in enumerate(texts)
    ]
    sources = ["web"] * 80 + ["blog0", "blog1", "blog2"] * 4
    rows += [
        (doc_id, random_text(rng), None, source, 0)
        for doc_id, source in enumerate(sources, 100)
    ]
    create_literal_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))

    assert {doc_id: row.text for doc_id, row in results.items() if doc_id < 100} == {
        0: first,
        2: second,
        3: third,
    }
    # One mixing period consumes 10 of the 20 "web" blocks. Three more follow before an exhausted source is scheduled.
    source_counts = Counter(row.source for row in results.values())
    assert source_counts == {"books": 3, "web": 52, "blog0": 4, "blog1": 4, "blog2": 4}
    assert all(
        row.round_trip and row.n_tokens > 0 and row.n_chars == len(row.text)
        for row in results.values()
    )


def test_source_mix_interleaves_sources(spark):
    docs_df = create_literal_df(
        spark,
        [(doc_id, "", "en", "ab"[doc_id // 8], 0) for doc_id in range(16)],
        DOCUMENT_SCHEMA,
    )
    assert (
        "".join(
            row.source for row in STAGES["source_mix"](spark, docs_df, "").collect()
        )
        == "aaaabbbbaaaabbbb"
    )


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        ("quality_rules", [None, 3, 3, 4]),
        ("line_dedup", [None, 3, 3, 4]),
        ("simhash_dedup", [1, 3, 4]),
        ("source_mix", [None, 1, 2, 3, 3, 4]),
        ("bpe_tokens", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, stage, staying):
    rng = random.Random(2)
    duplicate_row = (3, random_text(rng), "en", "web", None)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        duplicate_row,
        duplicate_row,
    ]
    rows += [
        (4, random_sentence(rng, 30_000), None, None, 1),
        (None, random_text(rng), "en", "web", 5),
    ]
    docs_df = with_clashing_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))
    result_df = STAGES[stage](spark, docs_df, "")

    assert Counter(row.doc_id for row in result_df.collect()) == Counter(staying)
    assert (
        stage == "bpe_tokens"
        or result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
    )
    assert STAGES[stage](spark, docs_df.limit(0), "").collect() == []
