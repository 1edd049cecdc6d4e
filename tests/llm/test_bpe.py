import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daytally.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from daytally.llm.queries import bpe_round_trip
from daytally.llm.tables import read_corpus_table
from tests.llm.corpora import collect_by_id, create_texts_df, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85　'stdm1½é中😀.",
    "'re",
    "'ll",
    "'ve",
    "'S",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def packed(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@settings(deadline=None, database=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))

    assert encoded.to_pylist() == [packed(library, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encode_handles_tied_merge_ranks_and_long_pretokens(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 140)))
        for alphabet in ("ab", "=-", "eth", EDGE_CASE_FRAGMENTS) * 300
    ]
    texts += ["a" * 20_001, "".join(rng.choices("etaoin", k=20_000)), " " * 5000 + "x"]
    texts += [
        "".join(
            f"a{chr(codepoint)}'s"
            for codepoint in range(0x100, 0x40000, 23)
            if not 0xD800 <= codepoint < 0xE000
        )
    ]

    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        packed(library, text) for text in texts
    ]


def test_decode_matches_reference_tokenizer_on_random_ids(vocabulary, library):
    rng = random.Random(2)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_400)]) for _ in range(9)]
        for _ in range(300)
    ]
    decoded = vocabulary.decode(
        pa.array([np.array(ids, "<u4").tobytes() for ids in sequences])
    )

    assert decoded.to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary("word_bpe_49k.json")


def test_handles_edge_case_rows(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (3, "a<|endoftext|>b"),
        (3, "a<|endoftext|>b"),
        (None, "no id"),
        (4, "word " * 450_000),
    ]
    input_df = with_clashing_columns(create_texts_df(spark, rows))
    results = decode_tokens(encode_texts(input_df, vocabulary), vocabulary).collect()

    assert len(results) == len(rows)
    for row in results:
        expected = packed(library, row.text)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            expected,
            len(expected) // 4,
            row.text or "",
        )
    assert (
        decode_tokens(encode_texts(input_df.limit(0), vocabulary), vocabulary).collect()
        == []
    )


def test_query_digests_match_reference_tokenizer(spark, small_dir, library):
    results = collect_by_id(bpe_round_trip(spark, small_dir))
    for document in read_corpus_table(spark, small_dir, "documents").collect():
        packed_ids = packed(library, document.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (packed_ids, document.text.encode())
        )
        assert results.pop(document.doc_id) == (
            document.doc_id,
            len(packed_ids) // 4,
            *digests,
        )
    assert not results
