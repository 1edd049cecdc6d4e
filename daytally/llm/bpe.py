"""Byte-level BPE encoding and decoding, applied per row without a shuffle.

Token ids are packed into a binary column as little-endian uint32 values, the format that training data loaders
memory-map. Within each batch slice, every distinct piece is merged once using the segment trees in `bpe_merges`.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.batches import to_binary_array, flatten_bytes, with_streamed_columns
from daytally.llm.bpe_merges import Merges
from daytally.llm.bpe_pieces import character_kinds, piece_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
# Bytes that map to their own code points in vocabulary files. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[bytes, int]
    spellings: pa.Array
    kinds: np.ndarray

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. `texts` must not contain nulls."""
        data, text_offsets = flatten_bytes(texts)
        starts, ends, special_ids = self._special_tokens(data, text_offsets)
        offsets = piece_offsets(
            data, np.concatenate([text_offsets, starts, ends]), self.kinds
        )
        if len(special_ids):
            offsets = offsets[
                np.searchsorted(starts, offsets)
                == np.searchsorted(ends, offsets, side="right")
            ]

        pieces = to_binary_array(data, offsets).dictionary_encode()
        distinct_bytes, distinct_offsets = flatten_bytes(pieces.dictionary)
        ids, id_offsets = self.merges.apply(
            self.byte_ids[distinct_bytes], distinct_offsets
        )
        encoded_pieces = to_binary_array(
            np.append(ids, special_ids).astype(TOKEN_ID_DTYPE),
            np.append(id_offsets, len(ids) + 1 + np.arange(len(special_ids))),
        )
        piece_indices = pieces.indices.to_numpy().copy()
        piece_indices[np.searchsorted(offsets, starts)] = len(
            pieces.dictionary
        ) + np.arange(len(special_ids))

        packed, packed_offsets = flatten_bytes(encoded_pieces.take(piece_indices))
        return to_binary_array(
            packed, packed_offsets[np.searchsorted(offsets, text_offsets)]
        ).cast(pa.binary())

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each packed token id sequence to text. `packed` must not contain nulls."""
        data, offsets = flatten_bytes(packed)
        if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
            raise ValueError(
                f"packed token ids must be a multiple of {TOKEN_ID_DTYPE.itemsize} bytes long"
            )
        text_bytes, ends = flatten_bytes(
            self.spellings.take(
                np.minimum(data.view(TOKEN_ID_DTYPE), len(self.spellings) - 1)
            )
        )
        texts = to_binary_array(
            text_bytes, ends[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _special_tokens(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of special tokens, using the longest match at each position."""
        matches = []
        if self.special_ids:
            pattern = re.compile(
                b"|".join(
                    map(re.escape, sorted(self.special_ids, key=len, reverse=True))
                )
            )
            raw = data.tobytes()
            for start, end in zip(text_offsets, text_offsets[1:]):
                matches += [
                    (*match.span(), self.special_ids[match[0]])
                    for match in pattern.finditer(raw, start, end)
                ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def load_vocabulary(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Vocabulary:
    """Load a byte-level BPE file in `tokenizers` format from `directory`, which defaults to $TOKENIZER_DIR."""
    config = json.loads(
        Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
    )
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{filename} is not a plain byte-level BPE vocabulary")
    vocab = config["model"]["vocab"]
    escaped = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + n): b for n, b in enumerate(escaped)
    }
    pairs = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    ]
    special_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: content for content, token_id in special_ids.items()}
    return Vocabulary(
        np.array([vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]),
        Merges.of(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ),
        special_ids,
        # Append an empty entry as the fallback for unknown ids.
        pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        ),
        character_kinds(),
    )


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding the packed `token_ids` and the token count `n_tokens`.

    The ids match those from the `tokenizers` library without added special tokens, truncation or padding. Special
    tokens that appear in the text are mapped to their ids. Pairs of equal rank merge leftmost first. Null and empty
    texts produce no tokens. Rows are encoded independently, regardless of length, duplicates or nulls in other columns.
    Existing columns with the output names are replaced, and empty input produces empty output.
    """
    return _with_token_count(
        with_streamed_columns(
            documents,
            text_col,
            "token_ids binary",
            lambda chunk: [vocabulary.encode(chunk)],
        )
    )


def decode_tokens(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's packed token ids into a `decoded` column, replacing any existing column with that name.

    Special tokens are included, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. Nulls decode to
    an empty string. Rows are decoded independently, and empty input produces empty output.
    """
    return with_streamed_columns(
        encoded,
        token_ids_col,
        "decoded string",
        lambda chunk: [vocabulary.decode(chunk)],
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Run the equivalent of `encode_texts` then `decode_tokens`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        packed = vocabulary.encode(texts)
        return [packed, vocabulary.decode(packed)]

    return _with_token_count(
        with_streamed_columns(
            documents, text_col, "token_ids binary, decoded string", round_trip
        )
    )


def _with_token_count(encoded: DataFrame) -> DataFrame:
    return encoded.withColumn(
        "n_tokens", (F.length("token_ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )
