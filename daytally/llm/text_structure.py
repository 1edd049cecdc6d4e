"""Language-agnostic text structure statistics: character classes, lengths and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daytally.llm.batches import Words, flatten_bytes
from daytally.operators.matrices import parent_row_indices

CHARACTER_KINDS = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    string.punctuation,
    ".",
    ",",
    "!?",
    "|",
    "#*$%&<>",
)
REPEAT_NGRAM_LENGTHS = (1, 2, 5)
NUM_STATISTICS = len(CHARACTER_KINDS) + len(REPEAT_NGRAM_LENGTHS) + 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_structure_statistics(texts: pa.Array, words: Words) -> np.ndarray:
    """Return one row of `NUM_STATISTICS` values per text. Empty texts get all zeros."""

    def count_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts))

    def ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(1, denominator)

    data, offsets = flatten_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_text_idx = parent_row_indices(line_lists)
    line_bytes = pc.binary_length(lines).to_numpy()
    is_duplicate_line = _duplicate_mask(
        line_text_idx, lines.dictionary_encode().indices.to_numpy()
    ) & (line_bytes > 0)
    ends_sentence = pc.match_substring_regex(lines, r"""[.!?]["')]?\s*$""").to_numpy(
        zero_copy_only=False
    )
    repeats_previous_word = (np.diff(words.entry) == 0) & (np.diff(words.text) == 0)
    n_bytes = np.diff(offsets)
    n_words = count_per_text(words.text)
    n_lines = count_per_text(line_text_idx, line_bytes > 0)

    columns = [
        ratio(byte_counts[:, list(char_class.encode())].sum(axis=1), n_bytes)
        for char_class in CHARACTER_KINDS
    ]
    columns += [
        ratio(count_per_text(_repeated_ngram_text_indices(words, length)), n_words)
        for length in REPEAT_NGRAM_LENGTHS
    ]
    columns += [
        np.log1p(n_words),
        np.log1p(ratio(n_bytes, n_words)),
        np.log1p(ratio(n_words, n_lines)),
        ratio(count_per_text(words.text[1:], repeats_previous_word), n_words),
        ratio(count_per_text(line_text_idx, is_duplicate_line), n_lines),
        ratio(count_per_text(line_text_idx, is_duplicate_line * line_bytes), n_bytes),
        ratio(count_per_text(line_text_idx, ends_sentence), n_lines),
    ]
    return np.column_stack(columns)


def _repeated_ngram_text_indices(words: Words, length: int) -> np.ndarray:
    """Return the text index of each n-gram of `length` words that duplicates an earlier one in the same text."""
    hashes = np.zeros(len(words.entry), np.uint64)
    for offset in range(length):
        hashes = (
            hashes + np.roll(words.entry, -offset).astype(np.uint64)
        ) * _HASH_MULTIPLIER
    starts = np.flatnonzero(
        words.text[: max(0, len(hashes) - length + 1)] == words.text[length - 1 :]
    )
    # Pack the text index into the key's high bits, so the keys can be sorted directly without an argsort.
    keys = np.sort(
        words.text[starts].astype(np.uint64) << np.uint64(40)
        | hashes[starts] >> np.uint64(24)
    )
    return (keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)).astype(np.int64)


def _duplicate_mask(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(group_ids << 32 | values, return_index=True)[1]] = False
    return is_duplicate
