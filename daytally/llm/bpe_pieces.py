r"""Vectorized pre-tokenization for byte-level BPE. Merges never cross pre-token boundaries.

Boundaries are computed for a batch of texts by comparing adjacent characters, and match the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import functools
import sys

import numpy as np
from tokenizers import Regex, normalizers

from daytally.llm.batches import code_points

OTHER, LETTER, NUMBER, WHITE = range(4)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SURROGATES = range(0xD800, 0xE000)


@functools.cache
def character_kinds() -> np.ndarray:
    """Return a lookup table from code point to character class.

    Each Unicode version adds letters, so the classes come from `tokenizers`, which defines the vocabulary format.
    """
    class_lookup = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    all_chars = (
        np.delete(np.arange(len(class_lookup), dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    for char_class, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (NUMBER, r"\P{N}+"),
        (WHITE, r"\S+"),
    ):
        class_lookup[
            code_points(
                normalizers.Replace(Regex(negated_pattern), "").normalize_str(all_chars)
            )
        ] = char_class
    return class_lookup


def piece_offsets(
    data: np.ndarray, text_offsets: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of pre-token boundaries in concatenated UTF-8 texts, including `text_offsets`."""
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    codes = code_points(data.tobytes().decode())
    char_classes = class_lookup[codes]
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

    split_mask = is_text_boundary.copy()
    split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a plain space, attach it to the word.
    last_space = np.flatnonzero(
        (char_classes[:-1] == WHITE)
        & (char_classes[1:] != WHITE)
        & ~is_text_boundary[1:-1]
    )
    split_mask[last_space] = True
    split_mask[last_space + 1] = codes[last_space] != ord(" ")

    apostrophes = np.flatnonzero((codes == ord("'")) & split_mask[:-1])
    for contraction in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(contraction) <= len(codes)]
        for offset in range(1, len(contraction)):
            starts = starts[
                (codes[starts + offset] == contraction[offset])
                & ~is_text_boundary[starts + offset]
            ]
        split_mask[starts + 1], split_mask[starts + len(contraction)] = False, True
    return byte_offsets[split_mask]
