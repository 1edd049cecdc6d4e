"""Helpers for slicing Arrow batches to bound the memory used by NumPy routines on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daytally.operators.matrices import parent_row_indices

SLICE_BYTES = 1024**2


def iter_byte_slices(
    values: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield non-null string or binary values in consecutive slices of about `slice_bytes`. Values are never split."""
    lengths = pc.binary_length(values).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    boundaries = np.flatnonzero(np.diff(starts // slice_bytes)) + 1
    return (values[start:end] for start, end in pairwise([0, *boundaries, len(values)]))


def with_streamed_columns(
    df: DataFrame,
    input_col: str,
    output_ddl: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    """Add the columns defined by `output_ddl` to `df`, replacing existing columns with the same names.

    `compute` derives them from the bytes of `input_col`, with nulls treated as empty. Results are yielded per slice
    from `iter_byte_slices`, so large outputs don't accumulate in worker memory as they would with a UDF.
    """
    new_fields = StructType.fromDDL(output_ddl)
    input_index = df.columns.index(input_col)
    positional_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))
    schema = StructType([*positional_df.schema, *new_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_byte_slices(
                batch[input_index].cast(pa.large_binary()).fill_null(b"")
            ):
                yield pa.record_batch(
                    [*batch[: len(chunk)].columns, *compute(chunk)], schema.names
                )
                batch = batch[len(chunk) :]

    passthrough_cols = {
        f"_{i}": name
        for i, name in enumerate(df.columns)
        if name.lower() not in new_fields.names
    }
    result_df = positional_df.mapInArrow(process_batches, schema).select(
        *passthrough_cols, *new_fields.names
    )
    return result_df.toDF(*passthrough_cols.values(), *new_fields.names)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at the element `offsets`. The inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    """Rebatch integer rows into matrices of about `batch_size` rows without splitting a key across batches.

    The input must be sorted by its first column, which is the key.
    """
    buffer = None
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        buffer = matrix if buffer is None else np.concatenate([buffer, matrix])
        while len(buffer) > batch_size and buffer[batch_size - 1, 0] != buffer[-1, 0]:
            end = batch_size + np.argmax(
                buffer[batch_size:, 0] != buffer[batch_size - 1, 0]
            )
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer is not None and len(buffer):
        yield buffer


class Words(NamedTuple):
    """Dictionary-encoded words in input order. `entry` indexes `vocabulary`, and `text` indexes the source texts."""

    vocabulary: pa.Array
    entry: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            parent_row_indices(token_lists)[is_word],
        )
