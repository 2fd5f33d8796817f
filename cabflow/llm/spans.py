"""Vectorised work on text columns inside Spark tasks.

A text column is seen as one byte buffer with row offsets; words and other spans are start and
length arrays into it, so no Python string is made per word.  Batches are cut into slices of a
bounded number of bytes (a single longer text makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 3_000_000
PAD = 16  # zero bytes behind the text, so that 8 bytes can be read at any position

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, padded, and its row offsets; a null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.binary() if pa.types.is_string(column.type) or pa.types.is_binary(column.type) else pa.large_binary()
    column = column.cast(binary).fill_null(b"")
    _, offsets, data = column.buffers()
    kind = np.int32 if binary == pa.binary() else np.int64
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    out = np.zeros(at[-1] - at[0] + PAD, np.uint8)
    if at[-1] > at[0]:
        out[:-PAD] = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
    return out, at - at[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces whose texts hold at most ``most`` bytes, or a single row."""
    if not batch.num_rows:
        return
    size = np.nan_to_num(pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    ends = np.cumsum(size)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and rows of the words: runs without ASCII white space, within a row."""
    n = int(offsets[-1])
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~WHITE[data[:n]]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(solid[1:] & (~solid[:-1] | first))
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | first))
    return starts, ends - starts, owners(offsets, starts)


def owners(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The row that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """A view whose item i is the 8 bytes from position i as a little-endian number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight first bytes of each span as one number."""
    return eight_bytes(data)[starts] & _MASKS[np.minimum(lengths, 8)]


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same in every task."""
    h = mixed(prefix_bytes(data, starts, lengths) + lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    live, at = np.flatnonzero(lengths > 8), 8
    while len(live):
        h[live] = mixed(h[live] * np.uint64(0x9E3779B97F4A7C15) + prefix_bytes(data, starts[live] + at, lengths[live] - at))
        at += 8
        live = live[lengths[live] > at]
    return h


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def offsets_of(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(counts, dtype=np.int64)])


def with_arrow_columns(df: DataFrame, column: str, fields: list[StructField],
                       compute: Callable[[pa.Array], list[pa.Array]], keep: list[str] | None = None,
                       most: int = SLICE_BYTES) -> DataFrame:
    """Add columns computed from a text column, slice by slice.

    ``keep`` lists the columns to carry along (all by default); a column whose name differs from
    a new one at most in case is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema if f.name.lower() not in new and (keep is None or f.name in keep)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column, most):
                made = compute(part.column(column))
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *made],
                                                 names=[f.name for f in [*kept, *fields]])

    return df.select(*dict.fromkeys([*(f.name for f in kept), column])).mapInArrow(run, StructType([*kept, *fields]))
