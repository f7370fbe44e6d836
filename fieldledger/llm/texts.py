"""Helpers for processing Arrow text columns as flat byte buffers, so expensive work runs once per distinct word."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks. Text `i` is the concatenation of `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray


def release_memory() -> None:
    """Return unused Arrow memory to the OS. The allocator retains it, and Spark keeps idle workers across stages."""
    pa.default_memory_pool().release_unused()


def with_memory_release(func: BatchFunction) -> BatchFunction:
    """Wrap a `mapInArrow` function so that the worker releases unused Arrow memory when the task ends."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def row_ranges(texts: pa.Array, byte_limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than `byte_limit` bytes plus the size of one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    starts = np.flatnonzero(np.diff(byte_offsets // byte_limit, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their `len(texts) + 1` offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets without copying the data. Inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> Chunks:
    """Split flattened texts at text boundaries and before every byte where `split_mask` is true."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
    return Chunks(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )
