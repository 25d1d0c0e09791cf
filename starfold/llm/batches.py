"""Process Arrow batches of text within Spark tasks, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Target slice size, in bytes of text or list elements. Values are never split across slices.
SLICE_SIZE = 1 << 20

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to slices of a string or list column, which must not contain nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _slice_batch(batch))
        pa.default_memory_pool().release_unused()

    return map_batches(apply, return_type, column)


def map_batches(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply ``func`` to the columns as an iterator-to-iterator Arrow UDF.

    Sets the session's Arrow batch size to ``SLICE_SIZE`` unless already configured. Each batch has
    several off-heap copies, which take hundreds of megabytes per task at Spark's default size.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, SLICE_SIZE)
    # Mark as nondeterministic so Spark cannot inline the UDF into each filter and projection.
    return arrow_udf(func, return_type).asNondeterministic()(*columns)


def _slice_batch(batch: pa.Array) -> Iterator[pa.Array]:
    length_func = (
        pc.list_value_length if pa.types.is_list(batch.type) else pc.binary_length
    )
    slice_ids = lengths_to_offsets(length_func(batch))[:-1] // SLICE_SIZE
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    ):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | pa.Array | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group flat values into one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_texts(
    texts: pa.Array, should_split: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ``should_split(byte, next_byte)`` is true, preserving all bytes.

    Returns the flattened parts and each text's offset into them. Empty texts produce no parts.
    """
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = should_split(data[:-1], data[1:])
    is_boundary[text_offsets] = True
    part_offsets = np.flatnonzero(is_boundary)
    parts = pa.LargeStringArray.from_buffers(
        len(part_offsets) - 1, pa.py_buffer(part_offsets), pa.py_buffer(data)
    )
    return parts, np.searchsorted(part_offsets, text_offsets)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on ASCII whitespace. Return the vocabulary and each token's word and text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).to_numpy()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        text_indices[is_word],
    )


def hash64(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
