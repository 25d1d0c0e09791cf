"""Hashed word shingle sets for text columns."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from starfold.errors import require_positive_int
from starfold.llm.batches import (
    hash64,
    build_list_array,
    map_slices,
    lengths_to_offsets,
    split_words,
)

# The fractional part of the golden ratio times 2^64, rounded to an odd integer.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(
    text: Column, shingle_words: int, sample_fraction: float = 1.0
) -> Column:
    """Return a struct of the shingle set's 128-bit ``digest``, ``size`` and 64-bit ``shingles``.

    Text is tokenized on ASCII whitespace with ASCII-only case folding. A text with fewer than
    ``shingle_words`` words yields one shingle, or none if it has no words. ``shingles`` contains
    only hashes in the lowest ``sample_fraction`` of the hash range; ``digest`` and ``size`` always
    cover the full set.
    """
    require_positive_int("shingle_words", shingle_words)
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = _build_sorted_shingle_sets(texts, shingle_words)
        sampled_sets = [hashes[hashes <= max_hash] for hashes in shingle_sets]
        fields = {
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "size": pa.array(map(len, shingle_sets), pa.int64()),
            "shingles": build_list_array(
                lengths_to_offsets(list(map(len, sampled_sets))),
                np.concatenate(sampled_sets).view(np.int64),
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return map_slices(
        shingle_batch, text, "digest binary, size long, shingles array<long>"
    )


def _build_sorted_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    vocabulary, token_ids, text_indices = split_words(pc.ascii_lower(texts))
    word_hashes = hash64(vocabulary)[token_ids]
    # Hash the shingle starting at each word, truncating at the end of its text.
    hashes = word_hashes.copy()
    for shift in range(1, shingle_words):
        extended_hashes = hashes[:-shift] * _HASH_MULTIPLIER + word_hashes[shift:]
        np.copyto(
            hashes[:-shift],
            extended_hashes,
            where=text_indices[:-shift] == text_indices[shift:],
        )
    shingle_sets = []
    for start, end in pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)).tolist()
    ):
        sorted_hashes = np.sort(
            hashes[start:end][: max(end - start - shingle_words + 1, 1)]
        )
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets
