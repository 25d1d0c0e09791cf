"""A Bloom filter of bounded size, built and probed with DataFrame functions only.

Implements the blocked variant from Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient
Bloom Filters" (2007): a key's bits all lie in one 64-bit word, so a probe is one broadcast lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
    zeroifnull,
)

from starfold.llm.columns import unique_column_name
from starfold.plans.staging import materialize

# The filter is stored as one row per block. These limits cap the bit array at 32 MB.
MAX_BLOCKS = 1 << 18
WORDS_PER_BLOCK = 16
BITS_PER_KEY = 4

# This load factor gives a 0.5% false positive rate. The rate rises once MAX_BLOCKS is reached.
KEYS_PER_WORD = 4
# At this capacity (about 67 million keys), the false positive rate is one in six.
CAPACITY = MAX_BLOCKS * WORDS_PER_BLOCK * 16

# The lowest hash bits select the bit positions, the next select the word, and the rest the block.
_WORD_SHIFT = 6 * BITS_PER_KEY


class BloomFilter:
    """Bloom filter over the ``count`` keys in a single-column DataFrame. Null is a valid key."""

    def __init__(self, keys_df: DataFrame, count: int) -> None:
        self._type = keys_df.schema[0].dataType
        self._blocks = min(count // (KEYS_PER_WORD * WORDS_PER_BLOCK) + 1, MAX_BLOCKS)
        block_idx, word_idx, mask = self._locate(xxhash64("key"))
        positions_df = (
            keys_df.toDF("key")
            .select(block_idx, word_idx, mask)
            .toDF("block", "word", "mask")
        )
        masks = (when(col("word") == n, col("mask")) for n in range(WORDS_PER_BLOCK))
        words = array(*(bit_or(mask.otherwise(0)) for mask in masks))
        self._table = materialize(
            positions_df.groupBy("block").agg(words.alias("words"))
        )

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible key matches and definite non-matches, without a shuffle."""
        hash_col, block_col, words_col = (
            unique_column_name(name, rows) for name in ("hash", "block", "words")
        )
        block_idx, word_idx, mask = self._locate(col(hash_col))
        probed_df = rows.withColumn(hash_col, xxhash64(key.try_cast(self._type))).join(
            broadcast(self._table.toDF(block_col, words_col)),
            block_idx == col(block_col),
            "left",
        )
        might_contain = zeroifnull(get(words_col, word_idx)).bitwiseAND(mask) == mask
        candidates_df = probed_df.filter(might_contain)
        unmatched_df = probed_df.filter(~might_contain)
        return candidates_df.drop(hash_col, block_col, words_col), unmatched_df.drop(
            hash_col, block_col, words_col
        )

    def _locate(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index within the block, and bitmask for a hash."""
        slot = shiftrightunsigned(key_hash, _WORD_SHIFT) % (
            self._blocks * WORDS_PER_BLOCK
        )
        shifts = (
            shiftrightunsigned(key_hash, n).bitwiseAND(63)
            for n in range(0, _WORD_SHIFT, 6)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), n.cast("int"))
            for n in shifts
        )
        word_idx = (slot % WORDS_PER_BLOCK).cast("int")
        return (
            floor(slot / WORDS_PER_BLOCK),
            word_idx,
            reduce(lambda a, b: a.bitwiseOR(b), bits),
        )
