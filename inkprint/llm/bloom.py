"""Size-limited Bloom filters that avoid shuffling rows that cannot match.

Each 64-bit hash sets four bits in a single 64-bit word: its low 16 bits select one bit in each
16-bit lane of the word, and its remaining bits select the word. The word count is a power of two,
so a filter can be folded to any smaller size by OR-ing words without introducing false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkprint.session import checkpoint_reliably

MAX_FILTER_BYTES = 256 << 20
BITS_PER_HASH = 4

_HASHES_PER_WORD = 3
_WORDS_PER_ROW = 16


def round_up_word_count(min_words: int) -> int:
    """Return the smallest valid word count that is at least ``min_words``."""
    return 1 << (max(min_words, _WORDS_PER_ROW) - 1).bit_length()


def word_index(hash_col: Column) -> Column:
    """Return the index of the word that a hash maps to, before folding."""
    return F.shiftrightunsigned(hash_col, 16)


def bit_mask(hash_col: Column) -> Column:
    """Return the mask of bits that a hash sets in its word."""

    def lane_mask(lane: int) -> Column:
        bit_index = (
            F.shiftright(hash_col, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(lane_mask, range(BITS_PER_HASH))
    )


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as a DataFrame, built and applied using only the DataFrame API.

    Its size never exceeds ``max_bytes``. The default fits 100 million hashes with a false positive
    rate well under 1%; beyond that, more rows are shuffled but results are unchanged.
    """

    blocks: DataFrame
    n_words: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from the hashes of ``df``, which is read twice and should be persisted."""
        words_df = df.select(
            word_index(hash_col).alias("word"), bit_mask(hash_col).alias("bits")
        )
        return cls.folded(words_df, max_bytes)

    @classmethod
    def folded(
        cls, words_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from sparse ``(word, bits)`` rows, folding it to the required size."""
        max_words = round_up_word_count(max_bytes // 8 + 1) // 2
        n_words = round_up_word_count(
            min(words_df.count() // _HASHES_PER_WORD, max_words)
        )
        word_idx = F.col("word") % n_words
        slots = [
            F.bit_or(
                F.when(word_idx % _WORDS_PER_ROW == slot, F.col("bits")).otherwise(0)
            )
            for slot in range(_WORDS_PER_ROW)
        ]
        by_block = words_df.groupBy(F.floor(word_idx / _WORDS_PER_ROW).alias("_block"))
        return cls(by_block.agg(F.array(*slots).alias("_words")), n_words)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose hash may be in the filter and definite non-matches."""
        word_idx = word_index(hash_col) % self.n_words
        mask = bit_mask(hash_col)
        word = F.get("_words", (word_idx % _WORDS_PER_ROW).cast("int"))
        in_block = F.floor(word_idx / _WORDS_PER_ROW) == F.col("_block")
        is_match = in_block & (word.bitwiseAND(mask) == mask)
        blocks_df = F.broadcast(self.blocks)
        return df.join(blocks_df, is_match, "left_semi"), df.join(
            blocks_df, is_match, "left_anti"
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter as a dense word array for use with ``might_contain`` in tasks."""
        table = self.blocks.toArrow()
        words = np.zeros(
            (self.n_words // _WORDS_PER_ROW, _WORDS_PER_ROW), dtype=np.int64
        )
        stored_words = table["_words"].combine_chunks().flatten().to_numpy()
        words[table["_block"].to_numpy()] = stored_words.reshape(-1, _WORDS_PER_ROW)
        return words.ravel().view(np.uint64)


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned ``hashes`` that may be in a ``to_array`` filter."""
    lanes = np.arange(BITS_PER_HASH, dtype=np.uint64)[:, None]
    bit_indices = ((hashes >> 4 * lanes) & 15) + 16 * lanes
    return (words[(hashes >> 16) & (len(words) - 1)] >> bit_indices & 1).all(axis=0)


def sparse_left_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join large rows to a lookup table that few of them match.

    Rows ruled out by a Bloom filter are not shuffled.
    """
    checkpointed_df = checkpoint_reliably(lookup_df)
    key_hash = F.xxhash64(join_key)
    candidates_df, unmatched_df = BloomFilter.of(checkpointed_df, key_hash).split(
        df, key_hash
    )
    return candidates_df.join(checkpointed_df, join_key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
