"""Blocked Bloom filters, built and probed using only DataFrame operations."""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbrel.sources.storage import materialize

# A key is a 64-bit hash. Its low 24 bits select four bits of a 64-bit word, and the remaining bits select the word.
PROBE_SHIFTS = (0, 6, 12, 18)
WORD_SHIFT = 24
KEYS_PER_WORD = 6
MAX_WORDS = 2**21


def _word_index(key: Column, n_words: int) -> Column:
    return F.shiftrightunsigned(key, WORD_SHIFT) % n_words


def _probe_positions(key: Column) -> list[Column]:
    return [F.shiftrightunsigned(key, shift).bitwiseAND(63) for shift in PROBE_SHIFTS]


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words, stored as a table of the non-zero words.

    The table is capped at ``max_words`` rows so that it can be broadcast. Once the cap is reached, the false
    positive rate rises, which makes downstream shuffles larger but never changes their results.
    """

    table: DataFrame
    words: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: Column,
        at_least: int = 1,
        max_words: int = MAX_WORDS,
        keys_per_word: float = KEYS_PER_WORD,
    ) -> "BloomFilter":
        """Build a filter of the keys that occur ``at_least`` times or more in ``df``, which should be materialised.

        Hits per bit are counted across the cluster in a filter sized for the input. Bits that reach the
        threshold are then folded into a filter small enough to broadcast.
        """
        required_words = int(df.count() / keys_per_word) + 1
        n_words = min(required_words, max_words)
        counting_words = -(-required_words // n_words) * n_words
        bits = F.array_distinct(
            F.array(
                *(
                    _word_index(key, counting_words) * 64 + pos
                    for pos in _probe_positions(key)
                )
            )
        )
        hits = df.select(F.explode(bits).alias("cell"))
        if at_least > 1:
            hits = hits.groupBy("cell").count().filter(F.col("count") >= at_least)
        by_word = hits.groupBy((F.shiftright("cell", 6) % n_words).alias("bloom_word"))
        return cls(
            materialize(
                by_word.agg(
                    F.bit_or(_bit_mask(F.col("cell") % 64)).alias("bloom_bits")
                ),
                "bloom",
            ),
            n_words,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df``, without a shuffle, into rows whose key may be in the filter and rows whose key is not."""
        keyed = df.withColumn("bloom_key", F.explode(F.array(key)))
        key = F.col("bloom_key")
        mask = reduce(
            lambda left, right: left.bitwiseOR(right),
            map(_bit_mask, _probe_positions(key)),
        )
        probed = keyed.join(
            F.broadcast(self.table),
            _word_index(key, self.words) == F.col("bloom_word"),
            "left",
        )
        is_candidate = F.coalesce("bloom_bits", F.lit(0)).bitwiseAND(mask) == mask
        return probed.filter(is_candidate).select(*df.columns), probed.filter(
            ~is_candidate
        ).select(*df.columns)

    def to_numpy(self) -> np.ndarray:
        """Collect the filter into a dense array of words for use with ``may_contain``."""
        nonzero_words = self.table.toArrow()
        bits = np.zeros(self.words, np.int64)
        bits[nonzero_words["bloom_word"].to_numpy()] = nonzero_words[
            "bloom_bits"
        ].to_numpy()
        return bits


def may_contain(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that may be in the filter, for use inside a Python task."""
    words = bits[(keys.view(np.uint64) >> WORD_SHIFT) % len(bits)]
    return (
        reduce(
            np.bitwise_and, (words >> (keys >> shift & 63) for shift in PROBE_SHIFTS)
        )
        & 1
        == 1
    )
