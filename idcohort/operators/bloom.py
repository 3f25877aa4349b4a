"""A Bloom filter as a table of 64-bit words, built and applied with built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from idcohort.functions.counting import BITSET_WIDTH, bit_mask
from idcohort.sources.scratch import materialize

# What one word takes in a broadcast hash table.
WORD_BYTES = 48


class BloomFilter:
    """A test that every row of ``keys`` passes, and few other rows.

    Each key sets two bits in one of ``words`` words, so the filter never has more rows than that,
    however many keys there are. With four keys per word, about 2% of other keys pass.
    """

    def __init__(self, keys: DataFrame, words: int) -> None:
        # Equal values of different types hash differently, so all rows hash the same types.
        digest = xxhash64(
            *[col(key.name).try_cast(key.dataType) for key in keys.schema]
        )
        first, second = (
            bit_mask(pmod(shiftright(digest, by), lit(BITSET_WIDTH))) for by in (0, 8)
        )
        self._mask = first.bitwiseOR(second)
        self._word = pmod(shiftright(digest, 16), lit(words))
        bits = keys.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._table = materialize(bits, "bloom-filter")

    def screen(self, rows: DataFrame) -> DataFrame:
        """The rows that pass, without a shuffle."""
        unset = self._mask.bitwiseAND(bitwise_not("_bits"))
        passes = (self._word == col("_word")) & (unset == 0)
        return rows.join(broadcast(self._table), passes, "left_semi")
