"""Exact membership tests on large key sets, prefiltered by a blocked Bloom filter (Putze, Sanders and Singler, 2007)."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


class BlockedBloomFilter:
    """A Bloom filter stored as a table of 512-bit blocks, each the size of a cache line.

    A key sets one bit in each of the eight words of a single block. The filter is broadcast, so it is capped at
    ``max_blocks`` rows: 64 MiB of bits by default, enough for up to 50 million keys. More keys increase the false
    positive rate but never cause false negatives.
    """

    def __init__(
        self, keys: DataFrame, bits_per_key: float = 16, max_blocks: int = 2**20
    ) -> None:
        self.keys = materialize(keys.toDF("key").dropna().distinct())
        self.blocks = min(
            int(self.keys.count() * bits_per_key) // _BLOCK_BITS + 1, max_blocks
        )
        word_aggs = [
            F.bit_or(_bit_mask(i)).alias(f"word{i}") for i in range(_WORDS_PER_BLOCK)
        ]
        self._table = materialize(
            self._hashed(self.keys).groupBy("block").agg(*word_aggs)
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add the approximate flag ``maybe_listed`` to a DataFrame of ``row`` and ``key``, without a shuffle."""
        all_bits_set = reduce(
            and_,
            [
                F.col(f"word{i}").bitwiseAND(_bit_mask(i)) != 0
                for i in range(_WORDS_PER_BLOCK)
            ],
        )
        might_contain = F.isnotnull("key") & F.coalesce(all_bits_set, F.lit(False))
        probed = self._hashed(df).join(F.broadcast(self._table), "block", "left")
        return probed.select("row", "key", might_contain.alias("maybe_listed"))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the exact flag ``listed`` to a DataFrame of ``row`` and ``key``, shuffling and joining only candidates."""
        probed = self.probe(df)
        listed_keys = self.keys.withColumn("listed", F.lit(True)).hint("shuffle_hash")
        checked_candidates = lookup(probed.filter("maybe_listed"), listed_keys, "key")
        combined = checked_candidates.unionByName(
            probed.filter("NOT maybe_listed"), allowMissingColumns=True
        )
        return combined.select("row", "key", F.isnotnull("listed").alias("listed"))

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = df.withColumn("hash", F.xxhash64("key"))
        return hashed.withColumn(
            "block", F.pmod(F.xxhash64("hash"), F.lit(self.blocks))
        )


def _bit_mask(word_index: int) -> Column:
    return F.expr(
        f"shiftleft(1L, CAST(shiftright(hash, {6 * word_index}) & 63 AS INT))"
    )
