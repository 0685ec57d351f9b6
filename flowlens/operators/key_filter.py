"""A size-bounded Bloom filter over a table's join keys, built on Spark's bitmap functions.

The filter needs a few bits per key where the table needs about a hundred bytes, so it can be broadcast
even when the table is far too large. Rows that it rejects have no match and can skip the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import LOOKUP_BYTES, get_size_limit
from flowlens.sources.storage import pin

# The size of the bitmaps that bitmap_construct_agg builds.
_BLOCK_BITS = 32_768
_NUM_HASHES = 3
# The false positive rate is about 0.5% at the target bits per key and 25% at the minimum.
_TARGET_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 3


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter that splits rows into possible matches and definite non-matches."""

    keys: Sequence[str]
    blocks: int
    bitmaps: DataFrame

    @classmethod
    def for_join(
        cls, rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> "KeyFilter | None":
        """Build a filter over the lookup's keys that fits the session's lookup size limit.

        Return None if the limit allows too few bits per key, or if the join keys have different
        types on the two sides and would therefore hash differently.
        """
        max_blocks = (
            get_size_limit(lookup.sparkSession, LOOKUP_BYTES) * 8 // _BLOCK_BITS
        )
        if not max_blocks or rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            return None
        num_keys = max(1, lookup.count())
        if num_keys * _MIN_BITS_PER_KEY > max_blocks * _BLOCK_BITS:
            return None
        num_blocks = min(
            max_blocks, ceil(num_keys * _TARGET_BITS_PER_KEY / _BLOCK_BITS)
        )
        bits = lookup.select(
            _block_index(keys, num_blocks),
            F.explode(F.array(*_bit_positions(keys))).alias("_bit"),
        )
        return cls(
            keys,
            num_blocks,
            pin(
                bits.groupBy("_block").agg(
                    F.bitmap_construct_agg("_bit").alias("_bits")
                )
            ),
        )

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the lookup, plus some false positives."""
        return self._where(rows, self._passes())

    def absent(self, rows: DataFrame) -> DataFrame:
        """Return the rows that :meth:`possible` excludes, whose keys are definitely not in the lookup."""
        return self._where(rows, ~self._passes())

    def _passes(self) -> Column:
        return F.coalesce(
            reduce(and_, map(_is_bit_set, _bit_positions(self.keys))), F.lit(False)
        )

    def _where(self, rows: DataFrame, condition: Column) -> DataFrame:
        with_block = rows.select("*", _block_index(self.keys, self.blocks))
        return (
            with_block.join(F.broadcast(self.bitmaps), "_block", "left")
            .where(condition)
            .drop("_block", "_bits")
        )


def apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most unmatched rows before an inner join, without shuffling them."""
    key_filter = KeyFilter.for_join(rows, lookup, keys)
    return key_filter.possible(rows) if key_filter else rows


def _block_index(keys: Sequence[str], num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).alias("_block")


def _bit_positions(keys: Sequence[str]) -> list[Column]:
    return [
        F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(_BLOCK_BITS)).cast("int")
        for seed in range(_NUM_HASHES)
    ]


def _is_bit_set(bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substring("_bits", F.shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return F.getbit(byte, bit % 8) == 1
