"""A blocked Bloom filter in DataFrame functions, for dropping non-matching rows before a shuffle.

The filter is broadcast, so its size is capped. Beyond its capacity, it passes more false positives
on to the exact join that follows. It never changes the result of that join.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Session config key for the maximum filter size in bytes. The default fits 16 million keys.
MAX_FILTER_BYTES_KEY = "spark.tillhouse.maxBloomFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 32 << 20

# A block is a cache line of eight 64-bit lanes, and a key sets one bit in each lane of one block.
LANES = 8
BLOCK_BITS = LANES * 64


class BloomFilter(NamedTuple):
    """A Bloom filter of `n_blocks` blocks, stored as one (block, lanes) row per non-empty block.

    Probe keys must have the same data type as the keys it was built from.
    """

    blocks: DataFrame
    n_blocks: int

    def probe(self, df: DataFrame, key_col: str) -> DataFrame:
        """Add a `possible` column that is true for keys in the filter and for false positives."""
        with_block = df.withColumn("block", _block_index(key_col, self.n_blocks))
        missing_bits = lit(0)
        for lane, mask in enumerate(_lane_masks(key_col)):
            missing_bits = missing_bits.bitwiseOR(
                mask.bitwiseAND(bitwise_not(col("lanes")[lane]))
            )
        joined = with_block.join(broadcast(self.blocks), "block", "left")
        return joined.select(*df.columns, missing_bits.eqNullSafe(0).alias("possible"))


def build_bloom_filter(
    keys: DataFrame,
    key_col: str,
    bits_per_key: float = 16,
    max_bytes: int | None = None,
) -> BloomFilter:
    """Build a filter of all keys. Reaching `max_bytes` adds false positives, never false negatives.

    The limit defaults to the session's `MAX_FILTER_BYTES_KEY` setting. The keys are scanned twice.
    """
    if max_bytes is None:
        max_bytes = int(
            keys.sparkSession.conf.get(
                MAX_FILTER_BYTES_KEY, str(DEFAULT_MAX_FILTER_BYTES)
            )
        )
    n_bits = min(keys.count() * bits_per_key, max_bytes * 8)
    n_blocks = max(1, ceil(n_bits / BLOCK_BITS))
    lanes = array(*map(bit_or, _lane_masks(key_col))).alias("lanes")
    return BloomFilter(
        keys.groupBy(_block_index(key_col, n_blocks).alias("block")).agg(lanes),
        n_blocks,
    )


def bloom_prefilter(df: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Keep the rows whose key is in `keys`, plus false positives, without shuffling `df`."""
    return (
        build_bloom_filter(keys, key_col)
        .probe(df, key_col)
        .filter("possible")
        .drop("possible")
    )


def _block_index(key_col: str, n_blocks: int) -> Column:
    return pmod(F.hash(key_col), lit(n_blocks))


def _lane_masks(key_col: str) -> list[Column]:
    """Return a one-bit mask per lane, each from six bits of a hash independent of the block hash."""
    positions = (
        shiftright(xxhash64(key_col), 6 * lane).bitwiseAND(63) for lane in range(LANES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]
