"""Bloom filtering to separate candidate matches from definite non-matches without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from rostrum.functions.conditions import all_of

# Types for which equal values have identical representations, and therefore equal hashes.
PLAIN_TYPES = ("string", "int", "bigint")
# Broadcast size of one block, including its ID and index entry.
BLOCK_BYTES = 64

_BLOCK = "_block"
_WORDS = ("_bits0", "_bits1", "_bits2", "_bits3")
_BITS_PER_POSITION = 6


def split_by_bloom_filter(
    df: DataFrame, row_hash: Column, target_hashes: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit hash may be in ``target_hashes``, and all other rows.

    The single-column ``target_hashes`` is broadcast as a blocked Bloom filter of at most
    ``max_bytes``. False positives increase with the number of hashes, but there are no false
    negatives. Both outputs scan ``df``, so it must be deterministic.
    """
    n_blocks = 1 << (max(1, max_bytes // BLOCK_BYTES).bit_length() - 1)

    def get_block_id(value: Column) -> Column:
        high_bits = shiftrightunsigned(value, _BITS_PER_POSITION * len(_WORDS))
        return high_bits.bitwiseAND(n_blocks - 1)

    value = col("_sifted")
    words = [bit_or(mask).alias(word) for word, mask in zip(_WORDS, _bit_masks(value))]
    blocks = (
        target_hashes.toDF("_sifted")
        .groupBy(get_block_id(value).alias(_BLOCK))
        .agg(*words)
    )
    hashed = df.withColumn("_sifted", row_hash)
    joined = hashed.join(broadcast(blocks), get_block_id(value) == col(_BLOCK), "left")
    bits_set = [
        col(word).bitwiseAND(mask) != 0 for word, mask in zip(_WORDS, _bit_masks(value))
    ]
    might_match = coalesce(all_of(bits_set), lit(False))
    to_drop = ("_sifted", _BLOCK, *_WORDS)
    return joined.filter(might_match).drop(*to_drop), joined.filter(~might_match).drop(
        *to_drop
    )


def _bit_masks(value: Column) -> Sequence[Column]:
    """Return the hash's single-bit mask for each word of a block."""
    shifts = range(0, _BITS_PER_POSITION * len(_WORDS), _BITS_PER_POSITION)
    positions = [
        shiftright(value, shift).bitwiseAND(63).cast("int") for shift in shifts
    ]
    return [call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in positions]
