"""Storable Bloom filters: build per group, prune a table with no false negatives.

Sizing for ``n`` distinct keys at false-positive rate ``p``::

    m = ceil(-n ln p / (ln 2)^2)          k = max(1, round(m / n * ln 2))

The filter is cut into blocks of 4,096 bits, and all bits of a key lie in one of them: the key's hash
picks a bit of the filter, which picks the block, and ``k`` further hashes set bits within
the block.  Stored with one row per block (``(*by, block, bits)``), a filter of any size is tested by
one join on the block number.  :func:`filter_bytes` assembles the flat bit array (bit ``p`` is bit
``p & 7`` of byte ``p >> 3``) for exchange.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.bits import bit_is_set

LN2 = math.log(2.0)
BLOCK_SHIFT = 12
BLOCK_BITS = 1 << BLOCK_SHIFT
BLOCK_BYTES = BLOCK_BITS // 8


def num_bits(n: Column, p: float) -> Column:
    return F.greatest(F.ceil(-n * F.lit(math.log(p)) / F.lit(LN2 * LN2)), F.lit(1)).cast("long")


def num_hashes(m: Column, n: Column) -> Column:
    return F.greatest(F.lit(1), F.round(m / F.greatest(n, F.lit(1)) * F.lit(LN2))).cast("int")


def block_of(key: Column, m: Column) -> Column:
    """The block of ``key`` in a filter of ``m`` bits; a shorter last block gets fewer keys."""
    return F.shiftright(F.pmod(F.xxhash64(key, F.lit(0)), m), BLOCK_SHIFT)


def bits_of(key: Column, block: Column, m: Column, k: Column) -> Column:
    """The ``k`` bit positions of ``key`` within its block (an array)."""
    size = F.least(F.lit(BLOCK_BITS).cast("long"), m - F.shiftleft(block, BLOCK_SHIFT))
    return F.transform(F.sequence(F.lit(1), k), lambda i: F.pmod(F.xxhash64(key, i), size))


def build_bloom_index(df: DataFrame, key: str, by: Sequence[str] = (), fpp: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """Build a Bloom filter per group over the distinct non-null ``key`` values.

    Returns ``(sizes, blocks)``: ``sizes`` has ``(*by, members, num_bits,
    num_hashes)``; ``blocks`` has ``(*by, block, bits)`` for every block with a set bit.
    """
    keys = df.where(F.col(key).isNotNull()).select(*by, F.col(key).cast("long").alias("_key")).distinct()
    sizes = keys.groupBy(*by).agg(F.count(F.lit(1)).alias("members")).where("members > 0")
    sizes = sizes.withColumn("num_bits", num_bits(F.col("members"), fpp))
    sizes = sizes.withColumn("num_hashes", num_hashes(F.col("num_bits"), F.col("members")))
    sized = keys.join(sizes, list(by)) if by else keys.crossJoin(sizes)  # without groups, sizes is one row
    placed = sized.withColumn("block", block_of(F.col("_key"), F.col("num_bits")))
    bits = placed.select(*by, "block", F.explode(bits_of(F.col("_key"), F.col("block"), F.col("num_bits"), F.col("num_hashes"))).alias("_bit"))
    blocks = bits.groupBy(*by, "block").agg(F.substring(F.bitmap_construct_agg("_bit"), 1, BLOCK_BYTES).alias("bits"))
    return sizes, blocks


def filter_bytes(sizes: DataFrame, blocks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The flat filter per group: ``ceil(num_bits / 8)`` bytes of bits.

    One row per group holds the whole bit array, so this form is bounded by
    Spark's row size; testing uses the blocks instead.
    """
    every = sizes.select(*by, "num_bits", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("num_bits") - 1, BLOCK_SHIFT))).alias("block"))
    empty = F.unhex(F.lit("00" * BLOCK_BYTES))
    filled = every.join(blocks, [*by, "block"], "left").select(*by, "num_bits", "block", F.coalesce("bits", empty).alias("bits"))
    joined = filled.groupBy(*by, "num_bits").agg(F.expr("listagg(bits) WITHIN GROUP (ORDER BY block)").alias("_all"))
    return joined.select(*by, F.substring("_all", F.lit(1), F.ceil(F.col("num_bits") / 8).cast("int")).alias("filter"))


def bloom_semi_join(df: DataFrame, sizes: DataFrame, blocks: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` might be in a one-group filter (no false negatives).

    Every row meets the one block that would hold its key; Spark broadcasts the blocks or shuffles
    both sides, as their sizes suggest.  Null keys never pass.
    """
    size = sizes.select("num_bits", "num_hashes").first()
    if size is None:
        return df.limit(0)
    m, k = F.lit(size["num_bits"]).cast("long"), F.lit(size["num_hashes"])
    member = F.col(key).cast("long")
    tested = df.where(F.col(key).isNotNull()).withColumn("_block", block_of(member, m)).join(
        blocks.select(F.col("block").alias("_block"), F.col("bits").alias("_bits")), "_block")
    return tested.where(F.forall(bits_of(member, F.col("_block"), m, k), lambda bit: bit_is_set(F.col("_bits"), bit))).select(*df.columns)
