"""Bit layout shared by bitmap indexes and Bloom filters.

An id ``n`` lies in bucket ``n >> 15`` (arithmetic shift) at position
``p = n & 32767``; a bucket is a 4,096-byte bitmap in which ``p`` is bit
``p & 7`` of byte ``p >> 3`` -- the layout of Spark's ``bitmap_construct_agg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_BITS = 32768
BUCKET_BYTES = BUCKET_BITS // 8


def shr(c: Column, bits) -> Column:
    """Arithmetic right shift by a literal or a column amount."""
    return F.call_function("shiftright", c, bits if isinstance(bits, Column) else F.lit(bits))


def bucket_of(n: Column) -> Column:
    return F.shiftright(n, 15)


def position_of(n: Column) -> Column:
    return n.bitwiseAND(F.lit(BUCKET_BITS - 1))


def byte_value(bitmap: Column, byte_index: Column) -> Column:
    """The unsigned value of byte ``byte_index`` (0-based) of a binary."""
    return F.conv(F.hex(bitmap.substr(byte_index + 1, F.lit(1))), 16, 10).cast("int")


def bit_is_set(bitmap: Column, position: Column) -> Column:
    """Whether bit ``position`` of ``bitmap`` is set (byte ``p >> 3``, bit ``p & 7``)."""
    value = byte_value(bitmap, shr(position, 3))
    return shr(value, position.bitwiseAND(F.lit(7))).bitwiseAND(F.lit(1)) == 1


def set_positions(bitmap: Column) -> Column:
    """The positions of all set bits of a bucket bitmap, as an array.

    The bitmap is cut once into an array of byte values; a higher-order
    function then visits only the non-zero bytes, so a sparse bitmap costs
    no exploded rows for its empty bytes.
    """
    pairs = F.split(F.regexp_replace(F.hex(bitmap), "(..)", "$1 "), " ")
    values = F.transform(F.slice(pairs, 1, F.length(bitmap)), lambda h: F.conv(h, 16, 10).cast("int"))
    indexed = F.filter(F.arrays_zip(F.sequence(F.lit(0), F.length(bitmap) - 1).alias("i"), values.alias("v")),
                       lambda x: x["v"] != 0)
    return F.flatten(F.transform(
        indexed,
        lambda x: F.transform(
            F.filter(F.sequence(F.lit(0), F.lit(7)), lambda b: shr(x["v"], b).bitwiseAND(F.lit(1)) == 1),
            lambda b: x["i"] * 8 + b),
    ))
