"""The 32-bit ring hash used by consistent-hash sharding, as Spark expressions.

hash(s): FNV-1a over the UTF-16 code units of ``s`` (offset basis 2166136261,
prime 16777619), then ``h += h << 13; h ^= h >> 7; h += h << 3;
h ^= h >> 17; h += h << 5`` in wrapping 32-bit arithmetic with
sign-extending right shifts, and finally the absolute value (``-2^31`` stays
negative).  Arithmetic runs on longs masked to 32 bits so ANSI overflow
checks never fire.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FNV_OFFSET = 2166136261
FNV_PRIME = 16777619
MASK32 = 0xFFFFFFFF


def _u32(c: Column) -> Column:
    return c.bitwiseAND(F.lit(MASK32))


def _signed(u: Column) -> Column:
    return F.when(u >= F.lit(1 << 31), u - F.lit(1 << 32)).otherwise(u)


def _shr_signed(u: Column, bits: int) -> Column:
    return _u32(F.shiftright(_signed(u), bits))


def _shl(u: Column, bits: int) -> Column:
    return _u32(F.shiftleft(u, bits))


def _step(h: Column, fn) -> Column:
    """Apply ``fn`` to ``h`` through a lambda variable, so the expression of
    ``h`` is not copied into every use inside ``fn``."""
    return F.element_at(F.transform(F.array(h), fn), 1)


def _mix(h: Column) -> Column:
    """The final mixing steps and absolute value, from an unsigned 32-bit long."""
    h = _step(h, lambda v: _u32(v + _shl(v, 13)))
    h = _step(h, lambda v: v.bitwiseXOR(_shr_signed(v, 7)))
    h = _step(h, lambda v: _u32(v + _shl(v, 3)))
    h = _step(h, lambda v: v.bitwiseXOR(_shr_signed(v, 17)))
    h = _step(h, lambda v: _u32(v + _shl(v, 5)))
    h = _step(h, _signed)
    return _step(h, lambda v: F.when(v == F.lit(-(1 << 31)), v).otherwise(F.abs(v))).cast("int")


def ring_hash(s: Column) -> Column:
    """The ring hash of a string column as INT (null for null).

    The per-character loop is one ``aggregate``; the mixing runs in its
    finish step on the lambda variable, so the loop is evaluated once.
    """
    units = F.hex(F.encode(s, "UTF-16BE"))
    n = (F.length(units) / 4).cast("int")
    codes = F.transform(F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
                        lambda i: F.conv(units.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long"))
    return F.aggregate(
        F.slice(codes, 1, n),
        F.lit(FNV_OFFSET).cast("long"),
        lambda h, c: _u32(_u32(h.bitwiseXOR(c)) * F.lit(FNV_PRIME)),
        _mix,
    )
