"""Durations in milliseconds, totalled and labelled like ``1d 10h``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units from largest to smallest: label suffix and milliseconds per unit.
UNITS = [("d", 86_400_000), ("h", 3_600_000), ("m", 60_000), ("s", 1_000), ("ms", 1)]


def duration_label(ms: Column) -> Column:
    """The largest non-zero unit and, if non-zero, the next smaller one.

    ``0`` gives ``0ms``; null and negative values give null.
    """
    amounts = []
    for i, (_, size) in enumerate(UNITS):
        upper = UNITS[i - 1][1] if i > 0 else None
        rest = F.pmod(ms, F.lit(upper)) if upper else ms
        amounts.append(F.floor(rest / F.lit(size)).cast("long") if size > 1 else rest.cast("long"))
    label = F.lit("0ms")
    for i in reversed(range(len(UNITS))):
        text = F.concat(amounts[i].cast("string"), F.lit(UNITS[i][0]))
        if i + 1 < len(UNITS):
            nxt = F.concat(F.lit(" "), amounts[i + 1].cast("string"), F.lit(UNITS[i + 1][0]))
            text = F.concat(text, F.when(amounts[i + 1] != 0, nxt).otherwise(F.lit("")))
        label = F.when(amounts[i] != 0, text).otherwise(label)
    return F.when(ms.isNull() | (ms < 0), F.lit(None).cast("string")).otherwise(label)


def duration_report(df: DataFrame, by: Sequence[str], millis: str) -> DataFrame:
    """Per group: rows with a usable duration, their total and its label.

    Null and negative durations are left out; a group with none gets
    ``rows = 0`` and a null total and label.
    """
    ok = F.col(millis).isNotNull() & (F.col(millis) >= 0)
    totals = df.groupBy(*by).agg(
        F.count_if(ok).alias("rows"),
        F.sum(F.when(ok, F.col(millis))).cast("long").alias("total_ms"),
    )
    return totals.withColumn("label", duration_label(F.col("total_ms")))
