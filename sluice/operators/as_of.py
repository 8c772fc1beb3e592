"""As-of join: to each row of one table, the latest row of another at its time.

Both tables are sorted together by key and time, and the last right-hand row is
carried down the sorted rows.  No pair is compared, neither table has to fit in memory, and a
key with most of the rows spreads over many tasks (see ``ordered``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ordered import last_values


def as_of_join(left: DataFrame, right: DataFrame, key: str, time: str, order: Sequence[str] = (), found: str = "found") -> DataFrame:
    """``left`` with the struct ``found``: the right-hand row with the same ``key`` and the greatest ``time`` that is not later.

    ``order`` names right-hand columns that decide between equal times, the greatest winning.
    Rows with a null key or time, and those before any right-hand row, get null.
    """
    rows = left.select(F.struct(*left.columns).alias("_left"), F.col(key).alias("_key"), F.col(time).alias("_time"),
                       *[F.lit(None).cast(right.schema[c].dataType).alias(f"_order{n}") for n, c in enumerate(order)],
                       F.lit(None).cast(right.select(F.struct(*right.columns).alias("r")).schema["r"].dataType).alias("_right"))
    known = right.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.lit(None).cast(rows.schema["_left"].dataType).alias("_left"), F.col(key).alias("_key"), F.col(time).alias("_time"),
        *[F.col(c).alias(f"_order{n}") for n, c in enumerate(order)], F.struct(*right.columns).alias("_right"))
    # rows that cannot match stay out of the sort
    matchable = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    sorting = ["_time", F.col("_right").isNull(), *[f"_order{n}" for n in range(len(order))]]  # right-hand rows first at equal times
    carried = last_values(rows.where(matchable).unionByName(known), ["_key"], sorting, {"_right": "_found"})
    matched = carried.where(F.col("_left").isNotNull()).select("_left.*", F.col("_found").alias(found))
    return matched.unionByName(rows.where(~matchable).select("_left.*", F.col("_right").alias(found)))
