"""Row positions and previous rows within ordered groups, safe under skew.

A window ``partitionBy(group).orderBy(...)`` sends each whole group to one
task, so one hot group (a third of the rows) becomes one straggler task, and
an unpartitioned window runs in a single task.  These helpers instead
range-partition the rows on ``(group, order)``: a hot group spans several
range buckets, each bucket is numbered locally, and a small per-bucket
summary (one row per bucket and group) carries counts and last rows across
bucket boundaries.

``order`` must be a total order within each group (ties broken by a unique
column), so numbering is deterministic and survives task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import shared_root


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _buckets(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], buckets: int | None) -> DataFrame:
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*[F.col(c) for c in by], *_order_cols(order)]
    b = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
         .withColumn("_bucket", F.spark_partition_id())
         .withColumn("_row", F.monotonically_increasing_id()))
    # Range bounds come from a sample, so a second evaluation could cut the
    # buckets differently; the reliable checkpoint fixes them once for every
    # later branch and survives lost executors.
    shared_root(df.sparkSession)
    return b.checkpoint(eager=True)


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], name: str = "position",
              group_size: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add the 1-based ``name`` of each row within its ``by`` group.

    With ``group_size`` the group's row count is added as well.  Nulls in
    ``by`` form their own group.
    """
    b = _buckets(df, by, order, buckets)
    keys = [f"_key{i}" for i in range(len(by))]
    summary = b.groupBy(F.col("_bucket").alias("_sbucket"), *[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_sbucket")
    summary = summary.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    if group_size:
        summary = summary.withColumn(group_size, F.sum("_n").over(Window.partitionBy(*keys)))
    cond = [F.col("_bucket") == F.col("_sbucket")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    extra = [F.col(group_size)] if group_size else []
    joined = b.join(summary, cond, "inner").select(
        *[F.col(c) for c in df.columns],
        (F.col("_row") - F.col("_first") + 1 + F.col("_before")).alias(name),
        *extra,
    )
    return joined


def previous_values(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], cols: Sequence[str],
                    prefix: str = "prev_", buckets: int | None = None) -> DataFrame:
    """Add ``prev_<col>``: the values of the previous row of the same group
    (null for a group's first row), like ``lag`` over ``(by, order)``.

    Also adds ``has_prev`` (false for the group's first row).
    """
    b = _buckets(df, by, order, buckets)
    local = Window.partitionBy("_bucket", *by).orderBy("_row")
    with_lag = b.select(
        "*",
        *[F.lag(c).over(local).alias(f"_lag_{c}") for c in cols],
        (F.row_number().over(local) == 1).alias("_first_in_bucket"),
    )
    keys = [f"_key{i}" for i in range(len(by))]
    last = b.groupBy(F.col("_bucket").alias("_sbucket"), *[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_row")).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_sbucket")))
    cond = [F.col("_bucket") == F.col("_sbucket")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    joined = with_lag.join(carry, cond, "inner")
    out = [F.col(c) for c in df.columns]
    for c in cols:
        out.append(F.when(F.col("_first_in_bucket"), F.col("_carry")[c])
                   .otherwise(F.col(f"_lag_{c}")).alias(f"{prefix}{c}"))
    out.append(F.when(F.col("_first_in_bucket"), F.col("_carry").isNotNull())
               .otherwise(F.lit(True)).alias("has_prev"))
    return joined.select(*out)


def last_values(df: DataFrame, by: Sequence[str], order: Sequence[Column | str], names: Mapping[str, str],
                buckets: int | None = None) -> DataFrame:
    """Add a column for each ``{column: name}``: the column's last non-null value in the group up to and including each row."""
    b = _buckets(df, by, order, buckets)
    local = Window.partitionBy("_bucket", *by).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    known = b.select("*", *[F.last(c, ignorenulls=True).over(local).alias(f"_known_{c}") for c in names])
    keys = [f"_key{i}" for i in range(len(by))]
    ends = b.groupBy(F.col("_bucket").alias("_sbucket"), *[F.col(c).alias(k) for c, k in zip(by, keys)]).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_row"))).alias(f"_last_{c}") for c in names])
    earlier = Window.partitionBy(*keys).orderBy("_sbucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_sbucket", *keys, *[F.last(f"_last_{c}", ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in names])
    cond = [F.col("_bucket") == F.col("_sbucket")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    return known.join(carried, cond, "inner").select(
        *df.columns, *[F.coalesce(f"_known_{c}", f"_carried_{c}").alias(name) for c, name in names.items()])
