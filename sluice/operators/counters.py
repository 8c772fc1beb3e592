"""Durable counters per key over a record stream whose records may arrive late.

Every distinct record with a key is one increment, and increments of a key are ordered by the
records' own time, not by arrival.  Records lie in ranges of time, numbered by key within
each range; a second, small table keeps each key's count per range.  A record's place is
the sum of the counts of earlier ranges plus its number in its own, so a late record
renumbers only its own range, however much has been counted since.  Records
are numbered by sorting, spread over many tasks also where one key has most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.cell_store import CELL, CellStore
from sluice.operators.ordered import positions

RANGE_SECONDS = 24 * 3600
RECORD = ["topic", "partition", "offset"]
ORDER = ["timestamp", *RECORD]


class RunningCounter:
    """The counters at ``path``, for records ``(key, topic, partition, offset, timestamp)``."""

    def __init__(self, spark: SparkSession, path: str, range_seconds: int = RANGE_SECONDS):
        self.range_seconds = range_seconds
        order = "timestamp TIMESTAMP, topic STRING, partition INT, offset BIGINT"
        self.records = CellStore(spark, f"{path}/records", f"key BINARY, {order}, late BOOLEAN, place BIGINT")
        self.counts = CellStore(spark, f"{path}/counts", f"key BINARY, n BIGINT, newest STRUCT<{order}>")

    def add(self, records: DataFrame) -> None:
        """Count a micro-batch.  Copies, and records counted before, make no difference; null keys are skipped.

        ``late`` marks a record that comes after a later one of its key was counted.
        """
        cell = F.floor(F.unix_seconds("timestamp") / self.range_seconds)
        new = records.where(F.col("key").isNotNull()).select("key", *ORDER, cell.alias(CELL)).dropDuplicates([CELL, *RECORD])
        touched = [row[0] for row in new.select(CELL).distinct().collect()]  # one number per range
        known = self.records.read(touched).drop("place")
        newest = self.counts.read().groupBy("key").agg(F.max("newest").alias("_newest"))
        fresh = new.join(known, [CELL, *RECORD], "left_anti").join(newest, "key", "left") \
            .withColumn("late", F.coalesce(F.struct(*ORDER) < F.col("_newest"), F.lit(False))).drop("_newest")
        self.records.replace(positions(known.unionByName(fresh), [CELL, "key"], ORDER, name="place"))
        self.counts.replace(self.records.read(touched).groupBy(CELL, "key").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct(*ORDER)).alias("newest")))

    def increments(self) -> DataFrame:
        """Every counted record with the counter's value ``before`` and ``after`` it."""
        earlier = Window.partitionBy("key").orderBy(CELL).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
        counts = self.counts.read().select("key", CELL, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_earlier"))
        after = F.col("_earlier") + F.col("place")
        return self.records.read().join(counts, ["key", CELL]).select(
            "key", *ORDER, "late", (after - 1).alias("before"), after.alias("after"))
