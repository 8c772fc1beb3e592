"""The history of a keyed table: every version of every key, and the changes that began and ended it.

The history grows from micro-batches of a change log whose changes may arrive late.
Changes lie in ranges of their order number, and within a range each change is linked to
the next one of its key.  A late change is put into its own range, however old, where it ends
one version and begins another; no other range is touched.  Per key and range a small second table
keeps the first change, which ends the version left open in the range before.
Links are found by sorting, spread over many tasks also where one key has most of the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.cell_store import CELL, CellStore
from sluice.operators.keyed import DELETE_OP
from sluice.operators.ordered import previous_values

RANGE = 1_000_000  # order numbers per stored range


class VersionHistory:
    """A history table at ``path`` for changes ``(path, seq, op, data, ts)``."""

    def __init__(self, spark: SparkSession, path: str, span: int = RANGE):
        self.span = span
        changes = "path STRING, seq BIGINT, op STRING, data BINARY, ts TIMESTAMP"
        self.linked = CellStore(spark, f"{path}/changes", f"{changes}, next_seq BIGINT, next_op STRING, next_ts TIMESTAMP")
        self.firsts = CellStore(spark, f"{path}/firsts", "path STRING, seq BIGINT, op STRING, ts TIMESTAMP")

    def add(self, changes: DataFrame) -> None:
        """Take changes in, in any order; those already known (by ``seq``) make no difference."""
        columns = ["path", "seq", "op", "data", "ts"]
        new = changes.select(*columns, F.floor(F.col("seq") / self.span).alias(CELL))
        touched = [row[0] for row in new.select(CELL).distinct().collect()]  # one number per range
        known = self.linked.read(touched).select(*columns, CELL)
        rows = known.unionByName(new).dropDuplicates([CELL, "seq"])
        # sorted backwards, the previous change is the next one
        linked = previous_values(rows, [CELL, "path"], [F.desc("seq")], ["seq", "op", "ts"], prefix="next_")
        self.linked.replace(linked)
        first = F.min_by(F.struct("seq", "op", "ts"), "seq").alias("first")
        self.firsts.replace(self.linked.read(touched).groupBy(CELL, "path").agg(first).select(CELL, "path", "first.*"))

    def changes(self) -> DataFrame:
        """Every change with the key's next one: ``next_seq``, ``next_op`` and ``next_ts``, null for the last."""
        later = Window.partitionBy("path").orderBy(CELL)  # one row per range
        across = self.firsts.read().select("path", CELL, F.lead(F.struct("seq", "op", "ts")).over(later).alias("_later"))
        last = F.col("next_seq").isNull()
        rows = self.linked.read()
        # only each range's last change of a key looks beyond its range
        ends = rows.where(last).join(across, ["path", CELL]).select(
            "path", "seq", "op", "data", "ts", F.col("_later.seq").alias("next_seq"), F.col("_later.op").alias("next_op"), F.col("_later.ts").alias("next_ts"))
        return rows.where(~last).drop(CELL).unionByName(ends)

    def versions(self) -> DataFrame:
        """One row per version; the open ones, with ``to_seq`` null, are the current table."""
        return self.changes().where(F.col("op") != DELETE_OP).select(
            "path", "data", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"), F.col("next_seq").alias("to_seq"), F.col("next_ts").alias("to_ts"))

    def events(self) -> DataFrame:
        """``created``, ``changed`` and ``deleted`` events with old and new data, as a change feed gives them."""
        changes = self.changes()
        # a version's end is an event that knows the old data; a beginning after none is a creation
        ended = changes.where((F.col("op") != DELETE_OP) & F.col("next_seq").isNotNull()).select(
            F.col("next_seq").alias("seq"), F.col("data").alias("old_data"), F.lit(True).alias("_present"))
        rows = changes.select("path", "seq", "op", "data").join(ended, "seq", "left").withColumn("_present", F.coalesce("_present", F.lit(False)))
        deletes = F.col("op") == DELETE_OP
        event = F.when(deletes, "deleted").when(F.col("_present"), "changed").otherwise("created")
        return rows.where(~deletes | F.col("_present")).select(
            "seq", "path", event.alias("event"), "old_data", F.when(~deletes, F.col("data")).alias("new_data"))
