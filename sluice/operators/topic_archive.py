"""An archive of raw topic records by topic and day, and its upkeep.

``TopicArchive`` takes micro-batches as they come, which leaves many small
files and redelivered copies, and ``compact`` rewrites days into few files with one row per record.
``backfill`` compares landed records with their topics and loads what an ingest lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.cell_store import CELL, CellStore
from sluice.operators.ordered import last_values
from sluice.sources.transport import ENVELOPE

RECORD = ["topic", "partition", "offset"]
FILE_BYTES = 256 << 20  # of keys and values in one file of a compacted day
FILE_RECORDS = 50_000  # a day gets no second file before it has as many
BLOCK = 1 << 16  # offsets


def _day(timestamp: str = "timestamp") -> F.Column:
    """The UTC day as its number since 1970, whatever the session's zone."""
    return F.floor(F.unix_seconds(timestamp) / 86_400)


class TopicArchive:
    """Raw topic records at ``path``, in a folder per day and topic."""

    def __init__(self, spark: SparkSession, path: str):
        self.cells = CellStore(spark, path, ENVELOPE, partition_by=["topic"])

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Archive a micro-batch as it is; a replayed one is not archived again."""
        self.cells.append(batch.select(*ENVELOPE.fieldNames(), _day().alias(CELL)), f"batch {batch_id}")

    def records(self) -> DataFrame:
        """All archived rows with their ``day``."""
        rows = self.cells.read()
        return rows.select(*ENVELOPE.fieldNames(), F.date_add(F.lit("1970-01-01").cast("date"), F.col(CELL).cast("int")).alias("day"))

    def compact(self, days: list[int] | None = None) -> None:
        """Rewrite ``days`` (numbers since 1970), or all, with one row per record and as few files as their sizes allow.

        The old files count until all new ones are complete.
        """
        rows = self.cells.read(days).dropDuplicates([CELL, *RECORD])
        size = F.sum(F.coalesce(F.length("value"), F.lit(0)) + F.coalesce(F.length("key"), F.lit(0)) + 32)
        files = F.least(F.ceil(size / FILE_BYTES), 1 + F.floor(F.count(F.lit(1)) / FILE_RECORDS))
        plan = rows.groupBy(CELL, "topic").agg(files.cast("int").alias("_files"))
        total = plan.agg(F.sum("_files")).first()[0]
        if total:
            # a day's records are dealt out evenly to its files, each written by one task in the order of replay
            file = F.pmod(F.xxhash64("partition", "offset"), F.col("_files"))
            placed = rows.join(F.broadcast(plan), [CELL, "topic"]).withColumn("_file", file)  # one row per day and topic
            self.cells.replace(placed.repartition(total, CELL, "topic", "_file").sortWithinPartitions(CELL, "topic", "partition", "offset"), laid_out=True)

    def report(self) -> DataFrame:
        """Rows, value bytes and data files per topic and day."""
        return self.records().select("topic", "day", "value", F.col("_metadata.file_path").alias("_file")).groupBy("topic", "day").agg(
            F.count(F.lit(1)).alias("records"), F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("long").alias("value_bytes"),
            F.count_distinct("_file").alias("files"))


def lost_ranges(lost: DataFrame, landed: DataFrame) -> DataFrame:
    """Runs of ``lost`` records with no ``landed`` one between them: topic, partition, from_offset, until_offset and records.

    Of landed records only those near a loss are looked at one by one; of
    each other block of offsets the last is enough to end a run.
    """
    block = F.floor(F.col("offset") / BLOCK).alias("_block")
    gone, present = lost.select(*RECORD, block), landed.select(*RECORD, block)
    near, keys = gone.select("topic", "partition", "_block").distinct(), ["topic", "partition", "_block"]
    ends = present.join(near, keys, "left_semi").unionByName(
        present.join(near, keys, "left_anti").groupBy(*keys).agg(F.max("offset").alias("offset")).select(*RECORD, "_block"))
    both = gone.withColumn("_landed", F.lit(None).cast("long")).unionByName(ends.withColumn("_landed", F.col("offset"))).drop("_block")
    run = last_values(both, ["topic", "partition"], ["offset"], {"_landed": "_before"}).where(F.col("_landed").isNull())
    return run.groupBy("topic", "partition", "_before").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"), F.count(F.lit(1)).alias("records")).drop("_before")


def backfill(records: DataFrame, landed_path: str, work_path: str) -> DataFrame:
    """Append to the Parquet table ``landed_path`` the records that it lacks, and return their ranges.

    ``records`` is the complete log, copies included.  The lost records are
    first set aside in the new folder ``work_path``.  A second run finds nothing, and one
    that was stopped is completed by the next.
    """
    spark = records.sparkSession
    landed = spark.read.parquet(landed_path)
    records.dropDuplicates(RECORD).join(landed.select(*RECORD), RECORD, "left_anti").write.parquet(f"{work_path}/lost")
    lost = spark.read.schema(records.schema).parquet(f"{work_path}/lost")
    lost_ranges(lost, landed).write.parquet(f"{work_path}/ranges")
    lost.select(*landed.columns).write.mode("append").parquet(landed_path)
    wrong = unlanded_or_doubled(records, spark.read.parquet(landed_path)).count()
    if wrong:
        raise ValueError(f"{wrong} records are missing from {landed_path} or stand there more than once")
    return spark.read.parquet(f"{work_path}/ranges")


def unlanded_or_doubled(records: DataFrame, landed: DataFrame) -> DataFrame:
    """The records that ``landed`` does not hold exactly once."""
    both = records.select(*RECORD, F.lit(0).alias("_n")).unionByName(landed.select(*RECORD, F.lit(1).alias("_n")))
    return both.groupBy(*RECORD).agg(F.sum("_n").alias("_n")).where("_n <> 1").drop("_n")
