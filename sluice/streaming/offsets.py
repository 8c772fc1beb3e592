"""Per-batch callbacks and the offset audit ledger.

The ledger records, for each micro-batch, each topic partition's consumed
range ``[from_offset, until_offset)`` and row count.  It is computed from the
raw envelopes before any filter and written only after the batch's data, so a
crash between the two replays the batch (at-least-once for the data, and the
ledger row of a batch is replaced, never doubled).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_ranges(batch: DataFrame) -> DataFrame:
    """``(topic, partition, from_offset, until_offset, record_rows)`` of a batch."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("record_rows"),
    )


def track_offsets(ranges: DataFrame, batch_id: int, ledger: str) -> None:
    """Store a batch's offset ranges in the ledger folder, replacing a replay's."""
    (ranges.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .coalesce(1).write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}"))


def read_ledger(spark, ledger: str) -> DataFrame:
    return spark.read.parquet(ledger)


def merged_ledger(ledger_rows: DataFrame) -> DataFrame:
    """The ledger merged per topic partition over the whole stream."""
    return ledger_rows.groupBy("topic", "partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("record_rows").cast("long").alias("record_rows"),
    )


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   skip_empty: bool = True, persist: bool = True):
    """A ``DataStreamWriter`` that runs batch logic on every micro-batch.

    Empty micro-batches are skipped.  The batch is cached while ``fn`` runs,
    since ingest logic reads it more than once (data, quarantine, ledger).
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if persist:
            batch = batch.persist()
        try:
            if not (skip_empty and batch.isEmpty()):
                fn(batch, batch_id)
        finally:
            if persist:
                batch.unpersist()

    return df.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
