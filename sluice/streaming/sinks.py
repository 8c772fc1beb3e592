"""Sinks for streams (and their batch twins).

Each streaming sink returns an unstarted ``DataStreamWriter`` with its
checkpoint set, to be started by :func:`sluice.streaming.runner.run_stream`.
File sinks are exactly-once for readers that honour the sink's
``_spark_metadata`` commit log (``spark.read`` does); ``foreach`` and
``foreachBatch`` deliveries are at-least-once unless the batch write is made
replay-safe, as :func:`replace_batch_partition` does.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def layout_files(df: DataFrame, n: int, shuffle: bool = False, by: Sequence[str] = (), split: int = 1) -> DataFrame:
    """Set the number of output files per batch.

    ``coalesce(n)`` merges partitions without a shuffle; ``shuffle=True``
    (or ``by``) repartitions, which also balances the files.  With ``by``
    (partition columns of the sink) each sink partition value gets its rows
    from one task, hence one file per value and batch.  ``split``
    deals each value out to at most that many tasks and files instead, for
    values that hold much of a batch.
    """
    if by and split > 1:
        return df.repartition(n, *by, F.pmod(F.xxhash64(*df.columns), F.lit(split)))
    if by:
        return df.repartition(n, *by)
    return df.repartition(n) if shuffle else df.coalesce(n)


def write_parquet(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()):
    """Append a stream to Parquet, one directory per partition value."""
    w = df.writeStream.format("parquet").outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.option("path", path).option("checkpointLocation", checkpoint)


def write_orc(df: DataFrame, path: str, checkpoint: str, partition_by: Sequence[str] = ()):
    """Checkpointed append of a stream to ORC."""
    w = df.writeStream.format("orc").outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.option("path", path).option("checkpointLocation", checkpoint)


def write_text_json(df: DataFrame, path: str, checkpoint: str):
    """Checkpointed append of a stream to a text-only sink (JSON lines)."""
    return (df.writeStream.format("json").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def write_console(df: DataFrame, num_rows: int = 20, checkpoint: str | None = None, truncate: bool = True):
    """Preview every micro-batch on the console, at most ``num_rows`` rows."""
    w = df.writeStream.format("console").option("numRows", num_rows).option("truncate", truncate)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w


def create_table(spark: SparkSession, name: str, columns: str, partition_by: Sequence[str] = (),
                 fmt: str = "orc", location: str | None = None, if_not_exists: bool = True,
                 rows: Sequence[Sequence[object]] = ()) -> None:
    """Create a native catalog table ``name (columns) USING fmt PARTITIONED BY``.

    ``columns`` is a DDL list such as ``"id INT, name STRING, part STRING"``;
    partition columns are listed among them, at the end if ``rows`` of literal values are to fill the table.
    """
    sql = f"CREATE TABLE {'IF NOT EXISTS ' if if_not_exists else ''}{name} ({columns}) USING {fmt}"
    if partition_by:
        sql += f" PARTITIONED BY ({', '.join(partition_by)})"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)
    if rows:
        spark.createDataFrame(rows, columns).write.insertInto(name)


def append_table(batch: DataFrame, table: str, partition_by: Sequence[str] = (), fmt: str = "orc",
                 location: str | None = None) -> None:
    """Append a batch **by column name**, creating the table if absent."""
    w = batch.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if location:
        w = w.option("path", location)
    w.saveAsTable(table)


def insert_table(batch: DataFrame, table: str) -> None:
    """Insert a batch **by position** into an existing table (partition columns last)."""
    batch.write.insertInto(table)


def replace_batch_partition(batch: DataFrame, table: str) -> None:
    """Insert a batch by position, replacing only the partitions it writes.

    For tables partitioned by a ``batch_id`` column: a replayed micro-batch
    rewrites exactly the partitions of its failed attempt, so replays never
    double rows.
    """
    conf, setting = batch.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(setting)
    conf.set(setting, "dynamic")
    try:
        batch.write.insertInto(table, overwrite=True)
    finally:
        conf.set(setting, before)


class PrintWriter:
    """A ``foreach`` writer that prints each record on the worker."""

    def __init__(self, stream=None):
        self.stream = stream

    def open(self, partition_id, epoch_id):
        return True

    def process(self, row):
        print(row, file=self.stream or sys.stdout)

    def close(self, error):
        return None


def write_each(df: DataFrame, writer, checkpoint: str):
    """Hand every record to ``writer`` (``open``/``process``/``close``) on the workers."""
    return df.writeStream.foreach(writer).option("checkpointLocation", checkpoint)


def fan_out(df: DataFrame, sinks: Mapping[str, Callable[[DataFrame, str], object]],
            checkpoint_root: str) -> dict[str, object]:
    """Deliver every record to every sink: one checkpointed query per sink.

    ``sinks`` maps a sink name to ``build(df, checkpoint) -> DataStreamWriter``.
    Each delivery has its own checkpoint, so a failed sink neither blocks nor
    rolls back the others.
    """
    return {name: build(df, f"{checkpoint_root}/{name}") for name, build in sinks.items()}
