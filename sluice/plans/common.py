"""Shared wiring of the jobs: where topic records come from and how bounded
runs drain a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import load_table, table_glob
from sluice.sources.transport import BATCH_BYTES, FileTransport

# The landed record log, a Parquet file or a folder of them holding every topic.
RECORD_LOG_FILE = "topic_records.parque[t]"


def record_log(tables_dir: str, max_files_per_trigger: int | None = None) -> FileTransport:
    """The landed topic record log as a read-only file transport."""
    return FileTransport.record_log(tables_dir, RECORD_LOG_FILE, max_files_per_trigger)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock time, whatever the session zone."""
    seconds = int(dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table read as a stream, in micro-batches of about ``batch_bytes``, one file at least."""
    schema = load_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(table_glob(tables_dir, name))
