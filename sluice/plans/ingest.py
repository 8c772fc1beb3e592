"""Topic ingest programs: records to ORC, Parquet and catalog tables.

Each program reads an envelope stream, parses it with built-in expressions
and delivers it with a checkpoint.  Bounded runs (tests, back-fills) use the
``available_now`` trigger; services use an interval such as ``"10 seconds"``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import decode_records, flatten_struct, parse_delimited, parse_json_records
from sluice.plans.common import record_log
from sluice.session import run_folder, unique_table_name
from sluice.sources.transport import FileTransport, read_topic
from sluice.streaming.offsets import for_each_batch, offset_ranges, track_offsets
from sluice.streaming.runner import AVAILABLE_NOW, run_stream, stop_after_batches
from sluice.streaming.sinks import (
    append_table,
    create_table,
    insert_table,
    layout_files,
    replace_batch_partition,
    write_orc,
)

# Payload schemas of the ingest topics.
PROFILE_SCHEMA = "user STRING, age INT"
FILES_PER_PART = 4
DELIMITED_FIELDS = ["id", "name", "part"]


# -- JSON topic to ORC -------------------------------------------------------

def parse_profiles(stream: DataFrame) -> DataFrame:
    """Envelopes of JSON profile records to ``(user STRING, age INT)`` rows."""
    values = decode_records(stream, keep_key=False).select("value")
    return flatten_struct(parse_json_records(values, PROFILE_SCHEMA), "data").drop("value")


def json_to_orc_program(spark: SparkSession, transport, topic: str, out: str, checkpoint: str,
                        files_per_batch: int = 4, trigger: str | None = "10 seconds",
                        wait: bool = True, max_files_per_trigger: int | None = None):
    """Stream JSON records of ``topic`` into an ORC folder with recovery."""
    stream = read_topic(spark, transport, topic, starting="earliest",
                        max_files_per_trigger=max_files_per_trigger)
    # the shuffle keeps the parsing parallel, however few files are wanted
    rows = layout_files(parse_profiles(stream), files_per_batch, shuffle=True)
    return run_stream(write_orc(rows, out, checkpoint), None, trigger, wait=wait)


def json_topic_to_orc(spark: SparkSession, tables_dir: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Ingest topic ``topic1``'s JSON profiles into ORC and read the folder back."""
    run = run_folder(spark, "json_topic_to_orc")
    json_to_orc_program(spark, record_log(tables_dir), "topic1", f"{run}/out", f"{run}/checkpoint",
                        trigger=trigger)
    return spark.read.orc(f"{run}/out")


def orc_ingest_restart(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    """Stop the JSON-to-ORC ingest after its first committed micro-batch while
    input remains, restart it on the same checkpoint and drain the input.

    The records are first published to a file transport in ``files`` files,
    read one file per micro-batch, so the stop lands mid-stream.  The ORC
    sink's commit log keeps files of an interrupted batch out of the result.
    """
    run = run_folder(spark, "orc_ingest_restart")
    topics = FileTransport(f"{run}/topics")
    topics.publish(record_log(tables_dir).batch(spark, "topic1"), files=files)
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    first = json_to_orc_program(spark, topics, "topic1", out, checkpoint, trigger="1 second",
                                wait=False, max_files_per_trigger=1)
    stop_after_batches(first, 1)
    json_to_orc_program(spark, topics, "topic1", out, checkpoint, trigger=AVAILABLE_NOW,
                        max_files_per_trigger=1)
    return spark.read.orc(out)


# -- delimited topic to Parquet and tables -----------------------------------

def parse_delimited_records(batch: DataFrame, typed_id: bool):
    """Envelopes of ``id,name,part`` records to good rows and quarantined rows."""
    decoded = decode_records(batch, keep_key=False).select("topic", "partition", "offset", "value")
    good, bad = parse_delimited(decoded, DELIMITED_FIELDS, int_fields=["id"] if typed_id else (),
                                on_error="quarantine", empty_as_null=["part"])
    return good.select(*DELIMITED_FIELDS), bad


def _write_batch_folder(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<path>/batch_id=<n>``, replacing a
    failed attempt of the same batch, so a replay never doubles rows."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def delimited_to_parquet_program(spark: SparkSession, transport, topic: str, run: str,
                                 writer_tasks: int = 8, trigger: str | None = "10 seconds",
                                 wait: bool = True):
    """Delimited records to Parquet partitioned by ``part``, with quarantine
    and an offset ledger written after each batch's data."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_delimited_records(batch, typed_id=False)
        # A part may hold half the batch: several tasks write it, with a set number of files.
        rows = layout_files(good, writer_tasks, by=["part"], split=FILES_PER_PART).withColumn("batch_id", F.lit(batch_id))
        # Within a part each batch has its own folder, which a replay replaces.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "batch_id").parquet(f"{run}/out")
        _write_batch_folder(bad, f"{run}/quarantine", batch_id)
        track_offsets(offset_ranges(batch), batch_id, f"{run}/ledger")

    stream = read_topic(spark, transport, topic, starting="earliest")
    return run_stream(for_each_batch(stream, ingest, f"{run}/checkpoint"), None, trigger, wait=wait)


def delimited_topic_to_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest topic ``in`` into Parquet partitioned by ``part`` and read it back."""
    run = run_folder(spark, "delimited_topic_to_parquet")
    delimited_to_parquet_program(spark, record_log(tables_dir), "in", run, trigger=AVAILABLE_NOW)
    return (spark.read.schema("id STRING, name STRING, part STRING, batch_id BIGINT")
            .parquet(f"{run}/out").select(*DELIMITED_FIELDS))


def delimited_to_table_program(spark: SparkSession, transport, topic: str, table: str, run: str,
                               by_position: bool = False, replay_safe: bool = False,
                               trigger: str | None = "10 seconds", wait: bool = True,
                               after_write: Callable[[DataFrame, int], None] | None = None,
                               max_files_per_trigger: int | None = None, writer_tasks: int = 32):
    """Delimited records into a catalog table partitioned by ``part``.

    By default each batch is appended by column name and the table is created
    when absent.  ``by_position`` inserts by position into an existing table.
    ``replay_safe`` uses a table partitioned by ``(part, batch_id)`` and
    replaces the batch's partitions, so a replayed batch never doubles rows.
    ``after_write`` runs between the data write and the ledger write.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        good, bad = parse_delimited_records(batch, typed_id=True)
        # Opening a file for every part takes most of the time, so many tasks share the parts, even of a batch read from one file.
        good = layout_files(good, writer_tasks, by=["part"], split=FILES_PER_PART)
        if replay_safe:
            replace_batch_partition(good.withColumn("batch_id", F.lit(batch_id).cast("long")), table)
        elif by_position:
            insert_table(good, table)
        else:
            append_table(good, table, partition_by=["part"], location=f"{run}/table")
        _write_batch_folder(bad, f"{run}/quarantine", batch_id)
        if after_write is not None:
            after_write(batch, batch_id)
        track_offsets(offset_ranges(batch), batch_id, f"{run}/ledger")

    stream = read_topic(spark, transport, topic, starting="earliest",
                        max_files_per_trigger=max_files_per_trigger)
    return run_stream(for_each_batch(stream, ingest, f"{run}/checkpoint"), None, trigger, wait=wait)


def delimited_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest topic ``in`` into a catalog table, appending by column name."""
    run = run_folder(spark, "delimited_topic_to_table")
    table = unique_table_name("ingest_in")
    delimited_to_table_program(spark, record_log(tables_dir), "in", table, run, trigger=AVAILABLE_NOW)
    return spark.table(table).select(*DELIMITED_FIELDS)


def delimited_topic_insert_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the partitioned table first, then insert each batch by position."""
    run = run_folder(spark, "delimited_topic_insert_by_position")
    table = unique_table_name("insert_in")
    create_table(spark, table, "id INT, name STRING, part STRING", ["part"], location=f"{run}/table")
    delimited_to_table_program(spark, record_log(tables_dir), "in", table, run, by_position=True,
                               trigger=AVAILABLE_NOW)
    return spark.table(table).select(*DELIMITED_FIELDS)


class BatchFailure(RuntimeError):
    """Raised on purpose to interrupt a batch between its write and its commit."""


def table_ingest_restart(spark: SparkSession, tables_dir: str, files: int = 6) -> DataFrame:
    """Fail the table ingest after a batch's data is written but before its
    progress and offsets are recorded, restart on the same checkpoint and
    drain.  The replay-safe table write keeps every good record once."""
    run = run_folder(spark, "table_ingest_restart")
    topics = FileTransport(f"{run}/topics")
    topics.publish(record_log(tables_dir).batch(spark, "in"), files=files)
    table = unique_table_name("restart_in")
    create_table(spark, table, "id INT, name STRING, part STRING, batch_id BIGINT",
                 ["part", "batch_id"], location=f"{run}/table")
    failed: list[int] = []

    def fail_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise BatchFailure(f"interrupted after writing batch {batch_id}")

    try:
        delimited_to_table_program(spark, topics, "in", table, run, replay_safe=True,
                                   trigger=AVAILABLE_NOW, after_write=fail_once, max_files_per_trigger=1)
    except Exception as err:
        if not failed:
            raise
        del err
    delimited_to_table_program(spark, topics, "in", table, run, replay_safe=True,
                               trigger=AVAILABLE_NOW, max_files_per_trigger=1)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*DELIMITED_FIELDS)
