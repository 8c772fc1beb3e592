"""Topic jobs: previews, relays, unions, resumption, audits and reports."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.jsondocs import json_struct, profile_json
from sluice.functions.records import decode_records, parse_delimited, split_fields, utf8_text
from sluice.operators.as_of import as_of_join
from sluice.operators.counters import RANGE_SECONDS, RunningCounter
from sluice.operators.keyed_store import KeyedStore
from sluice.operators.topic_archive import TopicArchive
from sluice.operators.topic_stats import consumer_lag, key_skew_top
from sluice.plans.common import record_log
from sluice.plans.ingest import PROFILE_SCHEMA
from sluice.session import load_table, local_path, run_folder, table_glob
from sluice.sources.transport import FileTransport, read_topic, resume_topic
from sluice.streaming.offsets import for_each_batch, merged_ledger, offset_ranges, read_ledger, track_offsets
from sluice.streaming.routing import route_topics, union_topics
from sluice.streaming.runner import AVAILABLE_NOW, run_stream
from sluice.streaming.sinks import write_each, write_parquet, write_text_json
from sluice.streaming.state import deduplicate_stream


def _drain(writer, name=None):
    return run_stream(writer, name, AVAILABLE_NOW)


# -- previews and relays -----------------------------------------------------

def topic_console_preview(spark: SparkSession, tables_dir: str, num_rows: int = 20) -> DataFrame:
    """Print every micro-batch of ``topic1``'s decoded keys and values (at most
    ``num_rows`` per batch) and return every row the query produced."""
    run = run_folder(spark, "topic_console_preview")

    def preview(batch: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              "-------------------------------------------")
        batch.show(num_rows, truncate=True)
        batch.write.mode("overwrite").parquet(f"{run}/shown/batch={batch_id}")

    stream = decode_records(read_topic(spark, record_log(tables_dir), "topic1", starting="earliest"))
    _drain(for_each_batch(stream.select("key", "value"), preview, f"{run}/checkpoint"))
    return spark.read.schema("key STRING, value STRING").parquet(f"{run}/shown").select("key", "value")


def topic_record_relay(spark: SparkSession, tables_dir: str, trigger: str = AVAILABLE_NOW) -> DataFrame:
    """Relay keys and values of ``topic1`` to topic ``out`` with a checkpoint."""
    run = run_folder(spark, "topic_record_relay")
    target = FileTransport(f"{run}/topics")
    stream = read_topic(spark, record_log(tables_dir), "topic1", starting="earliest")
    run_stream(target.sink(stream.select("key", "value"), "out", f"{run}/checkpoint"), None, trigger)
    return target.batch(spark, "out").select("key", "value")


def topic_value_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay the values of topic ``in`` to ``out`` without keys, recording each
    batch's offset ranges after its write and skipping empty batches."""
    run = run_folder(spark, "topic_value_relay")
    target = FileTransport(f"{run}/topics")

    def relay(batch: DataFrame, batch_id: int) -> None:
        values = batch.select(F.lit(None).cast("binary").alias("key"), "value", "partition", "offset")
        target.publish(values, topic="out", batch_id=batch_id)
        track_offsets(offset_ranges(batch), batch_id, f"{run}/ledger")

    stream = read_topic(spark, record_log(tables_dir), "in", starting="earliest")
    _drain(for_each_batch(stream, relay, f"{run}/checkpoint"))
    return target.batch(spark, "out").select("key", "value")


def relay_values_as_base64(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay ``topic1`` to a text-only sink with each value as Base64 text."""
    run = run_folder(spark, "relay_values_as_base64")
    stream = read_topic(spark, record_log(tables_dir), "topic1", starting="earliest")
    rows = stream.select(utf8_text("key").alias("key"),
                         F.regexp_replace(F.base64("value"), "[\r\n]", "").alias("value_b64"))
    _drain(write_text_json(rows, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema("key STRING, value_b64 STRING").json(f"{run}/out")


class RecordingWriter:
    """A per-record callback that keeps what it receives as Parquet files.

    ``open`` runs once per task and epoch, ``process`` once per record and
    ``close`` publishes the task's file under a name tied to the partition and
    epoch, so a retried task replaces its own earlier file.
    """

    def __init__(self, folder: str, flush_rows: int = 10000):
        self.folder = local_path(folder)
        self.flush_rows = flush_rows

    def open(self, partition_id, epoch_id):
        self.name = f"epoch={epoch_id}/part-{partition_id:05d}.parquet"
        self.rows = []
        self.writer = None
        self.tmp = f"{self.folder}/_tmp/{uuid.uuid4().hex}.parquet"
        return True

    def _flush(self):
        if not self.rows:
            return
        table = pa.Table.from_pylist(self.rows, schema=RECEIVED_SCHEMA)
        if self.writer is None:
            os.makedirs(os.path.dirname(self.tmp), exist_ok=True)
            self.writer = pq.ParquetWriter(self.tmp, RECEIVED_SCHEMA)
        self.writer.write_table(table)
        self.rows = []

    def process(self, row):
        self.rows.append({c: row[c] for c in RECEIVED_SCHEMA.names})
        if len(self.rows) >= self.flush_rows:
            self._flush()

    def close(self, error):
        self._flush()
        if self.writer is not None:
            self.writer.close()
            if error is None:
                final = f"{self.folder}/{self.name}"
                os.makedirs(os.path.dirname(final), exist_ok=True)
                os.replace(self.tmp, final)


RECEIVED_SCHEMA = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                             ("key", pa.string()), ("value", pa.string())])


def topic_union_foreach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``topic1`` and ``topic2`` and hand every record to a per-record
    callback on the workers; return what the callback received.

    The callback writes with local file APIs, so its folder must be a
    file-system path every worker can reach.
    """
    run = run_folder(spark, "topic_union_foreach")
    log = record_log(tables_dir)
    merged = union_topics(*[read_topic(spark, log, t, starting="earliest") for t in ("topic1", "topic2")])
    rows = decode_records(merged).select("topic", "partition", "offset", "key", "value")
    folder = f"{run}/received"
    _drain(write_each(rows, RecordingWriter(folder), f"{run}/checkpoint"))
    return (spark.read.schema("topic STRING, partition INT, offset BIGINT, key STRING, value STRING")
            .option("pathGlobFilter", "part-*.parquet").option("recursiveFileLookup", "true").parquet(folder))


# -- resumption and audits ---------------------------------------------------

def resume_from_commits(spark: SparkSession, tables_dir: str, group_id: str = "ingest-files",
                        topic: str = "in") -> DataFrame:
    """Resume ``topic`` for ``group_id`` at its committed offsets (the end
    where nothing was committed) and return the records read."""
    run = run_folder(spark, "resume_from_commits")
    commits = load_table(spark, tables_dir, "offset_commits")
    stream = resume_topic(spark, record_log(tables_dir), topic, commits, group_id, checkpoint=f"{run}/checkpoint")
    rows = stream.select("topic", "partition", "offset", "key", "value")
    _drain(write_parquet(rows, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def offset_audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all topics, archive each batch, then append its per-partition
    offset ranges to a ledger; return the ledger merged per partition."""
    run = run_folder(spark, "offset_audit_ledger")
    log = record_log(tables_dir)

    def archive(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/archive/batch={batch_id}")
        track_offsets(offset_ranges(batch), batch_id, f"{run}/ledger")

    stream = read_topic(spark, log, None, starting="earliest")
    _drain(for_each_batch(stream, archive, f"{run}/checkpoint"))
    return merged_ledger(read_ledger(spark, f"{run}/ledger"))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and partition: committed offset, end offset, lag."""
    commits = load_table(spark, tables_dir, "offset_commits")
    records = load_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset")
    return consumer_lag(commits, records)


# -- validation and de-duplication -------------------------------------------

def delimited_parse_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delimited records of ``in`` and ``topic2`` that fail parsing or typing."""
    records = load_table(spark, tables_dir, "topic_records").where(F.col("topic").isin("in", "topic2"))
    decoded = decode_records(records, keep_key=False).select("topic", "partition", "offset", "value")
    _, bad = parse_delimited(decoded, ["id", "name", "part"], int_fields=["id"], on_error="quarantine")
    return bad.select("topic", "partition", "offset", "raw_value", "reason")


def valid_profile(df: DataFrame) -> DataFrame:
    """Keep JSON records whose case-sensitive field ``user`` is present and not null."""
    return df.where(json_struct(F.col("value"), "user STRING")["user"].isNotNull())


def valid_delimited(df: DataFrame) -> DataFrame:
    """Keep delimited records with at least three fields."""
    return df.where(F.col("value").isNotNull() & (F.size(split_fields(F.col("value"))) >= 3))


def route_topic_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge ``topic1`` and ``topic2`` after each topic's own validity check."""
    run = run_folder(spark, "route_topic_validation")
    stream = decode_records(read_topic(spark, record_log(tables_dir), ["topic1", "topic2"], starting="earliest"))
    kept = route_topics(stream, {"topic1": valid_profile, "topic2": valid_delimited})
    rows = kept.select("topic", "partition", "offset", "key", "value")
    _drain(write_parquet(rows, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def dedup_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all topics, keeping one row per (topic, partition, offset)."""
    run = run_folder(spark, "dedup_redelivered_records")
    log = record_log(tables_dir)
    stream = deduplicate_stream(read_topic(spark, log, None, starting="earliest"))
    rows = stream.select("topic", "partition", "offset", "key", "value", "timestamp")
    _drain(write_parquet(rows, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def stream_dedup_within_watermark(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Drop repeated sends of events, remembering an event only until ``delay`` has passed in event time.

    The state stays bounded, and a copy that comes later than that is too late
    for the watermark, so no event appears twice.
    """
    run = run_folder(spark, "stream_dedup_within_watermark")
    schema = load_table(spark, tables_dir, "retried_events").schema
    events = spark.readStream.schema(schema).parquet(table_glob(tables_dir, "retried_events"))
    kept = deduplicate_stream(events, ["event_id"], "event_time", delay).select("event_id", "event_time", "source", "body")
    _drain(write_parquet(kept, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def running_counter(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None,
                    range_seconds: int = RANGE_SECONDS) -> DataFrame:
    """A durable per-key counter over all topics' records, with the value
    before and after each increment."""
    run = run_folder(spark, "running_counter")
    counter = RunningCounter(spark, f"{run}/counter", range_seconds)
    stream = read_topic(spark, record_log(tables_dir, max_files_per_trigger), None, starting="earliest")
    _drain(for_each_batch(stream, lambda batch, batch_id: counter.add(batch), f"{run}/checkpoint"))
    return counter.increments().select(utf8_text("key").alias("key"), "topic", "partition", "offset", "before", "after")


def latest_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest parsed profile per user from ``topic1`` into a keyed
    table, one merge per micro-batch."""
    run = run_folder(spark, "latest_user_profile")
    store = KeyedStore(spark, f"{run}/profiles", "user STRING, age INT, timestamp TIMESTAMP, partition INT, offset BIGINT, deleted BOOLEAN", keys=["user"], order=["timestamp", "partition", "offset"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_p", json_struct(utf8_text("value"), PROFILE_SCHEMA))
        rows = (parsed.select(F.col("_p.user").alias("user"), F.col("_p.age").alias("age"),
                              "timestamp", "partition", "offset", F.lit(False).alias("deleted"))
                .where(F.col("user").isNotNull()))
        store.merge(rows)

    stream = read_topic(spark, record_log(tables_dir), "topic1", starting="earliest")
    _drain(for_each_batch(stream, upsert, f"{run}/checkpoint"))
    return store.current().select("user", "age", "timestamp")


def enrich_records_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of ``in`` with its user's profile from ``topic1`` as it was known at the record's time."""
    records = load_table(spark, tables_dir, "topic_records").select("topic", "partition", "offset", "key", "value", "timestamp")
    facts = records.where(F.col("topic") == "in").select("partition", "offset", utf8_text("key").alias("key"), "timestamp")
    parsed = records.where(F.col("topic") == "topic1").select("partition", "offset", "timestamp", json_struct(utf8_text("value"), PROFILE_SCHEMA).alias("p"))
    profiles = parsed.where(F.col("p.user").isNotNull()).select(F.col("p.user").alias("key"), F.col("p.age").alias("age"), "timestamp", "partition", "offset")
    found = as_of_join(facts.dropDuplicates(["partition", "offset"]), profiles, "key", "timestamp", ["partition", "offset"], "profile")
    return found.select("partition", "offset", "key", F.col("profile.age").alias("age"), F.col("profile.timestamp").alias("profile_time"))


def compact_topic_archive(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archive all topics' raw records in micro-batches, then rewrite every day in few files without redelivered copies.

    Reports per topic and day how many rows there were before, and what the rewritten archive holds.
    """
    run = run_folder(spark, "compact_topic_archive")
    archive = TopicArchive(spark, f"{run}/archive")
    _drain(for_each_batch(read_topic(spark, record_log(tables_dir, max_files_per_trigger), None, starting="earliest"), archive.append, f"{run}/checkpoint"))
    archive.report().select("topic", "day", F.col("records").alias("rows_before")).write.parquet(f"{run}/before")
    archive.compact()
    return spark.read.parquet(f"{run}/before").join(archive.report(), ["topic", "day"]).select(
        "topic", "day", "rows_before", "records", "value_bytes", "files")


# -- reports -----------------------------------------------------------------

def topic_key_skew_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest record keys per topic with their share of records."""
    records = load_table(spark, tables_dir, "topic_records").select("topic", "key")
    return key_skew_top(records, 10)


def topic_payload_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level JSON key and value type of ``topic1``: docs and distinct values."""
    records = load_table(spark, tables_dir, "topic_records").where(F.col("topic") == "topic1")
    return profile_json(records.select(utf8_text("value").alias("text")), "text")


# Reference SQL (DuckDB, tables as views under their names) for the reports.
CONSUMER_LAG_SQL = """
WITH ranked AS (
  SELECT group_id, topic, "partition", until_offset,
         row_number() OVER (PARTITION BY group_id, topic, "partition"
                            ORDER BY committed_at DESC, until_offset DESC) AS rn
  FROM offset_commits),
current_commit AS (
  SELECT group_id, topic, "partition", until_offset AS committed_offset FROM ranked WHERE rn = 1),
ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed_offset, e.end_offset,
       e.end_offset - c.committed_offset AS lag,
       CASE WHEN e.end_offset IS NULL THEN NULL ELSE e.end_offset - c.committed_offset < 0 END AS past_end
FROM current_commit c LEFT JOIN ends e ON c.topic = e.topic AND c."partition" = e."partition"
"""

TOPIC_KEY_SKEW_SQL = """
WITH per_key AS (
  SELECT topic, key, count(*) AS records FROM topic_records GROUP BY topic, key),
totals AS (SELECT topic, sum(records) AS total FROM per_key GROUP BY topic),
ranked AS (
  SELECT topic, key, records,
         row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rnk
  FROM per_key WHERE key IS NOT NULL)
SELECT r.topic, CAST(r.rnk AS INTEGER) AS rank, decode(r.key) AS key, CAST(r.records AS BIGINT) AS records,
       r.records / t.total AS share
FROM ranked r JOIN totals t ON r.topic = t.topic
WHERE r.rnk <= 10
"""
