"""Broker-neutral message jobs: typing, JSON shredding and profiling, codecs,
fan-out and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import codecs
from sluice.functions.jsondocs import profile_json as profile_docs
from sluice.functions.jsondocs import shred_json as shred_docs
from sluice.functions.records import utf8_text
from sluice.session import load_table, run_folder, table_glob, unique_table_name
from sluice.streaming.runner import AVAILABLE_NOW, run_stream
from sluice.streaming.sinks import fan_out, layout_files, write_parquet

# The last epoch millisecond that a TIMESTAMP, a 64-bit count of microseconds, can hold.
LATEST_MILLIS = (2**63 - 1) // 1000
FILES_PER_ROUTE = 4
MESSAGE_COLUMNS = ["msg_id", "topic", "tag", "headers", "content"]
# Fields shredded from message bodies: output name -> (JSON path, kind).
SHRED_FIELDS = {"name": ("$.name", "string"), "age": ("$.age", "int32"), "city": ("$.address.city", "string")}


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "mq_messages")


def event_time(text: F.Column) -> F.Column:
    """Epoch milliseconds (ASCII digits only) or ``YYYY-MM-DDTHH:MM:SSZ`` as a
    TIMESTAMP; anything else is null."""
    count = F.when(text.rlike(r"^[0-9]+\z"), F.regexp_replace(text, "^0+(?=[0-9])", "").try_cast("long"))
    millis = F.timestamp_millis(F.when(count <= LATEST_MILLIS, count))
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"),
                 F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    return F.coalesce(millis, iso)


def type_message_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event time, a readability flag and the header count per message."""
    m = _messages(spark, tables_dir)
    t = event_time(F.col("time_stamp"))
    return m.select("msg_id", "topic", "tag", t.alias("event_time"), t.isNotNull().alias("time_ok"),
                    F.when(F.col("headers").isNotNull(), F.size("headers")).cast("int").alias("header_count"))


def shred_message_bodies(messages: DataFrame):
    """``(typed rows, invalid documents)`` of message bodies."""
    bodies = messages.select("msg_id", utf8_text("content").alias("body"))
    return shred_docs(bodies, "body", SHRED_FIELDS, keep=["msg_id"])


def shred_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, age and city from schemaless JSON bodies; invalid ones set aside."""
    good, invalid = shred_message_bodies(_messages(spark, tables_dir))
    invalid.write.parquet(f"{run_folder(spark, 'shred_json')}/rejected")
    return good.select("msg_id", "name", "age", "city")


def profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level key and JSON type of message bodies: docs and distinct values."""
    bodies = _messages(spark, tables_dir).select(utf8_text("content").alias("body"))
    return profile_docs(bodies, "body")


def base64_encode_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bodies as Base64 text."""
    return codecs.encode_base64(_messages(spark, tables_dir), "content", "content_b64").select("msg_id", "content_b64")


def base64_decode_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode Base64 attachments; undecodable ones go to a reject folder."""
    run = run_folder(spark, "base64_decode_attachments")
    good, rejected = codecs.decode_base64(_messages(spark, tables_dir), "attachment_b64", ["msg_id"])
    rejected.write.parquet(f"{run}/rejected")
    return good


def fan_out_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliver every message to a Parquet folder and a catalog table, one
    checkpointed query per sink, and read both back."""
    run = run_folder(spark, "fan_out_messages")
    schema = _messages(spark, tables_dir).schema
    stream = spark.readStream.schema(schema).parquet(table_glob(tables_dir, "mq_messages")).select(*MESSAGE_COLUMNS)
    table = unique_table_name("messages")
    sinks = {
        "files": lambda df, cp: write_parquet(df, f"{run}/files", cp),
        "table": lambda df, cp: df.writeStream.option("checkpointLocation", cp).option("path", f"{run}/table"),
    }
    writers = fan_out(stream, sinks, f"{run}/checkpoints")
    # both sinks run at once, so that a failing one does not keep the other from its messages
    queries = [run_stream(writers["files"], None, AVAILABLE_NOW, wait=False), writers["table"].trigger(availableNow=True).toTable(table)]
    for query in queries:
        query.awaitTermination()
    files = spark.read.parquet(f"{run}/files").select(F.lit("files").alias("sink"), *MESSAGE_COLUMNS)
    stored = spark.table(table).select(F.lit("table").alias("sink"), *MESSAGE_COLUMNS)
    return files.unionByName(stored)


def route_messages_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each message to the folder of its ``topic.tag`` route."""
    run = run_folder(spark, "route_messages_by_tag")
    m = _messages(spark, tables_dir)
    tag = F.when(F.col("tag").isNull() | (F.col("tag") == ""), F.lit("untagged")).otherwise(F.col("tag"))
    routed = m.select(F.concat(F.col("topic"), F.lit("."), tag).alias("route"), "msg_id", "content")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    layout_files(routed, tasks, by=["route"], split=FILES_PER_ROUTE).write.partitionBy("route").parquet(f"{run}/routes")
    return (spark.read.schema("msg_id STRING, content BINARY, route STRING").parquet(f"{run}/routes")
            .select("route", "msg_id", "content"))
