"""Streaming jobs over tables that are single files or folders of files, and texts that are almost JSON."""

import gzip
import io
import json
import os
import tarfile

import pytest
from pyspark.sql import functions as F

from sluice.functions.jsondocs import profile_json, shred_json
from sluice.functions.jsondocs import json_struct
from sluice.plans import ingest, messages, topics
from sluice.streaming.sinks import layout_files


@pytest.fixture(scope="module")
def folders(spark, small, tmp_path_factory):
    """The small tables again, each as a folder of three files."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("topic_records", "path_changes", "mq_messages", "retried_events", "request_log", "offset_commits"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    ingest.json_topic_to_orc, topics.route_topic_validation, topics.dedup_redelivered_records, topics.offset_audit_ledger,
    topics.stream_dedup_within_watermark, messages.fan_out_messages,
])
def test_a_folder_of_files_gives_the_rows_of_one_file(spark, small, folders, job):
    one, many = (sorted(map(str, job(spark, where).collect())) for where in (small, folders))
    assert one and one == many


def test_events_are_kept_once(spark, small):
    events = spark.read.parquet(os.path.join(small, "retried_events.parquet"))
    kept = topics.stream_dedup_within_watermark(spark, small)
    assert kept.count() == events.select("event_id").distinct().count()


# Invented documents: whole ones, and ones that a lenient parser would take.
WHOLE = ['{"a": 1, "b": 1.0, "c": "x"}', '{"a": 1e2}', "null", "[1, 2]", '"text"', "{}"]
BROKEN = ["{'a': 1}", '{"a": 1} x', '{"a": 1}, {"a": 2}', "", "1],[2", '"a","end"', '{"a": 1', None]


def test_only_whole_documents_are_json(spark):
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(WHOLE + BROKEN)], "n int, text string")
    good, bad = shred_json(rows, "text", {"a": ("$.a", "double")}, keep=["n"])
    assert sorted(row.n for row in good.collect()) == list(range(len(WHOLE)))
    assert sorted(row.n for row in bad.collect()) == list(range(len(WHOLE), len(WHOLE) + len(BROKEN)))
    found = {row.n: row.a for row in rows.select("n", json_struct(F.col("text"), "a INT").a.alias("a")).collect()}
    assert found[0] == 1 and all(found[n] is None for n in range(len(WHOLE), len(WHOLE) + len(BROKEN)))


def test_numbers_with_a_point_are_decimal(spark):
    rows = spark.createDataFrame([(text,) for text in WHOLE + BROKEN], "text string")
    found = {(row["key"], row.json_type): row.docs for row in profile_json(rows, "text").collect()}
    wanted = {}
    for text in WHOLE:
        document = json.loads(text)
        for key, value in document.items() if isinstance(document, dict) else ():
            kind = {int: "integer", float: "decimal", str: "string"}[type(value)]
            wanted[key, kind] = wanted.get((key, kind), 0) + 1
    assert found == wanted


def test_epoch_milliseconds_of_any_length(spark):
    texts = {"1770000000000": True, "0001770000000000": True, "1770000000000000": True, "1770000000000\n": False, "9" * 30: False}
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row.text: row.ok for row in rows.select("text", messages.event_time(F.col("text")).isNotNull().alias("ok")).collect()} == texts


def test_a_value_with_most_rows_is_written_by_several_tasks(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").otherwise("cold").alias("part"))
    tasks = layout_files(rows, 16, by=["part"], split=4).select("part", F.spark_partition_id().alias("task")).where("part = 'hot'").distinct().count()
    assert 1 < tasks <= 4
