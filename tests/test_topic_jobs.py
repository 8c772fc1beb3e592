"""Whole results of the topic and message jobs against plain Python readings of the same tables."""

import base64
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sluice.plans import ingest, messages, sharding, topics
from sluice.session import unique_table_name
from sluice.sources.transport import FileTransport, resume_topic, saved_offsets
from sluice.streaming.runner import AVAILABLE_NOW
from sluice.streaming.sinks import create_table
from tests.test_sharding import ref_owner


def read(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def records(data_root):
    return read(os.path.join(data_root, "odd"), "topic_records")


def text(data):
    return None if data is None else data.decode("utf-8", "replace")


def fields(value):
    """The comma-separated fields without trailing empty ones; none for a null or empty value."""
    found = (value or "").split(",")
    while found and found[-1] == "":
        found.pop()
    return found


def profile(record):
    """(user, age) of a JSON profile, or null."""
    try:
        found = json.loads(text(record["value"]) or "")
    except ValueError:
        return None
    if not isinstance(found, dict) or found.get("user") is None:
        return None
    user, age = found["user"], found.get("age")
    return user if isinstance(user, str) else json.dumps(user, separators=(",", ":")), age if type(age) is int and abs(age) < 1 << 31 else None


def rows(frame):
    """The frame's rows with how often each occurs, so that a lost, doubled or changed row shows."""
    return Counter(tuple(bytes(value) if isinstance(value, bytearray) else value for value in row) for row in frame.collect())


def test_delimited_ingest(spark, odd, records):
    good = [fields(text(r["value"])) for r in records if r["topic"] == "in"]
    want = Counter((found[0], found[1], found[2] or None) for found in good if len(found) >= 3)
    assert rows(ingest.delimited_topic_to_parquet(spark, odd)) == want


def test_relays(spark, odd, records):
    first = [r for r in records if r["topic"] == "topic1"]
    assert rows(topics.topic_record_relay(spark, odd)) == Counter((r["key"], r["value"]) for r in first)
    assert rows(topics.topic_console_preview(spark, odd)) == Counter((text(r["key"]), text(r["value"])) for r in first)
    assert rows(topics.topic_value_relay(spark, odd)) == Counter((None, r["value"]) for r in records if r["topic"] == "in")
    encoded = Counter((text(r["key"]), None if r["value"] is None else base64.b64encode(r["value"]).decode()) for r in first)
    assert rows(topics.relay_values_as_base64(spark, odd)) == encoded


def test_union_and_validation(spark, odd, records):
    both = [r for r in records if r["topic"] in ("topic1", "topic2")]
    line = lambda r: (r["topic"], r["partition"], r["offset"], text(r["key"]), text(r["value"]))
    assert rows(topics.topic_union_foreach(spark, odd)) == Counter(map(line, both))
    valid = [r for r in both if (profile(r) if r["topic"] == "topic1" else len(fields(text(r["value"]))) >= 3)]
    assert rows(topics.route_topic_validation(spark, odd)) == Counter(map(line, valid))


def test_offsets(spark, odd, records):
    spans = {}
    for r in records:
        spans.setdefault((r["topic"], r["partition"]), []).append(r["offset"])
    assert rows(topics.offset_audit_ledger(spark, odd)) == Counter((*key, min(found), max(found) + 1, len(found)) for key, found in spans.items())
    commits = {}
    for c in read(odd, "offset_commits"):
        if (c["group_id"], c["topic"]) == ("ingest-files", "in"):
            commits[c["partition"]] = max(commits.get(c["partition"], (c["committed_at"], -1)), (c["committed_at"], c["until_offset"]))
    want = Counter((r["topic"], r["partition"], r["offset"], r["key"], r["value"]) for r in records
                   if r["topic"] == "in" and r["partition"] in commits and r["offset"] >= commits[r["partition"]][1])
    assert rows(topics.resume_from_commits(spark, odd)) == want


def test_latest_profiles(spark, odd, records):
    latest = {}
    for r in records:
        if r["topic"] == "topic1" and profile(r):
            user, age = profile(r)
            order = r["timestamp"], r["partition"], r["offset"]
            if user not in latest or order > latest[user][0]:
                latest[user] = order, age
    found = {row.user: (row.timestamp.timestamp(), row.age) for row in topics.latest_user_profile(spark, odd).collect()}
    assert found == {user: (order[0].timestamp(), age) for user, (order, age) in latest.items()}


def test_messages_reach_every_sink_and_route(spark, odd):
    sent = read(odd, "mq_messages")
    routed = Counter((f"{m['topic']}.{m['tag'] or 'untagged'}", m["msg_id"], m["content"]) for m in sent)
    assert rows(messages.route_messages_by_tag(spark, odd)) == routed
    plain = lambda headers: None if headers is None else tuple(sorted(dict(headers).items()))
    found = Counter((r.sink, r.msg_id, r.topic, r.tag, plain(r.headers), None if r.content is None else bytes(r.content))
                    for r in messages.fan_out_messages(spark, odd).collect())
    assert found == Counter((sink, m["msg_id"], m["topic"], m["tag"], plain(m["headers"]), m["content"]) for m in sent for sink in ("files", "table"))


def test_ring_reports(spark, odd, records):
    rings = {}
    for node in read(odd, "ring_nodes"):
        rings.setdefault(node["ring"], {})[node["host"]] = node["virtual_nodes"]
    keyed = Counter(text(r["key"]) for r in records if r["key"] is not None)
    now, after = ({key: ref_owner(rings[ring], key) for key in keyed} for ring in ("current", "next"))
    moved, load = {}, {host: [0, 0] for host in rings["current"]}
    for key, n in keyed.items():
        for held in (moved.setdefault((now[key], after[key]), [0, 0]), load[now[key]]):
            held[0] += n
            held[1] += 1
    assert rows(sharding.plan_rebalance(spark, odd).select("from_host", "to_host", "records", "keys")) == \
        Counter((*hosts, *held) for hosts, held in moved.items() if hosts[0] != hosts[1])
    found = {r.host: (r.virtual_nodes, r.records, r["keys"], round(r.share, 9)) for r in sharding.shard_load_report(spark, odd).collect()}
    assert found == {host: (rings["current"][host], n, keys, round(n / sum(keyed.values()), 9)) for host, (n, keys) in load.items()}


def test_resuming_names_every_partition(spark):
    class Source:
        def stream(self, spark, topics, starting, checkpoint):
            return starting

    commits = spark.createDataFrame([("g", "in", 2, 70, 1), ("g", "in", 2, 90, 2), ("other", "in", 0, 5, 1)],
                                    "group_id string, topic string, partition int, until_offset long, committed_at int")
    assert resume_topic(spark, Source(), ["in", "new"], commits, "g") == {"in": {0: -1, 1: -1, 2: 90}, "new": {}}
    assert resume_topic(spark, Source(), ["in", "new"], commits, "g", partitions={"in": 4, "new": 1}) == {
        "in": {0: -1, 1: -1, 2: 90, 3: -1}, "new": {0: -1}}


def test_a_restart_keeps_its_start_offsets(spark, tmp_path):
    log, checkpoint = FileTransport(str(tmp_path / "topics")), str(tmp_path / "checkpoint")
    sent = spark.range(3).select(F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.current_timestamp().alias("timestamp"), F.lit(1).alias("timestampType"))
    log.publish(sent, topic="t")
    log.stream(spark, "t", checkpoint=checkpoint)
    first = saved_offsets(spark, f"{checkpoint}/starting_offsets")
    log.publish(sent, topic="t")
    log.stream(spark, "t", checkpoint=checkpoint)
    assert first and saved_offsets(spark, f"{checkpoint}/starting_offsets") == first
    assert saved_offsets(spark, str(tmp_path / "none")) == {}


def test_many_tasks_write_the_parts_of_a_batch_read_from_one_file(spark, tmp_path):
    log, run, table = FileTransport(str(tmp_path / "topics")), str(tmp_path / "run"), unique_table_name("parts")
    made_up = spark.range(40).select(F.concat_ws(",", "id", F.lit("name"), F.concat(F.lit("p"), "id")).cast("binary").alias("value"))
    log.publish(made_up, topic="t", files=1)
    create_table(spark, table, "id INT, name STRING, part STRING, batch_id BIGINT", ["part", "batch_id"], location=f"{run}/table")
    ingest.delimited_to_table_program(spark, log, "t", table, run, replay_safe=True, trigger=AVAILABLE_NOW)
    rows = spark.table(table).select("id", "part", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1).alias("task")).collect()
    assert sorted((row.id, row.part) for row in rows) == [(n, f"p{n}") for n in range(40)]
    assert len({row.task for row in rows}) > 8
