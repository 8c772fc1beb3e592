import datetime as dt
import json
import os

import pyarrow.parquet as pq

from sluice.operators.counters import RunningCounter
from sluice.plans import ingest, topics


def _expected_profiles(folder):
    rows = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    out = []
    for r in rows:
        if r["topic"] != "topic1":
            continue
        text = r["value"].decode("utf-8", "replace") if r["value"] is not None else None
        try:
            doc = json.loads(text) if text else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out.append((None, None))
            continue
        user = doc.get("user")
        age = doc.get("age")
        if isinstance(user, str):
            u = user
        elif user is None:
            u = None
        else:
            u = json.dumps(user, separators=(",", ":")) if not isinstance(user, bool) else str(user).lower()
        a = age if isinstance(age, int) and not isinstance(age, bool) and -(1 << 31) <= age < (1 << 31) else None
        out.append((u, a))
    return sorted(out, key=repr)


def test_json_ingest_matches_direct_parse(spark, small):
    got = sorted((tuple(r) for r in ingest.json_topic_to_orc(spark, small).collect()), key=repr)
    assert got == _expected_profiles(small)


def test_restart_gives_the_rows_of_one_run(spark, small):
    once = sorted((tuple(r) for r in ingest.json_topic_to_orc(spark, small).collect()), key=repr)
    restarted = sorted((tuple(r) for r in ingest.orc_ingest_restart(spark, small, files=4).collect()), key=repr)
    assert restarted == once


def test_table_replay_doubles_nothing(spark, small):
    by_name = sorted(tuple(r) for r in ingest.delimited_topic_to_table(spark, small).collect())
    replayed = sorted(tuple(r) for r in ingest.table_ingest_restart(spark, small, files=3).collect())
    assert replayed == by_name


def _plain_counts(folder):
    """(topic, partition, offset) -> key, before, after by counting each key's distinct records in order."""
    rows = pq.read_table(os.path.join(folder, "topic_records.parquet")).to_pylist()
    distinct = {(r["topic"], r["partition"], r["offset"]): r for r in rows if r["key"] is not None}
    counts, want = {}, {}
    for record, row in sorted(distinct.items(), key=lambda item: (item[1]["timestamp"], item[0])):
        before = counts.get(row["key"], 0)
        counts[row["key"]] = before + 1
        want[record] = (row["key"].decode("utf-8", "replace"), before, before + 1)
    return want


def test_running_counter_is_the_same_for_one_batch_and_for_six_with_late_records(spark, odd, tmp_path):
    # dealt out over six files, most records arrive after later ones
    spark.read.parquet(os.path.join(odd, "topic_records.parquet")).repartition(6).write.parquet(str(tmp_path / "topic_records.parquet"))
    want = _plain_counts(odd)
    for found in (topics.running_counter(spark, odd), topics.running_counter(spark, str(tmp_path), max_files_per_trigger=1, range_seconds=5 * 86400)):
        assert {(r["topic"], r["partition"], r["offset"]): (r["key"], r["before"], r["after"]) for r in found.collect()} == want


def test_counter_marks_late_records_and_takes_replays(spark, tmp_path):
    schema = "key BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    at = [dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour) for hour in range(100)]
    first = [(b"k", "t", 0, n, at[n]) for n in (0, 30, 60, 90)] + [(None, "t", 0, 5, at[5])]
    second = [(b"k", "t", 0, n, at[n]) for n in (99, 10, 60)] + [(b"new", "t", 0, 1, at[1])]
    counter = RunningCounter(spark, str(tmp_path / "counter"))
    for rows in (first, second, second):
        counter.add(spark.createDataFrame(rows, schema))
    found = [(bytes(r.key), r.offset, r.late, r.before) for r in counter.increments().orderBy("key", "timestamp").collect()]
    assert found == [(b"k", 0, False, 0), (b"k", 10, True, 1), (b"k", 30, False, 2), (b"k", 60, False, 3), (b"k", 90, False, 4), (b"k", 99, False, 5),
                     (b"new", 1, False, 0)]


def test_dedup_keeps_one_row_per_record(spark, odd):
    out = topics.dedup_redelivered_records(spark, odd)
    rows = pq.read_table(os.path.join(odd, "topic_records.parquet"), columns=["topic", "partition", "offset"]).to_pylist()
    assert out.count() == len({(r["topic"], r["partition"], r["offset"]) for r in rows})
    assert out.select("topic", "partition", "offset").distinct().count() == out.count()
