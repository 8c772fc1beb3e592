"""Stored histories and keyed tables fed by several micro-batches, against a replay of the whole log."""

import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.cell_store import CellStore
from sluice.operators.keyed_store import KeyedStore
from sluice.operators.versions import VersionHistory


@pytest.fixture(scope="module")
def in_six_files(spark, data_root, tmp_path_factory):
    """The change log dealt out over six files, so that changes arrive long after later ones."""
    folder = str(tmp_path_factory.mktemp("late"))
    log = spark.read.parquet(os.path.join(data_root, "odd", "path_changes.parquet"))
    log.repartition(6).write.parquet(f"{folder}/path_changes.parquet")
    return folder


def plain_versions(folder, rows):
    """The versions, from the changes of each path in order."""
    by_path, found = {}, []
    for seq, path, op, data, ts in sorted({row[0]: row for row in rows}.values(), key=lambda row: row[0]):
        by_path.setdefault(path, []).append((seq, op, data, ts))
    for path, steps in by_path.items():
        for (seq, op, data, ts), (end, _, _, end_ts) in zip(steps, [*steps[1:], (None,) * 4]):
            if op != "delete":
                found.append((seq, path, data, ts, end, end_ts))
    return sorted(found, key=lambda row: row[0])


def change_rows(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "path_changes.parquet")).collect()
    return [(row.seq, row.path, row.op, row.data, row.ts) for row in rows]


def found_versions(frame):
    return [(row.from_seq, row.path, row.data, row.from_ts, row.to_seq, row.to_ts) for row in frame.orderBy("from_seq").collect()]


def test_history_takes_a_replayed_batch_and_a_hot_path(spark, tmp_path):
    rows = [(f"/hot" if n % 3 else f"/p{n}", n, "delete" if n % 5 == 0 else "set", bytes([n % 250]), None) for n in range(400)]
    log = spark.createDataFrame(rows, "path STRING, seq BIGINT, op STRING, data BINARY, ts TIMESTAMP")
    history = VersionHistory(spark, str(tmp_path / "history"), span=64)
    for part in (log.where("seq % 2 = 1"), log.where("seq % 4 = 0"), log.where("seq % 2 = 1"), log.where("seq % 4 = 2")):
        history.add(part)
    want = plain_versions("", [(seq, path, op, data, ts) for path, seq, op, data, ts in rows])
    assert found_versions(history.versions()) == want
    # a history opened again goes on where it stood
    again = VersionHistory(spark, str(tmp_path / "history"), span=64)
    again.add(spark.createDataFrame([("/hot", 1000, "delete", None, None)], log.schema))
    assert again.versions().where("path = '/hot' and to_seq is null").count() == 0


def test_a_failed_replacement_changes_nothing(spark, tmp_path):
    store = CellStore(spark, str(tmp_path / "cells"), "n INT")
    assert store.read().collect() == []
    store.replace(spark.range(10).select(F.col("id").cast("int").alias("n"), F.col("id") % 3).toDF("n", "cell"))
    broken = store.read([1]).withColumn("n", F.when(F.col("n") == 7, F.raise_error("made to fail").cast("int")).otherwise(-1))
    with pytest.raises(Exception, match="made to fail"):
        store.replace(broken)
    assert sorted(row.n for row in store.read().collect()) == list(range(10))
    store.replace(store.read([1]).withColumn("n", -F.col("n")))
    assert sorted((row.cell, row.n) for row in store.read([1, 2]).collect()) == [(1, -7), (1, -4), (1, -1), (2, 2), (2, 5), (2, 8)]


def test_deleted_keys_stay_deleted(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "keyed"), "k STRING, seq INT, v INT, deleted BOOLEAN", ["k"], ["seq"], buckets=2)
    for rows in ([("a", 1, 1, False), ("b", 5, 5, True)], [("b", 2, 2, False), ("c", 1, 1, False)], [("a", 0, 0, False)]):
        store.merge(spark.createDataFrame(rows, "k STRING, seq INT, v INT, deleted BOOLEAN"))
    assert sorted(tuple(row) for row in store.current().collect()) == [("a", 1, 1), ("c", 1, 1)]
