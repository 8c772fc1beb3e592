"""The topic archive and its upkeep against plain counts over the record log."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators.topic_archive import TopicArchive, backfill, unlanded_or_doubled
from sluice.plans import topics

RECORD = ["topic", "partition", "offset"]


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "topic_records.parquet"))


def test_compaction_keeps_each_record_once_in_few_files(spark, log, tmp_path):
    log.repartition(5).write.parquet(str(tmp_path / "topic_records.parquet"))
    before, held = {}, {}
    for row in log.collect():
        day = row.topic, (row.timestamp.astimezone(dt.timezone.utc)).date()
        before[day] = before.get(day, 0) + 1
        held.setdefault(day, {})[row.partition, row.offset] = len(row.value or b"")
    found = topics.compact_topic_archive(spark, str(tmp_path), max_files_per_trigger=1).collect()
    assert {(row.topic, row.day): (row.rows_before, row.records, row.value_bytes, row.files) for row in found} == \
        {day: (before[day], len(records), sum(records.values()), 1) for day, records in held.items()}


def test_a_stopped_compaction_and_a_replayed_batch_change_nothing(spark, log, tmp_path):
    archive = TopicArchive(spark, str(tmp_path / "archive"))
    parts = log.randomSplit([1.0, 1.0], seed=3)
    for number, part in enumerate([*parts, parts[1]]):
        archive.append(part, min(number, 1))
    rows = archive.records().select(*log.columns)
    assert rows.exceptAll(log).isEmpty() and log.exceptAll(rows).isEmpty()
    stopped = archive.cells.read().withColumn("offset", F.when(F.rand(1) > 0.9, F.raise_error("made to fail").cast("long")).otherwise(0))
    with pytest.raises(Exception, match="made to fail"):
        archive.cells.replace(stopped)
    assert archive.records().count() == log.count()
    archive.compact()
    archive.compact()
    once = archive.records().select(*log.columns)
    assert once.exceptAll(log.distinct()).isEmpty() and log.distinct().exceptAll(once).isEmpty()


def test_backfill_loads_exactly_what_was_lost(spark, log, tmp_path):
    # made for the test: some offsets never landed, among them whole runs and the ends of partitions
    lost = (F.floor(F.col("offset") / 7) % 5 == 0) | (F.col("offset") % 11 == 0)
    path = str(tmp_path / "landed")
    log.dropDuplicates(RECORD).where(~lost).write.parquet(path)
    landed = {tuple(row) for row in spark.read.parquet(path).select(*RECORD).collect()}
    want, run = [], None
    for record in sorted({tuple(row) for row in log.select(*RECORD).collect()}):
        if record in landed:
            run = None
        elif run and run[:2] == list(record[:2]):
            run[3:] = record[2] + 1, run[4] + 1
        else:
            run = [*record[:2], record[2], record[2] + 1, 1]
            want.append(run)
    found = backfill(log, path, str(tmp_path / "first")).select("topic", "partition", "from_offset", "until_offset", "records")
    assert sorted(list(row) for row in found.collect()) == sorted(want)
    assert unlanded_or_doubled(log, spark.read.parquet(path)).isEmpty()
    assert backfill(log, path, str(tmp_path / "second")).isEmpty()
    after = spark.read.parquet(path).select(*log.columns)
    assert after.exceptAll(log.distinct()).isEmpty() and log.distinct().exceptAll(after).isEmpty()
