"""Batch reports over topic records and consumer commits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.records import utf8_text


def key_skew_top(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` heaviest keys of each topic with their share of the topic.

    Counting is a partial aggregation, so the hottest key is combined
    map-side; the ranking window then sees one row per (topic, key).
    """
    per_key = records.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    keyed = per_key.where(F.col("key").isNotNull())
    ranked = keyed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))))
    top = ranked.where(F.col("rank") <= n).join(F.broadcast(totals), "topic")
    return top.select("topic", F.col("rank").cast("int"), utf8_text("key").alias("key"),
                      F.col("records").cast("long"), (F.col("records") / F.col("_total")).alias("share"))


def end_offsets(records: DataFrame) -> DataFrame:
    """``(topic, partition, end_offset)``: the next offset of each partition."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and topic partition: current commit, end offset and lag.

    The current commit is the latest ``committed_at`` (then the larger
    offset).  ``past_end`` flags commits beyond the partition's end.
    """
    current = commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("until_offset", F.struct("committed_at", "until_offset")).alias("committed_offset"))
    ends = end_offsets(records)
    lag = F.col("end_offset") - F.col("committed_offset")
    return current.join(ends, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed_offset", "end_offset",
        lag.alias("lag"), F.when(F.col("end_offset").isNotNull(), lag < 0).alias("past_end"))
