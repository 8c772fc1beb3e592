"""Consistent-hash sharding jobs over the record keys and the hash rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.records import utf8_text
from sluice.operators import sharding
from sluice.session import load_table


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "ring_nodes")


def _key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record rows per distinct non-null key text (copies included)."""
    records = load_table(spark, tables_dir, "topic_records").where(F.col("key").isNotNull())
    return records.groupBy(utf8_text("key").alias("key")).agg(F.count(F.lit(1)).alias("records"))


def ring_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Virtual-node tokens of both rings with the owner keeping each token."""
    return sharding.ring_tokens(_nodes(spark, tables_dir)).select("ring", "vnode", "host", "token", "owner")


def assign_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner on ring ``current`` of every distinct record key (wrapping)."""
    keys = _key_counts(spark, tables_dir).select("key")
    return sharding.assign_shards(keys, "key", _nodes(spark, tables_dir), "current").select("key", "key_hash", "host")


def assign_shards_reference_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner on ring ``current`` where hashes past the last token stay on it."""
    keys = _key_counts(spark, tables_dir).select("key")
    return sharding.assign_shards(keys, "key", _nodes(spark, tables_dir), "current", wrap=False).select(
        "key", "key_hash", "host")


def plan_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and keys moving between hosts when ``current`` becomes ``next``."""
    return sharding.plan_rebalance(_key_counts(spark, tables_dir), "key", _nodes(spark, tables_dir))


def shard_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, records and record share owned by each host of ring ``current``."""
    return sharding.shard_load(_key_counts(spark, tables_dir), "key", _nodes(spark, tables_dir))
