"""Weighted consistent-hash sharding: ring tokens, key assignment, rebalance.

A ring is ``(host, virtual_nodes)``; host ``h`` with ``v`` virtual nodes owns
tokens ``ring_hash(h + '&&VN' + i)`` for ``i`` in ``0..v-1``.  When tokens
collide, the host name that sorts last keeps the token.  A key goes to the
owner of the smallest token at or above its hash; past the last token it
wraps to the first (``wrap=True``) or stays on the last (``wrap=False``).

The lookup is an as-of join done as an equi-join: each token interval is
expanded to the coarse hash buckets (``hash >> 20``, 4,096 over the int
range) it covers, keys join on their bucket and then test the interval.  The
interval table is bounded by tokens plus buckets, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.ringhash import ring_hash

COARSE_SHIFT = 20
INT_MIN = -(1 << 31)
INT_MAX = (1 << 31) - 1
# A ring larger than this many tokens is joined without broadcast.
BROADCAST_TOKENS = 1_000_000


def ring_members(nodes: DataFrame, ring: str | None = None) -> DataFrame:
    """Distinct ``(ring, host, virtual_nodes)``: a host listed twice counts once."""
    rows = nodes if ring is None else nodes.where(F.col("ring") == ring)
    return rows.groupBy("ring", "host").agg(F.max("virtual_nodes").alias("virtual_nodes"))


def ring_tokens(nodes: DataFrame) -> DataFrame:
    """``(ring, vnode, host, token, owner)`` for every virtual node."""
    members = ring_members(nodes)
    vnodes = members.select("ring", "host", F.explode(F.sequence(F.lit(0), F.col("virtual_nodes") - 1)).alias("i"))
    tokens = vnodes.select("ring", F.concat(F.col("host"), F.lit("&&VN"), F.col("i").cast("string")).alias("vnode"),
                           "host").withColumn("token", ring_hash(F.col("vnode")))
    owner = F.max("host").over(Window.partitionBy("ring", "token"))
    return tokens.withColumn("owner", owner)


def token_intervals(tokens: DataFrame, wrap: bool = True) -> DataFrame:
    """``(ring, lo, hi, owner)``: hashes in ``[lo, hi]`` belong to ``owner``."""
    owned = tokens.groupBy("ring", "token").agg(F.max("host").alias("owner"))
    w = Window.partitionBy("ring").orderBy("token")
    ordered = owned.withColumn("_prev", F.lag("token").over(w))
    inner = ordered.select("ring", F.coalesce(F.col("_prev").cast("long") + 1, F.lit(INT_MIN)).alias("lo"),
                           F.col("token").cast("long").alias("hi"), "owner")
    ends = owned.groupBy("ring").agg(F.min_by("owner", "token").alias("_first_owner"),
                                     F.max_by("owner", "token").alias("_last_owner"),
                                     F.max("token").alias("_max"))
    tail = ends.select("ring", (F.col("_max").cast("long") + 1).alias("lo"), F.lit(INT_MAX).cast("long").alias("hi"),
                       F.col("_first_owner" if wrap else "_last_owner").alias("owner")).where(F.col("lo") <= F.col("hi"))
    return inner.unionByName(tail)


def _bucketed(intervals: DataFrame) -> DataFrame:
    return intervals.select("*", F.explode(F.sequence(F.shiftright("lo", COARSE_SHIFT),
                                                      F.shiftright("hi", COARSE_SHIFT))).alias("_cb"))


def assign_shards(keys: DataFrame, key: str, nodes: DataFrame, ring: str, wrap: bool = True,
                  host: str = "host") -> DataFrame:
    """Add ``key_hash`` and the owning ``host`` on ``ring`` to every row."""
    intervals = token_intervals(ring_tokens(nodes.where(F.col("ring") == ring)), wrap).drop("ring")
    table = _bucketed(intervals)
    if table.count() <= BROADCAST_TOKENS:
        table = F.broadcast(table)
    hashed = keys.withColumn("key_hash", ring_hash(F.col(key)))
    probe = hashed.withColumn("_kb", F.shiftright(F.col("key_hash").cast("long"), COARSE_SHIFT))
    joined = probe.join(table, (probe["_kb"] == table["_cb"]) & (probe["key_hash"] >= table["lo"])
                        & (probe["key_hash"] <= table["hi"]), "left")
    return joined.select(*keys.columns, "key_hash", F.col("owner").alias(host))


def plan_rebalance(key_counts: DataFrame, key: str, nodes: DataFrame, before: str = "current",
                   after: str = "next", weight: str = "records") -> DataFrame:
    """Rows and keys that move between each pair of hosts from ``before`` to ``after``.

    ``key_counts`` has one row per distinct key with its row count; both rings are
    looked up on the same rows.
    """
    old = assign_shards(key_counts, key, nodes, before, host="from_host").drop("key_hash")
    moved = assign_shards(old, key, nodes, after, host="to_host").where(F.col("from_host") != F.col("to_host"))
    return moved.groupBy("from_host", "to_host").agg(
        F.sum(weight).cast("long").alias("records"), F.count(F.lit(1)).alias("keys"))


def shard_load(key_counts: DataFrame, key: str, nodes: DataFrame, ring: str = "current",
               weight: str = "records") -> DataFrame:
    """Keys and rows owned by every host of ``ring`` (idle hosts included)."""
    owned = assign_shards(key_counts, key, nodes, ring)
    per_host = owned.groupBy("host").agg(F.count(F.lit(1)).alias("keys"), F.sum(weight).cast("long").alias("records"))
    total = key_counts.agg(F.sum(weight).alias("_total"))
    members = ring_members(nodes, ring).select("host", "virtual_nodes")
    out = members.join(per_host, "host", "left").withColumn("_one", F.lit(1)).join(
        F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return out.select("host", F.col("virtual_nodes").cast("int"),
                      F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
                      F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                      (F.coalesce("records", F.lit(0)) / F.col("_total")).alias("share"))
