import bisect
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sluice.functions.ringhash import ring_hash
from sluice.operators import sharding

M = 0xFFFFFFFF


def ref_hash(s: str) -> int:
    h = 2166136261
    b = s.encode("utf-16-be")
    for i in range(0, len(b), 2):
        h = ((h ^ ((b[i] << 8) | b[i + 1])) * 16777619) & M

    def signed(x):
        return x - (1 << 32) if x >= (1 << 31) else x

    h = (h + (h << 13)) & M
    h ^= (signed(h) >> 7) & M
    h = (h + (h << 3)) & M
    h ^= (signed(h) >> 17) & M
    h = (h + (h << 5)) & M
    v = signed(h)
    return v if v >= 0 or v == -(1 << 31) else -v


def ref_owner(nodes, key, wrap=True):
    tokens = {}
    for host, v in nodes.items():
        for i in range(v):
            t = ref_hash(f"{host}&&VN{i}")
            tokens[t] = max(tokens.get(t, host), host)
    ordered = sorted(tokens)
    h = ref_hash(key)
    i = bisect.bisect_left(ordered, h)
    if i == len(ordered):
        i = 0 if wrap else len(ordered) - 1
    return tokens[ordered[i]]


def test_hash_matches_reference(spark):
    words = ["", "a", "127.0.0.1", "10.9.3.253", "192.168.10.1", "中文é", "😀x", "u00000042"]
    df = spark.createDataFrame([(w,) for w in words], "s STRING")
    assert {r["s"]: r["h"] for r in df.select("s", ring_hash(F.col("s")).alias("h")).collect()} == \
        {w: ref_hash(w) for w in words}


def test_ring_of_four_hosts_has_45_tokens(spark):
    nodes = spark.createDataFrame([("r", "192.168.1.1", 5), ("r", "192.168.1.2", 10), ("r", "192.168.1.3", 20),
                                   ("r", "192.168.1.4", 10)], "ring STRING, host STRING, virtual_nodes INT")
    assert sharding.ring_tokens(nodes).count() == 45


def test_assignment_matches_brute_force(spark, small):
    ring = pq.read_table(os.path.join(small, "ring_nodes.parquet")).to_pylist()
    nodes_df = spark.read.parquet(os.path.join(small, "ring_nodes.parquet"))
    keys = sorted({r["key"].decode("utf-8", "replace") for r in
                   pq.read_table(os.path.join(small, "topic_records.parquet"), columns=["key"]).to_pylist()
                   if r["key"] is not None})
    keys_df = spark.createDataFrame([(k,) for k in keys], "key STRING")
    for ring_name in ("current", "next"):
        nodes = {r["host"]: r["virtual_nodes"] for r in ring if r["ring"] == ring_name}
        for wrap in (True, False):
            got = {r["key"]: r["host"] for r in sharding.assign_shards(keys_df, "key", nodes_df, ring_name, wrap).collect()}
            assert got == {k: ref_owner(nodes, k, wrap) for k in keys}
