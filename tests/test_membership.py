import math
import random

from pyspark.sql import functions as F

from sluice.operators import bitmap, bloom
from sluice.plans import segments


def _ids(spark, ids, segment="s"):
    return spark.createDataFrame([(segment, i) for i in ids], "segment STRING, member_id BIGINT")


def test_bitmap_layout_of_first_hundred_ids(spark):
    index = bitmap.build_bitmap_index(_ids(spark, range(100)), "member_id", ["segment"]).collect()
    assert len(index) == 1
    raw = bytes(index[0]["bitmap"])
    assert len(raw) == 4096 and raw[:13] == b"\xff" * 12 + b"\x0f" and set(raw[13:]) == {0}
    assert index[0]["members"] == 100 and index[0]["bucket"] == 0


def test_edge_ids_round_trip(spark):
    ids = [-1, 0, 32767, 32768, 32768, None, 1 << 40, -(1 << 40) - 3]
    index = bitmap.build_bitmap_index(_ids(spark, ids), "member_id", ["segment"])
    assert index.count() == 5
    members = sorted(r["member_id"] for r in bitmap.bitmap_members(index, ["segment"]).collect())
    assert members == sorted({i for i in ids if i is not None})


def test_remove_rewrites_only_touched_buckets(spark):
    index = bitmap.build_bitmap_index(_ids(spark, [1, 2, 40000, 1 << 33]), "member_id", ["segment"])
    removed = bitmap.bitmap_remove(index, _ids(spark, [2, 40000, 77777777]), "member_id", ["segment"])
    assert sorted(r["member_id"] for r in bitmap.bitmap_members(removed, ["segment"]).collect()) == [1, 1 << 33]
    assert sorted(r["bucket"] for r in removed.collect()) == [0, (1 << 33) >> 15]


def test_semi_and_anti_join_agree_with_sets(spark):
    members = [3, 5, 70000, -8]
    index = bitmap.build_bitmap_index(_ids(spark, members), "member_id")
    probe = spark.createDataFrame([(i, u) for i, u in enumerate([3, 4, 70000, None, -8, 5, 5])],
                                  "request_id BIGINT, user_id BIGINT")
    semi = sorted(r["request_id"] for r in bitmap.bitmap_semi_join(probe, index, "user_id").collect())
    anti = sorted(r["request_id"] for r in bitmap.bitmap_semi_join(probe, index, "user_id", anti=True).collect())
    assert semi == [0, 2, 4, 5, 6] and anti == [1, 3]


def test_add_equals_full_build(spark):
    first = bitmap.build_bitmap_index(_ids(spark, range(0, 50000, 7)), "member_id", ["segment"])
    added = bitmap.bitmap_add(first, _ids(spark, range(3, 90000, 11)), "member_id", ["segment"])
    full = bitmap.build_bitmap_index(_ids(spark, list(range(0, 50000, 7)) + list(range(3, 90000, 11))),
                                     "member_id", ["segment"])
    def as_set(df):
        return {(r["bucket"], bytes(r["bitmap"]), r["members"]) for r in df.collect()}

    assert as_set(added) == as_set(full)


def test_overlap_counts(spark):
    df = _ids(spark, [1, 2, 3, 40000], "a").unionByName(_ids(spark, [2, 3, 40000, 9], "b")).unionByName(
        _ids(spark, [100], "c"))
    index = bitmap.build_bitmap_index(df, "member_id", ["segment"])
    rows = {(r["segment_a"], r["segment_b"]): (r["shared"], r["a_members"], r["b_members"])
            for r in bitmap.bitmap_overlap(index).collect()}
    assert rows == {("a", "b"): (3, 4, 4)}


def test_bloom_sizing_and_error_rate(spark):
    n = spark.createDataFrame([(1500,)], "n BIGINT")
    m = n.select(bloom.num_bits(F.col("n"), 0.01).alias("m")).first()["m"]
    assert m == 14378
    assert n.select(bloom.num_hashes(F.lit(m), F.col("n"))).first()[0] == 7
    rng = random.Random(7)
    members = rng.sample(range(1, 1 << 40), 1500)
    sizes, buckets = bloom.build_bloom_index(_ids(spark, members), "member_id", ["segment"])
    absent = [x for x in rng.sample(range(1, 1 << 40), 20000) if x not in set(members)]
    probe = spark.createDataFrame([(i, u) for i, u in enumerate(members + absent)], "request_id BIGINT, user_id BIGINT")
    passed = {r["user_id"] for r in bloom.bloom_semi_join(probe, sizes, buckets, "user_id").collect()}
    assert set(members) <= passed
    false_positive = len(passed - set(members)) / len(absent)
    assert false_positive <= 0.02
    flat = bloom.filter_bytes(sizes, buckets, ["segment"]).first()["filter"]
    assert len(flat) == math.ceil(m / 8)
    # the flat form holds the same bits: each block where its number says
    for row in buckets.collect():
        at = row.block * bloom.BLOCK_BYTES
        assert bytes(flat[at: at + bloom.BLOCK_BYTES]).ljust(bloom.BLOCK_BYTES, b"\0") == bytes(row.bits)


def test_bloom_error_rate_holds_for_small_and_large_filters(spark):
    for n in (1, 40, 430, 20000):
        keys = spark.range(n).select(F.xxhash64("id").alias("k"))
        others = spark.range(n, n + 40000).select(F.xxhash64("id").alias("k"))
        sizes, blocks = bloom.build_bloom_index(keys, "k")
        assert bloom.bloom_semi_join(keys, sizes, blocks, "k").count() == n
        assert bloom.bloom_semi_join(others, sizes, blocks, "k").count() <= 0.02 * 40000


def test_updated_index_equals_a_full_build(spark, odd):
    want = {(r.segment, r.bucket): (bytes(r.bitmap), r.members) for r in segments.build_bitmap_index(spark, odd).collect()}
    found = segments.bitmap_index_update(spark, odd).collect()
    assert {(r.segment, r.bucket): (bytes(r.bitmap), r.members) for r in found} == want and len(found) == len(want)


def test_prefilter_keeps_members_and_few_others(spark, odd):
    exact = {r.request_id for r in segments.bitmap_semi_join(spark, odd).collect()}
    passed = {r.request_id for r in segments.bloom_prefilter(spark, odd).collect()}
    assert exact <= passed
    assert {r.request_id for r in segments.bloom_verified_join(spark, odd).collect()} == exact
