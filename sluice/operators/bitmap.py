"""Exact membership with bucketed bitmap indexes.

An index is a table ``(*by, bucket BIGINT, bitmap BINARY, members BIGINT)``:
one 4,096-byte bitmap per group and bucket of 32,768 ids that holds at least
one id.  Building is a partial aggregation (``bitmap_construct_agg``), adding
is ``bitmap_or_agg``, and membership tests join on the bucket, so no step
gathers a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.bits import BUCKET_BITS, bit_is_set, bucket_of, position_of, set_positions


def build_bitmap_index(df: DataFrame, id_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Build an exact id set per group; nulls are skipped, repeats change nothing."""
    ids = df.where(F.col(id_col).isNotNull()).select(
        *by, bucket_of(F.col(id_col)).alias("bucket"), position_of(F.col(id_col)).alias("_pos"))
    index = ids.groupBy(*by, "bucket").agg(F.bitmap_construct_agg("_pos").alias("bitmap"))
    return index.withColumn("members", F.bitmap_count("bitmap"))


def bitmap_add(index: DataFrame, more: DataFrame, id_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ids to an index: OR the new bucket bitmaps into the stored ones."""
    added = build_bitmap_index(more, id_col, by).select(*by, "bucket", "bitmap")
    merged = index.select(*by, "bucket", "bitmap").unionByName(added)
    out = merged.groupBy(*by, "bucket").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
    return out.withColumn("members", F.bitmap_count("bitmap"))


def bitmap_members(index: DataFrame, by: Sequence[str] = (), id_col: str = "member_id") -> DataFrame:
    """Expand an index to one row per member id."""
    pos = F.explode(set_positions(F.col("bitmap"))).alias("_pos")
    return index.select(*by, "bucket", pos).select(
        *by, (F.col("bucket") * F.lit(BUCKET_BITS) + F.col("_pos")).alias(id_col))


def _probe(df: DataFrame, id_col: str) -> DataFrame:
    return (df.withColumn("_bucket", bucket_of(F.col(id_col)))
            .withColumn("_pos", position_of(F.col(id_col))))


def bitmap_semi_join(df: DataFrame, index: DataFrame, id_col: str, anti: bool = False) -> DataFrame:
    """Keep rows whose id is (``anti``: is not) in a one-group index.

    The probe joins the index on the bucket; the index side has one row per
    bucket, and a hot id on the probe side is split by adaptive skew
    handling.  Null ids never match, so the anti join keeps them.
    """
    probe = _probe(df, id_col)
    idx = index.select(F.col("bucket").alias("_ibucket"), F.col("bitmap").alias("_bitmap"))
    joined = probe.join(idx, probe["_bucket"] == idx["_ibucket"], "left")
    hit = F.coalesce(bit_is_set(F.col("_bitmap"), F.col("_pos")), F.lit(False))
    kept = joined.where(~hit if anti else hit)
    return kept.select(*df.columns)


def bitmap_remove(index: DataFrame, ids: DataFrame, id_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Remove ids from an index; absent ids are ignored.

    Only buckets that a removal touches are expanded and rebuilt; the others
    pass through unchanged.  A bucket left empty disappears.
    """
    removals = ids.where(F.col(id_col).isNotNull()).select(*by, F.col(id_col))
    touched = removals.select(*by, bucket_of(F.col(id_col)).alias("bucket")).distinct()
    keys = [*by, "bucket"]
    untouched = index.join(touched, keys, "left_anti")
    affected = index.join(touched, keys, "left_semi")
    remaining = bitmap_members(affected, by, id_col).join(removals, [*by, id_col], "left_anti")
    rebuilt = build_bitmap_index(remaining, id_col, by)
    return untouched.select(*by, "bucket", "bitmap", "members").unionByName(rebuilt)


def bitmap_overlap(index: DataFrame, group: str = "segment") -> DataFrame:
    """Members shared by every pair of groups that share at least one.

    Pairs are formed per bucket between the groups present in it, and the
    intersection is counted with ``bitmap_and_agg``.
    """
    a = index.select(F.col(group).alias("segment_a"), "bucket", F.col("bitmap").alias("bitmap_a"))
    b = index.select(F.col(group).alias("segment_b"), F.col("bucket").alias("bucket_b"),
                     F.col("bitmap").alias("bitmap_b"))
    pairs = a.join(b, (a["bucket"] == b["bucket_b"]) & (a["segment_a"] < b["segment_b"]))
    stacked = pairs.select("segment_a", "segment_b", "bucket",
                           F.explode(F.array("bitmap_a", "bitmap_b")).alias("bitmap"))
    shared = (stacked.groupBy("segment_a", "segment_b", "bucket")
              .agg(F.bitmap_count(F.bitmap_and_agg("bitmap")).alias("_shared"))
              .groupBy("segment_a", "segment_b").agg(F.sum("_shared").cast("long").alias("shared"))
              .where(F.col("shared") > 0))
    sizes = index.groupBy(group).agg(F.sum("members").cast("long").alias("_n"))
    sa = sizes.select(F.col(group).alias("segment_a"), F.col("_n").alias("a_members"))
    sb = sizes.select(F.col(group).alias("segment_b"), F.col("_n").alias("b_members"))
    return shared.join(sa, "segment_a").join(sb, "segment_b").select(
        "segment_a", "segment_b", "shared", "a_members", "b_members")
