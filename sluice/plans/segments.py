"""Audience segment jobs: bitmap indexes, Bloom filters and membership joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.bits import bucket_of
from sluice.operators import bitmap, bloom
from sluice.operators.cell_store import CELL, CellStore
from sluice.plans.common import utc
from sluice.session import load_table, run_folder

SEGMENT = "segment"
# Adds before this moment form the first index; later adds update it.
UPDATE_MOMENT = (2026, 2, 9)
INDEX_CELLS = 64  # parts of a stored bitmap index


def _adds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "segment_members").where(F.col("op") == "add")


def _index_of(spark: SparkSession, tables_dir: str, segment: str | None = None) -> DataFrame:
    adds = _adds(spark, tables_dir)
    if segment is not None:
        adds = adds.where(F.col(SEGMENT) == segment)
    return bitmap.build_bitmap_index(adds, "member_id", [SEGMENT])


def build_bitmap_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the exact bitmap index of member ids per segment and read it back."""
    run = run_folder(spark, "build_bitmap_index")
    _index_of(spark, tables_dir).write.parquet(f"{run}/index")
    return spark.read.parquet(f"{run}/index").select(SEGMENT, "bucket", "bitmap", "members")


def bitmap_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expand the segment bitmap index to one row per member id."""
    return bitmap.bitmap_members(_index_of(spark, tables_dir), [SEGMENT])


def bitmap_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every ``remove`` row's id from the index of ``add`` rows."""
    members = load_table(spark, tables_dir, "segment_members")
    removals = members.where(F.col("op") == "remove").select(SEGMENT, "member_id")
    index = bitmap.bitmap_remove(_index_of(spark, tables_dir), removals, "member_id", [SEGMENT])
    return bitmap.bitmap_members(index, [SEGMENT])


def segment_current_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members from the add/remove history: the latest change wins,
    and a remove wins a tie with an add."""
    rows = load_table(spark, tables_dir, "segment_members").where(F.col("member_id").isNotNull())
    last = rows.groupBy(SEGMENT, "member_id").agg(
        F.max_by("op", F.struct("ts", (F.col("op") == "remove").alias("_rm"))).alias("op"))
    return last.where(F.col("op") == "add").select(SEGMENT, "member_id")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "request_log").select("request_id", "user_id")


def bitmap_semi_join(spark: SparkSession, tables_dir: str, segment: str = "vip") -> DataFrame:
    """Requests whose user is in ``segment``, tested against its bitmap index."""
    return bitmap.bitmap_semi_join(_requests(spark, tables_dir), _index_of(spark, tables_dir, segment), "user_id")


def bitmap_anti_join(spark: SparkSession, tables_dir: str, segment: str = "vip") -> DataFrame:
    """Requests whose user is not in ``segment`` (null users included)."""
    return bitmap.bitmap_semi_join(_requests(spark, tables_dir), _index_of(spark, tables_dir, segment), "user_id",
                                   anti=True)


def segment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared members of every pair of segments that share any."""
    return bitmap.bitmap_overlap(_index_of(spark, tables_dir), SEGMENT)


def bitmap_index_update(spark: SparkSession, tables_dir: str, moment=UPDATE_MOMENT) -> DataFrame:
    """Store the index of early adds, then OR in the later adds in place.

    The stored index lies in cells of several buckets; only the cells that later adds touch are rewritten.
    """
    run = run_folder(spark, "bitmap_index_update")
    index = CellStore(spark, f"{run}/index", "segment STRING, bucket BIGINT, bitmap BINARY, members BIGINT")
    adds = _adds(spark, tables_dir)
    cell = F.pmod(F.xxhash64("bucket"), F.lit(INDEX_CELLS)).alias(CELL)
    index.replace(bitmap.build_bitmap_index(adds.where(F.col("ts") < utc(*moment)), "member_id", [SEGMENT]).select("*", cell))
    later = adds.where((F.col("ts") >= utc(*moment)) & F.col("member_id").isNotNull())
    touched = [row[0] for row in later.select(bucket_of(F.col("member_id")).alias("bucket")).select(cell).distinct().collect()]
    index.replace(bitmap.bitmap_add(index.read(touched), later, "member_id", [SEGMENT]).select("*", cell))
    return index.read().select(SEGMENT, "bucket", "bitmap", "members")


def _stored_bloom(spark: SparkSession, tables_dir: str, name: str, segment: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The Bloom filters of all segments, or of one, stored and read back."""
    run, adds = run_folder(spark, name), _adds(spark, tables_dir)
    if segment is not None:
        adds = adds.where(F.col(SEGMENT) == segment)
    sizes, blocks = bloom.build_bloom_index(adds, "member_id", [SEGMENT], fpp=0.01)
    sizes.write.parquet(f"{run}/sizes")
    blocks.write.parquet(f"{run}/blocks")
    return spark.read.parquet(f"{run}/sizes"), spark.read.parquet(f"{run}/blocks")


def build_bloom_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a Bloom filter per segment sized for 1% false positives."""
    sizes, blocks = _stored_bloom(spark, tables_dir, "build_bloom_filter")
    flat = bloom.filter_bytes(sizes, blocks, [SEGMENT])
    return sizes.join(flat, SEGMENT).select(SEGMENT, F.col("members").cast("long"), "num_bits", "num_hashes", "filter")


def bloom_prefilter(spark: SparkSession, tables_dir: str, segment: str = "vip") -> DataFrame:
    """Requests whose user might be in ``segment`` by its stored Bloom filter."""
    sizes, blocks = _stored_bloom(spark, tables_dir, "bloom_prefilter", segment)
    return bloom.bloom_semi_join(_requests(spark, tables_dir), sizes, blocks, "user_id")


def bloom_verified_join(spark: SparkSession, tables_dir: str, segment: str = "vip") -> DataFrame:
    """Bloom-pruned requests verified exactly against the segment's ids."""
    pruned = bloom_prefilter(spark, tables_dir, segment)
    exact = _adds(spark, tables_dir).where(F.col(SEGMENT) == segment).select(
        F.col("member_id").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
    return pruned.join(exact, "user_id", "left_semi").select("request_id", "user_id")




# Reference SQL (DuckDB, tables as views under their names).
CURRENT_SEGMENT_MEMBERS_SQL = """
SELECT segment, member_id FROM (
  SELECT segment, member_id, op,
         row_number() OVER (PARTITION BY segment, member_id ORDER BY ts DESC, (op = 'remove') DESC) AS rn
  FROM segment_members WHERE member_id IS NOT NULL) WHERE rn = 1 AND op = 'add'
"""

DISTINCT_SEGMENT_ADDS_SQL = """
SELECT DISTINCT segment, member_id FROM segment_members WHERE op = 'add' AND member_id IS NOT NULL
"""

VIP_REQUESTS_SQL = """
SELECT request_id, user_id FROM request_log
WHERE user_id IN (SELECT member_id FROM segment_members
                  WHERE segment = 'vip' AND op = 'add' AND member_id IS NOT NULL)
"""

NON_VIP_REQUESTS_SQL = """
SELECT request_id, user_id FROM request_log
WHERE user_id IS NULL OR user_id NOT IN (SELECT member_id FROM segment_members
                                         WHERE segment = 'vip' AND op = 'add' AND member_id IS NOT NULL)
"""
