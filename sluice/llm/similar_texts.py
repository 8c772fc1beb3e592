"""Similarity join on word shingles with MinHash bands.

Two texts are linked if the sets of their five-word shingles have a Jaccard
similarity of at least 0.8.

* Equal texts are taken together first, so copies are compared only once.
* Every text gets several short MinHash signatures, its bands.  Texts that agree
  on a whole band are candidates.  A band is as long as the expected recall at
  the least similarity allows.
* Candidates that hang together are brought to one place, in blocks of bounded
  size where they are many, and compared exactly.  Only counts and one root per
  text leave a block, never a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fresh_name, small, stored
from sluice.llm.components import connected_components
from sluice.llm.utf8 import LOWER, utf8
from sluice.llm.word_ids import blocks
from sluice.session import load_table

SHINGLE = 5  # words
SIMILARITY = 0.8
TREES, LONGEST_PREFIX = 32, 12
RECALL = 0.995  # expected for pairs at the least similarity
HASHED_BYTES = 2 << 20  # of text at a time
BLOCK_SHINGLES = 500_000  # about as many shingles of candidates are compared with as many others

ODD = np.uint64(0x9E3779B97F4A7C15)
WORD = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])


def matched_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest signature prefix that still finds pairs of this similarity with the target recall."""
    for length in range(LONGEST_PREFIX, 1, -1):
        if 1 - (1 - similarity ** length) ** TREES >= recall:
            return length
    return 1


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * ODD
    return values ^ values >> np.uint64(29)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the texts' shingles, and where each text's begin and end.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in
    lower case.  A text of fewer than five words is one shingle; a text without
    words has none.
    """
    data, bounds = utf8(texts)
    data = LOWER[data]
    inside = WORD[data]
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    # a word's hash is a polynomial of its bytes
    origins = np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [len(data)]))))
    place = np.arange(len(data)) - origins
    longest = int(place[inside].max()) + 1
    powers = np.cumprod(np.full(longest, ODD))
    spelled = np.where(inside, (data.astype(np.uint64) + np.uint64(1)) * powers[np.minimum(place, longest - 1)], np.uint64(0))
    words = mixed(np.add.reduceat(spelled, starts))

    word_bounds = np.searchsorted(starts, bounds)
    counts = np.diff(word_bounds)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    ends = np.cumsum(sizes)
    first = np.arange(int(ends[-1])) + np.repeat(word_bounds[:-1] - (ends - sizes), sizes)
    last = np.repeat(word_bounds[1:], sizes)
    found = np.zeros(len(first), np.uint64)
    for step in range(SHINGLE):
        at = first + step
        found = mixed(found + np.where(at < last, words[np.minimum(at, len(words) - 1)], np.uint64(0)))
    return found, np.concatenate(([0], ends))


def forest_keys(texts: pa.Array, prefix: int) -> list[list[int] | None]:
    """For each text, one key per tree: the hash of its signature's prefix there; None for a text without words."""
    rng = np.random.default_rng(17)
    factors = rng.integers(0, 1 << 31, TREES * prefix, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, TREES * prefix, dtype=np.uint32)
    keys: list[list[int] | None] = []
    for block in blocks(texts, HASHED_BYTES):
        found, bounds = shingles(block)
        full = np.flatnonzero(np.diff(bounds))
        short, trees = (found >> np.uint64(32)).astype(np.uint32), np.zeros((len(full), TREES), np.uint64)
        if len(full):
            for number in range(TREES * prefix):
                least = np.minimum.reduceat(short * factors[number] + shifts[number], bounds[full])
                tree = number // prefix
                trees[:, tree] = mixed(trees[:, tree] + least + np.uint64(tree + 1))
        row = dict(zip(full.tolist(), trees.view(np.int64).tolist()))
        keys += [row.get(number) for number in range(len(block))]
    return keys


def compare(texts: pa.Array, sides: np.ndarray, across: bool) -> tuple[np.ndarray, np.ndarray]:
    """For every text, its number of links and the first text it is connected to.

    All texts are compared with each other, or only those of different
    ``sides`` if ``across``.  The shared shingles of a text with all others are
    counted through an inverted index.
    """
    found, bounds = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.lexsort((owner, found))
    found, owner = found[order], owner[order]
    kept = np.concatenate(([True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])))[: len(found)]
    found, owner = found[kept], owner[kept]
    new = np.concatenate(([True], found[1:] != found[:-1]))[: len(found)]
    begins = np.append(np.flatnonzero(new), len(found))
    shingle = np.cumsum(new) - 1
    sizes = np.bincount(owner, minlength=len(texts))
    mine = shingle[np.argsort(owner, kind="stable")]
    mine_bounds = np.concatenate(([0], np.cumsum(sizes)))

    links, roots = np.zeros(len(texts), np.int64), np.arange(len(texts))
    for text in range(len(texts)):
        own = mine[mine_bounds[text]: mine_bounds[text + 1]]
        spans = begins[own + 1] - begins[own]
        ends = np.cumsum(spans)
        holders = owner[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins[own] - (ends - spans), spans)]
        shared = np.bincount(holders, minlength=len(texts))
        linked = shared >= SIMILARITY * (sizes + sizes[text] - shared) - 1e-9
        linked[text] = False
        if across:
            linked &= sides != sides[text]
        near = np.flatnonzero(linked & (shared > 0))
        links[text] = len(near)
        later = near[near > text]
        if len(later):
            joined = np.unique(roots[np.append(later, text)])
            roots[np.isin(roots, joined)] = joined[0]
    return links, roots


def similarity_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    A class holds all documents that links and equal texts connect;
    ``class_id`` is the smallest id in it.  ``n_links`` counts the different texts that the
    document's text is linked with, ``n_copies`` the rows with its very text.
    Null texts and texts without words are similar to nothing and form classes
    of their own.  Ids may be null or repeated; a class of null ids only has a null ``class_id``.
    """
    prefix = matched_prefix()

    @F.arrow_udf("array<bigint>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array(forest_keys(texts, prefix), pa.list_(pa.int64()))

    row = F.monotonically_increasing_id()
    rows = docs.select(row.alias("row"), F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"), keys(F.col(text)).alias("trees"))
    same = F.when(F.col("trees").isNull(), F.col("row").cast("string")).otherwise(F.md5("text"))
    rows = stored(rows.withColumn("same", same), "signatures")

    texts = stored(rows.groupBy("same", "trees").agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")), "texts")
    linked = stored(links_of(texts, rows), "classes")
    named = small(linked.join(texts.select("node", "first_id"), "node").groupBy("root").agg(F.min("first_id").alias("class_id")))
    classes = linked.join(named, "root")
    known = texts.select("same", "node", "first_id", "n_copies").join(classes, "node", "left").select(
        "same", F.coalesce("class_id", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "n_copies")
    return rows.select("doc_id", "same").join(known, "same").drop("same")


def links_of(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The linked texts: ``node``, the ``root`` of its class and ``n_links``."""
    places = texts.select("node", F.explode("trees").alias("key"))
    shared = stored(places.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1").select("key", "head"), "shared-prefixes")
    near = connected_components(places.join(small(shared), "key").select(F.col("node").alias("a"), F.col("head").alias("b")))
    near = stored(near, "candidates")

    # large groups are cut into blocks, and every pair of blocks is compared on its own
    with_text = rows.select(F.col("row").alias("node"), "text").join(small(near), "node")
    volumes = near.join(rows.select(F.col("row").alias("node"), F.octet_length("text").alias("size")), "node") \
        .groupBy("root").agg(F.greatest(F.ceil(F.sum("size") / (6 * BLOCK_SHINGLES)), F.lit(1)).cast("int").alias("cuts"))
    cut = with_text.join(small(stored(volumes, "volumes")), "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1))).select(
        "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "text")

    def verify(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()
        nodes, own = group["node"].to_numpy(), group["own"].to_numpy()
        links, roots = compare(group["text"].chunk(0), own, group["low"][0] != group["high"][0])
        return pa.table({"node": nodes, "root": nodes[roots], "links": links})

    found = stored(pairs.groupBy("root", "low", "high").applyInArrow(verify, "node long, root long, links long"), "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return classes.join(counts, "node")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of every class of equal or similar texts, with its columns unchanged."""
    number = fresh_name("row")
    numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    classes = similarity_classes(numbered.select(F.col(number).alias("doc_id"), F.col(text).alias("text")))
    kept = stored(classes.where("doc_id = class_id").select(F.col("class_id").alias(number)), "kept")
    return numbered.join(small(kept), number, "left_semi").drop(number)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts that every document belongs to, with its numbers of links and copies."""
    return similarity_classes(load_table(spark, tables_dir, "documents"))
