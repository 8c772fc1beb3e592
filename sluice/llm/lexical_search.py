"""Ranked lexical search: the best documents for each query text, exactly.

``index_documents`` turns a table into blocks of documents, each with a
K2-treap over its grid of terms (rows) and documents (columns).  A cell of the
grid holds the term's impact in that document; the grid is cut into quarters
again and again, and every quarter that holds anything keeps its largest impact.
The tree is stored without pointers: four bits per quarter for the quarters in
it, and how far each maximum lies below that of the quarter around it.

``search`` follows the rows of a query's terms down all at once, document
range by document range, always through the range whose maxima promise the highest
score.  It ends when no range can reach the ``k`` best documents found, so
the result is exact.  Blocks are searched apart, and their best documents ranked together.

A document's score sums ``weight * impact`` over the query's distinct terms,
all in whole numbers: rare terms weigh more, and an impact grows with the
term's occurrences and shrinks with the document's length.  Equal scores rank by
ascending document id, null first.

Null and empty texts have no terms: such documents are never found and such
queries find nothing.  Rows with the same query id are one query with the terms
of all.  Rows with the same document id rank one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import small, stored
from sluice.llm.utf8 import utf8
from sluice.llm.word_ids import blocks
from sluice.session import load_table

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
IN_TERM = np.frombuffer(TERM_BYTES, np.uint8) != ord(" ")

BLOCK_BYTES = 8 << 20  # of text in a block of documents
BLOCK_DOCUMENTS = 1 << 14
QUERY_GROUP = 1000  # queries searched together
RANGES = 256  # document ranges followed at a time
NO_ID = -(1 << 63)  # stands for a null document id

INDEX_SCHEMA = "ids array<bigint>, terms array<binary>, counts array<int>, height int, quarters binary, gaps binary"
ONES = np.array([bin(n).count("1") for n in range(16)])


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers moved to the even places of 64-bit ones."""
    spread = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        spread = (spread | spread << np.uint64(shift)) & np.uint64(mask)
    return spread


def build_treap(rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> tuple[int, bytes, bytes]:
    """The height, quarter bits and maximum gaps of the grid's tree, level after level from the top."""
    keys = _spread(rows) << np.uint64(1) | _spread(columns)
    order = np.argsort(keys, kind="stable")
    keys, maxima = keys[order], impacts[order].astype(np.int64)
    height = max(int(rows.max()), int(columns.max()), 1).bit_length()
    quarters, gaps = [], []
    for _ in range(height):
        around = keys >> np.uint64(2)
        first = np.flatnonzero(np.diff(around, prepend=~around[:1]))
        outer = np.maximum.reduceat(maxima, first)
        quarters.append(np.bitwise_or.reduceat(np.left_shift(1, (keys & np.uint64(3)).astype(np.int64)), first).astype(np.uint8))
        gaps.append(np.repeat(outer, np.diff(first, append=len(keys))) - maxima)
        keys, maxima = around[first], outer
    gaps.append(-maxima)
    return height, np.concatenate(quarters[::-1]).tobytes(), np.concatenate(gaps[::-1]).astype("<i4").tobytes()


class Treap:
    """A stored tree, ready to be descended from level 0, the whole grid, to ``height``, its single cells.

    Each level ends with an empty quarter, which stands for all that hold nothing.
    """

    def __init__(self, height: int, quarters: bytes, gaps: bytes):
        quarters, gaps = np.frombuffer(quarters, np.uint8).astype(np.int64), np.frombuffer(gaps, "<i4").astype(np.int64)
        self.height, self.inside, self.first, self.maxima = height, [], [], [np.array([-gaps[0], 0])]
        gaps = gaps[1:]
        for _ in range(height):
            size = len(self.maxima[-1]) - 1
            here, quarters = quarters[:size], quarters[size:]
            held = ONES[here]
            self.inside.append(np.append(here, 0))
            self.first.append(np.append(np.cumsum(held) - held, 0))
            self.maxima.append(np.append(np.repeat(self.maxima[-1][:-1], held) - gaps[: held.sum()], 0))
            gaps = gaps[held.sum():]

    def halves(self, level: int, nodes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the quarters ``nodes`` (document ranges by terms), those of the next level that hold
        the terms' ``rows``: in the left half of every range, and in the right."""
        inside, first = self.inside[level][nodes], self.first[level][nodes]
        lower = (rows >> (self.height - level - 1) & 1) * 2
        found = []
        for quarter in (lower, lower + 1):
            node = first + ONES[inside & ((1 << quarter) - 1)]
            found.append(np.where(inside >> quarter & 1, node, len(self.maxima[level + 1]) - 1))
        return found[0], found[1]


def best_documents(treap: Treap, rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and scores of the ``k`` best documents for the terms in ``rows``, unordered; fewer if fewer score above 0."""
    best, scores, floor, turn = np.zeros(0, np.int64), np.zeros(0, np.int64), 1, count()
    top = int((treap.maxima[0][0] * weights).sum())
    waiting = [(-top, next(turn), 0, np.zeros(1, np.int64), np.zeros((1, len(rows)), np.int64))]
    while waiting and -waiting[0][0] >= floor:
        _, _, level, ranges, nodes = heappop(waiting)
        nodes = np.concatenate(treap.halves(level, nodes, rows))
        ranges = np.concatenate((ranges * 2, ranges * 2 + 1))
        promised = treap.maxima[level + 1][nodes] @ weights
        hopeful = np.flatnonzero(promised >= floor)
        if level + 1 < treap.height:
            hopeful = hopeful[np.argsort(-promised[hopeful], kind="stable")]
            for at in range(0, len(hopeful), RANGES):
                some = hopeful[at: at + RANGES]
                heappush(waiting, (-int(promised[some[0]]), next(turn), level + 1, ranges[some], nodes[some]))
            continue
        best, scores = np.concatenate((best, ranges[hopeful])), np.concatenate((scores, promised[hopeful]))
        if len(best) > k:
            kept = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[kept], scores[kept]
        if len(best) == k:
            floor = max(int(scores.min()), 1)
    return best, scores


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold terms, and how many terms they hold together."""
    for batch in batches:
        for texts in blocks(batch.column(0)):
            data, bounds = utf8(texts)
            inside = IN_TERM[data]
            begins = inside & ~np.append(False, inside[:-1])
            held = np.logical_or.reduceat(begins, bounds[:-1])
            yield pa.RecordBatch.from_pydict({"documents": [int(held.sum())], "terms": [int(begins.sum())]})


def index_documents(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The search index of a table, one row per block of documents, stored in the shared folder."""
    counts = docs.select(text_column).mapInArrow(count_terms, "documents long, terms long")
    documents, all_terms = counts.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def block_row(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(terms) for terms in texts])
        order = np.argsort(sizes, kind="stable")  # documents of like length, and so of like impacts, side by side
        column = np.empty_like(order)
        column[order] = np.arange(len(order))
        numbers = defaultdict(count().__next__)
        words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
        cells, occurrences = np.unique(words * len(sizes) + np.repeat(column, sizes), return_counts=True)
        words, column = np.divmod(cells, len(sizes))
        counts = np.bincount(words)
        common = np.argsort(-counts, kind="stable")  # and common terms beside common ones
        row = np.empty_like(common)
        row[common] = np.arange(len(common))
        length = 50 + 50 * sizes[order][column] * documents // all_terms
        height, quarters, gaps = build_treap(row[words], column, 1_000_000_000 * occurrences // (1000 * occurrences + 20 * length))
        terms = pa.array(numbers, pa.binary()).take(pa.array(common))
        return pa.RecordBatch.from_arrays(
            [pa.array([[ids[n] for n in order]], pa.list_(pa.int64())), pa.ListArray.from_arrays([0, len(terms)], terms),
             pa.array([counts[common]], pa.list_(pa.int32())), pa.array([height], pa.int32()),
             pa.array([quarters], pa.binary()), pa.array([gaps], pa.binary())],
            ["ids", "terms", "counts", "height", "quarters", "gaps"])

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                terms = text.as_buffer().to_pybytes().translate(TERM_BYTES).split()
                if terms:
                    ids.append(key)
                    texts.append(terms)
                    held += len(text.as_buffer())
                if held >= BLOCK_BYTES or len(ids) >= BLOCK_DOCUMENTS:
                    yield block_row(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield block_row(ids, texts)

    texts = docs.where(F.col(text_column).isNotNull()).select(F.col(id_column).cast("long"), F.col(text_column).cast("binary"))
    return stored(texts.mapInArrow(index_rows, INDEX_SCHEMA), "search-index", group_rows=1)


def weighted_queries(index: DataFrame, queries: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The distinct terms of every query that occur in the index, with their weights, in groups of queries."""
    words = F.regexp_extract_all(F.translate(text_column, UPPER, LOWER), F.lit(TERM_PATTERN), 0)
    asked = stored(queries.select(F.col(id_column).alias("query"), F.explode(words.cast("array<binary>")).alias("term")).distinct(), "query-terms")
    documents = index.agg(F.sum(F.size("ids"))).first()[0] or 0
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("held")).select(F.col("held.terms").alias("term"), "held.counts")
    wanted = small(stored(asked.select("term").distinct(), "terms"))
    frequency = held.join(wanted, "term", "left_semi").groupBy("term").agg(F.sum("counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    terms = asked.join(frequency, "term").groupBy("query").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    groups = -(-asked.select("query").distinct().count() // QUERY_GROUP) or 1
    return terms.groupBy(F.pmod(F.xxhash64("query"), F.lit(groups))).agg(F.collect_list(F.struct("query", "terms")).alias("queries")).select("queries")


def search(index: DataFrame, queries: DataFrame, id_column: str, text_column: str, k: int) -> DataFrame:
    """The ``k`` best documents of every query: (query, rank, document, score)."""
    kind = queries.schema[id_column].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                ids, terms, height, quarters, gaps, asked = (column[number] for column in batch.columns)
                treap, asked = Treap(height.as_py(), quarters.as_py(), gaps.as_py()), asked.values
                ids = ids.values.fill_null(NO_ID).to_numpy(zero_copy_only=False)
                wanted = asked.field("terms").flatten()
                rows = pc.index_in(wanted.field("term"), terms.values).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
                weights = wanted.field("weight").to_numpy(zero_copy_only=False)
                ends = np.cumsum(np.asarray(asked.field("terms").value_lengths()))
                found = []
                for start, end in zip(np.append(0, ends), ends):
                    held = rows[start:end] >= 0
                    found.append(best_documents(treap, rows[start:end][held], weights[start:end][held], ids, k))
                sizes = [len(best) for best, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [asked.field("query").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                     pa.array(ids[np.concatenate([best for best, _ in found])]), pa.array(np.concatenate([scores for _, scores in found]))],
                    ["query", "document", "score"])

    # every query meets every block once, in groups of queries
    pairs = index.select("ids", "terms", "height", "quarters", "gaps").crossJoin(
        small(stored(weighted_queries(index, queries, id_column, text_column), "weighted-queries")))
    found = pairs.mapInArrow(find, f"query {kind}, document long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "document"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query", "rank", F.nullif("document", F.lit(NO_ID)).alias("document"), "score")


def benchmark_search(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` documents that best match each benchmark item."""
    index = index_documents(load_table(spark, tables_dir, "documents"), "doc_id", "text")
    found = search(index, load_table(spark, tables_dir, "benchmark"), "item_id", "text", k)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("document").alias("doc_id"), "score")
