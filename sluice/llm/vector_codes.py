"""Short codes for embedding vectors: one codebook of whole-number entries per part of the vector.

Vectors are cut into equal parts, and every part is replaced by the index of
its codebook's nearest entry.  The codebooks are learned from all vectors by
exact integer arithmetic, so the same vectors always give the same codes,
however Spark deals them out.

Learning reads every vector in each round, so the vectors are first stored in
chunks that save most of the comparisons.  In a chunk, the pieces of each part
lie along a Hilbert curve, on which neighbours are alike, and every block of
``BLOCK`` pieces keeps its bounding box and sum.  A round compares the boxes with the
entries: entries that are farther from all of a box than some other entry is
at most drop out.  Where one is left, the block's stored sum is all the round
needs; otherwise its pieces are compared with the short list alone.

Odd rows have a defined result.  Vectors that are null or hold null, NaN or
infinite components are dropped.  A vector shorter than the longest counts as
ending in zeros, as does one whose length is no multiple of the parts.
Components beyond ``LARGEST`` count as ``LARGEST``, which keeps all distances within
64 bits.  Repeated ids and rows are coded one by one.  With fewer vectors than
entries the codebooks are shorter; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import small, stored
from sluice.session import load_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096  # a component x becomes floor(SCALE * x)
LARGEST = 1 << 26
BLOCK = 128  # pieces that share a box and a sum
CHUNK_COMPONENTS = 1 << 21  # integers in a stored chunk of vectors
CURVE_BITS = 64  # of a place on the Hilbert curve
CURVE_AXES = 16  # components of a piece that the curve takes into account

CHUNK_SCHEMA = "ids array<bigint>, labels array<bigint>, places binary, pieces binary, low binary, high binary, sums binary"
KINDS = ("<i4", "<i4", "<i4", "<i4", "<i8")  # of the numbers packed in a chunk's binary columns


def curve_places(pieces: np.ndarray) -> np.ndarray:
    """Each piece's place on a Hilbert curve through the pieces' bounding box (Skilling's transform)."""
    pieces = pieces[:, :CURVE_AXES].astype(np.int64)
    bits = min(CURVE_BITS // pieces.shape[1], 16)
    low = pieces.min(axis=0)
    width = np.maximum(pieces.max(axis=0) - low, 1)
    axes = ((pieces - low) * ((1 << bits) - 1) // width).T.copy()
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for number in range(len(axes)):
            upper = (axes[number] & level) != 0
            swapped = np.where(upper, 0, (axes[0] ^ axes[number]) & (level - 1))
            axes[0] ^= np.where(upper, level - 1, swapped)
            axes[number] ^= swapped
    for number in range(1, len(axes)):
        axes[number] ^= axes[number - 1]
    turned = np.zeros_like(axes[0])
    for level in levels:
        turned ^= np.where(axes[-1] & level, level - 1, 0)
    place = np.zeros(len(pieces), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes ^ turned:
            place = place << np.uint64(1) | (axis >> level & 1).astype(np.uint64)
    return place


def _chunk_row(ids: list, labels: list, vectors: np.ndarray) -> pa.RecordBatch:
    """A chunk as one row: by part, its pieces along the curve, whose they are, and each block's box and sum."""
    starts = np.arange(0, len(vectors), BLOCK)
    packed = [[], [], [], [], []]
    for pieces in np.split(vectors, PARTS, axis=1):
        order = np.argsort(curve_places(pieces), kind="stable")
        pieces = pieces[order]
        boxes = np.minimum.reduceat(pieces, starts), np.maximum.reduceat(pieces, starts), np.add.reduceat(pieces, starts)
        for held, values, kind in zip(packed, (order, pieces, *boxes), KINDS):
            held.append(values.astype(kind).tobytes())
    named = [pa.array([values], pa.list_(pa.int64())) for values in (ids, labels)]
    return pa.RecordBatch.from_arrays([*named, *(pa.array([b"".join(held)], pa.binary()) for held in packed)],
                                      ["ids", "labels", "places", "pieces", "low", "high", "sums"])


def _chunks(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts a task's rows (id, label, vector) into chunks of whole-number vectors of ``width`` components."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, held, full = [], [], [], max(CHUNK_COMPONENTS // width, 1)
        for batch in batches:
            for at in range(0, batch.num_rows, full):
                rows = batch.slice(at, full)
                vectors = rows.column(2)
                sizes = np.asarray(vectors.value_lengths())
                numbers = np.floor(np.asarray(vectors.flatten(), dtype=np.float64) * SCALE).clip(-LARGEST, LARGEST)
                whole = np.zeros((len(sizes), width), np.int64)
                whole[np.arange(width) < sizes[:, None]] = numbers
                ids += rows.column(0).to_pylist()
                labels += rows.column(1).to_pylist()
                held.append(whole)
                if len(ids) >= full:
                    yield _chunk_row(ids, labels, np.concatenate(held))
                    ids, labels, held = [], [], []
        if ids:
            yield _chunk_row(ids, labels, np.concatenate(held))

    return cut


def _parts_of(row: dict, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The places, pieces, lows, highs and sums of a stored chunk, part after part."""
    n = len(row["ids"])
    blocks = -(-n // BLOCK)
    shapes = ((n,), (n, size), (blocks, size), (blocks, size), (blocks, size))
    columns = [np.frombuffer(row[name], kind).astype(np.int64).reshape(PARTS, *shape)
               for name, kind, shape in zip(("places", "pieces", "low", "high", "sums"), KINDS, shapes)]
    return zip(*columns)


def short_lists(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For every box and entry, whether the entry may be the nearest one, or tie with it, for a point of the box."""
    below, above = low[:, None] - book, book - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1)[:, None]


def nearest_entries(pieces: np.ndarray, book: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each piece's nearest entry among the ``listed`` ones, the lowest on a tie, and its squared distance."""
    distances = ((pieces[:, None] - book[listed]) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return listed[best], distances[np.arange(len(pieces)), best]


def _totals(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums and counts of the pieces nearest to each entry, over a task's chunks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, (_, pieces, low, high, held) in enumerate(_parts_of(row, books.shape[2])):
                    lists = short_lists(low, high, books[part])
                    settled = lists.sum(axis=1) == 1
                    sizes = np.minimum(BLOCK, len(pieces) - np.arange(len(lists)) * BLOCK)
                    np.add.at(sums[part], lists[settled].argmax(axis=1), held[settled])
                    np.add.at(counts[part], lists[settled].argmax(axis=1), sizes[settled])
                    for block in np.flatnonzero(~settled):
                        inside = pieces[block * BLOCK: (block + 1) * BLOCK]
                        entries, _ = nearest_entries(inside, books[part], np.flatnonzero(lists[block]))
                        np.add.at(sums[part], entries, inside)
                        counts[part] += np.bincount(entries, minlength=books.shape[1])
        part, entry, place = np.indices(books.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(values.ravel()) for values in (part, entry, place, sums, np.broadcast_to(counts[:, :, None], books.shape))],
            ["part", "entry", "place", "total", "n"])

    return add


def _codes(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every vector's code and error from its stored pieces."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, errors = np.zeros((len(row["ids"]), PARTS), np.uint8), np.zeros(len(row["ids"]), np.int64)
                for part, (places, pieces, low, high, _) in enumerate(_parts_of(row, books.shape[2])):
                    for block, listed in enumerate(short_lists(low, high, books[part])):
                        here = slice(block * BLOCK, (block + 1) * BLOCK)
                        entries, distances = nearest_entries(pieces[here], books[part], np.flatnonzero(listed))
                        codes[places[here], part] = entries
                        errors[places[here]] += distances
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()), pa.array([code.tobytes().hex() for code in codes], pa.string()),
                     pa.array(errors)], ["id", "label", "code", "error"])

    return assign


def encode_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> tuple[DataFrame, np.ndarray]:
    """Learn the codebooks from all vectors and encode them.

    Returns the rows ``(id, label, code, error)``, with the code as two hex digits per part
    and the error as the squared distance to the coded vector, and the
    codebooks as whole numbers by part, entry and place.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    kept = vectors.where(finite).select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                                        F.col(vector_column).cast("array<double>").alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // PARTS) * PARTS
    first = [row.vector for row in kept.orderBy("id", "vector").limit(ENTRIES).collect()]
    start = np.zeros((len(first), width), np.int64)
    for entry, vector in zip(start, first):
        entry[: len(vector)] = np.floor(np.array(vector) * SCALE).clip(-LARGEST, LARGEST)
    books = start.reshape(len(first), PARTS, width // PARTS).swapaxes(0, 1)
    chunks = stored(kept.mapInArrow(_chunks(width), CHUNK_SCHEMA), "vector-chunks")
    for _ in range(ROUNDS if first else 0):
        found = chunks.mapInArrow(_totals(books), "part long, entry long, place long, total long, n long")
        books = books.copy()
        # one row per component of the codebooks
        for row in found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
            books[row.part, row.entry, row.place] = row.total // row.n
    return chunks.mapInArrow(_codes(books), "id long, label long, code string, error long"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code and error of every embedding, its label's total error, and a digest of the codebooks."""
    found, books = encode_vectors(load_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")
    codes = stored(found, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(small(stored(by_label, "label-errors")), F.col("label").eqNullSafe(F.col("of_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
