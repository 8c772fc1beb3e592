"""Vector codes against the same learning rounds done one by one in plain Python, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from sluice.llm import vector_codes

INFINITY = float("inf")


def plain_codes(rows, parts=8, rounds=6, entries=16):
    """(id, label, code, error) rows and the codebooks, straight from the definition."""
    kept = [(key, [math.floor(4096 * x) for x in vector], label) for key, vector, label in rows
            if vector is not None and all(x is not None and abs(x) < INFINITY for x in vector)]
    cuts = [[vector[len(vector) * p // parts: len(vector) * (p + 1) // parts] for p in range(parts)] for _, vector, _ in kept]
    first = sorted(range(len(kept)), key=lambda n: kept[n][0])[:entries]
    books = [[cuts[n][p] for n in first] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for cut in cuts:
                groups.setdefault(nearest(cut[p], book)[1], []).append(cut[p])
            books[p] = [[sum(column) // len(groups[n]) for column in zip(*groups[n])] if n in groups else entry
                        for n, entry in enumerate(book)]
    found = [[nearest(cut[p], books[p]) for p in range(parts)] for cut in cuts]
    return sorted((key, label, "".join(f"{number:02x}" for _, number in best), sum(error for error, _ in best))
                  for (key, _, label), best in zip(kept, found)), books


def made_up_vectors(n, width, rng):
    """Clustered vectors, one of them very common, with odd ones in between."""
    centres = [[rng.gauss(0, 0.2) for _ in range(width)] for _ in range(5)]
    rows = [(key, [x + rng.gauss(0, 0.02) for x in rng.choice(centres)], key % 4) for key in range(n)]
    rows += [(n + key, centres[0], 7) for key in range(n // 3)]
    rows += [(-1, None, 1), (-2, [None] * width, 1), (-3, [math.nan] * width, 1), (-4, [INFINITY] + [0.0] * (width - 1), 1)]
    rng.shuffle(rows)
    return rows


def test_codes_equal_the_definition(spark):
    rows = made_up_vectors(900, 24, random.Random(5))
    frame = spark.createDataFrame(rows, "key long, places array<double>, labels int").repartition(3)
    found, books = vector_codes.encode_vectors(frame, "key", "places", "labels")
    want, want_books = plain_codes(rows)
    assert sorted(tuple(row) for row in found.collect()) == want
    assert books.tolist() == want_books


def test_boxes_never_drop_the_nearest_entry_and_do_drop_others():
    rng = np.random.default_rng(3)
    pieces = rng.integers(-50, 50, (400, 3)) + rng.integers(-3, 4, (400, 1)) * 500
    book = pieces[:12]
    order = np.argsort(vector_codes.curve_places(pieces), kind="stable")
    left = 0
    for at in range(0, 400, 20):
        block = pieces[order[at: at + 20]]
        listed = vector_codes.short_lists(block.min(axis=0)[None], block.max(axis=0)[None], book)[0]
        full, _ = vector_codes.nearest_entries(block, book, np.arange(12))
        short, _ = vector_codes.nearest_entries(block, book, np.flatnonzero(listed))
        assert short.tolist() == full.tolist()
        left += listed.sum()
    assert left < 20 * 12 / 2


def test_odd_tables(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int, code string"
    for number, rows in enumerate(([], [(1, None, 1, "x")])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{number}" / "embeddings.parquet"))
        assert vector_codes.embedding_codes(spark, str(tmp_path / f"{number}")).collect() == []
    rows = [(3, [0.5] * 8, None, "x"), (3, [0.5] * 8, None, "x"), (None, [0.25] * 3, None, None), (9, [1e30] * 9, 2, "y"), (8, [], 2, "y")]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "few" / "embeddings.parquet"))
    found = vector_codes.embedding_codes(spark, str(tmp_path / "few")).collect()
    assert sorted((row.vec_id or 0, row.error) for row in found) == [(0, 0), (3, 0), (3, 0), (8, 0), (9, 0)]
    assert {row.label_error for row in found} == {0}


def test_label_errors_and_digest(spark, tmp_path):
    rows = made_up_vectors(80, 16, random.Random(6))
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    want, books = plain_codes(rows)
    totals = {}
    for _, label, _, error in want:
        totals[label] = totals.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert sorted((row.vec_id, row.code, row.error, row.label_error) for row in found) == \
        [(key, code, error, totals[label]) for key, label, code, error in want]
    assert {row.codebooks_sha256 for row in found} == {digest}
