"""Ranked search against scoring every document for every query, on made-up texts."""

import math
import random
import re

import numpy as np
import pyarrow.parquet as pq

from sluice.llm import lexical_search
from sluice.session import local_path


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, items, k):
    """(item, rank, document, score) rows straight from the definition of the score."""
    held = [(key, terms_of(text)) for key, text in docs if terms_of(text)]
    n_docs, n_terms = len(held), sum(len(terms) for _, terms in held)
    frequency = {}
    for _, terms in held:
        for term in set(terms):
            frequency[term] = frequency.get(term, 0) + 1
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms_of(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for key, words in held:
            m = 50 + 50 * len(words) * n_docs // n_terms
            score = 0
            for term in terms & set(words):
                tf = words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[term] + 1))) * (10**9 * tf // (1000 * tf + 20 * m))
            if score:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def made_up_texts(n, rng):
    """Few common and many rare words, with equal texts, which tie."""
    words = ["the", "a", "Of"] * 20 + [f"w{i}" for i in range(200)] * 2 + ["Éa", "é", "中x"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 30, 200]))) for _ in range(n)]
    return texts + texts[:20] + ["same words here w1"] * 40


def test_search_equals_scoring_everything(spark):
    rng = random.Random(8)
    docs = list(enumerate(made_up_texts(400, rng))) + [(-1, None), (-2, ""), (-3, "... !\n"), (-4, "w3,w3;W3_w3 " * 3000)]
    rng.shuffle(docs)
    items = [(1, "the W1 w2"), (2, "w3 w3 w4 of É"), (3, "nothing-known"), (4, None), (5, ""), (6, "same words"), (6, "w7"),
             (7, " ".join(f"w{i}" for i in range(200))), (8, "a")]
    index = lexical_search.index_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), "doc_id", "text")
    asked = spark.createDataFrame(items, "item int, words string")
    for k in (7, 1000):
        assert sorted(tuple(row) for row in lexical_search.search(index, asked, "item", "words", k).collect()) == plain_search(docs, items, k)


def test_index_blocks_are_written_and_read_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 10)
    docs = spark.range(95).selectExpr("id", "concat('made up text ', id) AS text").coalesce(1)
    files = lexical_search.index_documents(docs, "id", "text").inputFiles()
    groups = [group for file in map(pq.ParquetFile, map(local_path, files)) for group in range(file.num_row_groups)
              if file.metadata.row_group(group).num_rows == 1]
    assert len(groups) == 10


def test_treap_keeps_every_cell_and_descends_to_few():
    rng = np.random.default_rng(1)
    cells = np.unique(rng.integers(0, 60 * 900, 5000))
    rows, columns = np.divmod(cells, 900)
    impacts = rng.integers(1, 1000, len(cells))
    treap = lexical_search.Treap(*lexical_search.build_treap(rows, columns, impacts))
    assert treap.maxima[0][0] == impacts.max() and sorted(treap.maxima[-1][:-1]) == sorted(impacts)
    asked, weights, ids = np.array([3, 17, 44]), np.array([5, 1, 9]), np.arange(900)
    scores = np.zeros(900, np.int64)
    for row, weight in zip(asked, weights):
        scores[columns[rows == row]] += weight * impacts[rows == row]
    best, found = lexical_search.best_documents(treap, asked, weights, ids, 10)
    want = np.lexsort((ids, -scores))[:10]
    assert sorted(zip(best, found)) == sorted(zip(want, scores[want]))


def test_empty_tables_and_clashing_names(spark, tmp_path):
    schema = "doc_id long, text string, ids string, terms int, query int"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([(None, "one two", "x", 1, 1), (5, "two", "x", 1, 1)], schema).write.parquet(str(tmp_path / "few" / "documents.parquet"))
    for folder, rows in (("none", []), ("few", [(1, None), (2, 5)])):
        spark.createDataFrame([("i", "two", 3)], "item_id string, text string, score int").write.parquet(str(tmp_path / folder / "benchmark.parquet"))
        found = lexical_search.benchmark_search(spark, str(tmp_path / folder)).collect()
        assert sorted(row.doc_id or 0 for row in found) == sorted(doc or 0 for _, doc in rows)
