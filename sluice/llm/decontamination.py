"""Benchmark decontamination with a positional inverted index.

The index stores where the benchmark's terms stand in the training documents.
An item's rarest terms are looked up first; subtracting a term's place in the
item from its place in a document gives an alignment under which the item may
occur there.  Alignments go on if rare terms agree on them, or if several lie
close together, as after words were replaced or inserted.  The item's other
terms are then looked up at exactly the places that an alignment foretells.  Ten
consecutive terms in place are an exact match; an item of which most words
stand near each other, without such a run, is a proximity match.

Everything runs as DataFrame operations.  Joins spread by document, so neither
a frequent word nor a passage that many documents share meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import fresh_name, is_small, small, stored
from sluice.llm.licenses import words_of
from sluice.session import load_table

WINDOW = 10
RAREST = 2  # terms of every window that are looked up first
NEAR_SHARE = 0.6  # of an item's words, for a proximity match
LEAST_NEAR = 3  # words that an alignment must place to count as near
BLOCK = 32  # neighbouring places of a document that are looked up together


def item_terms(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """One row per word of each distinct item: ``item`` (a key), ``name``, ``length``, ``place`` and ``word``.

    Items without a word are left out; a null id reads as an empty one.
    """
    distinct = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("name"), text).distinct()
    words = distinct.select(F.xxhash64("name", text).alias("item"), "name", words_of(F.col(text)).alias("words"))
    return words.select("item", "name", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))


def positional_index(docs: DataFrame, vocabulary: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Store the places of all words of ``vocabulary`` (column ``word``) in the documents.

    Postings have ``term`` (the word's hash), ``row`` (a number per document
    row), ``at`` (the place, from 1) and the document's ``doc_id``,
    ``text_hash`` and ``n_words``.  Place 0 of every document holds the empty
    term, so that documents without any of the words are known too.
    """
    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                       F.xxhash64(text).alias("text_hash"), F.concat(F.array(F.lit("")), words_of(F.col(text))).alias("words"))
    places = read.select("row", "doc_id", "text_hash", (F.size("words") - 1).cast("long").alias("n_words"), F.posexplode("words").alias("at", "word"))
    terms = small(stored(vocabulary.select("word").union(vocabulary.sparkSession.range(1).select(F.lit("").alias("word"))).distinct(), "vocabulary"))
    return stored(places.join(terms, "word").select(F.xxhash64("word").alias("term"), "row", "at", "doc_id", "text_hash", "n_words"), "postings")


def alignments(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Where items may occur: (item, length, row, shift).

    For exact matches, the ``RAREST`` terms of a window must agree on a shift.
    A proximity match lacks at most ``1 - NEAR_SHARE`` of the item's words, so of
    that many rare terms and ``LEAST_NEAR`` more, ``LEAST_NEAR`` are left; their
    shifts differ by no more than the item's length.
    """
    used = terms.select(F.xxhash64("word").alias("term")).distinct()
    frequency = postings.select("term").join(small(stored(used, "terms")), "term").groupBy("term").count()
    counted = terms.select("item", "length", "place", F.xxhash64("word").alias("term")).join(frequency, "term", "left")
    # an item's words in order; windows overlap, so few rare words serve them all
    ordered = counted.groupBy("item", "length").agg(F.array_sort(F.collect_list(F.struct(
        "place", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("words"))

    def rarest(words: Column, n: Column | int) -> Column:
        return F.slice(F.array_sort(F.transform(words, lambda one: F.struct(one["count"], one["term"], one["place"]))), 1, n)

    windows = F.transform(F.sequence(F.lit(0), F.greatest(F.col("length") - WINDOW, F.lit(0))), lambda start: rarest(F.slice("words", start + 1, WINDOW), RAREST))
    missing = F.col("length") - F.ceil(NEAR_SHARE * F.col("length")).cast("int")
    chosen = F.array_union(F.flatten(windows), rarest(F.col("words"), missing + LEAST_NEAR))
    anchors = small(stored(ordered.select("item", "length", F.explode(chosen).alias("one")).select("item", "length", "one.term", "one.place"), "anchors"))

    by_shift = Window.partitionBy("item", "row").orderBy("shift", "place")
    agreed = (F.col("length") == 1) | (F.lag("shift").over(by_shift) == F.col("shift")) | (F.lead("shift").over(by_shift) == F.col("shift"))
    begins = F.lead("shift", LEAST_NEAR - 1).over(by_shift) - F.col("shift") <= F.col("length")
    shifts = postings.join(anchors, "term").select("item", "row", "length", "place", (F.col("at") - F.col("place")).alias("shift"))
    close = F.max("begins").over(by_shift.rowsBetween(1 - LEAST_NEAR, 0))
    return shifts.select("*", F.coalesce(agreed, F.lit(False)).alias("agreed"), F.coalesce(begins, F.lit(False)).alias("begins")) \
        .withColumn("close", close).where("agreed or close").select("item", "length", "row", "shift").distinct()


def matches(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Exact and proximity matches: ``row``, ``item``, ``name``, ``kind`` (phrase or near) and ``places``, the
    document's words (from 1) that the match covers."""
    terms = stored(terms, "item-terms")
    found = stored(alignments(postings, terms), "alignments")
    # alignments meet the postings by blocks of places, so only few narrow rows of theirs are shuffled, not one for every word
    first, last = F.greatest("shift", F.lit(0)), F.col("shift") + F.col("length") - 1
    reached = found.select("*", F.explode(F.sequence(F.floor(first / BLOCK), F.floor(last / BLOCK))).alias("block"))
    there = postings.select("term", "row", "at", F.floor(F.col("at") / BLOCK).alias("block"))
    candidates = stored(found.select("row").distinct(), "candidates")
    if is_small(candidates):  # a larger table would cost the postings a shuffle of their own
        there = there.join(F.broadcast(candidates), "row", "left_semi")
    words = small(terms.select("item", "name", "place", F.xxhash64("word").alias("term")))
    # alignments grow with the documents, but their files are so compact that Spark would take them for a small table to broadcast
    placed = reached.hint("merge").join(there, ["row", "block"]).withColumn("place", F.col("at") - F.col("shift")).where("place >= 0 and place < length") \
        .join(words, ["item", "place", "term"]).groupBy("row", "item", "name", "length", "shift") \
        .agg(F.array_sort(F.collect_set("place")).alias("placed"))  # at most as long as the item

    size = F.least(F.col("length"), F.lit(WINDOW))
    runs = F.filter("placed", lambda place, k: F.get(F.col("placed"), k + size - 1) == place + size - 1)
    covered = F.array_distinct(F.flatten(F.transform(runs, lambda place: F.sequence(place, place + size - 1))))
    judged = stored(placed.withColumn("covered", covered), "placed")
    exact = judged.where(F.size("covered") > 0).select(
        "row", "item", "name", F.lit("phrase").alias("kind"), F.transform("covered", lambda place: place + F.col("shift")).alias("places"))
    # after a small edit, the rest of an item stands under another shift close by; every such neighbourhood is judged
    there = Window.partitionBy("row", "item")
    # as shares of the item's length, half a word more against rounding
    close = there.orderBy(F.col("shift") / (F.col("length") + 0.5)).rangeBetween(0, 1)
    scattered = judged.withColumn("exact", F.max(F.size("covered")).over(there)).where((F.col("exact") == 0) & (F.size("placed") >= LEAST_NEAR)) \
        .withColumn("group", F.collect_list(F.struct("shift", "placed")).over(close))
    least = NEAR_SHARE * F.col("length")
    points = F.flatten(F.transform("group", lambda one: F.transform(one["placed"], lambda place: F.struct(place.alias("place"), (-place - one["shift"]).alias("back")))))
    whole = F.when(F.size(F.array_distinct(F.flatten("group.placed"))) >= least, in_order(F.array_sort(points)) >= least)
    places = F.transform(points, lambda one: -one["back"])
    near = scattered.where(whole).groupBy("row", "item", "name").agg(F.array_distinct(F.flatten(F.collect_list(places))).alias("places")) \
        .select("row", "item", "name", F.lit("near").alias("kind"), "places")
    return exact.union(near)


def in_order(points: Column) -> Column:
    """How many words of an item stand in its own order in the document, each used once.

    ``points`` are sorted structs of the place in the item and the negative
    place in the document.  The state holds, for every number of words, the
    first place in the document by which so many can stand in order.
    """

    def extend(ends: Column, point: Column) -> Column:
        at = -point["back"]
        fewer = F.size(F.filter(ends, lambda end: end < at))
        return F.concat(F.slice(ends, 1, fewer), F.array(at), F.slice(ends, fewer + 2, F.size(ends)))

    return F.size(F.aggregate(points, F.expr("cast(array() as array<bigint>)"), lambda ends, point: extend(ends, point).cast("array<bigint>")))


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``text_hash``, ``n_words``, the words hit by exact matches
    (``n_hit``), the items matched exactly (``items``, sorted) and those only nearly (``near_items``).

    Null texts have no words.  Repeated rows are judged one by one.
    """
    terms = item_terms(benchmark, text=text)
    postings = positional_index(docs, terms, id_column, text)
    found = stored(matches(postings, terms), "matches")
    hits = found.where("kind = 'phrase'").select("row", F.explode("places").alias("at")).groupBy("row").agg(F.count_distinct("at").alias("n_hit"))

    def names(kind: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("name"))))

    items = found.groupBy("row").agg(names("phrase").alias("items"), names("near").alias("near_items"))
    documents = postings.where("at = 0").select("row", "doc_id", "text_hash", "n_words")
    nothing = F.expr("cast(array() as array<string>)")
    return documents.join(items, "row", "left").join(hits, "row", "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", nothing).alias("items"), F.coalesce("near_items", nothing).alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without an exact match, with their columns unchanged.  Null texts stay."""
    name, number = fresh_name("text_hash"), fresh_name("id")
    found = stored(contamination(docs, benchmark, id_column, text).where("n_hit > 0").select(
        F.col("text_hash").alias(name), F.col("doc_id").alias(number)).distinct(), "contaminated")
    return docs.join(small(found), (F.xxhash64(docs[text]) == F.col(name)) & docs[id_column].eqNullSafe(F.col(number)), "left_anti")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every document repeats the benchmark."""
    judged = contamination(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
