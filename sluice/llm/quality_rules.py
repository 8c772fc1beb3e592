"""Quality filtering by weak supervision.

Seven rules look at a document; each votes for it, against it, or abstains.
No rule decides alone.  Expectation-maximisation over all documents' votes
estimates, without any labels, how every rule votes on good documents and on
several kinds of junk, and a document is kept if its posterior probability of
being good is high enough.  A rule that is known for junk which other rules
condemn too is outvoted where it stands alone.

Everything runs as SQL expressions: one pass over the texts measures them, the
votes shrink to a table of at most 3^7 vote patterns, and the estimation is a
fold over that table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import fresh_name, let, stored
from sluice.session import load_table

BLANKS = "[\\x20\\x09-\\x0D]+"
LEAST_WORDS = 50
ROUNDS = 25  # of expectation-maximisation
LEAST_PROBABILITY = 0.25  # to lose a good document is three times as bad as to keep a bad one
# What is believed before any vote is counted: the share of good documents, and a rule's chance of voting for a good
# document, for the junk that it knows, and for other junk.
GOOD_SHARE, SPARED, CONDEMNED, SEEN_BY_OTHERS = 0.8, 0.995, 0.01, 0.8
TRUST = 4.0


def measures(text: Column) -> Column:
    """What the rules look at, as one struct.  A null text counts as an empty one.

    Words are runs of anything but ASCII white space.  ``n_repeat_words``
    counts the words inside three-word windows that occur twice or more.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, BLANKS), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(F.translate(line, "\t\x0b\x0c\r", "")) != "")

    def long(count: Column) -> Column:
        return count.cast("long")

    return let(words, lambda w: let(lines, lambda l: F.struct(
        long(F.size(w)).alias("n_words"),
        long(F.char_length(F.array_join(w, ""))).alias("word_chars"),
        long(F.regexp_count(text, F.lit("[#*$%&|<>]"))).alias("n_symbols"),
        long(F.size(l) - F.size(F.array_distinct(l))).alias("n_dup_lines"),
        long(repeated_words(w)).alias("n_repeat_words"),
        long(F.size(l)).alias("n_lines"),
        long(F.regexp_count(text, F.lit("\\p{Lu}"))).alias("n_capitals"),
    )))


def repeated_words(words: Column) -> Column:
    """How many of the words lie in a three-word window that stands there more than once."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda at: F.struct(
        F.xxhash64(words[at], words[at + 1], words[at + 2]).alias("window"), at.alias("at")))

    def starts(found: Column) -> Column:
        """Places of the windows that have an equal neighbour once sorted."""
        return F.sort_array(F.transform(
            F.filter(found, lambda one, k: (F.get(found, k - 1)["window"] == one["window"]) | (F.get(found, k + 1)["window"] == one["window"])),
            lambda one: one["at"]))

    def covered(places: Column) -> Column:
        """Each window adds the words up to the next one, three at most."""
        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda state, at: F.struct(
            (state["n"] + F.least(at - state["last"], F.lit(3))).alias("n"), at.alias("last")))["n"]

    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(windows), lambda found: let(starts(found), covered)))


def votes(measured: Column) -> Column:
    """Each rule's vote: 1 for the document, -1 against it, 0 for an abstention."""

    def vote(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), 0).when(good, 1).when(bad, -1).otherwise(0)

    def at_most(value: Column, good: float, bad: float) -> Column:
        return vote(value, value <= good, value >= bad)

    words, chars, lines = (F.nullif(measured[name], F.lit(0)) for name in ("n_words", "word_chars", "n_lines"))
    length = chars / words
    return F.array(
        vote(measured["n_words"], measured["n_words"] >= LEAST_WORDS, measured["n_words"] < 5),
        vote(length, length.between(3, 12), ~length.between(2, 20)),
        at_most(measured["n_symbols"] / words, 0.1, 0.3),
        at_most(measured["n_dup_lines"] / lines, 0.1, 0.3),
        at_most(measured["n_repeat_words"] / words, 0.2, 0.5),
        at_most(measured["n_capitals"] / chars, 0.2, 0.4),
        vote(words / lines, words / lines >= 5, words / lines < 2),
    )


RULES = 7


def first_guess() -> list[tuple[float, list[float]]]:
    """Every kind's share of the documents, and each rule's chance of voting for a document of it."""
    junk = [[CONDEMNED if rule == kind else SEEN_BY_OTHERS for rule in range(RULES)] for kind in range(RULES)]
    return [(GOOD_SHARE, [SPARED] * RULES)] + [((1 - GOOD_SHARE) / RULES, chances) for chances in junk]


def pattern_probabilities(voted: DataFrame, column: str) -> DataFrame:
    """How likely documents with the same votes in ``column`` are good: rows (votes, probability).

    Documents are of one good kind or of one kind of junk per rule, the junk
    that this rule knows.  Each round weighs every vote pattern by how well it
    fits the kinds, then estimates the kinds' shares and every rule's votes on
    them from those weights.  Abstentions tell nothing.

    The documents are first counted by pattern, so the row that is worked on
    holds at most 3^7 of them.  A guess counts like two documents, which keeps
    the estimates inside (0, 1).  What defines the kinds counts ``TRUST`` times
    as much as the data: rules rarely blame good documents, and condemn their
    own junk.  Otherwise a large family of junk could pass for good documents
    with one bad rule.
    """
    patterns = voted.groupBy(F.col(column).alias("votes")).agg(F.count("*").cast("double").alias("n"))
    table = patterns.agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns"))
    guess = F.array(*(F.struct(F.lit(share).alias("share"), F.array(*map(F.lit, chances)).alias("chances")) for share, chances in first_guess()))
    kinds, rules = F.sequence(F.lit(0), F.lit(RULES)), F.sequence(F.lit(0), F.lit(RULES - 1))

    def total(rows: Column, of: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda so_far, row: so_far + of(row))

    def fit(found: Column, kind: Column) -> Column:
        """The kind's share times the chance of these votes on it."""
        return F.aggregate(F.arrays_zip(found.alias("vote"), kind["chances"].alias("chance")), kind["share"], lambda product, rule: product * (
            F.when(rule["vote"] > 0, rule["chance"]).when(rule["vote"] < 0, 1 - rule["chance"]).otherwise(1.0)))

    def weigh(model: Column) -> Column:
        """Every pattern with its probability of being of each kind."""
        return F.transform("patterns", lambda row: let(F.transform(model, lambda kind: fit(row["votes"], kind)), lambda fits: F.struct(
            row["votes"].alias("votes"), row["n"].alias("n"), F.transform(fits, lambda one: one / total(fits, lambda other: other)).alias("kinds"))))

    def estimate(rows: Column) -> Column:
        def chance(kind: Column, rule: Column) -> Column:
            cast = total(rows, lambda row: F.when(row["votes"][rule] != 0, row["n"] * row["kinds"][kind]).otherwise(0.0))
            approved = total(rows, lambda row: F.when(row["votes"][rule] > 0, row["n"] * row["kinds"][kind]).otherwise(0.0))
            belief = 2 + F.when((kind == 0) | (kind == rule + 1), TRUST * cast).otherwise(0.0)
            return (approved + belief * guess[kind]["chances"][rule]) / (cast + belief)

        return F.transform(kinds, lambda kind: F.struct(
            ((total(rows, lambda row: row["n"] * row["kinds"][kind]) + 2 * guess[kind]["share"]) / (total(rows, lambda row: row["n"]) + 2)).alias("share"),
            F.transform(rules, lambda rule: chance(kind, rule)).alias("chances")))

    model = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), guess, lambda model, _: let(weigh(model), estimate))
    judged = table.select("patterns", model.alias("model")).select(F.explode(weigh(F.col("model"))).alias("row"))
    return judged.select("row.votes", F.col("row.kinds")[0].alias("probability"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents whose votes make them good with a probability of ``LEAST_PROBABILITY`` or more.

    Columns, repeated rows and rows with null ids stay as they are.  A null or
    blank text has no measure to speak for it and goes.
    """
    found, chance = fresh_name("votes"), fresh_name("probability")
    # stored with the texts, since measuring them again would cost more than reading them
    voted = stored(docs.withColumn(found, let(measures(F.col(text)), votes)), "rule-votes")
    chances = stored(pattern_probabilities(voted, found), "rule-verdicts").withColumnsRenamed({"votes": found, "probability": chance})
    # at most 3^7 rows
    return voted.join(F.broadcast(chances), found).where(F.col(chance) >= LEAST_PROBABILITY).drop(found, chance)


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks documents of under 50 words or with more than half
    of their words in repeated windows; they are never kept.
    """
    docs = load_table(spark, tables_dir, "documents")
    measured = stored(docs.select("doc_id", measures(F.col("text")).alias("found")).select("doc_id", "found.*", votes(F.col("found")).alias("votes")), "measured")
    chances = stored(pattern_probabilities(measured, "votes"), "rule-verdicts")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # at most 3^7 rows
    return measured.join(F.broadcast(chances), "votes").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("probability") >= LEAST_PROBABILITY)).alias("kept"), "probability")
