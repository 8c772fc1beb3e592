"""Training dialogues from every speaker's point of view.

A conversation with several speakers is rendered once for each of them: that
speaker's turns become the assistant's, the others appear as users under
their names, and the loss masks cover exactly the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import let, small, stored
from sluice.operators.ordered import positions
from sluice.session import load_table

SYSTEM = "system"
PART_TURNS = 1024  # turns in one part of a long conversation
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation, part and speaker, with the rendered dialogue.

    * ``dialogue``: the turns in order, each as ``<|im_start|>role name=...``,
      its text and ``<|im_end|>``.
    * ``masks``: where the assistant's words stand in ``dialogue``, as
      structs (start, end) of character offsets from 0, the end mark included.
    * ``n_turns`` and ``n_own`` count all turns and the speaker's own.

    Conversations of more than ``PART_TURNS`` turns come in parts of so many, so
    that no row grows without bound.  Every speaker of the conversation has a row
    for each part.  A part opens with context: the whole part before it, and from
    earlier ones the first and the latest that hold ``system`` turns give these.
    Context is neither masked nor counted, so each turn is learned from once.

    Exact copies of a turn count once; turns with the same number are ordered by
    speaker and text, turns without one come first.  Null texts are empty.
    ``system`` turns are context and nobody's point of view.  A turn without a
    speaker is an unnamed user's; if a conversation has no speaker at all, its
    rows have a null ``speaker`` and no mask.  Chat marks inside a text are
    defused by a blank after ``<``.  Other columns are left out.
    """
    said = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.col(speaker).alias("speaker"),
                        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|"), F.lit("< |")).alias("text"))
    counts = said.groupBy(F.col("conv_id").alias("long_id")).count().where(F.col("count") > PART_TURNS)
    long = small(stored(counts.select("long_id"), "long-conversations"))
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    # collect_set merges copies before the shuffle
    whole = said.join(long, is_long, "left_anti").groupBy("conv_id").agg(turns_in_order(F.lit(True)).alias("turns"))
    names = F.array_sort(F.array_distinct(F.filter(F.transform("turns", lambda one: one["speaker"]), lambda name: name.isNotNull() & (name != SYSTEM))))
    seen = whole.select("conv_id", F.lit(0).alias("part"), "turns", F.explode_outer(names).alias("speaker")) \
        .unionByName(long_parts(said.join(long, is_long, "left_semi").distinct()))
    return seen.select("conv_id", "part", "speaker", let(segments(F.col("turns"), F.col("speaker")), rendered).alias("found"),
                       F.size(F.filter("turns", lambda one: one["new"])).alias("n_turns")).select(
        "conv_id", "part", "speaker", "n_turns", F.size("found.masks").alias("n_own"), "found.dialogue", "found.masks")


def turns_in_order(new: Column) -> Column:
    """An aggregate of distinct turns; those that are not ``new`` are context."""
    return F.array_sort(F.collect_set(F.struct("turn", "speaker", "text", new.alias("new"))))


def long_parts(said: DataFrame) -> DataFrame:
    """The parts of long conversations with their context, once for every speaker: ``conv_id``, ``part``, ``turns``, ``speaker``."""
    # numbered in range buckets, so that many tasks share a conversation
    numbered = positions(said, ["conv_id"], ["turn", "speaker", "text"])
    cut = stored(numbered.withColumn("part", F.floor((F.col("position") - 1) / PART_TURNS).cast("int")).drop("position"), "numbered-turns")
    with_last = cut.withColumn("into", F.explode(F.array(F.col("part"), F.col("part") + 1)))
    parts = with_last.groupBy("conv_id", "into").agg(turns_in_order(F.col("part") == F.col("into")).alias("turns")) \
        .where(F.exists("turns", lambda one: one["new"]))

    rules = cut.where(F.col("speaker") == SYSTEM).groupBy("conv_id", "part").agg(turns_in_order(F.lit(False)).alias("rules"))
    known = cut.select("conv_id", "part").distinct().join(rules.withColumnsRenamed({"conv_id": "of", "part": "at"}),
                                                          F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")), "left")
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -2)
    ends = F.array(F.first("rules", True).over(earlier), F.last("rules", True).over(earlier))
    context = known.select(F.col("conv_id").alias("of"), F.col("part").alias("at"), F.array_distinct(F.flatten(F.array_compact(ends))).alias("rules"))

    speakers = cut.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("spoken_in"), "speaker").distinct()
    return parts.join(context, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("into") == F.col("at"))) \
        .join(small(stored(speakers, "speakers")), F.col("conv_id").eqNullSafe(F.col("spoken_in")), "left") \
        .select("conv_id", F.col("into").alias("part"), F.concat("rules", "turns").alias("turns"), "speaker")


def segments(turns: Column, speaker: Column) -> Column:
    """Every turn as head and body, and whether the body is a new one of the speaker's own."""

    def segment(one: Column) -> Column:
        own = F.coalesce(one["speaker"] == speaker, F.lit(False))
        head = F.when(own, "assistant").when(one["speaker"] == SYSTEM, SYSTEM).when(one["speaker"].isNull(), "user") \
            .otherwise(F.concat(F.lit("user name="), F.regexp_replace(one["speaker"], "[\\s<>|]+", "_")))
        return F.struct(F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), F.concat(one["text"], F.lit(CLOSE)).alias("body"), (own & one["new"]).alias("own"))

    return F.transform(turns, segment)


def rendered(parts: Column) -> Column:
    """The segments joined by line ends, and the offsets of the own bodies."""
    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("masks"))

    def advance(state: Column, one: Column) -> Column:
        start = state["at"] + F.char_length(one["head"])
        end = start + F.char_length(one["body"])
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(one["own"], F.concat(state["masks"], mask)).otherwise(state["masks"]).alias("masks"))

    return F.struct(F.array_join(F.transform(parts, lambda one: F.concat(one["head"], one["body"])), "\n").alias("dialogue"),
                    F.aggregate(parts, nothing, advance)["masks"].alias("masks"))


def speaker_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations, once for every speaker."""
    return perspectives(load_table(spark, tables_dir, "conversations"))
