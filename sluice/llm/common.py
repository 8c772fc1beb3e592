"""Helpers shared by the corpus operators: stored intermediate tables,
bounded training samples and column names that cannot clash."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import run_folder


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the files, so they neither repeat the work nor
    depend on the executors that did it.  A task holds a whole row group when
    it writes or reads; ``group_rows`` limits its rows, for rows of many megabytes.
    """
    path = run_folder(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(base: str) -> str:
    """A column name that no input table has."""
    return f"_{base}_{uuid.uuid4().hex[:8]}"


def fold_of(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key's text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def passage_of(text: Column, length: int) -> Column:
    """A stretch of at most ``length`` characters from a place that the text's hash picks."""
    spare = F.greatest(F.char_length(text) - length, F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(text), spare) + 1).cast("int"), F.lit(length))


def even_sample(rows: DataFrame, label: str, key: str, per_label: int, size: Column | None = None) -> DataFrame:
    """About ``per_label`` rows of each non-null label, or all where there are fewer.

    Rows are picked by a hash of ``key``, so the sample is the same however
    the table is partitioned.  ``size`` is what a label's rows are counted by.
    """
    pick = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for value, count in rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count("*") if size is None else size).collect():
        wanted = wanted | ((F.col(label) == F.lit(value)) & (pick < per_label / count))
    return rows.where(wanted)


def distinct_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` different values of ``key`` for each non-null label, each once however often it is repeated."""
    return even_sample(rows.select(label, key), label, key, per_label, F.approx_count_distinct(key)).distinct()


def labelled_passages(docs: DataFrame, labels: DataFrame, label: str, per_label: int, length: int,
                      key: str = "doc_id", text: str = "text") -> list[tuple[int, str]]:
    """A training sample of (label, passage), sorted, for the driver.

    About ``per_label`` labelled documents of each label give one passage of at
    most ``length`` characters each, which bounds what is collected.
    """
    chosen = even_sample(labels.select(key, label), label, key, per_label)
    rows = docs.select(key, passage_of(F.col(text), length).alias("passage")).join(F.broadcast(chosen), key)
    return sorted((int(row[label]), row["passage"]) for row in rows.where("passage is not null").collect())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body and its lambdas use it."""
    return F.transform(F.array(value), body)[0]


SMALL_ROWS = 300_000


def is_small(df: DataFrame) -> bool:
    """Whether a stored table of narrow rows has at most ``SMALL_ROWS``."""
    return df.count() <= SMALL_ROWS


def small(df: DataFrame) -> DataFrame:
    """A stored table of narrow rows, marked for broadcast if it has at most ``SMALL_ROWS``.

    A larger one is left to shuffle joins, with the same result.
    """
    return F.broadcast(df) if is_small(df) else df
