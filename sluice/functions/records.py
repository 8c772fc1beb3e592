"""Record decoding and parsing: envelope payloads to typed rows.

All parsing stays in Spark built-ins (no Python UDFs), so it runs inside
whole-stage code generation and column pruning reaches the source.

Bad rows follow ``on_error``: ``"fail"`` raises on the first bad row,
``"null"`` keeps the row with nulls, and ``"quarantine"`` returns the good
rows plus a second DataFrame with the raw payload and a reason.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sluice.functions.jsondocs import json_struct

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "raw_value", "reason"]


def utf8_text(c: Column | str) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def decode_records(df: DataFrame, keep_key: bool = True) -> DataFrame:
    """Replace binary ``key`` and ``value`` with their UTF-8 text."""
    out = df.withColumn("value", utf8_text("value"))
    if keep_key and "key" in df.columns:
        out = out.withColumn("key", utf8_text("key"))
    elif "key" in df.columns:
        out = out.drop("key")
    return out


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split at every ``sep``, dropping trailing empty fields.

    Nothing is trimmed or unquoted; extra fields are kept in the array.  An
    empty text gives one empty field.
    """
    pattern = re.escape(sep)
    stripped = F.regexp_replace(text, f"(?:{pattern})+\\z", "")
    return F.split(stripped, pattern, -1)


def is_int32_text(c: Column) -> Column:
    """True when ``c`` (blanks around it removed) is a base-10 32-bit integer."""
    t = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("int").isNotNull()


def int32_of_text(c: Column) -> Column:
    t = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def parse_delimited(df: DataFrame, names: Sequence[str], sep: str = ",", value_col: str = "value",
                    int_fields: Sequence[str] = (), on_error: str = "fail",
                    empty_as_null: Sequence[str] = ()):
    """Split a text payload into positional fields ``names``.

    A payload needs at least ``len(names)`` fields after trailing empty
    fields are dropped; extra fields are ignored.  ``int_fields`` must hold
    32-bit integers (blanks around them allowed) and come out as INT.
    Fields in ``empty_as_null`` turn ``''`` into null.  Reasons, first that
    applies: ``null_value``, ``too_few_fields``, ``bad_id`` (a bad integer).
    """
    fields = split_fields(F.col(value_col), sep)
    reason = (F.when(F.col(value_col).isNull(), F.lit("null_value"))
              .when(F.size(fields) < len(names), F.lit("too_few_fields")))
    for n in int_fields:
        i = list(names).index(n)
        reason = reason.when(~is_int32_text(F.get(fields, i)), F.lit("bad_id"))
    staged = df.withColumn("_fields", fields).withColumn("_reason", reason)
    projected = []
    for i, n in enumerate(names):
        v = F.get(F.col("_fields"), i)
        if n in int_fields:
            v = int32_of_text(v)
        if n in empty_as_null:
            v = F.when(v != "", v)
        projected.append((v, n))
    keep = [c for c in df.columns if c not in (value_col, *names)]
    good = staged.where(F.col("_reason").isNull()).select(*keep, *[v.alias(n) for v, n in projected])
    if on_error == "fail":
        checked = staged.where(F.when(F.col("_reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("bad delimited record: "), F.col("_reason"))).isNull()))
        return checked.select(*keep, *[v.alias(n) for v, n in projected])
    if on_error == "null":
        return staged.select(*keep, *[F.when(F.col("_reason").isNull(), v).alias(n) for v, n in projected])
    bad = staged.where(F.col("_reason").isNotNull()).select(
        *keep, F.col(value_col).alias("raw_value"), F.col("_reason").alias("reason"))
    return good, bad


def apply_schema(df: DataFrame, schema: StructType | Sequence[tuple[str, DataType | str]], on_error: str = "null"):
    """Give columns their declared types; ``on_error`` decides about rows with values that do not fit.

    ``"null"`` keeps them with nulls and ``"fail"`` raises.  ``"quarantine"`` returns the good rows, and the
    bad ones as they were with the names of the columns at fault in ``reason``.
    """
    items = [(f.name, f.dataType) for f in schema.fields] if isinstance(schema, StructType) else list(schema)
    typed = [F.col(n).try_cast(t).alias(n) for n, t in items]
    if on_error == "null":
        return df.select(*typed)
    faults = F.concat_ws(",", *[F.when(F.col(n).isNotNull() & F.col(n).try_cast(t).isNull(), F.lit(n)) for n, t in items])
    if on_error == "fail":
        checked = F.when(faults == "", F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("values do not fit: "), faults)).isNull())
        return df.where(checked).select(*typed)
    return df.where(faults == "").select(*typed), df.where(faults != "").select("*", faults.alias("reason"))


def parse_json_records(df: DataFrame, schema: str, value_col: str = "value",
                       into: str = "data") -> DataFrame:
    """Parse JSON payloads against a fixed schema into struct column ``into``.

    Field names are case-sensitive.  Malformed JSON gives a null struct,
    a field of the wrong type is null, and no row is dropped.
    """
    return df.withColumn(into, json_struct(F.col(value_col), schema))


def flatten_struct(df: DataFrame, column: str = "data") -> DataFrame:
    """Lift the fields of struct ``column`` to top-level columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")
