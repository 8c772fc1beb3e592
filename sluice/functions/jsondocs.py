"""Schemaless JSON documents: shredding into typed columns and profiling.

Documents are parsed once into Spark's VARIANT type (``try_parse_json``), so
every later step is a built-in expression: no Python and no per-row JSON
library.  VARIANT keeps object keys sorted, which makes its JSON rendering a
canonical form that ignores key order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

JSON_TYPES = ("string", "integer", "decimal", "boolean", "null", "object", "array")


@contextmanager
def repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Lets expressions analysed inside read objects that repeat a key; the last value counts."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def parse_document(text: Column) -> Column:
    """The text as one JSON document (VARIANT), or null if it is anything else.

    Spark's parser stops at the end of the first value.  So the text stands in
    an array before its own hash: with anything behind its value, the hash is not the second and last element.
    """
    end = F.xxhash64(text)
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), end.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(parsed, "$[1]", "bigint") == end) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(parsed, "$[0]", "variant"))


def json_struct(text: Column, fields: str) -> Column:
    """The ``fields`` (``"user STRING, age INT"``) of a text that is exactly one JSON object; null for any other text.

    The text is parsed once, in an array before an object that holds its hash, for the reason given above.
    """
    end = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end of text":'), end.cast("string"), F.lit("}]"))
    parsed = F.from_json(wrapped, f"array<struct<{fields}, `end of text` BIGINT>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    names = [field.split()[0] for field in fields.split(",")]
    whole = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["end of text"] == end)
    return F.when(whole & F.get(parsed, F.lit(0)).isNotNull(), F.struct(*[F.get(parsed, F.lit(0))[name].alias(name) for name in names]))


def json_type(schema_text: Column) -> Column:
    """Map a ``schema_of_variant`` string to a JSON type name.

    Integers are numbers written without '.' or exponent; VARIANT stores them
    as integral types, or as DECIMAL with scale 0 when beyond 64 bits.
    """
    return (F.when(schema_text.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.lit("integer"))
            .when(schema_text.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
            .when(schema_text.rlike(r"^(DECIMAL|DOUBLE|FLOAT)"), F.lit("decimal"))
            .when(schema_text == "STRING", F.lit("string"))
            .when(schema_text == "BOOLEAN", F.lit("boolean"))
            .when(schema_text == "VOID", F.lit("null"))
            .when(schema_text.startswith("OBJECT"), F.lit("object"))
            .when(schema_text.startswith("ARRAY"), F.lit("array")))


def canonical_value(v: Column, kind: Column) -> Column:
    """A text form under which equal JSON values are equal: strings as exact
    text, numbers by value, objects and arrays by content in key order."""
    return (F.when(kind == "string", F.try_variant_get(v, "$", "string"))
            .when(kind == "integer", F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
            .when(kind == "decimal", F.try_variant_get(v, "$", "double").cast("string"))
            .otherwise(F.to_json(v)))


def object_items(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """One row per top-level ``(key, json_type, canonical)`` of each JSON object.

    Rows whose text is not a JSON object are dropped.
    """
    keep = keep or []
    # VARIANT forgets how a number was written; the map keeps its text
    written = F.map_entries(F.from_json(F.col(text_col), "map<string,string>"))
    with repeated_keys(df.sparkSession):
        objects = (df.select(*keep, parse_document(F.col(text_col)).alias("_doc"), written.alias("_written"))
                   .where(F.schema_of_variant(F.col("_doc")).startswith("OBJECT")))
    items = objects.select(*keep, "_written", F.explode(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))
                           .alias("key", "_v"))
    kind = json_type(F.schema_of_variant(F.col("_v")))
    number = F.element_at(F.filter("_written", lambda entry: entry["key"] == F.col("key")), -1)["value"]
    kind = F.when(kind.isin("integer", "decimal"), F.when(number.rlike(r"^-?\d+$"), "integer").otherwise("decimal")).otherwise(kind)
    canonical = F.coalesce(canonical_value(F.col("_v"), F.col("json_type")), F.col("_number"))  # beyond 38 digits only the text is exact
    return items.select(*keep, "key", kind.alias("json_type"), "_v", number.alias("_number")).select(
        *keep, "key", "json_type", canonical.alias("canonical"))


def profile_json(df: DataFrame, text_col: str) -> DataFrame:
    """Per top-level key and JSON type: documents holding it and distinct values.

    Rows whose text is not a JSON object are ignored.  The grouping is by a
    handful of keys, so partial aggregation keeps the shuffle small even when
    one key appears in every document.
    """
    items = object_items(df, text_col)
    return items.groupBy("key", "json_type").agg(
        F.count(F.lit(1)).alias("docs"),
        F.count_distinct("canonical").alias("distinct_values"),
    )


def shred_json(df: DataFrame, text_col: str, fields: Mapping[str, tuple[str, str]],
               keep: list[str] | None = None):
    """Typed columns from chosen JSON paths, and the invalid documents.

    ``fields`` maps an output name to ``(json_path, kind)`` with kind one of
    ``string``, ``int32``, ``int64``, ``double``, ``boolean``: a value is
    taken only when its JSON type fits, else null.  Returns ``(good, bad)``;
    ``bad`` holds the kept columns of rows whose text is null, empty or not
    JSON, with a reason.
    """
    keep = keep or []
    doc = parse_document(F.col(text_col))
    with repeated_keys(df.sparkSession):
        parsed = df.select(*keep, doc.alias("_doc"), F.col(text_col).isNull().alias("_null"))
    cols = []
    for name, (path, kind) in fields.items():
        v = F.try_variant_get(F.col("_doc"), path, "variant")
        t = F.schema_of_variant(v)
        if kind == "string":
            e = F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        elif kind == "int32":
            e = F.when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.try_variant_get(v, "$", "int"))
        elif kind == "int64":
            e = F.when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), F.try_variant_get(v, "$", "bigint"))
        elif kind == "double":
            e = F.when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                       F.try_variant_get(v, "$", "double"))
        elif kind == "boolean":
            e = F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
        cols.append(e.alias(name))
    good = parsed.where(F.col("_doc").isNotNull()).select(*keep, *cols)
    bad = parsed.where(F.col("_doc").isNull()).select(
        *keep, F.when(F.col("_null"), F.lit("null_document")).otherwise(F.lit("invalid_json")).alias("reason"))
    return good, bad
