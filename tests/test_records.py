import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.functions.records import apply_schema, parse_delimited, utf8_text
from sluice.plans.ingest import PROFILE_SCHEMA


def _parse(spark, values, int_fields=("id",)):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n INT, value STRING")
    good, bad = parse_delimited(df, ["id", "name", "part"], int_fields=int_fields, on_error="quarantine",
                                empty_as_null=["part"])
    return ({r["n"]: (r["id"], r["name"], r["part"]) for r in good.collect()},
            {r["n"]: r["reason"] for r in bad.collect()})


def test_delimited_fields_are_positional_and_verbatim(spark):
    good, bad = _parse(spark, ["1,a,p,extra", "1,,p", '1,"a,b",p', " 7 , x ,01", "2,b,"], int_fields=())
    assert good[0] == ("1", "a", "p")
    assert good[1] == ("1", "", "p")
    assert good[2] == ("1", '"a', 'b"')
    assert good[3] == (" 7 ", " x ", "01")
    assert bad == {4: "too_few_fields"}


def test_delimited_bad_rows_and_reasons(spark):
    good, bad = _parse(spark, ["1,a,", "1,a", None, "x,a,p", " 12 ,a,p", "99999999999,a,p", "+5,a,p", "", "1,a,,"])
    assert bad == {0: "too_few_fields", 1: "too_few_fields", 2: "null_value", 3: "bad_id",
                   5: "bad_id", 7: "too_few_fields", 8: "too_few_fields"}
    assert good[4] == (12, "a", "p")
    assert good[6] == (5, "a", "p")


def test_empty_part_is_null(spark):
    good, _ = _parse(spark, ["1,a, ", "1,a,x,"], int_fields=())
    assert good[0][2] == " "
    assert good[1][2] == "x"


def test_json_profile_fields(spark):
    rows = ['{"user":"a","age":"1"}', "{bad", '{"User":"a","age":3}', "", '{"user":5,"age":99999999999}',
            '{"user":"b","age":1.5}', '{"user":"c","age":42}']
    df = spark.createDataFrame([(r,) for r in rows], "value STRING")
    out = [tuple(r) for r in df.select(F.from_json("value", PROFILE_SCHEMA).alias("d")).select("d.*").collect()]
    assert out == [("a", None), (None, None), (None, 3), (None, None), ("5", None), ("b", None), ("c", 42)]


def test_invalid_utf8_becomes_replacement(spark):
    raw = [b"ok", b"\xff\xfeA", b"caf\xe9", b"\xe2\x82", None]
    df = spark.createDataFrame([(bytearray(b) if b is not None else None,) for b in raw], "b BINARY")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in raw]


def test_schema_keeps_refuses_or_sets_aside_what_does_not_fit(spark):
    rows = [("1", "2026-02-03"), ("x", "2026-02-03"), (None, None), ("7", "soon"), ("y", "soon")]
    frame, schema = spark.createDataFrame(rows, "n STRING, day STRING"), [("n", "int"), ("day", "date")]
    day = dt.date(2026, 2, 3)
    assert [tuple(r) for r in apply_schema(frame, schema).collect()] == [(1, day), (None, day), (None, None), (7, None), (None, None)]
    good, bad = apply_schema(frame, schema, on_error="quarantine")
    assert [tuple(r) for r in good.collect()] == [(1, day), (None, None)]
    assert [tuple(r) for r in bad.collect()] == [("x", "2026-02-03", "n"), ("7", "soon", "day"), ("y", "soon", "n,day")]
    assert apply_schema(frame.limit(1), schema, on_error="fail").count() == 1
    with pytest.raises(Exception, match="values do not fit: n"):
        apply_schema(frame.where("n = 'x'"), schema, on_error="fail").collect()
