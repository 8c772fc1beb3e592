"""JSON functions against Python's own parser, on made-up texts."""

import json
from decimal import Decimal

from sluice.functions import jsondocs

DOCUMENTS = [
    '{"user":"a","age":1}', '{"user":"a","user":"b","age":1}', '{"user":"a","age":1},"end"] x', '{"user":"a","age":1},"end"]', '{"user":"a"} x',
    '{"user":"a"}{"user":"b"}', '{"user":"a"},{"end of text":1}', '{"user":"a","age":"7"}', '{"user":"a","age":1.0}', '{"user":"a","age":99999999999}',
    '{"user":7}', '{"user":{"b":1, "a":[true,null]}}', '{"user":null,"age":3}', '{"User":"a","age":3}', "{'user':'a'}", '{"user":"a",}', '{"user":NaN}',
    ' \n{"user":"é\\n\\u00e9 \\" ]","age":-5}\t', "[1,2]", '"text"', "5", "null", "", " ", "{", "nothing", None,
    '{"n":123456789012345678901234567890123456789012345}', '{"n":123456789012345678901234567890123456789012346}', '{"n":12.50}', '{"n":1e3}', '{"n":1000.0}',
    '{"n":1000}', '{"n":"1000"}', '{"n":12.5,"n":13}', '{"n":[1,{"b":2,"a":1}]}', '{"n":[1,{"a":1,"b":2}]}', '{"n":true}', '{"n":null}',
]


def parsed(text):
    """The object in a text, by a parser that knows no NaN; numbers stay exact."""
    def refuse(name):
        raise ValueError(name)
    try:
        found = json.loads(text or "", parse_constant=refuse, parse_float=Decimal)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def shown(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def test_fields_of_exactly_one_object(spark):
    frame = spark.createDataFrame(list(enumerate(DOCUMENTS)), "n int, text string")
    found = {row.n: row.doc for row in frame.select("n", jsondocs.json_struct(frame.text, "user STRING, age INT").alias("doc")).collect()}
    for n, text in enumerate(DOCUMENTS):
        want = parsed(text)
        if want is None:
            assert found[n] is None, text
            continue
        age = want.get("age")
        assert found[n].age == (age if type(age) is int and abs(age) < 1 << 31 else None), text
        assert found[n].user == shown(want.get("user")), text


def test_profile_counts_types_and_distinct_values(spark):
    kinds = {str: "string", bool: "boolean", int: "integer", Decimal: "decimal", type(None): "null", dict: "object", list: "array"}
    want = {}
    for text in DOCUMENTS:
        for key, value in (parsed(text) or {}).items():
            same = json.dumps(value, sort_keys=True, default=float)
            docs, values = want.setdefault((key, kinds[type(value)]), [0, set()])
            want[key, kinds[type(value)]] = [docs + 1, values | {same}]
    frame = spark.createDataFrame([(text,) for text in DOCUMENTS], "text string")
    found = {(row.key, row.json_type): (row.docs, row.distinct_values) for row in jsondocs.profile_json(frame, "text").collect()}
    assert found == {key: (docs, len(values)) for key, (docs, values) in want.items()}


def test_shredding_sets_aside_what_is_no_document(spark):
    frame = spark.createDataFrame(list(enumerate(DOCUMENTS[:6])), "n int, text string")
    good, bad = jsondocs.shred_json(frame, "text", {"user": ("$.user", "string")}, ["n"])
    assert {row.n: row.user for row in good.collect()} == {0: "a", 1: "b"}
    assert {row.n for row in bad.collect()} == {2, 3, 4, 5}
