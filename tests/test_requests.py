from pyspark.sql import functions as F

from sluice.functions import durations, rules
from sluice.functions.codecs import decode_base64, encode_base64
from sluice.functions.crypto import decrypt_table, encrypt_column, encrypt_table
from sluice.operators import paging
from sluice.operators.ordered import positions


def test_paginate_clamps(spark):
    df = spark.createDataFrame([(i,) for i in range(20)], "k BIGINT")
    page = paging.paginate(df, ["k"], 2, 7).collect()
    assert [r["k"] for r in page] == list(range(7, 14)) and {r["page"] for r in page} == {2}
    assert [r["position"] for r in page] == list(range(8, 15))
    assert [r["k"] for r in paging.paginate(df, ["k"], 0, 7).collect()] == list(range(7))
    last = paging.paginate(df, ["k"], 99, 7).collect()
    assert [r["k"] for r in last] == list(range(14, 20)) and last[0]["page"] == 3
    empty = paging.paginate(df.where("k < 0"), ["k"], 5, 7)
    assert empty.count() == 0


def test_positions_with_hot_group_match_row_number(spark):
    rows = [("hot", i) for i in range(3000)] + [(f"g{i % 13}", i) for i in range(500)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g STRING, v BIGINT")
    got = {(r["g"], r["v"]): (r["position"], r["n"]) for r in positions(df, ["g"], ["v"], group_size="n",
                                                                        buckets=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vs = sorted(v for gg, v in rows if gg == g)
        for i, v in enumerate(vs):
            want[(g, v)] = (i + 1, len(vs))
    assert got == want
    pages = paging.assign_pages(df.where(F.col("g") == "hot"), ["v"], 1000).collect()
    assert {r["page_count"] for r in pages} == {3} and max(r["page"] for r in pages) == 3


def test_rule_three_valued_logic(spark):
    df = spark.createDataFrame([(90.0, 9), (0.0, 10), (100.0, 9), (100.0, 8), (None, 10), (None, 9), (100.0, None)],
                               "amount DOUBLE, item_count INT")
    out = rules.apply_rules(df, {"m": "count = 10 OR (total >= 100.0 AND count > 8)"},
                            {"count": "item_count", "total": "amount"})
    assert [r["m"] for r in out.collect()] == [False, True, True, False, True, None, None]


def test_acl_tokens(spark):
    df = spark.createDataFrame([("User:admin", "User:kafka;User:admin"), ("User:adm", "User:admin"),
                                ("User:admin", "user:admin"), ("User:admin", "; User:admin"),
                                ("User:admin", None), ("", "a;;b")], "principal STRING, acl STRING")
    kept = [r["principal"] for r in rules.filter_by_acl(df, "acl", "principal").collect()]
    assert kept == ["User:admin", ""]


def test_duration_labels(spark):
    cases = {123456789: "1d 10h", 12345678: "3h 25m", 123467: "2m 3s", 12346: "12s 346ms", 123: "123ms",
             0: "0ms", 86400000: "1d", 3600005: "1h", -1: None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "ms BIGINT")
    got = {r["ms"]: r["label"] for r in df.select("ms", durations.duration_label(F.col("ms")).alias("label")).collect()}
    assert got == cases


def test_aes_cbc_vector_and_round_trip(spark):
    # NIST SP 800-38A F.2.1 (CBC-AES128), first block.
    key, iv = "2b7e151628aed2a6abf7158809cf4f3c", "000102030405060708090a0b0c0d0e0f"
    df = spark.createDataFrame([("6bc1bee22e409f96e93d7e117393172a",)], "p STRING")
    enc = df.select(F.hex(F.unbase64(encrypt_column(F.unhex("p"), key, iv))).alias("c")).first()["c"]
    assert enc.lower().startswith("7649abac8119b246cee98e9b12e9197d")
    rows = spark.createDataFrame([(1, "User:admin", "h:1"), (2, None, "é中"), (3, "same", "same")],
                                 "request_id BIGINT, principal STRING, upstream_address STRING")
    sealed = encrypt_table(rows, ["principal", "upstream_address"], key, iv)
    third = sealed.where("request_id = 3").first()
    assert third["principal_enc"] == third["upstream_address_enc"]
    good, bad = decrypt_table(sealed, ["principal", "upstream_address"], key, iv, keep=["request_id"])
    assert sorted(map(tuple, good.collect())) == sorted(map(tuple, rows.collect())) and bad.count() == 0
    broken = sealed.withColumn("principal_enc", F.expr("substr(principal_enc, 1, length(principal_enc) - 4)"))
    good, bad = decrypt_table(broken, ["principal", "upstream_address"], key, iv, keep=["request_id"])
    assert [r["request_id"] for r in good.collect()] == [2]
    assert sorted(r["request_id"] for r in bad.collect()) == [1, 3]


def test_decryption_of_odd_rows_lazy_and_stored(spark, tmp_path):
    # Made-up key and rows: nulls, repeated ids, an empty text, and ciphertexts that are cut short, not Base64 or not UTF-8.
    key, iv, columns = "2b7e151628aed2a6abf7158809cf4f3c", "000102030405060708090a0b0c0d0e0f", ["principal", "address"]
    good_rows = [(1, "User:admin", "h:1"), (1, "User:admin", "h:1"), (2, None, None), (None, "", "é中")]
    df = spark.createDataFrame([*good_rows, (3, "cut short", None), (4, None, "no Base64"), (None, "kept", "no UTF-8")],
                               "request_id BIGINT, principal STRING, address STRING")
    address = F.when(F.col("address") == "no UTF-8", encrypt_column(F.unhex(F.lit("ff")), key, iv)).when(F.col("address") == "no Base64", "a$b=")
    principal = F.expr("if(request_id = 3, substr(principal_enc, 1, 20), principal_enc)")
    sealed = encrypt_table(df.withColumn("odd", address), columns, key, iv).select(
        "request_id", principal.alias("principal_enc"), F.coalesce("odd", "address_enc").alias("address_enc"))
    folder = str(tmp_path / "tried")
    for place in (None, folder):
        good, bad = decrypt_table(sealed, columns, key, iv, keep=["request_id"], folder=place)
        assert good.columns == df.columns and sorted(map(str, map(tuple, good.collect()))) == sorted(map(str, good_rows))
        assert sorted(str(tuple(row)) for row in bad.collect()) == ["(3, 'undecryptable')", "(4, 'undecryptable')", "(None, 'undecryptable')"]
    assert spark.read.parquet(folder).columns == [*sealed.columns, "_failed"]  # no plain text is stored


def test_base64_both_ways(spark):
    data = [b"", "é".encode(), bytes(range(58)) * 3, None]
    df = spark.createDataFrame([(i, bytearray(d) if d is not None else None) for i, d in enumerate(data)],
                               "id INT, b BINARY")
    enc = {r["id"]: r["t"] for r in encode_base64(df, "b", "t").collect()}
    assert enc[0] == "" and enc[1] == "w6k=" and "\n" not in enc[2] and enc[3] is None
    texts = spark.createDataFrame([(0, "aGVs\nbG8"), (1, "aGVsbG8="), (2, "a$b="), (3, "abcde"), (4, "")],
                                  "id INT, s STRING")
    good, bad = decode_base64(texts, "s", ["id"])
    assert {r["id"]: bytes(r["decoded"]) for r in good.collect()} == {0: b"hello", 1: b"hello", 4: b""}
    assert {r["id"]: r["reason"] for r in bad.collect()} == {2: "invalid_symbol", 3: "invalid_length"}
