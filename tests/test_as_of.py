"""As-of joins against a search through all earlier rows."""

import json
import os
import random

from sluice.operators.as_of import as_of_join
from sluice.plans import topics


def test_every_row_gets_the_latest_match_however_common_its_key(spark):
    rng = random.Random(2)
    keys = ["hot"] * 8 + ["a", "b", None]
    left = [(n, rng.choice(keys), rng.choice([None, *range(40)])) for n in range(600)]
    right = [(rng.choice(keys), rng.choice([None, *range(5, 40)]), n, rng.choice([None, "x", "y"])) for n in range(200)]
    found = as_of_join(spark.createDataFrame(left, "n INT, k STRING, t INT"), spark.createDataFrame(right, "k STRING, t INT, n INT, v STRING"),
                       "k", "t", ["n"]).collect()
    assert len(found) == len(left)
    for row in found:
        fits = [(t, n, v) for k, t, n, v in right if None not in (k, t, row.k, row.t) and k == row.k and t <= row.t]
        assert (row.found and (row.found.t, row.found.n, row.found.v)) == (max(fits, key=lambda fit: fit[:2]) if fits else None)


def test_records_get_profiles_as_known_at_their_time(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "topic_records.parquet")).collect()
    profiles, want = {}, {}
    for row in rows:
        if row.topic == "topic1" and row.value is not None:
            try:
                found = json.loads(row.value.decode("utf-8", "replace"))
            except ValueError:
                continue
            if isinstance(found, dict) and found.get("user") is not None:
                user, age = found["user"], found.get("age")
                user = user if isinstance(user, str) else json.dumps(user, separators=(",", ":"))
                age = age if type(age) is int and abs(age) < 1 << 31 else None
                profiles.setdefault(user, set()).add((row.timestamp, row.partition, row.offset, age))
    for row in rows:
        if row.topic == "in":
            key = None if row.key is None else row.key.decode("utf-8", "replace")
            fits = [profile for profile in profiles.get(key, ()) if profile[0] <= row.timestamp]
            latest = max(fits, key=lambda profile: profile[:3]) if fits else (None,) * 4
            want[row.partition, row.offset] = (key, latest[3], latest[0])
    found = topics.enrich_records_as_of(spark, odd).collect()
    assert {(row.partition, row.offset): (row.key, row.age, row.profile_time) for row in found} == want and len(found) == len(want)
    assert sum(row.age is not None for row in found) > 100
