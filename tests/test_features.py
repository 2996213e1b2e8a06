"""The 14-slot weather encoding."""

import itertools
import random

from stormlink.functions.vocab import SEVERITIES, WEATHER_TYPES, encode_features


def test_all_type_severity_pairs(spark):
    rng = random.Random(7)
    rows = [(t, s, rng.uniform(0, 9)) for t, s in itertools.product(WEATHER_TYPES, SEVERITIES)]
    df = spark.createDataFrame(rows, "t string, s string, p double")
    for r in df.select("t", "s", "p", encode_features("t", "s", "p").alias("f")).collect():
        assert len(r.f) == 14
        assert r.f[WEATHER_TYPES.index(r.t)] == 1.0 and sum(r.f[:7]) == 1.0
        assert r.f[7 + SEVERITIES.index(r.s)] == 1.0 and sum(r.f[7:13]) == 1.0
        assert r.f[13] == r.p


def test_unknown_none_and_null_values(spark):
    rows = [("Drizzle", "Extreme", 2.25), ("None", "None", 0.0), ("rain", " Light", None), (None, None, 1.5)]
    df = spark.createDataFrame(rows, "t string, s string, p double")
    got = [r[0] for r in df.select(encode_features("t", "s", "p")).collect()]
    assert got == [[0.0] * 13 + [2.25], [0.0] * 14, [0.0] * 14, [0.0] * 13 + [1.5]]
