"""Running aggregates over divided groups, and neighbours on the sphere, against plain versions."""

import math
import random

from pyspark.sql import functions as F

from stormlink.operators.running import with_running
from stormlink.operators.sphere import distance_km, positions_within


def test_running_values_cross_parts(spark):
    draw = random.Random(1)
    rows = [(g, k // 4, k, draw.choice([None, -2, 1, 5])) for g, n in (("a", 23), ("b", 1), ("c", 8)) for k in range(n)]
    table = spark.createDataFrame(rows, "g string, part int, k int, x int").repartition(4)
    values = {"total": ("sum", F.col("x")), "most": ("max", F.col("x")), "least": ("min", F.col("x"))}
    for before in (False, True):
        for backwards in (False, True):
            got = with_running(table, ["g"], "part", ["k"], values, before=before, backwards=backwards).collect()
            assert len(got) == len(rows)
            for r in got:
                inside = lambda k: k == r.k and not before or (k > r.k if backwards else k < r.k)
                seen = [x for g, _, k, x in rows if g == r.g and inside(k) and x is not None]
                assert (r.total, r.most, r.least) == ((sum(seen), max(seen), min(seen)) if seen else (None, None, None))


def km(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = (tuple(map(math.radians, x)) for x in (a, b))
    return 6371 * math.acos(max(-1.0, min(1.0, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s))))


def test_neighbours_equal_all_distances(spark):
    draw = random.Random(2)
    points = {(round(math.degrees(math.asin(draw.uniform(-1, 1))), 3), round(draw.uniform(-180, 180), 3)) for _ in range(150)}
    points |= {(90.0, 0.0), (89.9, 120.0), (89.8, -100.0), (10.0, 179.9), (10.0, -179.9), (10.0, 180.0), (0.0, 0.0), (-0.3, 0.2)}
    table = spark.createDataFrame(sorted(points), "lat double, lng double")
    for radius in (60.0, 900.0, 25_000.0):
        got = {((r.lat, r.lng), (r.other_lat, r.other_lng)) for r in positions_within(table, table, radius).collect()}
        assert got == {(a, b) for a in points for b in points if a == b or km(a, b) <= radius}


def test_equal_positions_are_at_distance_zero(spark):
    places = [(12.3456, -98.7654), (90.0, 1.0), (-33.1, 151.2)]
    table = spark.createDataFrame(places, "lat double, lng double")
    assert {r[0] for r in table.select(distance_km(F.col("lat"), F.col("lng"), F.col("lat"), F.col("lng"))).collect()} == {0.0}
