"""Vector codes, clusters and shards against plain Python versions, on small rows made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormlink.llm import centroids, shards, vector_codes, vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, distance string, `__vector` int"


def rows(n: int = 400, dimensions: int = 8) -> list[tuple]:
    draw = random.Random(7)
    places = [[draw.uniform(-1, 1) for _ in range(dimensions)] for _ in range(9)]
    out = [(i, [float(np.float32(round(x + draw.gauss(0, 0.05), 2))) for x in places[i % 9]], draw.choice([1, 2, None]), "x", "y", i) for i in range(n)]
    odd = [None, [], [0.5] * (dimensions - 1), [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1), [None] * dimensions]
    return [*out, *((1000 + i, v, 1, None, None, None) for i, v in enumerate(odd)), *((n + i, *out[0][1:]) for i in range(50)), (None, out[3][1], None, None, None, None)]


def whole(rows: list[tuple], dimensions: int = 8) -> list[tuple]:
    good = [r for r in rows if r[1] is not None and len(r[1]) == dimensions and all(x is not None and math.isfinite(x) for x in r[1])]
    return [(r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in good]


def nearest(point: list[int], places: list[list[int]]) -> tuple[int, int]:
    distance, k = min((sum((x - y) ** 2 for x, y in zip(point, c, strict=True)), k) for k, c in enumerate(places))
    return k, distance


def moved(points: list[list[int]], places: list[list[int]]) -> list[list[int]]:
    groups = [[] for _ in places]
    for p in points:
        groups[nearest(p, places)[0]].append(p)
    return [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, places, strict=True)]


def test_codes_match_a_plain_version(spark):
    table = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    good = whole(rows())
    first = [v for _, v, _ in sorted(good, key=lambda r: (r[0] is None, r[0]))[:32]]
    usable = table.where(vectors.usable("embedding", 8))
    books = vector_codes.fit_codebooks(usable, "vec_id", "embedding", 8, parts=4, entries=32, rounds=2)
    expected = []
    for p in range(4):
        part = [v[2 * p : 2 * p + 2] for _, v, _ in good]
        book = [v[2 * p : 2 * p + 2] for v in first]
        expected.append(moved(part, moved(part, book)))
    assert books.tolist() == expected
    got = vector_codes.with_codes(usable, "embedding", books)
    assert got.columns == ["vec_id", "label", "distance", "__vector", "code", "error"]
    own = [[nearest(v[2 * p : 2 * p + 2], expected[p]) for p in range(4)] for _, v, _ in good]
    wanted = sorted((str(i), bytes(k for k, _ in c), sum(d for _, d in c)) for (i, _, _), c in zip(good, own, strict=True))
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in got.collect()) == wanted


def test_long_runs_of_leaves_share_no_wrong_distances(monkeypatch):
    draw = np.random.default_rng(3)
    parts, entries = draw.integers(-4, 5, (3000, 4)), draw.integers(-4, 5, (20, 4))
    leaves, where, copies = vector_codes.distinct_parts(parts)
    assert (leaves[where] == parts).all() and copies.sum() == len(parts)
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    found, distance = vector_codes.nearest_entries(leaves, entries)
    every = ((leaves[:, None] - entries) ** 2).sum(axis=2)
    assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_orchard_search_equals_all_distances():
    draw = np.random.default_rng(4)
    for spread in (2, 400):
        points, places = draw.integers(-spread, spread, (2000, 5)), draw.integers(-spread, spread, (30, 5))
        places[7] = places[3]  # equal centroids: the smaller number wins
        every = ((points[:, None] - places) ** 2).sum(axis=2)
        found, distance = centroids.nearest_centroids(points, places)
        assert (found == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_clusters_match_a_plain_version(spark):
    table = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    good = whole(rows())
    hashed = lambda i: "~" if i is None else hashlib.sha256(f"2:{i}".encode()).hexdigest()
    places = [v for _, v, _ in sorted(good, key=lambda r: hashed(r[0]))[:40]]
    for _ in range(5):
        places = moved([v for _, v, _ in good], places)
    got, found = centroids.clustered(table, dimensions=8)
    assert found.tolist() == places
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got.collect()) == sorted((str(i), *nearest(v, places)) for i, v, _ in good)


def test_vector_jobs_without_usable_vectors(spark):
    for table in (spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, None, 1, "", "", 1), (2, [1.0], 1, "", "", 1)], SCHEMA)):
        assert vector_codes.compressed(table)[0].count() == 0
        assert centroids.clustered(table)[0].count() == 0


def test_too_large_components_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30] * 8, 1, "", "", 1)], SCHEMA)
    with pytest.raises(ValueError, match="components"):
        centroids.clustered(table, dimensions=8)


DOCUMENTS = "doc_id bigint, text string, shard string, `Slot` string, bucket int"


def documents(n: int) -> list[tuple]:
    texts = ["same text", None, "", "é ü 🙂", "long " * 20_000]
    return [(i, texts[i % 5] if i % 3 else f"text {i}", "a", "b", i) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 5, 23, 24, 500])
def test_shards_hold_every_document_once(spark, tmp_path, n):
    docs = spark.createDataFrame(documents(n), DOCUMENTS)
    got = shards.write_shards(docs.repartition(3), str(tmp_path / "a"), bucket_rows=40)
    assert sorted(got.columns) == ["bucket", "doc_id", "shard", "slot", "text"]
    found = got.collect()
    assert sorted((r.doc_id, r.text, r.bucket) for r in found) == [(i, t, b) for i, t, _, _, b in documents(n)]
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(k, [])) for k in range(24)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1

    again = shards.write_shards(docs.repartition(2), str(tmp_path / "b"), bucket_rows=40)
    place = lambda rows: {r.doc_id: (r.shard, r.slot) for r in rows}
    assert place(again.collect()) == place(found)
    if n == 500:
        other = shards.write_shards(docs, str(tmp_path / "c"), seed=1, bucket_rows=40)
        assert place(other.collect()) != place(found)


def test_documents_are_well_mixed(spark, tmp_path):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    got = shards.write_shards(docs, str(tmp_path / "a"), shards=4, bucket_rows=300).orderBy("shard", "slot").collect()
    order = np.array([r.doc_id for r in got])
    assert abs(np.corrcoef(order, np.arange(4000))[0, 1]) < 0.08
    assert (np.abs(np.diff(order)) == 1).mean() < 0.01


def test_equal_ids_and_null_ids_keep_their_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a")] * 30 + [(None, "b")] * 20, "doc_id bigint, text string")
    got = shards.write_shards(docs, str(tmp_path / "a"), shards=3, bucket_rows=10)
    assert sorted((r["shard"], r["count"]) for r in got.groupBy("shard").count().collect()) == [(0, 17), (1, 17), (2, 16)]
    assert got.where("doc_id = 1 and text = 'a'").count() == 30
