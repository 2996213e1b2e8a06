"""Clusters of vectors around centroids, found by Orchard's search.

For each centroid the others are listed by their distance from it. A vector starts at one
centroid and reads that one's list: as soon as a nearer centroid turns up, it goes on with that
one's list. Centroids that lie more than twice as far from the current centroid as the vector
does can't be nearer, so the search stops at the first of them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm.vectors import first_vectors, group_means, usable, with_results
from stormlink.tables import kept_table, read_table

CENTROIDS, ROUNDS = 40, 5


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number) and squared distance of each point.

    Every point follows its own lists; a step takes the next listed centroid of all points that
    are still searching.
    """
    between = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    lengths, sizes = np.einsum("ij,ij->i", points, points), np.einsum("ij,ij->i", centroids, centroids)

    def distances(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return lengths[rows] + sizes[numbers] - 2 * np.einsum("ij,ij->i", points[rows], centroids[numbers])

    searching = np.arange(len(points))
    current, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    distance = distances(searching, current)
    visited = np.zeros((len(points), len(centroids)), dtype=bool)
    visited[:, 0] = True
    while len(searching):
        listed = lists[current[searching], place[searching]]
        within = between[current[searching], listed] <= 4 * distance[searching]
        searching, listed = searching[within], listed[within]
        place[searching] += 1
        new = ~visited[searching, listed]
        rows, numbers = searching[new], listed[new]
        visited[rows, numbers] = True
        found = distances(rows, numbers)
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (numbers < current[rows]))
        rows = rows[nearer]
        current[rows], distance[rows], place[rows] = numbers[nearer], found[nearer], 0
        searching = searching[place[searching] < len(centroids)]
    return current, distance


def fit_centroids(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, centroids: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> np.ndarray:
    """Centroids of whole numbers from all ``vectors``, which must be usable.

    They start as the vectors whose ids have the smallest hashes (null ids last), fewer if there
    are fewer vectors. Each round moves every centroid to the mean of its vectors.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256).asc_nulls_last()
    found = first_vectors(vectors, vector_col, [draw], centroids, dimensions)
    for _ in range(rounds if len(found) else 0):

        def sums(values: np.ndarray, before: np.ndarray = found) -> tuple[np.ndarray, np.ndarray]:
            nearest, _ = nearest_centroids(values, before)
            total = np.zeros_like(before)
            np.add.at(total, nearest, values)
            return total, np.bincount(nearest, minlength=len(before))

        found = group_means(vectors, vector_col, dimensions, found, sums)
    return found


def clustered(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """The ``cluster`` and squared ``distance`` of all usable vectors in place of the vectors, and the centroids.

    Vectors that are null, have another number of components, or hold a null or non-finite one
    leave. Ids may be null or repeat. Other columns pass unchanged, but for ``cluster`` and
    ``distance``, which are replaced. Without usable vectors the result is empty.
    """
    rows = vectors.where(usable(vector_col, dimensions))
    centroids = fit_centroids(rows, id_col, vector_col, dimensions)
    results = {"cluster": "int", "distance": "bigint"}

    def found(values: np.ndarray) -> list[pa.Array]:
        nearest, distance = nearest_centroids(values, centroids)
        return [pa.array(nearest, type=pa.int32()), pa.array(distance)]

    return with_results(rows, vector_col, dimensions, results, found), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the summed distances, and a digest of its centroid."""
    rows, centroids = clustered(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    rows = kept_table(rows.select("vec_id", "cluster", "distance"), "clusters")
    sums = {r["cluster"]: r["s"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    facts = [(k, sums[k], sum(sums.values()), digest(centroids[k])) for k in sorted(sums)]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
