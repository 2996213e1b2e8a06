"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook. To find the nearest
entries of many parts at once, the distinct parts of a batch form a trie in lexicographic order,
one level for each dimension. A node holds the distances that its prefix has gathered to every
entry, so parts with a common prefix share that work. The leaves take the nearest entry and, in
training, add their part to it as often as the part occurs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm.vectors import first_vectors, group_means, usable, with_results
from stormlink.tables import kept_table, read_table

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Leaves whose distances are held at a time.
LEAVES = 4096


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, each row's index among them, and their numbers of copies."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), dtype=bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    where = np.empty(len(parts), dtype=np.int64)
    where[order] = np.cumsum(new) - 1
    return ordered[new], where, np.diff(np.append(np.flatnonzero(new), len(parts)))


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties: the first) and squared distance of distinct parts in lexicographic order.

    The trie is walked depth first, a run of leaves at a time; inside a run the nodes of one depth
    are computed together from their parents.
    """
    nearest, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for a in range(0, len(leaves), LEAVES):
        run = leaves[a : a + LEAVES]
        opens = np.zeros(len(run), dtype=bool)
        opens[0] = True
        gathered, node = np.zeros((1, len(entries)), np.int64), np.zeros(len(run), np.int64)
        for depth in range(run.shape[1]):
            opens[1:] |= run[1:, depth] != run[:-1, depth]
            at = np.flatnonzero(opens)
            step = run[at, depth, None] - entries[:, depth]
            gathered = gathered[node[at]] + step * step
            node = np.cumsum(opens) - 1
        nearest[a : a + LEAVES] = gathered.argmin(axis=1)
        distance[a : a + LEAVES] = gathered.min(axis=1)
    return nearest, distance


def fit_codebooks(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks ``(parts, entries, dimensions / parts)`` of whole numbers, from all ``vectors``, which must be usable.

    They start as the parts of the vectors with the smallest ids (null ids last). Each round moves
    every entry to the mean of the parts nearest to it. Fewer vectors than ``entries`` give fewer entries.
    """
    if dimensions % parts or entries > 256:
        raise ValueError("the dimensions must divide into equal parts, and a codebook can have 256 entries at most")
    first = first_vectors(vectors, vector_col, [F.col(id_col).asc_nulls_last()], entries, dimensions)
    width, entries = dimensions // parts, len(first)
    books = first.reshape(entries, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if entries else 0):

        def sums(values: np.ndarray, books: np.ndarray = books) -> tuple[np.ndarray, np.ndarray]:
            total, members = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for p, book in enumerate(books):
                leaves, _, copies = distinct_parts(values[:, p * width : (p + 1) * width])
                nearest, _ = nearest_entries(leaves, book)
                np.add.at(total[p], nearest, leaves * copies[:, None])
                np.add.at(members[p], nearest, copies)
            return total.reshape(-1, width), members.reshape(-1)

        books = group_means(vectors, vector_col, dimensions, books.reshape(-1, width), sums).reshape(books.shape)
    return books


def with_codes(vectors: DataFrame, vector_col: str, books: np.ndarray, code_col: str = "code", error_col: str = "error") -> DataFrame:
    """Replace usable vectors by their code (a byte for each part) and its squared error."""
    width = books.shape[2]

    def found(values: np.ndarray) -> list[pa.Array]:
        codes, error = np.zeros((len(values), len(books)), np.uint8), np.zeros(len(values), np.int64)
        for p, book in enumerate(books):
            leaves, where, _ = distinct_parts(values[:, p * width : (p + 1) * width])
            nearest, distance = nearest_entries(leaves, book)
            codes[:, p] = nearest[where]
            error += distance[where]
        return [pa.array([c.tobytes() for c in codes], type=pa.binary()), pa.array(error)]

    return with_results(vectors, vector_col, len(books) * width, {code_col: "binary", error_col: "bigint"}, found)


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", dimensions: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Codes and errors of all usable vectors, with the codebooks they refer to.

    Vectors that are null, have another number of components, or hold a null or non-finite one
    leave. Ids may be null or repeat; each row gets its own code. Other columns pass unchanged,
    but for ``code`` and ``error``, which are replaced. Without usable vectors the result is empty.
    """
    rows = vectors.where(usable(vector_col, dimensions))
    books = fit_codebooks(rows, id_col, vector_col, dimensions)
    return with_codes(rows, vector_col, books), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error of each, that of its label's vectors, and a digest of the codebooks."""
    codes, books = compressed(read_table(spark, folder, "embeddings"))
    codes = kept_table(codes.select("vec_id", "label", "code", "error"), "vector_codes")
    by_label = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["group"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
