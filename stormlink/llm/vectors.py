"""Whole-number vectors for the jobs that group or compress embeddings.

Components are scaled and rounded down to whole numbers, so distances and means are exact and the
same on every machine, however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256
#: Scaled components must stay below this, so that four times a squared distance fits in 64 bits.
LARGEST = 1 << 26


def usable(column: str, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, none of them null, infinite or not a number."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(column) == dimensions) & finite, F.lit(False))


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """An Arrow column of usable vectors as one row of whole numbers each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.floor(values * SCALE)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST // SCALE} in size")
    return scaled.astype(np.int64).reshape(-1, dimensions)


def first_vectors(vectors: DataFrame, column: str, order: list[Column], n: int, dimensions: int) -> np.ndarray:
    """The ``n`` first usable vectors in ``order``; equal places go to the lesser vector."""
    rows = vectors.where(usable(column, dimensions)).orderBy(*order, column).limit(n).select(F.col(column).cast("array<double>").alias("v")).collect()
    return matrix(pa.array([r["v"] for r in rows], type=pa.list_(pa.float64())), dimensions)


def group_means(vectors: DataFrame, column: str, dimensions: int, before: np.ndarray, sums: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``before`` with each group's row replaced by the mean of its members, rounded down.

    ``sums`` takes a batch of vectors and returns the members' sum and number for every group.
    Each task adds up its own batches, so a row for each group and task is all that is shuffled.
    Groups without members keep their row.
    """
    groups, width = before.shape

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros((groups, width), np.int64), np.zeros(groups, np.int64)
        for batch in batches:
            some, n = sums(matrix(batch.column(0), dimensions))
            total += some
            members += n
        held = np.flatnonzero(members)
        columns = [pa.array(held), pa.array(members[held]), *(pa.array(x) for x in total[held].T)]
        yield pa.RecordBatch.from_arrays(columns, names=["g", "n", *(f"s{k}" for k in range(width))])

    names = [f"s{k}" for k in range(width)]
    parts = vectors.select(column).mapInArrow(added, ", ".join(f"{c} bigint" for c in ("g", "n", *names)))
    after = before.copy()
    for row in parts.groupBy("g").agg(*(F.sum(c).alias(c) for c in ("n", *names))).collect():
        after[row["g"]] = [row[c] // row["n"] for c in names]
    return after


def with_results(vectors: DataFrame, column: str, dimensions: int, results: dict[str, str], found: Callable[[np.ndarray], list[pa.Array]]) -> DataFrame:
    """Replace the vectors by the columns ``results`` (name to type) that ``found`` computes from a batch of them.

    Other columns pass unchanged; those named like a result are replaced.
    """
    taken = {name.lower() for name in (*results, column)}
    kept = [f for f in vectors.schema if f.name.lower() not in taken]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = found(matrix(batch.column(len(kept)), dimensions))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *new], names=[*(f.name for f in kept), *results])

    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{k}` {v}" for k, v in results.items())]
    return vectors.select(*(F.col(f"`{f.name}`") for f in kept), column).mapInArrow(mapped, ", ".join(fields))
