"""Linear quantile regression and exact quantiles, in passes over the rows that return few numbers.

For a quantile q, a row with label y and prediction p costs ``q (y - p)`` if ``y >= p``, else
``(1 - q) (p - y)``. That cost has a kink at ``y = p``. Within ``width`` of the kink a parabola
takes its place, which lifts the mean cost by at most ``width / 4``; the smooth cost has a
gradient and curvature, so Newton steps apply. The width shrinks until the lift no longer
matters. Each pass tries several step lengths at once. Equal rows are counted once, up front, and
dealt to as few tasks as their number needs, since there are up to a hundred passes.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Damping of the Newton steps tried in one pass, in units of the smooth cost's curvature.
DAMPING = np.array([1e-9, 1e-6, 1e-5, 1e-4, 1e-3, 3e-3, 1e-2, 3e-2, 0.1, 0.3, 1.0, 3.0, 10.0])
SHRINK = 3.0
MAX_PASSES = 1000
BUCKETS = 1000
#: Distinct rows that one task of a pass takes, about.
TASK_ROWS = 20_000


@dataclass
class QuantileFit:
    quantile: float
    weights: np.ndarray
    intercept: float
    loss: float
    baseline_loss: float
    n: int


@dataclass
class Point:
    """Mean smooth cost at ``at``, mean true cost, and the smooth cost's gradient and curvature."""

    at: np.ndarray
    smooth: float
    cost: float
    gradient: np.ndarray
    curvature: np.ndarray


def cost_sums(x: np.ndarray, y: np.ndarray, n: np.ndarray, at: np.ndarray, q: float, width: float) -> np.ndarray:
    """Sums over rows of the smooth cost, the true cost, the gradient and the curvature."""
    rest = y - x @ at
    near = np.abs(rest) < width
    slope = np.where(rest >= 0, q, q - 1)
    cost = slope * rest
    smooth = np.where(near, rest * rest / (4 * width) + width / 4 + (q - 0.5) * rest, cost)
    slope = np.where(near, rest / (2 * width) + q - 0.5, slope)
    close = x[near]
    return np.concatenate([[n @ smooth, n @ cost], -(n * slope) @ x, ((close.T * n[near]) @ close / (2 * width)).ravel()])


def _search(q: float, d: int, width: float, tolerance: float) -> Generator[tuple[list[np.ndarray], float], list[Point], Point]:
    """Newton's search for one quantile; yields the points to evaluate at a width and returns the best one."""
    here, = yield [np.zeros(d)], width
    best, before = here, None
    while True:
        steps = [np.linalg.solve(here.curvature + m / (2 * width) * np.eye(d), here.gradient) for m in DAMPING]
        tried = [here.at - step for step in steps]
        if before is not None:  # the least point moves nearly straight as the width shrinks
            tried += [here.at + (here.at - before) * s for s in (1 / SHRINK, 1.0, 3.0)]
        points = yield tried, width
        best = min(best, *points, key=lambda p: p.cost)
        least = min(points, key=lambda p: p.smooth)
        gain = here.smooth - least.smooth
        if gain > 0:
            before, here = here.at, least
        slack = np.linalg.norm(here.gradient) * (1 + np.linalg.norm(here.at))
        if slack <= max(width / 4, tolerance * best.cost) or gain <= 1e-12 * best.cost:
            if width / 4 <= tolerance * best.cost or best.cost == 0 or width < 1e-12:
                return best
            width /= SHRINK
            here, = yield [here.at], width


def _evaluate(rows: DataFrame, scale: np.ndarray, total: float, asked: Sequence[tuple[np.ndarray, float, float]]) -> list[Point]:
    """All asked (point, quantile, width) in one pass; each task sends on one row of fixed length."""
    d = len(scale)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(len(asked) * (2 + d + d * d))
        for batch in batches:
            if batch.num_rows:
                y, n = (batch.column(c).to_numpy() for c in ("label", "n"))
                x = np.column_stack([batch.column("x").flatten().to_numpy().reshape(len(y), -1), np.ones(len(y))]) / scale
                out += np.concatenate([cost_sums(x, y, n, *one) for one in asked])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out))), pa.array(out)], names=["place", "value"])

    parts = rows.mapInArrow(sums, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(len(parts))
    for place, value in parts:
        values[place] = value / total
    return [Point(at, v[0], v[1], v[2 : 2 + d], v[2 + d :].reshape(d, d)) for (at, _, _), v in zip(asked, values.reshape(len(asked), -1), strict=True)]


def weighted_quantile(rows: DataFrame, value: str, weight: str, q: float) -> float:
    """The least value that a share ``q`` of the weight doesn't exceed.

    Each pass counts the remaining range in equal parts and goes on in the part that holds the quantile.
    """
    v = F.col(value)
    low, high, total = rows.agg(F.min(v), F.max(v), F.sum(weight)).first()
    below = 0.0
    while low < high:
        part = F.least(F.floor((v - low) / ((high - low) / BUCKETS)), F.lit(BUCKETS - 1))
        counts = rows.where(v.between(low, high)).groupBy(part.alias("part")).agg(F.sum(weight).alias("n"), F.min(v).alias("low"), F.max(v).alias("high"))
        for r in sorted(counts.collect(), key=lambda r: r["part"]):
            low, high = r["low"], r["high"]
            if below + r["n"] >= q * total:
                break
            below += r["n"]
    return low


def fit_quantiles(df: DataFrame, quantiles: Sequence[float], features: str = "features", label: str = "label", tolerance: float = 1e-5) -> list[QuantileFit]:
    """The linear function of ``features`` with the least mean cost for each quantile, and the best constant's cost.

    Labels and features must be finite. ``tolerance`` is how far, in proportion, the cost may
    lie above the least possible. An empty table gives no fits.
    """
    rows = df.groupBy(F.col(features).alias("x"), F.col(label).alias("label")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = kept.coalesce(kept.count() // TASK_ROWS + 1)
        first = rows.select(F.size("x")).first()
        if first is None:
            return []
        squares = [F.sum(F.col("x")[i] * F.col("x")[i] * F.col("n")) for i in range(first[0])]
        total, size, *sums = rows.agg(F.sum("n"), F.sum(F.abs("label") * F.col("n")), *squares).first()
        scale = np.sqrt(np.array([*sums, total]) / total)
        scale[scale == 0] = 1.0
        searches = [_search(q, len(scale), 4 * size / total or 1.0, tolerance) for q in quantiles]
        wanted, found = {i: next(s) for i, s in enumerate(searches)}, {}
        for _ in range(MAX_PASSES):
            asked = [(at, quantiles[i], width) for i, (points, width) in wanted.items() for at in points]
            answers = iter(_evaluate(rows, scale, total, asked))
            for i, (points, _) in list(wanted.items()):
                try:
                    wanted[i] = searches[i].send([next(answers) for _ in points])
                except StopIteration as done:
                    found[i] = done.value
                    del wanted[i]
            if not wanted:
                break
        else:
            raise RuntimeError(f"no quantile fit within {MAX_PASSES} passes")
        out = []
        for i, q in enumerate(quantiles):
            constant = weighted_quantile(rows, "label", "n", q)
            rest = F.col("label") - F.lit(constant)
            baseline = rows.agg(F.sum(F.when(rest >= 0, rest * q).otherwise(rest * (q - 1)) * F.col("n"))).first()[0] / total
            w = found[i].at / scale
            out.append(QuantileFit(q, w[:-1], float(w[-1]), found[i].cost, baseline, int(total)))
        return out
    finally:
        kept.unpersist()
