"""Latest row per key, as a mergeable aggregate.

``max`` over a struct that begins with the ordering columns is a partial-then-final aggregate:
each task keeps one candidate per key before the shuffle, so a key with a huge number of
versions costs no more shuffle than a key with one. A ``row_number`` window would instead gather
every version of a key into one task. Each column is shuffled once, as a key or in the struct.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` columns (columns kept, order of ``df``).

    Rows that are equal in all of these are told apart by their other columns.
    """
    kept = [c for c in dict.fromkeys([*order, *df.columns]) if c not in key]
    picked = df.groupBy(*key).agg(F.max(F.struct(*kept)).alias("__latest"))
    return picked.select(*[F.col(c if c in key else f"__latest.{c}").alias(c) for c in df.columns])
