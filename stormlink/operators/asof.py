"""Nearest-time join with a tolerance, in both directions.

For every left row at time ``t`` the candidates are right rows with the same key. The
*predecessor* is the greatest ``(time, tie_break...)`` with ``time < t``; the *successor* is the
least with ``time >= t`` (a right row exactly at ``t`` is a successor). The nearer of the two
wins, the predecessor on equal distance, and it matches only if the distance is strictly
below the tolerance. One right row may serve many left rows; a left row gets at most one.

Plan. Both sides are unioned into one relation and two running ``last(ignorenulls)`` windows
find the predecessor (ascending order) and successor (descending order) of every left row.
That is one shuffle and two sorts, with no range join and no pairs. The window partition is
``(key, [year], time bucket)``: a right row is copied into every bucket that its tolerance
window overlaps, which keeps the answer exact (only rows within the tolerance can match) while
spreading a busy key over many buckets, so a hot airport never lands in a single task. Narrow
buckets spread a key further at the price of more copies of each right row
(``2 * tolerance / width + 1`` at most).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormlink.functions.times import epoch_seconds

_SIDE = "__side"
_T = "__t"
_EV = "__ev"
_ROW = "__row"
_BUCKET = "__bucket"
_YEAR = "__year"


def _keys(by: str | Sequence[str] | Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    if isinstance(by, str):
        return [(by, by)]
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in by]


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: str | Sequence[str] | Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    *,
    tie_break: Sequence[str] = (),
    tolerance: timedelta = timedelta(hours=1),
    same_year: bool = True,
    how: str = "inner",
    match_col: str = "match",
    bucket_minutes: int = 360,
    null_keys: bool = True,
) -> DataFrame:
    """Attach to each left row its nearest right row as a struct column ``match_col``.

    ``by`` names the equality keys (a name shared by both sides, or ``(left, right)`` pairs).
    ``tie_break`` orders right rows with equal times (predecessor: greatest; successor: least).
    ``same_year`` restricts candidates to the calendar year of the left time. ``how`` is
    ``inner`` (matched left rows only) or ``left`` (every left row, ``match_col`` null when
    nothing matches). Right rows with a null key, time or tie-break value never match.
    ``null_keys=False`` says that left rows hardly ever lack a key or time; a left join then
    reads its left side once instead of setting such rows apart in a second scan.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    tol_us = int(tolerance / timedelta(microseconds=1))
    tol_s = math.ceil(tol_us / 1_000_000)
    width = int(bucket_minutes) * 60
    if tol_us <= 0 or width <= 0:
        raise ValueError("tolerance and bucket width must be positive")
    keys = _keys(by)
    key_names = [f"__k{i}" for i in range(len(keys))]
    tb_names = [f"__tb{i}" for i in range(len(tie_break))]

    def bucket_of(seconds: Column) -> Column:
        return F.floor(seconds / F.lit(width))

    left_cols = left.columns
    lt = F.col(left_time)
    valid_left = lt.isNotNull()
    for lk, _ in keys:
        valid_left = valid_left & F.col(lk).isNotNull()

    set_apart = how == "left" and null_keys
    l_part = (left.filter(valid_left) if set_apart or how == "inner" else left).select(
        *[F.col(lk).alias(n) for (lk, _), n in zip(keys, key_names)],
        F.year(lt).alias(_YEAR) if same_year else F.lit(0).alias(_YEAR),
        bucket_of(epoch_seconds(lt)).alias(_BUCKET),
        lt.alias(_T),
        F.lit(0).alias(_SIDE),
        *[F.lit(None).cast(right.schema[c].dataType).alias(n) for c, n in zip(tie_break, tb_names)],
        F.lit(None).cast(
            right.select(F.struct(F.col(right_time).alias("__rt"), F.struct(*right.columns).alias("row"))).schema[0].dataType
        ).alias(_EV),
        F.struct(*left_cols).alias(_ROW),
    )

    rt = F.col(right_time)
    valid_right = rt.isNotNull()
    for _, rk in keys:
        valid_right = valid_right & F.col(rk).isNotNull()
    for c in tie_break:
        valid_right = valid_right & F.col(c).isNotNull()
    r_secs = epoch_seconds(rt)
    copies = F.sequence(bucket_of(r_secs - tol_s), bucket_of(r_secs + tol_s))
    r_part = right.filter(valid_right).select(
        *[F.col(rk).alias(n) for (_, rk), n in zip(keys, key_names)],
        F.year(rt).alias(_YEAR) if same_year else F.lit(0).alias(_YEAR),
        F.explode(copies).alias(_BUCKET),
        rt.alias(_T),
        F.lit(1).alias(_SIDE),
        *[F.col(c).alias(n) for c, n in zip(tie_break, tb_names)],
        F.struct(rt.alias("__rt"), F.struct(*right.columns).alias("row")).alias(_EV),
        F.lit(None).cast(left.select(F.struct(*left_cols)).schema[0].dataType).alias(_ROW),
    )

    both = l_part.unionByName(r_part)
    part = [*key_names, _YEAR, _BUCKET]
    order = [_T, _SIDE, *tb_names]
    frame = (Window.unboundedPreceding, Window.currentRow)
    w_pred = Window.partitionBy(*part).orderBy(*[F.col(c).asc() for c in order]).rowsBetween(*frame)
    w_succ = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order]).rowsBetween(*frame)

    found = (
        both.withColumn("__pred", F.last(_EV, ignorenulls=True).over(w_pred))
        .withColumn("__succ", F.last(_EV, ignorenulls=True).over(w_succ))
        .filter(F.col(_SIDE) == 0)
    )
    # Compared as intervals: taking their fields apart costs more than the windows.
    d_pred = F.col(_T) - F.col("__pred.__rt")
    d_succ = F.col("__succ.__rt") - F.col(_T)
    use_pred = F.col("__pred").isNotNull() & (F.col("__succ").isNull() | (d_pred <= d_succ))
    dist = F.when(use_pred, d_pred).otherwise(d_succ)
    best = F.when(use_pred, F.col("__pred.row")).otherwise(F.col("__succ.row"))
    matched = found.select(
        *[F.col(f"{_ROW}.{c}").alias(c) for c in left_cols],
        F.when(dist < F.lit(tolerance), best).alias(match_col),
    )
    if how == "inner":
        return matched.filter(F.col(match_col).isNotNull())
    if not set_apart:
        return matched
    unmatched = left.filter(~valid_left).withColumn(
        match_col, F.lit(None).cast(matched.schema[match_col].dataType)
    )
    return matched.unionByName(unmatched)
