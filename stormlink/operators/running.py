"""Running sums, maxima and minima over groups of any size.

A plain window gathers a whole group into one task. Here each group is divided into parts that
follow one another, such as the days of an airport's history. Every part is summed up in one row,
those rows carry the state from part to part, and the rows of a part then start from the state
that reaches it. So a task holds a part of a group, and one row for each of a group's parts.

Some uses:

* the row before: the running maximum, without the row itself, of a struct that begins with the order;
* rows since the last reset: the running count less its running maximum at resets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a + b, a, b)),
    "max": (F.max, F.greatest),
    "min": (F.min, F.least),
}


def with_running(
    rows: DataFrame, by: Sequence[str], part: str, order: Sequence[str], values: dict[str, tuple[str, Column]], *,
    before: bool = False, backwards: bool = False,
) -> DataFrame:
    """Add running aggregates of each ``by`` group in ``order``.

    ``values`` names the new columns: ``{name: ("sum" | "max" | "min", column)}``. ``part`` divides
    the group and must rise with ``order``. ``before`` leaves the row itself out, so a group's
    first row has null. ``backwards`` runs from the group's end to its start. ``rows`` is read
    twice. Rows with a null in ``by`` or ``part`` leave.
    """
    way = (lambda c: F.col(c).desc()) if backwards else (lambda c: F.col(c).asc())
    start = Window.unboundedPreceding
    totals = rows.groupBy(*by, part).agg(*(_KINDS[kind][0](value).alias(name) for name, (kind, value) in values.items()))
    earlier = Window.partitionBy(*by).orderBy(way(part)).rowsBetween(start, -1)
    carried = totals.select(*by, part, *(_KINDS[kind][0](name).over(earlier).alias(f"__carried_{name}") for name, (kind, _) in values.items()))
    own = Window.partitionBy(*by, part).orderBy(*(way(c) for c in order)).rowsBetween(start, -1 if before else Window.currentRow)
    merged = [_KINDS[kind][1](F.col(f"__carried_{name}"), _KINDS[kind][0](value).over(own)).alias(name) for name, (kind, value) in values.items()]
    return rows.join(carried, [*by, part]).select(*rows.columns, *merged)
