"""Airport and station codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def origin_from_file(file_col: Column | str = "source_file") -> Column:
    """Export files are named after their origin airport: the first three characters."""
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.substring(c, 1, 3)


def strip_every_k(code: Column | str) -> Column:
    """Remove every upper-case ``K`` from a station code (``KJFK`` gives ``JF``)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.replace(c, F.lit("K"), F.lit(""))


def strip_k_prefix(code: Column | str) -> Column:
    """Drop a leading ``K`` only from ``K`` plus exactly three characters (``KJFK`` gives ``JFK``)."""
    c = F.col(code) if isinstance(code, str) else code
    return F.when(c.rlike("^K.{3}$"), F.substring(c, 2, 3)).otherwise(c)


CODE_RULES = {"every_k": strip_every_k, "prefix": strip_k_prefix}
