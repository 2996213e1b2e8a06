"""Keeping rows by a flag computed in the same projection, without repeating the work.

``df.filter(flag)`` after a projection that computes ``flag`` is pushed below it, and the
optimizer copies the flag's whole expression into the predicate, so expensive parsing runs
once for the filter and again for the output. Keeping rows through a zero-or-one element
``inline`` generator leaves the projection where it is and evaluates it once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_where(df: DataFrame, flag: str, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose boolean column ``flag`` is true, projected to ``cols``."""
    row = F.struct(*[F.col(c) for c in cols])
    kind = df.select(row.alias("r")).schema["r"].dataType
    keep = F.when(F.coalesce(F.col(flag), F.lit(False)), F.array(row)).otherwise(F.array().cast(T.ArrayType(kind)))
    return df.select(F.inline(keep))
