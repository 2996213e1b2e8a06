"""Row keys shared by the text jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: Column | str) -> Column:
    """A 128-bit key of a text. It stands for a row's text where ids may be null or repeat."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("second"), text).alias("b"))
