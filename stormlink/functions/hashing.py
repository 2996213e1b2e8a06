"""Seeded, partitioning-independent pseudo-random numbers.

``rand()`` and ``DataFrame.sample`` depend on how rows are split into partitions, so a re-run
on a different cluster or after a lost executor could pick other rows. Here a row's random
number is a hash of the seed, a salt naming the purpose, and the row's identity, so it is the
same wherever and whenever the row is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def hash64(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of ``(seed, salt, cols...)``."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform01(seed: int, salt: str, *cols: Column | str) -> Column:
    """A double in [0, 1) drawn from the top 53 bits of :func:`hash64`."""
    h = hash64(seed, salt, *cols)
    top53 = F.shiftrightunsigned(h, 11)
    return top53.cast("double") / F.lit(_TWO_POW_53)
