"""Append-only outputs with a commit log, written only through Spark.

Every attempt to write a version (a table version, a micro-batch's rows, a snapshot) goes to a
new folder ``<root>/data/<label>-<random>``; only after the write has finished is a row
``(version, mark, path)`` appended to the commit log ``<root>/_commits``. Readers use committed
paths only, so an attempt that stopped midway is simply ignored, and nothing that exists is
ever overwritten or deleted. Both parts are written by Spark, so the same code works on any
shared file system.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("mark", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class Commit:
    version: int
    mark: str | None
    path: str
    parts: list | None = None


def _log(root: str) -> str:
    return f"{root}/_commits"


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """All commits, oldest version first (an empty list for a new root)."""
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).json(_log(root)).collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found = (Commit(int(r["version"]), r["mark"], r["path"], list(r["parts"]) if r["parts"] is not None else None) for r in rows)
    return sorted(found, key=lambda c: (c.version, c.path))


def last_commit(spark: SparkSession, root: str) -> Commit | None:
    """The newest committed version, or None."""
    found = commits(spark, root)
    return found[-1] if found else None


def attempt_path(root: str, label: str) -> str:
    """A fresh folder for one write attempt."""
    return f"{root}/data/{label}-{uuid.uuid4().hex}"


def write_attempt(df: DataFrame, root: str, label: str) -> str:
    path = attempt_path(root, label)
    df.write.mode("errorifexists").parquet(path)
    return path


def commit(
    spark: SparkSession, root: str, version: int, mark: str | None, path: str, parts: list | None = None
) -> None:
    """Append the commit row that makes ``path`` (or the folders ``parts``) the data of ``version``."""
    row = [(version, mark, path, parts)]
    spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(_log(root))


def read_commit(spark: SparkSession, c: Commit) -> DataFrame:
    """The data of a commit: its folder, or the union of its part folders."""
    return spark.read.parquet(*c.parts) if c.parts else spark.read.parquet(c.path)


def one_per_version(spark: SparkSession, root: str) -> list[Commit]:
    """One commit per version (a replayed version may be committed twice with equal data)."""
    seen: dict[int, Commit] = {}
    for c in commits(spark, root):
        seen.setdefault(c.version, c)
    return [seen[v] for v in sorted(seen)]
