"""Groups of nearly equal documents by circulant MinHash.

A document's set holds its distinct five-word shingles, lower-cased (A-Z). Two documents are
linked when their sets have a Jaccard similarity of at least 0.75.

1. One permutation relabels all shingles; a second one, shifted circularly by another amount
   for each coordinate, orders them. So two permutations give all signature coordinates.
2. Equal sets collapse into one. Bands of four coordinates put the rest into buckets.
3. A document of which too few coordinates occur in any other candidate can have no partner
   and leaves; passages shared by thousands of otherwise different texts end here.
4. In each bucket all members are compared with one member, the one that shares most. Members
   that remain apart are compared with the rest in blocks. Links are confirmed on the full
   sets, and connected documents form a group.

At a similarity of exactly 0.75 the 32 bands miss a pair with a chance below 1 in 100,000;
closer pairs are missed more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.operators.components import components
from stormlink.llm.tables import text_key
from stormlink.tables import kept_table, read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4
#: Coordinates kept to estimate a similarity before full sets are fetched.
SAMPLED = 64
#: Share of agreeing coordinates below which a pair isn't confirmed: 4.6 deviations under 0.75.
LEAST_AGREEMENT = 0.5
#: Sets on each side of a block comparison, on average.
BLOCK = 256
#: Shingles of which a block comparison counts the holders at a time.
COLUMNS = 4096

_FIRST, _SECOND, _SHIFT = (np.uint64(x) for x in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x9E3779B97F4A7C15))


def shingle_sets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's distinct shingles, sorted within the text, and each text's first index."""
    first, end, row = ta.spans(~ta.WHITE_SPACE[data], starts)
    words = ta.ByteHasher(ta.LOWER[data]).ranges(first, end)
    counts = np.bincount(row, minlength=len(starts) - 1)
    whole = ta.runs_of(words, SHINGLE_WORDS)
    fits = row[: len(whole)] == row[len(words) - len(whole) :]
    hashes, owner = [whole[fits]], [row[: len(whole)][fits]]
    opens = np.cumsum(counts) - counts
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        hashes.append(ta.combined([words[opens[short] + k] for k in range(n)], seed=n))
        owner.append(short)
    values, rows = np.concatenate(hashes), np.concatenate(owner)
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(starts)))


def signatures(values: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates, one row for each non-empty set that begins at ``opens``."""
    out = np.empty((BANDS * BAND_ROWS, len(opens)), dtype=np.uint64)
    relabelled = ta.mix(values)
    ordered, high = np.empty_like(relabelled), np.empty_like(relabelled)
    with np.errstate(over="ignore"):
        for k in range(len(out)):
            np.add(relabelled, np.uint64(k + 1) * _SHIFT, out=ordered)
            np.multiply(ordered, _FIRST, out=ordered)
            np.right_shift(ordered, np.uint64(32), out=high)
            np.bitwise_xor(ordered, high, out=ordered)
            np.multiply(ordered, _SECOND, out=ordered)
            np.minimum.reduceat(ordered, opens, out=out[k])
    return out.T


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), pa.array(values.ravel(), type=kind))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set key, band keys and sampled coordinates of every text."""
    for batch in batches:
        for a, b, data, starts in ta.chunks(batch.column("text")):
            values, opens = shingle_sets(data, starts)
            sizes = np.diff(opens)
            full = sizes > 0
            keys = np.zeros((b - a, 2), dtype=np.uint64)
            bands = np.zeros((b - a, BANDS), dtype=np.uint64)
            sampled = np.zeros((b - a, SAMPLED), dtype=np.uint32)
            if full.any():
                at = opens[:-1][full]
                signature = signatures(values, at)
                for k in range(2):
                    keys[full, k] = np.add.reduceat(ta.mix(values + np.uint64(k)), at)
                for k in range(BANDS):
                    bands[full, k] = ta.combined(list(signature[:, k * BAND_ROWS : (k + 1) * BAND_ROWS].T), seed=k)
                sampled[full] = signature[:, :SAMPLED] >> np.uint64(7)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(a, b - a), batch.column("key").slice(a, b - a), pa.array(sizes, type=pa.int64()),
                 pa.array([x.tobytes() for x in keys], type=pa.binary()), _lists(bands.view(np.int64), pa.int64()), _lists(sampled.view(np.int32), pa.int32())],
                names=["id", "key", "n_shingles", "set_key", "bands", "sampled"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of every text."""
    for batch in batches:
        for a, b, data, starts in ta.chunks(batch.column("text")):
            values, opens = shingle_sets(data, starts)
            lists = pa.ListArray.from_arrays(pa.array(opens.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("set_key").slice(a, b - a), lists], names=["set_key", "shingles"])


def _crowded(profiles: DataFrame) -> DataFrame:
    """``(set_key, band)`` of the sets that share a band with another set."""
    rows = profiles.where("n_shingles > 0").select("set_key", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("set_key").alias("low"), F.max("set_key").alias("high")).where("low != high")
    return rows.join(shared.select("band"), "band").distinct()


def _with_partners(candidates: DataFrame) -> DataFrame:
    """Candidates of which enough coordinates occur in others, with the number of those."""
    rows = candidates.select("set_key", F.posexplode("sampled").alias("at", "value"))
    common = rows.groupBy("at", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = rows.join(common, ["at", "value"]).groupBy("set_key").agg(F.count(F.lit(1)).alias("shared"))
    return shared.where(F.col("shared") >= int(LEAST_AGREEMENT * SAMPLED))


def _confirmed(pairs: DataFrame, sampled: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(u, v)`` of sets that are similar enough, judged on the full sets.

    Pairs whose sampled coordinates rule that out leave before the full sets are joined.
    """
    named = lambda table, side, value: table.select(F.col("set_key").alias(side), F.col(value).alias(f"{side}_{value}"))
    agreeing = F.aggregate(F.zip_with("u_sampled", "v_sampled", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    for side in ("u", "v"):
        pairs = pairs.join(named(sampled, side, "sampled"), side)
    pairs = pairs.where(agreeing >= int(LEAST_AGREEMENT * SAMPLED)).select("u", "v")
    for side in ("u", "v"):
        pairs = pairs.join(named(shingles, side, "shingles"), side)
    both = F.size(F.array_intersect("u_shingles", "v_shingles"))
    either = F.size("u_shingles") + F.size("v_shingles") - both
    return pairs.where(both * 100 >= either * round(100 * similarity)).select("u", "v")


def _block_links(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links between a block's left and right sets that lie in different groups."""
    left, right = block[block["left"]], block[~block["left"]]
    if left.empty or right.empty:
        return pd.DataFrame({"u": [], "v": []})
    sets = [*left["shingles"], *right["shingles"]]
    sizes = np.array([len(x) for x in sets])
    _, at, copies = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = copies > 1
    rows, columns = np.repeat(np.arange(len(sizes)), sizes)[common[at]], (np.cumsum(common) - 1)[at][common[at]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(left), len(right)), dtype=np.float32)
    for first in range(0, int(common.sum()), COLUMNS):
        i, j = np.searchsorted(columns, [first, first + COLUMNS])
        held = np.zeros((len(sizes), COLUMNS), dtype=np.float32)
        held[rows[i:j], columns[i:j] - first] = 1
        both += held[: len(left)] @ held[len(left) :].T
    either = sizes[: len(left), None] + sizes[len(left) :] - both
    apart = left["component"].to_numpy()[:, None] != right["component"].to_numpy()
    u, v = np.nonzero((100 * both >= round(100 * similarity) * either) & apart)
    return pd.DataFrame({"u": left["set_key"].to_numpy()[u], "v": right["set_key"].to_numpy()[v]})


def _leftover_links(members: DataFrame, groups: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links ``(u, v)`` between sets that share a bucket but no group yet.

    A set that shares fewer than ``similarity`` of its shingles with all others here has no
    link and leaves. The others are compared with the sets around the same main group, a block
    of each side at a time, so a task holds two blocks however large the group, and only links
    leave it.
    """
    placed = members.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max_by("component", F.struct("shared", "set_key")).alias("main"))
    apart = kept_table(placed.join(mixed.where("low != high").select("band", "main"), "band").select("main", "set_key", "component").distinct(), "mixed_buckets")

    sets = shingles.join(apart.select("set_key").distinct(), "set_key")
    rows = sets.select("set_key", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("shingle")
    shared = rows.join(common, "shingle").groupBy("set_key").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("shared"))
    able = kept_table(apart.join(shared.where(F.col("shared") >= F.col("n") * similarity).select("set_key"), "set_key"), "able")

    lefts = (F.col("component") != F.col("main")).cast("int")
    counts = able.groupBy("main").agg(F.ceil(F.sum(lefts) / BLOCK).alias("left_blocks"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("right_blocks")).where("left_blocks > 0")
    both = able.join(counts, "main").join(sets, "set_key")
    block = lambda n: F.pmod(F.xxhash64("set_key"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    columns = ("main", "set_key", "component", "shingles")
    left = both.where(lefts == 1).select(*columns, F.lit(True).alias("left"), block("left_blocks").alias("i"), every("right_blocks").alias("j"))
    right = both.select(*columns, F.lit(False).alias("left"), every("left_blocks").alias("i"), block("right_blocks").alias("j"))
    return left.union(right).groupBy("main", "i", "j").applyInPandas(lambda rows: _block_links(rows, similarity), "u binary, v binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75) -> DataFrame:
    """Group the documents whose shingle sets are linked by ``similarity`` or more.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept``
    (whether the row has that id), a row for each input row. A text of fewer than five words
    has one shingle, its whole sequence; null and wordless texts have none and stay alone. A
    null id counts as larger than all others: it names no group, so a row without an id is
    kept only if its whole group has none.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", text_key("text"))
    id_type = source.schema["id"].dataType.simpleString()
    profiles = kept_table(source.mapInArrow(
        _profiles, f"id {id_type}, key struct<a: bigint, b: bigint>, n_shingles bigint, set_key binary, bands array<bigint>, sampled array<int>"), "profiles")
    crowded = kept_table(_crowded(profiles), "buckets")
    candidates = profiles.join(crowded.select("set_key").distinct(), "set_key").select("set_key", "key", "sampled").dropDuplicates(["set_key"])
    candidates = kept_table(candidates, "candidates")
    partners = kept_table(_with_partners(candidates), "partners")
    wanted = candidates.join(partners, "set_key").select("set_key", "key")
    shingles = kept_table(source.join(wanted, "key").select("set_key", "key", "text").dropDuplicates(["key"]).select("set_key", "text")
                          .mapInArrow(_sets, "set_key binary, shingles array<bigint>"), "shingles")

    members = crowded.join(partners, "set_key")
    rank = F.struct("shared", "set_key")
    hubs = members.groupBy("band").agg(F.max_by("set_key", rank).alias("u"))
    stars = kept_table(members.join(hubs, "band").select("u", F.col("set_key").alias("v")).where("u != v").distinct(), "stars")
    links = kept_table(_confirmed(stars, candidates, shingles, similarity), "links")
    groups = components(links)

    late = kept_table(_leftover_links(members, groups, shingles, similarity), "late_links")
    if not late.isEmpty():
        groups = components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).union(late))

    named = profiles.select("id", "n_shingles", "set_key").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.withColumn("component", F.coalesce("component", "set_key"))
    least = named.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("least"))
    own = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("least"))
    return named.join(least, "component", "left").select(
        F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.col("id").eqNullSafe(own).alias("kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest id stays.

    All columns pass unchanged. Ids may be null or repeat: a row without an id stays only if
    its group has no other, and of rows equal in id and text one stays.
    """
    key = text_key(text_col)
    rows = docs.withColumn("__row", F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), key["a"].alias("a"), key["b"].alias("b")))
    kept = near_duplicates(rows.select("__row", F.col(text_col).alias("text")), "__row", "text").where("kept").select("__row").distinct()
    same = rows["__row"].eqNullSafe(F.col("__kept"))
    found = rows.join(kept.withColumnRenamed("__row", "__kept"), same, "left_semi")
    return found.dropDuplicates(["__row"]).drop("__row")
