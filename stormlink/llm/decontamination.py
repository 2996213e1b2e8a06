"""Finding benchmark items in documents by spaced seeds.

A spaced seed is a fixed mask over consecutive words: only words under a 1 enter its hash, so a
hit survives substituted words under the zeros. Documents' hashes are joined with those of the
benchmark, and the words around each hit decide: an item leaks if, aligned at the hit, some 13
consecutive words of it (all, if it is shorter) agree with the document's in at least 75 %.
Short items follow stricter rules, as many texts hold something like them: those of four or
five words must stand there word for word, and those of up to three words leak only into
texts that consist of them alone.

Before the join, a bit map of the benchmark's hashes drops document hashes that can't match.
The map has a fixed size; a benchmark that fills it makes the join larger, not the result
smaller.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.llm.tables import text_key
from stormlink.tables import read_table

#: The short masks fit between the changed words of every item of 6 words or more that agrees well enough.
MASKS = ("11101100111", "1101011011", "111111", "10111", "111001", "1100101")
WINDOW, SIMILARITY = 13, 0.75
#: Items with fewer words than FEW are found through SHORT_MASK, word for word.
SHORT_MASK, FEW = "1111", 6
#: Words kept on both sides of a seed's first word; passages are judged within them.
AROUND = 24
MAP_BITS = 24


def _seeds(batches: Iterator[pa.RecordBatch], bit_map: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Seed hashes with the word hashes around them; 0 stands for a place outside the text."""
    for batch in batches:
        for a, _, data, starts in ta.chunks(batch.column("text")):
            first, end, row = ta.spans(~ta.WHITE_SPACE[data], starts)
            words = ta.ByteHasher(ta.LOWER[data]).ranges(first, end)
            seeds, places = [], []
            # A text that is shorter than all masks has one seed, all of its words.
            opens = np.searchsorted(row, np.arange(len(starts)))
            counts = np.diff(opens)
            for k, mask in enumerate((*MASKS, SHORT_MASK)):
                at = np.arange(max(0, len(words) - len(mask) + 1))
                at = at[row[at] == row[at + len(mask) - 1]]
                if bit_map is None:  # an item is short or long, and found by the masks for its kind
                    at = at[(counts[row[at]] < FEW) == (mask == SHORT_MASK)]
                seeds.append(ta.combined([words[at + j] for j, bit in enumerate(mask) if bit == "1"], seed=k))
                places.append(at)
            for n in range(1, len(SHORT_MASK)):
                at = opens[:-1][counts == n]
                seeds.append(ta.combined([words[at + j] for j in range(n)], seed=100 + n))
                places.append(at)
            seeds, places = np.concatenate(seeds), np.concatenate(places)
            if bit_map is not None:
                slot = (seeds >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                likely = bit_map[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 == 1
                seeds, places = seeds[likely], places[likely]
            for i in range(0, max(1, len(seeds)), 20_000):
                at = places[i : i + 20_000]
                near = at[:, None] + np.arange(-AROUND, AROUND)
                inside = (near >= opens[row[at]][:, None]) & (near < opens[row[at] + 1][:, None])
                context = np.where(inside, words[np.clip(near, 0, max(0, len(words) - 1))], np.uint64(0)) if len(at) else np.zeros((0, 2 * AROUND), np.uint64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * 2 * AROUND), pa.array(context.view(np.int64).ravel(), type=pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row[at] + a)), batch.column("key").take(pa.array(row[at] + a)), pa.array(seeds[i : i + 20_000].view(np.int64)),
                     pa.array(at - opens[row[at]], type=pa.int64()), lists], names=["id", "key", "seed", "place", "words"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hits around which a window of the item agrees well enough with the document."""
    for batch in batches:
        words, item = (batch.column(c).flatten().to_numpy().reshape(-1, 2 * AROUND) for c in ("words", "item_words"))
        total = lambda flags: np.concatenate([np.zeros((len(flags), 1), np.int64), np.cumsum(flags, axis=1)], axis=1)
        held, same = total(item != 0), total((item != 0) & (words == item))
        windows = np.where(held[:, WINDOW:] - held[:, :-WINDOW] == WINDOW, same[:, WINDOW:] - same[:, :-WINDOW], 0).max(axis=1) / WINDOW
        agreement = np.where(held[:, -1] < WINDOW, same[:, -1] / np.maximum(held[:, -1], 1), windows)
        good = pa.array(np.flatnonzero(agreement >= np.where(held[:, -1] < FEW, 1.0, SIMILARITY)))
        yield pa.RecordBatch.from_arrays([*(batch.column(c).take(good) for c in ("id", "key", "item", "place")), pa.array(agreement).take(good)], names=["id", "key", "item", "place", "agreement"])


def _seed_table(df: DataFrame, id_col: str, text_col: str, bit_map: np.ndarray | None = None) -> DataFrame:
    source = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", text_key("text"))
    kind = source.schema["id"].dataType.simpleString()
    shared = df.sparkSession.sparkContext.broadcast(bit_map)
    return source.mapInArrow(lambda batches: _seeds(batches, shared.value), f"id {kind}, key struct<a: bigint, b: bigint>, seed bigint, place bigint, words array<bigint>")


def _bit_map(seeds: DataFrame) -> np.ndarray:
    """Which values the top bits of the seeds take; at most 2^18 numbers reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - MAP_BITS)
    parts = seeds.groupBy(F.shiftright(slot, 6).alias("part")).agg(F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(seed, {64 - MAP_BITS}) & 63 as int)))").alias("bits")).collect()
    whole = np.zeros(1 << MAP_BITS - 6, dtype=np.int64)
    for part, bits in parts:
        whole[part] = bits
    return whole.view(np.uint8)


def leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``id_col``, ``key`` (of the text), ``item_col``, ``place`` and ``agreement`` of each leak.

    One row for each document text and leaked item, at its best place (the index of the word
    that lines up with the item's seed). Case (A-Z) and white space don't matter. Null and
    wordless texts leak nothing and are leaked nowhere.
    """
    items = _seed_table(benchmark, item_col, "text")
    hits = _seed_table(docs, id_col, text_col, _bit_map(items)).join(
        items.select("seed", F.col("id").alias("item"), F.col("words").alias("item_words")), "seed")
    kinds = {name: hits.schema[name].dataType.simpleString() for name in ("id", "item")}
    hits = hits.select("id", "key", "item", "place", "words", "item_words").mapInArrow(
        _agreeing, f"id {kinds['id']}, key struct<a: bigint, b: bigint>, item {kinds['item']}, place bigint, agreement double")
    best = hits.groupBy("id", "key", "item").agg(F.max(F.struct("agreement", (-F.col("place")).alias("back"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "key", F.col("item").alias(item_col), (-F.col("best.back")).alias("place"), F.col("best.agreement").alias("agreement"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents whose text leaks no benchmark item, with all their columns."""
    numbered = docs.select(F.col(text_col).alias("text")).withColumn("n", F.lit(0))
    found = leaks(numbered, benchmark, "n", "text").select(F.col("key").alias("__leak")).distinct()
    return docs.join(found, text_key(text_col) == F.col("__leak"), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("key")
