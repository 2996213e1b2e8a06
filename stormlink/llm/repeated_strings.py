"""Removing long byte strings that occur more than once in a corpus.

Every byte that a repeated string of 200 bytes covers is removed, whether the string repeats in
another document or in the same one. Repeats are found column by column, as collection
Burrows-Wheeler transforms are built: each round adds one symbol in front of every string,
re-sorts the strings by that symbol (a stable sort, since the rest is in order) and updates the
lengths of the prefixes that neighbours in this order share. Only the current column's part of
the transform is needed, so older parts are dropped.

Three steps make this work on a cluster:

1. Each 200-byte window is led by the 32 bytes with the smallest hash in it. Windows in a row
   with the same leader form a piece. Equal windows have equal leaders, so pieces meet by leader,
   and pieces that nobody else shares a leader with end here.
2. Equal pieces collapse into one string with a count, however many copies there are.
3. The remaining pieces are lined up by their leaders, so equal windows stand in the same
   columns, and about 370 rounds suffice for texts of any length. The symbols wait in an
   external file, column after column, and a task reads one column for each round.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.llm.tables import text_key
from stormlink.tables import kept_table, read_table

LENGTH, LEADER = 200, 32
#: Places that a leader can take in a window.
PLACES = LENGTH - LEADER + 1
COLUMNS = LENGTH + PLACES - 1
#: Strings that are lined up at a time; a group with one leader is never divided.
COLLECTION = 50_000
_PLACE_BITS = 31


def _leaders(hashes: np.ndarray) -> np.ndarray:
    """Where the smallest hash of each ``PLACES`` consecutive ones stands, the leftmost if they tie."""
    packed = (hashes >> np.uint64(_PLACE_BITS)) << np.uint64(_PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        packed = np.minimum(packed[:-width], packed[width:])
        width *= 2
    rest = PLACES - width
    packed = np.minimum(packed[: len(packed) - rest], packed[rest:])
    return (packed & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def pieces(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, leader hash, piece hash, first window, end of windows and leader place of every piece."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    hasher = ta.ByteHasher(data)
    at = np.arange(len(data) - LEADER + 1)
    hashes = hasher.ranges(at, at + LEADER)
    leader = _leaders(hashes)
    window = np.arange(len(leader))
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = row[window] == row[window + LENGTH - 1]
    new = np.ones(len(window), dtype=bool)
    new[1:] = (leader[1:] != leader[:-1]) | (row[1 : len(window)] != row[: len(window) - 1])
    first = np.flatnonzero(new & inside)
    cuts = np.append(np.flatnonzero(new | ~inside), len(window))
    end = cuts[np.searchsorted(cuts, first, side="right")]
    lead = leader[first]
    return row[first], hashes[lead], hasher.ranges(first, end + LENGTH - 1), first - starts[row[first]], end - starts[row[first]], lead - starts[row[first]]


def _piece_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, _, data, starts in ta.chunks(batch.column("text")):
            row, leader, piece, first, end, place = pieces(data, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(row + a)), pa.array(leader.view(np.int64)), pa.array(piece.view(np.int64)), pa.array(first.astype(np.int32)),
                 pa.array((end - first).astype(np.int16)), pa.array((place - first).astype(np.int16))], names=["key", "leader", "piece", "first", "windows", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        for k, wanted in enumerate(batch.column("wanted")):
            text, wanted = texts[k].as_py(), wanted.as_py()
            columns = [pa.array([w[name] for w in wanted], type=kind) for name, kind in (("leader", pa.int64()), ("piece", pa.int64()), ("place", pa.int16()))]
            cuts = pa.array([text[w["first"] : w["first"] + w["windows"] + LENGTH - 1] for w in wanted], type=pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, cuts], names=["leader", "piece", "place", "bytes"])


class SymbolColumns:
    """Strings of at most ``COLUMNS`` symbols in an external file, stored column by column in blocks."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()
        self._sizes: list[int] = []

    def __len__(self) -> int:
        return sum(self._sizes)

    def add(self, strings: list[bytes], shifts: np.ndarray) -> None:
        """Append strings; each begins in the column that its shift names. Unused columns hold 256."""
        lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
        block = np.full((len(strings), COLUMNS), 256, dtype=np.uint16)
        column = np.arange(COLUMNS)
        block[(column >= shifts[:, None]) & (column < (shifts + lengths)[:, None])] = np.frombuffer(b"".join(strings), dtype=np.uint8)
        self._file.seek(0, 2)
        self._file.write(np.ascontiguousarray(block.T).data)
        self._sizes.append(len(strings))

    def read(self, column: int) -> np.ndarray:
        parts, before = [], 0
        for size in self._sizes:
            self._file.seek(2 * (before * COLUMNS + column * size))
            parts.append(np.frombuffer(self._file.read(2 * size), dtype=np.uint16))
            before += size
        return np.concatenate(parts)

    def close(self) -> None:
        self._file.close()


def repeated_windows(symbols: SymbolColumns) -> Iterator[tuple[int, np.ndarray]]:
    """For each column, the strings of which the 200 symbols from there on stand in another string too."""
    n = len(symbols)
    order, common = np.arange(n), np.zeros(n, dtype=np.int32)
    for column in range(COLUMNS - 1, -1, -1):
        symbol = symbols.read(column)[order]
        moved = np.argsort(symbol, kind="stable")
        sorted_symbol = symbol[moved]
        # Neighbours with equal symbols share one more than the least that lay between them before.
        bounds = np.stack([moved[:-1] + 1, moved[1:] + 1], axis=1)
        same = (sorted_symbol[1:] == sorted_symbol[:-1]) & (sorted_symbol[1:] < 256)
        longer = np.zeros(n, dtype=np.int32)
        if same.any():
            least = np.minimum.reduceat(np.append(common, 0), bounds[same].ravel())[::2]
            longer[1:][same] = least + 1
        order, common = order[moved], longer
        if column < PLACES:
            long = np.flatnonzero(common >= LENGTH)
            yield column, np.unique(np.concatenate([order[long], order[long - 1]]))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows of each piece, from batches sorted by leader."""
    symbols, leaders, names, shifts = SymbolColumns(), [], [], []

    def found() -> pa.RecordBatch:
        at, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for column, strings in repeated_windows(symbols):
            at.append(strings)
            columns.append(np.full(len(strings), column))
        at, columns = np.concatenate(at), np.concatenate(columns)
        order = np.lexsort((columns, at))
        at, columns = at[order], columns[order]
        breaks = np.ones(len(at) + 1, dtype=bool)
        breaks[1:-1] = (at[1:] != at[:-1]) | (columns[1:] != columns[:-1] + 1)
        edges = np.flatnonzero(breaks)
        opens, ends = edges[:-1], edges[1:] - 1
        shift = np.concatenate([*shifts, np.zeros(0, np.int64)])[at[opens]]
        symbols.close()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([*leaders, np.zeros(0, np.int64)])[at[opens]]), pa.array(np.concatenate([*names, np.zeros(0, np.int64)])[at[opens]]),
             pa.array((columns[opens] - shift).astype(np.int32)), pa.array((columns[ends] - shift + LENGTH).astype(np.int32))], names=["leader", "piece", "low", "high"])

    for batch in batches:
        leader, a = batch.column("leader").to_numpy(), 0
        changes = np.append(np.flatnonzero(leader[1:] != leader[:-1]) + 1, len(leader))
        while a < len(leader):
            full = len(symbols) >= COLLECTION
            if full and leader[a] != leaders[-1][-1]:
                yield found()
                symbols, leaders, names, shifts, full = SymbolColumns(), [], [], [], False
            # A full collection still takes the rest of its last group.
            b = int(changes[np.searchsorted(changes, a, side="right")]) if full else len(leader)
            part = batch.slice(a, b - a)
            shift = PLACES - 1 - part.column("place").to_numpy().astype(np.int64)
            symbols.add(part.column("bytes").to_pylist(), shift)
            leaders.append(leader[a:b])
            names.append(part.column("piece").to_numpy())
            shifts.append(shift)
            a = b
    if len(symbols):
        yield found()


def _kept_bytes(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, kept, removed, n_spans = batch.column("text").cast(pa.large_binary()), [], [], []
        for k, spans in enumerate(batch.column("spans")):
            text = texts[k].as_py() or b""
            parts, done, runs = [], 0, []
            for low, high in sorted((s["low"], s["high"]) for s in spans.as_py() or ()):
                if runs and low <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], high)
                else:
                    runs.append([low, high])
            for low, high in runs:
                parts.append(text[done:low])
                done = high
            kept.append(b"".join([*parts, text[done:]]))
            removed.append(len(text) - len(kept[-1]))
            n_spans.append(len(runs))
            if len(kept) >= 512 or k == batch.num_rows - 1:
                a = k + 1 - len(kept)
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, len(kept)) for c in names), pa.array(kept, type=pa.binary()), pa.array(removed, type=pa.int64()), pa.array(n_spans, type=pa.int64())], names=[*names, "kept", "n_removed", "n_spans"])
                kept, removed, n_spans = [], [], []


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's bytes without those that a repeated 200-byte string covers.

    Returns ``id_col``, ``kept`` (binary; a cut may fall inside a character), ``n_removed`` and
    ``n_spans`` (maximal removed runs), a row for each input row. Null texts count as empty, and
    texts under 200 bytes pass whole. Rows with equal texts repeat each other.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", text_key("text"))
    kind = source.schema["id"].dataType.simpleString()
    rows = source.select("key", "text").mapInArrow(_piece_rows, "key struct<a: bigint, b: bigint>, leader bigint, piece bigint, first int, windows smallint, place smallint")
    shared = rows.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high")).where("n > 1")
    met = kept_table(rows.join(shared.select("leader", (F.col("low") != F.col("high")).alias("mixed")), "leader"), "shared_pieces")

    strings = met.groupBy("leader", "piece").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first", "windows", "place")).alias("one"), F.first("mixed").alias("mixed"))
    strings = kept_table(strings, "strings")
    wanted = strings.where("mixed").groupBy("one.key").agg(F.collect_list(F.struct("leader", "piece", "one.first", "one.windows", "one.place")).alias("wanted"))
    cut = source.select("key", "text").join(wanted, "key").dropDuplicates(["key"]).select("text", "wanted").mapInArrow(_cut, "leader bigint, piece bigint, place smallint, bytes binary")
    single = cut.repartition(F.col("leader")).sortWithinPartitions("leader").mapInArrow(_repeats, "leader bigint, piece bigint, low int, high int")
    whole = strings.where("copies > 1").select("leader", "piece", F.lit(0).alias("low"), (F.col("one.windows") + LENGTH - 1).cast("int").alias("high"))

    spans = met.select("key", "leader", "piece", "first").distinct().join(kept_table(single.union(whole), "repeats"), ["leader", "piece"])
    spans = spans.groupBy("key").agg(F.collect_set(F.struct((F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))).alias("spans"))
    joined = source.join(spans, "key", "left").select("id", "text", "spans")
    found = joined.mapInArrow(lambda batches: _kept_bytes(batches, ["id"]), f"id {kind}, kept binary, n_removed bigint, n_spans bigint")
    return found.withColumnRenamed("id", id_col)


def repeat_digests(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document, and a digest of what is left."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", (F.length("kept") + F.col("n_removed")).cast("bigint").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
