"""Quality rules and a line labeller that decide which documents to keep.

Simple counts reject texts that are too short or repeat themselves. For the others a
linear-chain conditional random field marks each line as content or boilerplate from the
line's own measures and its neighbours' labels (Viterbi decoding), and a document is kept if at
least half of its words stand in content lines.

The field is trained here, in NumPy, on a bounded sample of documents labelled good or bad: a
line starts with its document's label. Lines that good and bad documents have in common so
lean to content, and what only bad documents have becomes boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.tables import read_table

LEAST_WORDS = 50
#: Most labelled documents that are fetched for training, for each of the two labels.
SAMPLE_PER_LABEL = 1500
CONTENT_SHARE = 0.5
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
_MARKS = np.isin(np.arange(256), np.frombuffer(b"!?{}[]=_~^", dtype=np.uint8))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("constant", "symbols", "capitals", "marks", "repeated_words", "repeated_line", "short", "long_words")


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many flags lie between consecutive edges."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def _seen_before(values: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does an equal one stand earlier in its row, and how often is it in the row."""
    order = np.lexsort((np.arange(len(values)), values, rows))
    v, r = values[order], rows[order]
    new = np.ones(len(v), dtype=bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    group = np.cumsum(new) - 1
    before, copies = np.empty(len(v), dtype=bool), np.empty(len(v), dtype=np.int64)
    before[order], copies[order] = ~new, np.bincount(group)[group] if len(v) else 0
    return before, copies


def measure(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each text, measures and word counts of its worded lines, and each text's first line."""
    texts = len(starts) - 1
    white = ta.WHITE_SPACE[data]
    first, end, row = ta.spans(~white, starts)
    hasher = ta.ByteHasher(data)
    words = hasher.ranges(first, end)
    counts = np.zeros((texts, len(COUNTS)), dtype=np.int64)
    counts[:, 0] = np.bincount(row, minlength=texts)
    counts[:, 1] = _sums(~white & (data & 0xC0 != 0x80), starts)
    counts[:, 2] = _sums(_SYMBOLS[data], starts)

    line_first, line_end, line_row = ta.spans(data != 0x0A, starts)
    edges = np.searchsorted(first, np.append(line_first, len(data)))
    worded = np.diff(edges) > 0
    line_first, line_end, line_row, n_words = line_first[worded], line_end[worded], line_row[worded], np.diff(edges)[worded]
    repeated, _ = _seen_before(hasher.ranges(line_first, line_end), line_row)
    counts[:, 3] = np.bincount(line_row[repeated], minlength=texts)

    triples = ta.runs_of(words, 3)
    at = np.flatnonzero(row[: len(triples)] == row[len(words) - len(triples) :])
    _, copies = _seen_before(triples[at], row[at])
    covered = np.zeros(len(words), dtype=bool)
    for k in range(3):
        covered[at[copies > 1] + k] = True
    counts[:, 4] = np.bincount(row[covered], minlength=texts)

    line_of = np.repeat(np.arange(len(line_first)), n_words)
    again, _ = _seen_before(words, line_of)
    bounds = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    within = lambda flags: bounds(flags)[line_end] - bounds(flags)[line_first]
    length, letters = np.maximum(within(~white), 1), np.maximum(within(_LETTERS[data]), 1)
    lines = np.stack([
        np.ones(len(line_first)), within(_SYMBOLS[data]) / length * 5, within(_CAPITALS[data]) / letters * 3, within(_MARKS[data]) / length * 5,
        np.bincount(line_of[again], minlength=len(line_first)) / n_words * np.minimum(n_words / 10, 1) * 2, repeated, n_words < 4, length / n_words > 12,
    ], axis=1)
    return counts, lines, n_words, np.searchsorted(line_row, np.arange(texts + 1))


def _by_step(opens: np.ndarray) -> Iterator[np.ndarray]:
    """Line indices step by step: the first lines of all texts, then all second lines, and so on."""
    sizes = np.diff(opens)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = opens[:-1][order], sizes[order]
    for k in range(int(sizes[0]) if len(sizes) else 0):
        yield first[: int(np.searchsorted(-sizes, -k, side="left"))] + k


@dataclass
class LineField:
    """Weights of a field with the labels 0 (content) and 1 (boilerplate)."""

    weights: np.ndarray
    change: np.ndarray

    def decode(self, lines: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines of each text."""
        own = np.stack([np.zeros(len(lines)), lines @ self.weights], axis=1)
        best, back, labels = own.copy(), np.zeros(own.shape, dtype=np.int8), np.zeros(len(lines), dtype=np.int8)
        steps = list(_by_step(opens))
        for at in steps[1:]:
            ways = best[at - 1][:, :, None] + self.change
            back[at] = ways.argmax(axis=1)
            best[at] += ways.max(axis=1)
        ends = (opens[1:] - 1)[np.diff(opens) > 0]
        labels[ends] = best[ends].argmax(axis=1)
        last = np.zeros(len(lines) + 1, dtype=bool)
        last[ends] = True
        for at in reversed(steps):
            at = at[~last[at]]
            labels[at] = back[at + 1, labels[at + 1]]
        return labels

    def expected(self, lines: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of boilerplate for each line and the expected counts of label changes."""
        own = np.stack([np.zeros(len(lines)), lines @ self.weights], axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        steps = list(_by_step(opens))
        for at in steps[1:]:
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + self.change, axis=1)
        for at in reversed(steps[1:]):
            behind[at - 1] = np.logaddexp.reduce(self.change + (own[at] + behind[at])[:, None, :], axis=2)
        both = ahead + behind
        total = np.logaddexp.reduce(both, axis=1)
        pairs = np.zeros((2, 2))
        for at in steps[1:]:
            pairs += np.exp(ahead[at - 1][:, :, None] + self.change + (own[at] + behind[at])[:, None, :] - total[at][:, None, None]).sum(axis=0)
        return np.exp(both[:, 1] - total), pairs


def train(lines: np.ndarray, opens: np.ndarray, bad: np.ndarray, rounds: int = 150, rate: float = 0.15) -> LineField:
    """Fit the field to lines labelled like their texts, with both labels weighing the same in all.

    Without lines of both labels every line counts as content.
    """
    field = LineField(np.zeros(lines.shape[1]), np.zeros((2, 2)))
    labels = np.repeat(bad, np.diff(opens)).astype(float)
    if not 0 < labels.sum() < len(labels):
        field.weights[0] = -5.0
        return field
    seen = np.zeros((2, 2))
    for k, size in zip(bad.astype(int), np.diff(opens), strict=True):
        seen[k, k] += max(0, size - 1)
    square = np.full(lines.shape[1], 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        chance, pairs = field.expected(lines, opens)
        for weights, total, gradient in ((field.weights, square[0], (labels - chance) @ lines / len(lines) - 1e-3 * field.weights), (field.change, square[1], (seen - pairs) / len(lines) - 1e-2 * field.change)):
            total += gradient**2
            weights += rate * gradient / np.sqrt(total)
    return field


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> LineField:
    """Train on a bounded sample of ``labels(doc_id, quality)``; only line measures reach the driver."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    parts = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in (0, 1)]
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(parts[0].union(parts[1])), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, starts in ta.chunks(batch.column("text")):
                _, lines, _, opens = measure(data, starts)
                packed = [lines[i:j].astype(np.float32).tobytes() for i, j in zip(opens[:-1], opens[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("quality").slice(a, b - a).cast(pa.int32()), pa.array(packed, type=pa.binary())], names=["quality", "lines"])

    rows = sorted((r["quality"], bytes(r["lines"])) for r in sample.select("quality", "text").mapInArrow(measured, "quality int, lines binary").collect())
    texts = [np.frombuffer(x, dtype=np.float32).reshape(-1, len(MEASURES)).astype(float) for _, x in rows]
    opens = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return train(np.concatenate([np.zeros((0, len(MEASURES))), *texts]), opens, np.array([q == 0 for q, _ in rows], dtype=bool))


def quality_verdicts(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``content_share`` and ``kept`` for each whole text.

    Null texts count as empty; texts without words fail the base rules and have a share of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, starts in ta.chunks(batch.column("text")):
                counts, lines, n_words, opens = measure(data, starts)
                content = np.concatenate([[0], np.cumsum(n_words * (shared.value.decode(lines, opens) == 0))])
                share = (content[opens[1:]] - content[opens[:-1]]) / np.maximum(counts[:, 0], 1)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), *map(pa.array, counts.T.copy()), pa.array(share)], names=["id", *COUNTS, "content_share"])

    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(judged, f"id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, content_share double")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return counted.select(F.col("id").alias(id_col), *COUNTS, failed.alias("base_failed"), (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"), "content_share")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    docs = read_table(spark, folder, "documents")
    return quality_verdicts(docs, fit(docs, read_table(spark, folder, "labels")))
