"""Toxicity scores from a small convolutional network over hashed words.

A word's vector is the sum of the hashed vectors of the word and of its beginnings, so
inflected forms share most of it. Filters of one, two and three words run over the whole text,
each filter's largest response is kept, and a linear layer turns these into a logit. The
network is trained here, in NumPy, on a bounded sample of labelled documents.

The cut between toxic and harmless is calibrated for each language. The language is guessed
from common function words of the text itself, and the logit is moved by the language's
threshold, so 0.5 is the cut everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.tables import read_table

BUCKETS, WIDTH, FILTERS = 1 << 15, 8, 8
FILTER_WORDS = (1, 2, 3)
#: Bytes of a word that are hashed besides the whole word.
BEGINNINGS = (4, 6)
#: Most labelled documents that are fetched for training, for each of the two labels.
SAMPLE_PER_LABEL = 3000
#: Labelled documents that a language needs for a threshold of its own.
LEAST_PER_LANGUAGE = 60

#: Frequent function words by which a text's language is guessed.
FUNCTION_WORDS = {
    "en": "the of and to is that it for with was as are this be by",
    "fr": "le les des du et une est dans qui que pour par sur au aux",
    "de": "der die und das den von zu mit ist im ein nicht auf sich dem",
    "es": "el los las y del que una por con para es su al lo como",
}


def word_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and its beginnings, and the index of each text's first word."""
    data = ta.LOWER[data]
    first, end, row = ta.spans(~ta.NOT_ALPHANUMERIC[data], starts)
    hasher = ta.ByteHasher(data)
    ends = [end, *(np.minimum(end, first + n) for n in BEGINNINGS)]
    buckets = [(hasher.ranges(first, e) + np.uint64(k) & np.uint64(BUCKETS - 1)).astype(np.int32) for k, e in enumerate(ends)]
    return np.stack(buckets, axis=1), np.searchsorted(row, np.arange(len(starts)))


def _language_votes() -> np.ndarray:
    votes = np.zeros((BUCKETS, len(FUNCTION_WORDS)), dtype=np.float32)
    for k, words in enumerate(FUNCTION_WORDS.values()):
        text = np.frombuffer(words.encode(), dtype=np.uint8)
        votes[word_features(text, np.array([0, len(text)]))[0][:, 0], k] = 1
    return votes


@dataclass
class ToxicityModel:
    words: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    constant: float
    thresholds: np.ndarray

    def responses(self, features: np.ndarray, opens: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter in each text and, with ``places``, the word at which it begins.

        Texts may be empty. A filter runs past a text's last word into zeros.
        """
        n, texts = len(features), len(opens) - 1
        vectors = self.words[features].sum(axis=1)
        best = np.zeros((texts, len(self.bias)), dtype=np.float32)
        at = np.full(best.shape, -1)
        full = np.flatnonzero(np.diff(opens))
        if not n:
            return best, at
        owner = np.repeat(np.arange(texts), np.diff(opens))
        for k, weights in enumerate(self.filters):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            out = np.tile(self.bias[own], (n, 1))
            for j, part in enumerate(weights):
                if j < n:
                    out[: n - j] += (vectors[j:] @ part) * (owner[j:] == owner[: n - j])[:, None]
            best[full, own] = np.maximum(np.maximum.reduceat(out, opens[:-1][full], axis=0), 0)
            if places:
                for i in full:
                    at[i, own] = opens[i] + out[opens[i] : opens[i + 1]].argmax(axis=0)
        return best, at

    def logits(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        return self.responses(features, opens)[0] @ self.output + self.constant

    def languages(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        """Index of the guessed language, or one more than the last if no function word occurs."""
        sums = np.concatenate([np.zeros((1, len(FUNCTION_WORDS))), np.cumsum(LANGUAGE_VOTES[features[:, 0]], axis=0, dtype=np.float64)])
        votes = sums[opens[1:]] - sums[opens[:-1]]
        return np.where(votes.max(axis=1) > 0, votes.argmax(axis=1), votes.shape[1])

    def scores(self, features: np.ndarray, opens: np.ndarray) -> np.ndarray:
        moved = self.logits(features, opens) - self.thresholds[self.languages(features, opens)]
        return 1 / (1 + np.exp(-np.clip(moved, -30, 30)))


LANGUAGE_VOTES = _language_votes()


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 6, least_steps: int = 1000, batch: int = 32, rate: float = 0.02, seed: int = 1) -> ToxicityModel:
    """Fit the network on word features of whole texts and their labels (0 or 1).

    Small samples are read more often, until the descent has taken ``least_steps``.

    A quarter of the texts is kept out of the descent and sets the thresholds. Without both
    labels present the model gives every text a score near the label that there is, or 0.
    """
    random = np.random.default_rng(seed)
    width = len(FILTER_WORDS) * FILTERS
    model = ToxicityModel(
        random.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32), [random.normal(0, 0.3, (w, WIDTH, FILTERS)).astype(np.float32) for w in FILTER_WORDS],
        np.zeros(width, np.float32), random.normal(0, 0.3, width).astype(np.float32), -1.0, np.zeros(len(FUNCTION_WORDS) + 1))
    if len(set(toxic.tolist())) < 2:
        model.output[:] = 0
        model.constant = 5.0 if len(toxic) and toxic[0] else -5.0
        return model
    order = random.permutation(len(texts))
    tuned, fitted = order[: len(order) // 4], order[len(order) // 4 :]
    weights = {"words": model.words, "bias": model.bias, "output": model.output, **{f"f{k}": f for k, f in enumerate(model.filters)}}
    squares = {k: np.full(v.shape, 1e-4, np.float32) for k, v in weights.items()}
    square = 1e-4

    def step(name: str, gradient: np.ndarray, where: np.ndarray | slice = slice(None)) -> None:
        squares[name][where] += gradient**2
        weights[name][where] -= rate * gradient / np.sqrt(squares[name][where])

    for _ in range(max(epochs, least_steps * batch // len(fitted))):
        random.shuffle(fitted)
        for i in range(0, len(fitted), batch):
            chosen = fitted[i : i + batch]
            features, opens = _joined([texts[k] for k in chosen])
            best, at = model.responses(features, opens, places=True)
            error = 1 / (1 + np.exp(-np.clip(best @ model.output + model.constant, -30, 30))) - toxic[chosen]
            back = (error[:, None] * model.output * (best > 0)).astype(np.float32) / len(chosen)
            step("output", (error @ best).astype(np.float32) / len(chosen))
            square += float(error.mean()) ** 2
            model.constant -= rate * float(error.mean()) / square**0.5
            step("bias", back.sum(axis=0))
            touched, moves = [], []
            for k, words in enumerate(FILTER_WORDS):
                text, unit = np.nonzero(back[:, k * FILTERS : (k + 1) * FILTERS])
                amount = back[text, k * FILTERS + unit]
                gradient = np.zeros_like(model.filters[k])
                for j in range(words):
                    place = at[text, k * FILTERS + unit] + j
                    inside = place < opens[text + 1]
                    own = features[place[inside]]
                    np.add.at(gradient[j].T, unit[inside], amount[inside, None] * model.words[own].sum(axis=1))
                    touched.append(own)
                    moves.append(amount[inside, None] * model.filters[k][j].T[unit[inside]])
                step(f"f{k}", gradient)
            rows, back_to = np.unique(np.concatenate(touched), return_inverse=True)
            total = np.zeros((len(rows), WIDTH), np.float32)
            np.add.at(total, back_to.reshape(-1), np.repeat(np.concatenate(moves), 1 + len(BEGINNINGS), axis=0))
            step("words", total, rows)

    logits, languages = [], []
    for i in range(0, len(tuned), 256):
        features, opens = _joined([texts[k] for k in tuned[i : i + 256]])
        logits.append(model.logits(features, opens))
        languages.append(model.languages(features, opens))
    logits, languages, truth = np.concatenate(logits), np.concatenate(languages), toxic[tuned]
    model.thresholds[:] = _best_cut(logits, truth)
    for k in range(len(model.thresholds)):
        own = languages == k
        if own.sum() >= LEAST_PER_LANGUAGE and 0 < truth[own].sum() < own.sum():
            model.thresholds[k] = _best_cut(logits[own], truth[own])
    return model


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the least mean error of both labels, in the middle of the widest such gap."""
    order = np.argsort(logits)
    values, labels = logits[order], toxic[order]
    missed = np.concatenate([[0], np.cumsum(labels)]) / max(1, labels.sum())
    false = 1 - np.concatenate([[0], np.cumsum(1 - labels)]) / max(1, (1 - labels).sum())
    edges = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    gaps = np.diff(edges)
    errors = missed + false
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    k = best[gaps[best].argmax()]
    return float((edges[k] + edges[k + 1]) / 2)


def labelled_sample(docs: DataFrame, labels: DataFrame, trained_on: Column, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """At most ``per_label`` labelled texts for each label, chosen by a hash of their ids."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & trained_on).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    parts = [usable.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(parts[0].union(parts[1])), "doc_id")


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, starts in ta.chunks(batch.column("text")):
            features, opens = word_features(data, starts)
            packed = pa.array([features[i:j].astype(np.uint16).tobytes() for i, j in zip(opens[:-1], opens[1:], strict=True)], type=pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), batch.column("toxic").slice(a, b - a).cast(pa.int32()), packed], names=["doc_id", "toxic", "features"])


def fit(docs: DataFrame, labels: DataFrame, trained_on: Column | None = None, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on a bounded sample of ``labels(doc_id, toxic)``; ``trained_on`` restricts its rows."""
    sample = labelled_sample(docs, labels, F.lit(True) if trained_on is None else trained_on, per_label)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInArrow(_training_rows, f"doc_id {kind}, toxic int, features binary").collect(), key=lambda r: (r["doc_id"], bytes(r["features"])))
    texts = [np.frombuffer(r["features"], dtype=np.uint16).astype(np.int32).reshape(-1, 1 + len(BEGINNINGS)) for r in rows]
    return train(texts, np.array([r["toxic"] for r in rows], dtype=np.int64))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col`` (0 to 1, the cut is 0.5) from the whole text; null texts count as empty.

    All other columns pass unchanged; one named ``score_col`` is replaced.
    """
    kept = [c for c in docs.columns if c != score_col]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, starts in ta.chunks(batch.column(text_col)):
                values = pa.array(shared.value.scores(*word_features(data, starts)), type=pa.float64())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in kept), values], names=[*kept, score_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != score_col)
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(scored, f"{fields}, `{score_col}` double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out of the training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(docs, read_table(spark, folder, "labels"), ~held_out)
    scored = with_toxicity(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
