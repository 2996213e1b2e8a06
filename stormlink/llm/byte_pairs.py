"""Byte-level BPE: texts to token ids and back.

A text is split by the vocabulary's pattern and each piece is merged on its own. A segment tree
over the piece's byte positions holds, for each position, the rank of the pair that begins
there; its root is the lowest rank, the leftmost where ranks tie. A merge changes the pairs of
the live neighbours only, so it updates a few leaves and their ancestors.

Each distinct piece of a stretch of documents is merged once. The trees of equally long pieces
are the rows of one array and take their next merge together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.tables import read_table

#: How the rank files' vocabularies split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces of which a task remembers the ids, and bytes of text that it encodes at a time.
REMEMBERED, STRETCH = 150_000, 1 << 18
_NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def pair_table(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of ranks that merge, in order (left rank in the high half), and the ranks that they become."""
    pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
    return np.array(sorted(pairs), dtype=np.int64), np.array([pairs[p] for p in sorted(pairs)] + [0], dtype=np.int64)


class BytePairs:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, table: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._split = regex.compile(pattern).findall
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._pairs, self._merged = table or pair_table(ranks)
        self._known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, bits: int) -> np.ndarray:
        """Rank of each pair with its position in the low bits; the highest number if it has none."""
        pair = left << 32 | right
        at = np.searchsorted(self._pairs, pair)
        found = (right >= 0) & (self._pairs[np.minimum(at, len(self._pairs) - 1)] == pair)
        return np.where(found, self._merged[at] << bits | place, _NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (little-endian, 32 bits each) of pieces that share the same power of two at or above their length."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        bits = max(1, int(lengths.max() - 1).bit_length())
        width, n = 1 << bits, len(pieces)
        place = np.arange(width)
        used = place < lengths[:, None]
        # A slot more than the width holds what follows the last position: no token.
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width][used] = self._bytes[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:][used] = self._rank(ids[:, :-1][used], ids[:, 1:][used], np.broadcast_to(place, used.shape)[used], bits)
        for level in range(bits - 1, -1, -1):
            np.minimum(tree[:, 2 << level : 4 << level : 2], tree[:, (2 << level) + 1 : 4 << level : 2], out=tree[:, 1 << level : 2 << level])

        ids, after, before, tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(n)
        low = tree[2 * width * rows + 1]
        while True:
            going = low < _NONE
            rows, low = rows[going], low[going]
            if not len(rows):
                break
            slots, root = rows * (width + 1), rows * (2 * width)
            at = low & (width - 1)
            gone = after[slots + at]
            then = after[slots + gone]
            merged = low >> bits
            ids[slots + at], ids[slots + gone] = merged, -1
            after[slots + at], before[slots + then] = then, at
            prior = before[slots + at]
            follows = self._rank(merged, ids[slots + np.minimum(then, width)], at, bits)
            self._update(tree, root, gone + width, np.full(len(rows), _NONE))
            low = self._update(tree, root, at + width, follows)
            more = np.flatnonzero(prior >= 0)
            prior, slots = prior[more], slots[more]
            low[more] = self._update(tree, root[more], prior + width, self._rank(ids[slots + prior], merged[more], prior, bits))
        ids = ids.reshape(n, width + 1)[:, :width]
        left = ids >= 0
        packed = ids[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, root: np.ndarray, node: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Set one leaf of each tree and renew the nodes above it; returns the new roots."""
        tree[root + node] = value
        for _ in range(int(node[0]).bit_length() - 1 if len(node) else 0):
            value = np.minimum(value, tree[root + (node ^ 1)])
            node = node >> 1
            tree[root + node] = value
        return value

    def _learn(self, pieces: Iterable[str]) -> None:
        by_size: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:
                self._known[piece] = self.ranks[raw].to_bytes(4, "little")
            else:
                by_size.setdefault((len(raw) - 1).bit_length(), []).append((piece, raw))
        for bits, group in by_size.items():
            block = max(1, (1 << 17) >> bits)
            for i in range(0, len(group), block):
                part = group[i : i + block]
                self._known.update(zip([p for p, _ in part], self.merge([raw for _, raw in part]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian 32-bit numbers."""
        split = [self._split(text) for text in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        self._learn(set().union(*split).difference(self._known))
        known = self._known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def forget(self) -> None:
        """Free the memory of all remembered pieces."""
        self._known = {}

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def _with_column(df: DataFrame, source: str, name: str, kind: str, convert: Callable[[list], list[bytes]], finish: Callable[[], None] = lambda: None) -> DataFrame:
    """Add ``name``, made by ``convert(list of values)`` from stretches of column ``source``; each task ends with ``finish``."""
    kept = [c for c in df.columns if c != name]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, a = batch.column(source), 0
            sizes = np.cumsum(np.nan_to_num(pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(float)))
            while a < len(column):
                b = max(a + 1, int(np.searchsorted(sizes, (sizes[a - 1] if a else 0) + STRETCH, side="right")))
                values = pa.array(convert(column.slice(a, b - a).to_pylist()), type=pa.binary())
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(a, b - a) for c in kept), values], names=[*kept, name])
                a = b
        finish()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != name)
    return df.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(converted, f"{fields}, `{name}` {kind}")


_ENCODERS: dict[int, BytePairs] = {}


def _encoder(shared) -> BytePairs:
    """This worker's encoder for a broadcast rank table; it outlives a task, but not the pieces that it remembers."""
    if shared.value["id"] not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[shared.value["id"]] = BytePairs(**{k: v for k, v in shared.value.items() if k != "id"})
    return _ENCODERS[shared.value["id"]]


def _shared_ranks(spark: SparkSession, ranks: dict[bytes, int], pattern: str):
    return spark.sparkContext.broadcast({"id": hash((pattern, frozenset(ranks.items()))), "ranks": ranks, "pattern": pattern, "table": pair_table(ranks)})


def with_token_ids(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """Add ``ids_col``: each whole text's token ids as packed little-endian 32-bit numbers.

    Null texts count as empty. Special tokens are ordinary text. Other columns pass unchanged.
    """
    shared = _shared_ranks(df.sparkSession, ranks, pattern)
    return _with_column(df, text_col, ids_col, "binary", lambda texts: _encoder(shared).encode([t or "" for t in texts]), lambda: _encoder(shared).forget())


def with_decoded_bytes(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", bytes_col: str = "decoded", pattern: str = PATTERN) -> DataFrame:
    """Add ``bytes_col``: the bytes that the packed ids in ``ids_col`` stand for; null ids give none."""
    shared = _shared_ranks(df.sparkSession, ranks, pattern)
    return _with_column(df, ids_col, bytes_col, "binary", lambda rows: [_encoder(shared).decode(ids or b"") for ids in rows])


def default_ranks() -> dict[bytes, int]:
    """The multilingual vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_id_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = default_ranks()
    encoded = with_token_ids(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return with_decoded_bytes(encoded, ranks).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
