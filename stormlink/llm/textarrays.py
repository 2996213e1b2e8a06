"""Texts as NumPy byte arrays inside Arrow batches.

Tasks that look at every word of every document read an Arrow string column as one byte array
with row offsets, so splitting and hashing run over megabytes at a time instead of word by
word. Chunks hold whole texts only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first_row, end_row, data, starts)``: whole texts of about ``limit`` bytes together.

    ``data[starts[i]:starts[i + 1]]`` is row ``first_row + i``. Nulls read as empty texts.
    """
    kind = pa.large_binary()
    column = pc.fill_null(column.cast(kind) if pa.types.is_binary(column.type) else column.cast(pa.large_string()), b"" if pa.types.is_binary(column.type) else "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        yield first, end, whole[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
        first = end


def spans(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of every run of ``inside`` bytes; no run crosses a row."""
    n = len(inside)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none
    cut = np.zeros(n + 1, dtype=bool)
    cut[starts] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | cut[1:n]
    closes[:-1] &= ~inside[1:] | cut[1:n]
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + 1, np.searchsorted(starts, first, side="right") - 1


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2^64."""
    base = 0xD6E8FEB86659FD93
    tables = []
    for factor in (base, pow(base, -1, 1 << 64)):
        table = np.full(n, factor, dtype=np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class ByteHasher:
    """64-bit hashes of any byte ranges of one chunk, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * powers[: len(data)], out=self._sums[1:])

    def ranges(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[first]) * self._inverse[first])


def combined(columns: Sequence[np.ndarray], seed: int = 0) -> np.ndarray:
    """One hash for each row of equally long columns; the order of the columns counts."""
    total = np.full(len(columns[0]), seed, dtype=np.uint64)
    for k, column in enumerate(columns):
        total += column * np.uint64((2 * k + 3) * _ODD & (1 << 64) - 1)
    return mix(total)


def runs_of(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``length`` consecutive values, ``len(values) - length + 1`` of them."""
    n = max(0, len(values) - length + 1)
    return combined([values[k : k + n] for k in range(length)], seed)
