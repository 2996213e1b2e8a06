"""Passages that documents share, word for word or with small changes.

1. Of every four consecutive four-word sequences the one with the smallest hash is a seed, so
   equal passages have equal seeds.
2. A seed links each document to the first document that holds it. A passage that a million
   documents share so gives a million links, not their square.
3. Where all seeds of a long stretch also stand elsewhere, each of its 50-word sequences links
   the document to the first one that holds the same 50 words. Sequences that lie whole in a
   part of the seeds' first holder need no such link.
4. Where a stretch that one earlier document holds follows a stretch of another one, seeds
   18 to 48 words apart on both sides of the joint form pairs, and a pair links the document
   to the first one that holds both. So where parts of a passage stand in earlier documents,
   those that share all of it still meet, changed words or not.
5. The seeds of two linked documents that follow in the same order are chained, at a cost for
   gaps. A Fenwick tree over the places in the first document finds each seed's best
   predecessor.
6. Along each chain and beyond both its ends the words are lined up, through changed, added and
   missing words. What has at least 50 words and agrees in 75 % is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlink.llm import textarrays as ta
from stormlink.tables import kept_table, read_table

SEED_WORDS, SEED_CHOICE = 4, 4
LEAST_WORDS, SIMILARITY = 50, 0.75
#: Cost of each word skipped on either side between two chained seeds; a seed is worth 1.
GAP_COST = 0.02
#: Words from a chain's first to its last seed, at least.
LEAST_SPAN = 18
#: Words fetched around a chain, and the multiple to which their bounds are rounded.
MARGIN, ROUNDED = 48, 64
#: Words that may be added or missing at one place beyond a chain's ends.
SHIFTS = 3
#: What a differing word costs where an equal one is worth 1; the first that gives a passage counts.
PENALTIES = (1, 2, 3)
#: Starts of equal 50-word sequences that are taken together as one link.
BLOCK = 32
#: Words between the two seeds of a pair, at least and at most.
PAIR_WORDS = LEAST_SPAN, 48
#: Pairs that each seed begins, at most: those with the smallest hashes.
PAIRS = 3
#: Seeds that are paired at a time.
PAIRED = 1 << 14
#: A seed is common if more than one in so many of all seeds are its own.
COMMON_SHARE = 200
#: Times that a common seed is found at least in the documents read for it.
LEAST_COMMON = 100
#: One document in so many is read to find the common seeds.
PROBED = 64


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, end, row = ta.spans(~ta.WHITE_SPACE[data], starts)
    return ta.ByteHasher(ta.LOWER[data]).ranges(first, end), row


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, _, data, starts in ta.chunks(batch.column("text")):
            words, row = _words(data, starts)
            opens = np.searchsorted(row, np.arange(len(starts)))
            hashes = ta.runs_of(words, SEED_WORDS)
            inside = row[: len(hashes)] == row[len(words) - len(hashes) :]
            least = np.where(inside, hashes, np.uint64(2**64 - 1))
            for step in (1, 2):
                least = np.minimum(least, np.append(least[step:], np.full(min(step, len(least)), 2**64 - 1, np.uint64)))
            chosen = np.zeros(len(hashes), dtype=bool)
            for k in range(SEED_CHOICE):
                n = max(0, len(hashes) - k)
                chosen[k:] |= (hashes[k:] == least[:n]) & (row[k : k + n] == row[:n])
            at = np.flatnonzero(chosen & inside)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), batch.column("id").take(pa.array(row[at] + a)), pa.array((at - opens[row[at]]).astype(np.int32))], names=["seed", "id", "place"])


def _held_by_several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the keys that several documents hold, each with the first row of its key.

    The rows come sorted by key and document. Of the last key, only what the next batch needs is
    carried over: its first row, or all its rows while they are of one document.
    """
    held, known = None, False
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not len(batch):
            continue
        seeds, ids = batch.column("seed").to_numpy(), batch.column("id")
        opens = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
        sizes = np.diff(np.append(opens, len(batch)))
        turns = np.cumsum(np.append(False, pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)))
        shared = turns[opens + sizes - 1] > turns[opens]
        shared[0] |= known
        wanted = np.repeat(shared, sizes)
        wanted[0] &= not known
        at = np.flatnonzero(wanted)
        rows, firsts = batch.take(pa.array(at)), batch.drop_columns(["seed"]).take(pa.array(np.repeat(opens, sizes)[at]))
        yield pa.RecordBatch.from_arrays([*rows.columns, firsts.column("id"), *firsts.columns[1:]], names=[*rows.schema.names, "other", *(f"other_{name}" for name in firsts.schema.names[1:])])
        known = bool(shared[-1])
        held = batch.slice(opens[-1], 1 if known else None)


def _lists(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets and values of a list column."""
    return column.offsets.to_numpy(), column.values


def _held(column: pa.Array) -> list[np.ndarray]:
    """Row, place, seed, holder and shift of each listed seed, by row and place."""
    offsets, values = _lists(column)
    fields = [values.field(name).to_numpy()[offsets[0] : offsets[-1]] for name in ("place", "seed", "holder", "shift")]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    order = np.lexsort((fields[0], row))
    return [side[order].astype(np.int64) for side in (row, *fields)]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where a text's shared seeds lie so close that a whole passage may stand elsewhere too.

    Left out are the 50-word sequences that lie whole in a part which the seeds' first holder has
    at the same distances: it has all their words, and the seeds link every text with them to it.
    """
    for batch in batches:
        row, place, _, holder, shift = _held(batch.column("held"))
        gap = (np.diff(row) != 0) | (np.diff(place) > SEED_CHOICE)
        edges = lambda cut: (np.append(0, np.flatnonzero(cut) + 1)[: len(row)], np.append(np.flatnonzero(cut), len(row) - 1)[: len(row)])
        opens, lasts = edges(gap)
        low, high = np.maximum(0, place[opens] - SEED_CHOICE + 1), place[lasts] + SEED_WORDS + SEED_CHOICE - 1
        first, last = edges(gap | (np.diff(holder) != 0) | (np.diff(shift) != 0))
        whole = place[last] + SEED_WORDS - place[first] >= LEAST_WORDS
        first, last = first[whole], last[whole]
        rows, lows, highs = [], [], []
        for k in np.flatnonzero(high - low >= LEAST_WORDS):
            start = low[k]
            for j in range(*np.searchsorted(first, [opens[k], lasts[k] + 1])):
                if place[first[j]] > start:
                    rows.append(row[opens[k]])
                    lows.append(start)
                    highs.append(place[first[j]] - 1 + LEAST_WORDS)
                start = place[last[j]] + SEED_WORDS - LEAST_WORDS + 1
            if start + LEAST_WORDS <= high[k]:
                rows.append(row[opens[k]])
                lows.append(start)
                highs.append(high[k])
        found, sizes = np.unique(np.array(rows, dtype=np.int64), return_counts=True)
        ends = pa.array(np.append(0, np.cumsum(sizes)), type=pa.int32())
        listed = lambda values: pa.ListArray.from_arrays(ends, pa.array(np.array(values, dtype=np.int32)))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(found)), listed(lows), listed(highs)], names=["id", "low", "high"])


def _long_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each 50-word sequence in the given stretches of the texts."""
    for batch in batches:
        (offsets, lows), (_, highs) = _lists(batch.column("low")), _lists(batch.column("high"))
        lows, highs = lows.to_numpy(), highs.to_numpy()
        for a, b, data, starts in ta.chunks(batch.column("text")):
            words, row = _words(data, starts)
            opens = np.searchsorted(row, np.arange(len(starts)))
            hashes = ta.runs_of(words, LEAST_WORDS)
            at = [np.zeros(0, np.int64)]
            for k in range(b - a):
                for j in range(offsets[a + k], offsets[a + k + 1]):
                    at.append(np.arange(opens[k] + lows[j], min(opens[k] + highs[j], opens[k + 1]) - LEAST_WORDS + 1))
            at = np.concatenate(at)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[at].view(np.int64)), batch.column("id").take(pa.array(row[at] + a)), pa.array((at - opens[row[at]]).astype(np.int32))], names=["seed", "id", "place"])


def _pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a text's shared seeds from two parts that follow each other and have different first holders.

    A part is a row of at least two seeds that its first holder has at the same distances. Where
    it goes on beyond the other seed, its holder has the whole passage and no pair is needed.
    """
    nearest, farthest = PAIR_WORDS
    none = np.uint64(2**64 - 1)
    for batch in batches:
        row, place, seed, holder, shift = _held(batch.column("held"))
        order = np.lexsort((place, holder, row))
        step = lambda column: np.diff(column[order])
        cut = np.flatnonzero((step(row) != 0) | (holder[order][1:] != holder[order][:-1]) | (step(place) > farthest) | (np.abs(step(shift)) > 2 * SHIFTS)) + 1
        opens, ends = np.append(0, cut)[: len(row)], np.append(cut, len(row))[: max(1, len(row))]
        sizes = ends - opens
        begin, end = np.repeat(place[order][opens], sizes), np.repeat(place[order][ends - 1], sizes)
        long = np.repeat(sizes > 1, sizes)
        row, place, seed, begin, end = row[order][long], place[order][long], seed[order][long].view(np.uint64), begin[long], end[long]
        order = np.lexsort((place, row))
        row, place, seed, begin, end = row[order], place[order], seed[order], begin[order], end[order]
        for low in range(0, len(row), PAIRED):
            high = min(low + PAIRED, len(row))
            keys = np.full((high - low, farthest), none)
            for k in range(1, farthest + 1):
                i = np.arange(low, min(high, len(row) - k))
                apart = place[i + k] - place[i]
                i = i[(row[i + k] == row[i]) & (apart >= nearest) & (apart <= farthest) & (end[i] < place[i + k]) & (begin[i + k] > place[i])]
                keys[i - low, k - 1] = ta.combined([seed[i], seed[i + k]], seed=LEAST_WORDS)
            best = np.argpartition(keys, PAIRS, axis=1)[:, :PAIRS]
            chosen = np.take_along_axis(keys, best, axis=1)
            i, j = np.nonzero(chosen != none)
            near, far = i + low, i + low + best[i, j] + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen[i, j].view(np.int64)), batch.column("id").take(pa.array(row[near])), pa.array(place[near].astype(np.int32)), pa.array(place[far].astype(np.int32))],
                names=["seed", "id", "place", "far"])


def chains(hits: list[tuple[int, int]], gap_cost: float = GAP_COST) -> list[list[tuple[int, int]]]:
    """Split hits ``(place, other place)`` into chains that ascend on both sides, best first."""
    hits = sorted(set(hits))
    ranks = {y: k + 1 for k, y in enumerate(sorted({y for _, y in hits}))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    best, before, waiting = [0.0] * len(hits), [-1] * len(hits), 0
    for k, (x, y) in enumerate(hits):
        # Hits at the same place can't follow each other, so they enter the tree together.
        while hits[waiting][0] < x:
            px, py = hits[waiting]
            entry, node = (best[waiting] + gap_cost * (px + py), waiting), ranks[py]
            while node < len(tree):
                tree[node] = max(tree[node], entry)
                node += node & -node
            waiting += 1
        top, node = (float("-inf"), -1), ranks[y] - 1
        while node:
            top = max(top, tree[node])
            node -= node & -node
        gain = top[0] - gap_cost * (x + y)
        best[k], before[k] = (1 + gain, top[1]) if gain > 0 else (1.0, -1)
    found, used = [], [False] * len(hits)
    for k in sorted(range(len(hits)), key=best.__getitem__, reverse=True):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(hits[k])
            k = before[k]
        if chain:
            found.append(chain[::-1])
    return found


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, packed = [], []
        offsets, values = _lists(batch.column("hits"))
        places = np.stack([values.field(name).to_numpy() for name in ("place", "other_place")], axis=1)
        for k in range(len(batch)):
            hits = places[offsets[k] : offsets[k + 1]]
            if np.ptp(hits[:, 0]) < LEAST_SPAN:
                continue
            hits = hits[np.lexsort((hits[:, 1], hits[:, 0]))]
            steps = np.diff(hits, axis=0)
            # Where each hit follows the last one at less than its worth, all are one chain.
            whole = (steps > 0).all() and (GAP_COST * steps.sum(axis=1) < 1).all()
            for chain in [hits] if whole else chains([(x, y) for x, y in hits.tolist()]):
                if chain[-1][0] - chain[0][0] >= LEAST_SPAN:
                    rows.append(k)
                    packed.append(np.array(chain, dtype=np.int32))
        at = pa.array(rows, type=pa.int64())
        edge = lambda side, end: pa.array([int(c[end, side]) for c in packed], type=pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(at), batch.column("other").take(at), edge(0, 0), edge(0, -1), edge(1, 0), edge(1, -1), pa.array([c.tobytes() for c in packed], type=pa.binary())],
            names=["id", "other", "start", "end", "other_start", "other_end", "chain"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted stretches of each text."""
    for batch in batches:
        for a, b, data, starts in ta.chunks(batch.column("text")):
            words, row = _words(data, starts)
            opens = np.searchsorted(row, np.arange(len(starts)))
            rows, low, high, parts = [], [], [], []
            for k, wanted in enumerate(batch.column("wanted").slice(a, b - a).to_pylist()):
                for w in wanted:
                    rows.append(a + k)
                    low.append(w["low"])
                    high.append(w["high"])
                    parts.append(words[opens[k] + w["low"] : min(opens[k] + w["high"], opens[k + 1])].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, type=pa.int64())), pa.array(low, type=pa.int32()), pa.array(high, type=pa.int32()), pa.array(parts, type=pa.binary())], names=["id", "low", "high", "words"])


#: Columns of an alignment: whether each takes a word of either side, and whether the two agree.
Columns = tuple[np.ndarray, np.ndarray, np.ndarray]


def _joined(parts: list[Columns]) -> Columns:
    return tuple(np.concatenate(side) for side in zip(*parts, strict=True))


def _shifted(before: np.ndarray, x_more: int, y_more: int, after: np.ndarray) -> Columns:
    """Pairs of words, then words that only one side has, then pairs again."""
    gap = x_more + y_more
    ones = lambda n, value=True: np.full(n, value)
    return _joined([(ones(len(before)), ones(len(before)), before), (ones(gap, x_more > 0), ones(gap, y_more > 0), ones(gap, False)), (ones(len(after)), ones(len(after)), after)])


def _between(x: np.ndarray, y: np.ndarray) -> Columns:
    """Line up two stretches whose ends belong together; the longer one's surplus goes where most words agree."""
    n = min(len(x), len(y))
    left, right = x[:n] == y[:n], x[len(x) - n :] == y[len(y) - n :]
    k = int(np.argmax(np.append(0, np.cumsum(left)) - np.append(0, np.cumsum(right))))
    return _shifted(left[:k], len(x) - n, len(y) - n, right[k:])


def _beyond(x: np.ndarray, y: np.ndarray) -> Columns:
    """Line up two stretches from their beginnings on, with words added or missing at one place if that pays."""
    n = min(len(x), len(y))
    plain = x[:n] == y[:n]
    total = np.append(0, np.cumsum(2 * plain.astype(np.int64) - 1))
    best, columns = total.max() + 2, _shifted(plain, 0, 0, plain[:0])
    if n - np.argmax(total) <= SHIFTS:
        return columns
    for x_more, y_more in [(s, 0) for s in range(1, SHIFTS + 1)] + [(0, s) for s in range(1, SHIFTS + 1)]:
        m = min(len(x) - x_more, len(y) - y_more)
        if m > 0:
            moved = x[x_more : x_more + m] == y[y_more : y_more + m]
            after = np.append(0, np.cumsum(2 * moved.astype(np.int64) - 1))
            reach = min(m, n) + 1
            gain = (np.maximum.accumulate(after[::-1])[::-1] - after)[:reach] + total[:reach] - x_more - y_more
            k = int(np.argmax(gain))
            if gain[k] > best:
                best, columns = gain[k], _shifted(plain[:k], x_more, y_more, moved[k:])
    return columns


def align(x: np.ndarray, y: np.ndarray, chain: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Passages along a chain: their bounds in both stretches, and how many words agree."""
    turns = np.flatnonzero(np.diff(chain[:, 1] - chain[:, 0])) + 1
    (x0, y0), (x1, y1) = chain[0], chain[-1]
    parts, (px, py) = [tuple(side[::-1] for side in _beyond(x[:x0][::-1], y[:y0][::-1]))], (x0, y0)
    for k in turns:
        (ax, ay), (bx, by) = chain[k - 1], chain[k]
        parts += [_between(x[px:ax], y[py:ay]), _between(x[ax:bx], y[ay:by])]
        px, py = bx, by
    parts += [_between(x[px:x1], y[py:y1]), _beyond(x[x1:], y[y1:])]
    x_takes, y_takes, same = _joined(parts)
    at_x = x0 - int(parts[0][0].sum()) + np.append(0, np.cumsum(x_takes))
    at_y = y0 - int(parts[0][1].sum()) + np.append(0, np.cumsum(y_takes))
    found, open_parts = [], [(0, len(same))]
    while open_parts:
        low, high = open_parts.pop()
        if high - low < LEAST_WORDS:
            continue
        for penalty in PENALTIES:
            total = np.append(0, np.cumsum(np.where(same[low:high], 1, -penalty)))
            end = int(np.argmax(total - np.minimum.accumulate(total)))
            start = end - int(np.argmin(total[: end + 1][::-1]))
            a, b, n_same = low + start, low + end, int(same[low + start : low + end].sum())
            sizes = at_x[b] - at_x[a], at_y[b] - at_y[a]
            if min(sizes) >= LEAST_WORDS and n_same >= SIMILARITY * max(sizes):
                found.append((int(at_x[a]), int(at_x[b]), int(at_y[a]), int(at_y[b]), n_same))
                break
        if b > a:
            open_parts += [(low, a), (b, high)]
    return sorted(found)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        columns = [batch.column(c).to_pylist() for c in ("chain", "low", "words", "other_low", "other_words")]
        for k, (chain, low, words, other_low, other_words) in enumerate(zip(*columns, strict=True)):
            places = np.frombuffer(chain, dtype=np.int32).reshape(-1, 2) - np.array([low, other_low])
            for x0, x1, y0, y1, same in align(np.frombuffer(words, dtype=np.uint64), np.frombuffer(other_words, dtype=np.uint64), places):
                rows.append(k)
                found.append((low + x0, low + x1, other_low + y0, other_low + y1, same))
        at = pa.array(rows, type=pa.int64())
        numbers = np.array(found, dtype=np.int64).reshape(-1, 5)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(at), batch.column("other").take(at), *map(pa.array, numbers.T.copy())], names=["id", "other", "start", "end", "other_start", "other_end", "n_same"])


def _first_holders(keys: DataFrame) -> DataFrame:
    """Each key that several documents hold, at all its places, with the first document that holds it."""
    types = {f.name: f.dataType.simpleString() for f in keys.schema}
    other = [f"other{'' if name == 'id' else '_' + name} {kind}" for name, kind in types.items() if name != "seed"]
    kinds = ", ".join([f"{name} {kind}" for name, kind in types.items()] + other)
    return keys.repartition("seed").sortWithinPartitions(*keys.columns).mapInArrow(_held_by_several, kinds)


def _seed_hits(source: DataFrame, kind: str) -> DataFrame:
    """Each seed that several documents hold, at all its places, with the first document that holds it.

    The places of a common seed would all go to one task. There are fewer such seeds than
    ``COMMON_SHARE``, so their first holders are sent to the places instead. Which seeds are common is
    found from some of the documents; it decides on the way only, not on the hits.
    """
    seeds_of = lambda texts: texts.mapInArrow(_seeds, f"seed bigint, id {kind}, place int")
    probe = seeds_of(source.where(F.pmod(F.xxhash64("id"), F.lit(PROBED)) == 0))
    top = probe.rollup("seed").count().orderBy(F.desc("count")).limit(COMMON_SHARE + 1).collect()
    total = sum(r["count"] for r in top if r["seed"] is None)
    common = [r["seed"] for r in top if r["seed"] is not None and (r["count"] - LEAST_COMMON) * COMMON_SHARE > total]
    if not common:
        return _first_holders(seeds_of(source))
    spread, rest = seeds_of(source).where(F.col("seed").isin(common)), seeds_of(source).where(~F.col("seed").isin(common))
    firsts = spread.groupBy("seed").agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("last")).where("first.id != last")
    placed = spread.join(F.broadcast(firsts), "seed").select("seed", "id", "place", F.col("first.id").alias("other"), F.col("first.place").alias("other_place"))
    return _first_holders(rest).unionByName(placed)


def _pair_hits(held: DataFrame, kind: str) -> DataFrame:
    """Both places of every pair of seeds that the first document to hold it has too."""
    keys = held.mapInArrow(_pair_keys, f"seed bigint, id {kind}, place int, far int")
    both = F.explode(F.array(F.struct("place", "other_place"), F.struct(F.col("far").alias("place"), F.col("other_far").alias("other_place"))))
    return _first_holders(keys).where("id != other").select("id", "other", both.alias("hit")).select("id", "hit.place", "other", "hit.other_place")


def _long_hits(source: DataFrame, held: DataFrame, kind: str) -> DataFrame:
    """Places, close enough for a chain, in stretches of at least 50 words that the first document to hold them has too."""
    stretches = held.mapInArrow(_stretches, f"id {kind}, low array<int>, high array<int>")
    keys = source.join(stretches, "id").mapInArrow(_long_keys, f"seed bigint, id {kind}, place int")
    shift = F.col("other_place") - F.col("place")
    ends = _first_holders(keys).where("id != other").groupBy("id", "other", shift.alias("shift"), F.floor(F.col("place") / BLOCK).alias("block")).agg(F.min("place").alias("low"), F.max("place").alias("high"))
    last = F.col("high") + LEAST_WORDS - SEED_WORDS
    place = F.explode(F.array_union(F.sequence(F.col("low"), last, F.lit(BLOCK // 2)), F.array(last))).alias("place")
    return ends.select("id", "other", "shift", place).select("id", "place", "other", (F.col("place") + F.col("shift")).alias("other_place"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``other_id`` and the word bounds (end excluded) of passages that both hold.

    ``other_id`` is the smallest id that holds the passage's seeds, a pair of them or 50 of its
    words in a row, so documents that share a passage are linked through it. ``n_same`` counts
    the words that agree. Texts that are null or shorter than a passage share none; rows without an id can't be named and are left out.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id IS NOT NULL")
    kind = source.schema["id"].dataType.simpleString()
    hits = kept_table(_seed_hits(source, kind), "hits")
    # Holders are only told apart within a text, so half a hash is enough.
    holder = F.shiftrightunsigned(F.xxhash64("other"), 33).cast("int").alias("holder")
    held = hits.groupBy("id").agg(F.collect_list(F.struct("place", "seed", holder, (F.col("other_place") - F.col("place")).alias("shift"))).alias("held"))
    links = hits.where("id != other").drop("seed").unionByName(_long_hits(source, held, kind)).unionByName(_pair_hits(held, kind))
    linked = links.groupBy("id", "other").agg(F.collect_set(F.struct("place", "other_place")).alias("hits"))
    linked = linked.mapInArrow(_chained, f"id {kind}, other {kind}, start int, end int, other_start int, other_end int, chain binary")
    low = lambda c: F.greatest(F.lit(0), F.floor((F.col(c) - MARGIN) / ROUNDED) * ROUNDED).cast("int")
    high = lambda c: (F.ceil((F.col(c) + SEED_WORDS + MARGIN) / ROUNDED) * ROUNDED).cast("int")
    linked = kept_table(linked.select("id", "other", "chain", low("start").alias("low"), high("end").alias("high"), low("other_start").alias("other_low"), high("other_end").alias("other_high")), "chains")

    wanted = linked.select("id", "low", "high").union(linked.select("other", "other_low", "other_high")).groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("wanted"))
    slices = kept_table(source.join(wanted, "id").mapInArrow(_slices, f"id {kind}, low int, high int, words binary").dropDuplicates(["id", "low", "high"]), "stretches")
    others = slices.select(F.col("id").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"), F.col("words").alias("other_words"))
    both = linked.join(slices, ["id", "low", "high"]).join(others, ["other", "other_low", "other_high"])
    found = both.mapInArrow(_aligned, f"id {kind}, other {kind}, start bigint, end bigint, other_start bigint, other_end bigint, n_same bigint")
    return found.distinct().select(F.col("id").alias(id_col), F.col("other").alias("other_id"), "start", "end", "other_start", "other_end", "n_same")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share."""
    return shared_passages(read_table(spark, folder, "documents"))
