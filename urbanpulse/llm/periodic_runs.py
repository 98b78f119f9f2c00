"""Runs of words that repeat with a period, and texts without the repetition.

A grammar is built over each text's words by pairing: in rounds, every pair of
neighbouring symbols that occurs again gets a symbol of its own, frequent pairs
first; what no longer recurs is joined pairwise until one symbol is left.  A run
then crosses the middle of some symbol.  Each symbol is searched once for such
runs, they are carried over to all places the symbol stands for, and of runs
with one period only the longest around a place are kept.

Stretches in which nothing recurs hold no run and get no grammar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.llm.common import whole_text

#: A run holds at least so many words, and at least two periods.
SHORTEST = 12
#: Odd, so that its powers have inverses modulo 2**64.
BASE = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def leading_true(same: np.ndarray) -> int:
    """How many values are true before the first false one."""
    at = int(same.argmin()) if len(same) else 0
    return len(same) if not len(same) or same[at] else at


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` values from each place on; equal stretches have equal hashes."""
    count = max(0, len(values) - size + 1)
    found = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        found = found * np.uint64(BASE) + values[k:k + count]
    return found


def recurring_parts(hashes: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The largest stretches of words that consist of ``size`` words found again within the stretch.

    A run is one period after another, so it lies in such a stretch.
    """
    grams = windows(hashes, size)
    todo, done = [(0, len(hashes))], []
    while todo:
        low, high = todo.pop()
        own = grams[low:max(low, high - size + 1)]
        order = np.argsort(own, kind="stable")
        same = own[order[1:]] == own[order[:-1]]
        if not same.any():
            continue
        again = np.zeros(high - low + 1, np.int64)
        again[order[1:][same]] = again[order[:-1][same]] = 1
        again[size:] -= again[:-size].copy()
        edges = np.flatnonzero(np.diff(np.cumsum(again) > 0, prepend=False)) + low
        parts = list(zip(edges[::2].tolist(), edges[1::2].tolist()))
        if parts == [(low, high)]:
            done.append((low, high))
        else:
            todo += parts
    return done


class Stretch:
    """A stretch of words whose runs are looked for: exact word ids, and hashes to find candidates."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, shortest: int):
        self.ids, self.shortest, self.unit = ids, shortest, -(-shortest // 2)
        n = len(ids)
        powers = np.full(n + 1, BASE, np.uint64)
        inverses = np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
        powers[0] = inverses[0] = 1
        self.powers, self.inverses = np.multiply.accumulate(powers), np.multiply.accumulate(inverses)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:n])])
        self.known: dict[int, np.ndarray] = {}
        grams = self.grams(self.unit)
        order = np.argsort(grams, kind="stable")
        same = grams[order[1:]] == grams[order[:-1]]
        self.next, self.last = np.full(len(grams), 2 * n), np.full(len(grams), -1)
        self.next[order[:-1][same]] = order[1:][same]
        self.last[order[1:][same]] = order[:-1][same]

    def grams(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each place on."""
        if size not in self.known:
            count = len(self.ids) - size + 1
            self.known[size] = (self.sums[size:] - self.sums[:count]) * self.inverses[:count]
        return self.known[size]

    def may_cross(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether some words around each middle come again between its start and end, as in every run across it."""
        at = middle[:, None] - np.arange(self.unit)
        inside = (at >= start[:, None]) & (at + self.unit <= end[:, None])
        at = np.clip(at, 0, len(self.next) - 1)
        again = (self.next[at] + self.unit <= end[:, None]) | (self.last[at] >= start[:, None])
        return (inside & again).any(1)

    def candidates(self, start: int, middle: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Periods and places where words next to the middle come again one period on, shortest periods first.

        A run of period p matches itself over at least max(p, shortest - p) words
        one period on, so half as many before or after the middle do.
        """
        periods, places = [], []
        low, high, size, half = 1, self.shortest, self.unit // 2, (end - start) // 2
        while low <= half:
            grams, most = self.grams(size), min(high - 1, half)
            for at in (middle - size, middle):
                if at < start or at + size > end:
                    continue
                after = (grams[at + low:min(at + most, end - size) + 1] == grams[at]).nonzero()[0] + low
                first = max(start, at - most)
                before = (grams[first:max(first, at - low + 1)] == grams[at]).nonzero()[0] + first
                periods += [after, at - before]
                places += [np.full(len(after), at), before]
            low, high, size = high, 2 * high, high // 2
        periods, places = np.concatenate(periods), np.concatenate(places)
        likely = self.may_repeat(periods, places, start, end).nonzero()[0]
        likely = likely[np.argsort(periods[likely], kind="stable")]
        return periods[likely], places[likely]

    def may_repeat(self, periods: np.ndarray, places: np.ndarray, start: int, end: int) -> np.ndarray:
        """Whether enough words around each place match: p in a row do, so 3p/4 from one of four places on."""
        size = periods * 3 // 4
        at = places - np.arange(4)[:, None] * periods // 4
        inside = (at >= start) & (at + size + periods <= end)
        at = np.clip(at, 0, len(self.ids) - size - periods)
        here, there = self.sums[at + size] - self.sums[at], self.sums[at + periods + size] - self.sums[at + periods]
        return (inside & (here * self.powers[periods] == there)).any(0)

    def crossing(self, start: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """Runs (period, start, end) across ``middle`` among the words from ``start`` to ``end``."""
        ids, runs = self.ids, []
        periods, places = self.candidates(start, middle, end)
        while len(periods):
            p, at = int(periods[0]), int(places[0])
            last = at + p + leading_true(ids[at:end - p] == ids[at + p:end])
            first = at - leading_true(ids[start:at][::-1] == ids[start + p:at + p][::-1])
            crosses = first < middle < last and last - first >= max(self.shortest, 2 * p)
            if crosses and not any(f <= first and last <= e for _, f, e in runs):
                runs.append((p, first, last))
            # Within these words, a multiple of the period shows the same stretch again.
            seen = (periods % p == 0) & (places >= first) & (places + periods < last)
            seen[0] = True
            periods, places = periods[~seen], places[~seen]
        return runs


def chosen_pairs(symbols: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs that this round replaces, and a number for each one's kind.

    A pair that occurs again is replaced unless it overlaps a more frequent one.
    Once no pair does, all neighbours are joined.
    """
    _, kind, counts = np.unique(symbols[:-1] * base + symbols[1:], return_inverse=True, return_counts=True)
    if counts.max() == 1:
        at = np.arange(0, len(kind), 2)
        return at, kind[at]
    mixed = (np.arange(len(counts), dtype=np.uint64) * np.uint64(BASE)) >> np.uint64(32)
    rank = np.empty(len(counts), np.int64)
    rank[np.lexsort((mixed, -counts))] = np.arange(len(counts))
    rank[counts == 1] = len(counts)
    ranks = rank[kind]
    # Equal pairs in a row (a symbol repeated) are replaced every other time.
    starts = np.concatenate([[0], np.flatnonzero(np.diff(ranks)) + 1])
    sizes = np.diff(starts, append=len(ranks))
    value = np.concatenate([[len(counts)], ranks[starts], [len(counts)]])
    best = (value[1:-1] < value[:-2]) & (value[1:-1] < value[2:])
    within = np.arange(len(ranks)) - np.repeat(starts, sizes)
    at = np.flatnonzero(np.repeat(best, sizes) & (within % 2 == 0))
    return at, kind[at]


def runs_in(stretch: Stretch) -> np.ndarray:
    """All runs of the stretch as rows of period, start and end."""
    symbols, base = stretch.ids.astype(np.int64), int(stretch.ids.max()) + 1
    begin = np.arange(len(symbols))
    end = begin + 1
    found = [np.zeros((0, 3), np.int64)]
    while len(symbols) > 1:
        at, kind = chosen_pairs(symbols, base)
        _, example, number = np.unique(kind, return_index=True, return_inverse=True)
        start, middle, stop = begin[at[example]], begin[at[example] + 1], end[at[example] + 1]
        long = np.flatnonzero(stop - start >= stretch.shortest)
        for k in long[stretch.may_cross(start[long], middle[long], stop[long])]:
            runs = stretch.crossing(int(start[k]), int(middle[k]), int(stop[k]))
            if runs:
                moved = begin[at[number == k]] - start[k]
                found.append((np.array(runs)[None] + moved[:, None, None] * np.array([0, 1, 1])).reshape(-1, 3))
        symbols[at] = base + number
        base += len(example)
        end[at] = end[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, begin, end = symbols[left], begin[left], end[left]
    return longest(np.concatenate(found), len(stretch.ids))


def longest(runs: np.ndarray, n: int) -> np.ndarray:
    """Of runs with the same period, those that lie in no other."""
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 0]))]
    reach = runs[:, 0] * (n + 1) + runs[:, 2]
    before = np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]]) if len(runs) else reach
    return runs[reach > before]


def word_runs(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """Every run of ``words`` as a row of start, length and period, by start, then period.

    A run is a longest stretch in which words one period apart are identical; its
    period is its smallest, and it holds at least two periods and ``shortest`` words.
    """
    unit, found = -(-shortest // 2), [np.zeros((0, 3), np.int64)]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for low, high in recurring_parts(hashes, unit):
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words[low:high]), np.int64, high - low)
        period, start, end = runs_in(Stretch(ids, hashes[low:high], shortest)).T
        found.append(np.stack([start + low, end - start, period], axis=1))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repetition(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, runs and the text ``collapsed`` to one period of each run.

    Words are what stands between spaces, tabs and line ends, numbered from 0.
    ``runs`` holds start, length and period, by start, then period.  ``collapsed``
    joins the words that are left by one space.  A null text has no words, no runs
    and an empty ``collapsed``.  ``shortest`` is 4 at least.
    """
    if shortest < 4:
        raise ValueError("a run holds at least 4 words")
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                counts, runs, texts = [], [np.zeros((0, 3), np.int64)], []
                for text in batch.column(1):
                    words = text.as_py().split()
                    counts.append(len(words))
                    runs.append(word_runs(words, shortest))
                    texts.append(b" ".join(without_repetition(words, runs[-1])))
                offsets = pa.array(np.cumsum([len(r) for r in runs]), pa.int32())
                fields = [pa.array(column) for column in np.concatenate(runs).T]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(run))),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType),
                           *T.StructType.fromDDL(f"n_words bigint, runs {RUNS}, collapsed string")])
    return docs.select(F.col(id_column).alias("doc_id"), whole_text(text_column).cast("binary")).mapInArrow(search, schema)


def run_digests(docs: DataFrame, **options) -> DataFrame:
    """One row per document: its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run go to the smallest start, then the smallest period; a
    text without runs has nulls there.  Options are those of :func:`periodic_runs`.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return (periodic_runs(docs, **options).withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
                    (-F.col("best.period")).alias("period"),
                    F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
