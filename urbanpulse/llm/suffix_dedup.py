"""Removing long passages that the corpus has held before.

A byte goes if a string of ``WINDOW`` bytes covering it also starts earlier.
Every such string has a sample, its smallest hashed gram, which equal strings
share wherever they stand.  So the strings of a text fall into stretches with
the same sample, and a table sorted by hash holds one 64-bit fingerprint per
stretch.  Each batch of texts gets such a table; equal fingerprints are looked up
in a family of levels, where levels of similar size merge, and of two equal stretches the later
one is reported.  Only where a sample has different stretches (the borders of
repeated passages), or stands in a stretch twice (which may then repeat itself), are
the strings themselves compared in a second round, by the same family of levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from urbanpulse.llm.common import saved, whole_text

WINDOW = 100
GRAM = 32
#: Bytes of text hashed at a time; working memory is some 100 times that.
BATCH_BYTES = 1_500_000
#: Strings hashed in one go, few enough for the processor's cache.
BLOCK = 1 << 14
BYTE_HASHES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
ENTRY = np.dtype([("key", "u8"), ("sample", "u8"), ("doc", "i8"), ("start", "i4"), ("n", "i2"), ("periodic", "i2")])
FIRST_ID = -(1 << 63)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each start of a string of WINDOW bytes: its hash, its smallest gram's, and its first gram's."""
    blocks = [_block_hashes(raw[at:at + BLOCK + WINDOW - 1]) for at in range(0, len(raw) - WINDOW + 1, BLOCK)]
    strings, samples, grams = map(np.concatenate, zip(*blocks))
    return strings, samples, grams


def _block_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    h, size, grams = BYTE_HASHES[raw], 1, None
    while size < 64:
        h = _mixed(h[:-size] * np.uint64(0xD6E8FEB86659FD93) + h[size:])
        size *= 2
        if size == GRAM:
            grams = h
    strings = _mixed(h[:len(raw) - WINDOW + 1] * np.uint64(0xA0761D6478BD642F) + h[WINDOW - 64:])
    least, span, wanted = grams, 1, WINDOW - GRAM + 1
    while span * 2 <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return strings, np.minimum(least[:len(strings)], least[wanted - span:][:len(strings)]), grams[:len(strings)]


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about BATCH_BYTES of text (column ``text``)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(a, b - a)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and where each text starts and ends in them."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    return np.frombuffer(b"".join(texts), np.uint8), ends - sizes, ends


def stretches(ids: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """The fingerprints of some texts' stretches."""
    raw, starts, ends = _joined(texts)
    if len(raw) < WINDOW:
        return np.zeros(0, ENTRY)
    strings, samples, grams = _hashes(raw)
    owner = np.repeat(np.arange(len(texts)), ends - starts)[:len(strings)]
    at = np.arange(len(strings))
    inside = at + WINDOW <= ends[owner]
    new = np.ones(len(strings), bool)
    new[1:] = (samples[1:] != samples[:-1]) | (owner[1:] != owner[:-1])
    began = np.maximum.accumulate(np.where(new, at, 0))
    new |= (at - began) % WINDOW == 0  # so that the first and last string cover a stretch
    first = np.flatnonzero(new & inside)
    stop = np.append(np.flatnonzero(new), len(strings))
    last = np.minimum(stop[np.searchsorted(stop, first, "right")] - 1, ends[owner[first]] - WINDOW)
    out = np.zeros(len(first), ENTRY)
    out["key"] = _mixed(strings[first] * np.uint64(0xE7037ED1A0B428DB) + strings[last] + (last - first).astype(np.uint64))
    out["sample"], out["doc"] = samples[first], ids[owner[first]]
    out["start"], out["n"] = first - starts[owner[first]], last - first + 1
    # Where a string recurs in its stretch, the sample stands at the start of a string that is not the stretch's last.
    at = np.flatnonzero((grams == samples)[:-1] & ~new[1:])
    at = at[inside[at + 1]]
    out["periodic"][np.searchsorted(first, at, "right") - 1] = 1
    return out


def single_strings(ids: np.ndarray, texts: list[bytes], asked: list) -> np.ndarray:
    """An entry for every string in the stretches asked for."""
    found = [np.zeros(0, ENTRY)]
    for doc, text, spans in zip(ids, texts, asked):
        if spans and len(text) >= WINDOW:
            spans = np.array([(s["start"], s["n"]) for s in spans], np.int64)
            n = spans[:, 1]
            at = np.unique(np.arange(n.sum()) + np.repeat(spans[:, 0] - np.cumsum(n) + n, n))
            out = np.zeros(len(at), ENTRY)
            out["key"] = out["sample"] = _hashes(np.frombuffer(text, np.uint8))[0][at]
            out["doc"], out["start"], out["n"] = doc, at, 1
            found.append(out)
    return np.concatenate(found)


def _split_repeats(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted by key, the first entry of each key; and the later ones."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["key"]))]
    again = np.zeros(len(entries), bool)
    again[1:] = entries["key"][1:] == entries["key"][:-1]
    place = np.flatnonzero(~again)[np.cumsum(~again) - 1] if len(entries) else np.zeros(0, int)
    same = (entries["doc"] == entries["doc"][place]) & (entries["start"] == entries["start"][place])
    return entries[~again], entries[again & ~same]


class Levels:
    """Sorted arrays, each at least twice as long as the next; a key is in one of them, at its first place."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Take in a sorted batch; returns the entries now known to repeat an earlier one."""
        repeats = []
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["key"], batch["key"]), len(level) - 1)
            met = level["key"][at] == batch["key"]
            mine, theirs = batch[met], level[at[met]]
            earlier = (mine["doc"] < theirs["doc"]) | ((mine["doc"] == theirs["doc"]) & (mine["start"] < theirs["start"]))
            same = (mine["doc"] == theirs["doc"]) & (mine["start"] == theirs["start"])
            repeats += [theirs[earlier], mine[~earlier & ~same]]
            level[at[met][earlier]] = mine[earlier]
            batch = batch[~met]
        if len(batch):
            self.levels.append(batch)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            both = np.concatenate([self.levels.pop(), self.levels.pop()])
            self.levels.append(both[np.argsort(both["key"], kind="stable")])
        return np.concatenate([np.zeros(0, ENTRY), *repeats])

    def contested(self) -> np.ndarray:
        """Entries whose sample also has a different stretch, or which may repeat themselves."""
        left = np.concatenate([np.zeros(0, ENTRY), *self.levels])
        left = left[np.argsort(left["sample"], kind="stable")]
        equal = left["sample"][1:] == left["sample"][:-1]
        return left[np.append(equal, False) | np.append(False, equal) | (left["periodic"] > 0)] if len(left) else left


def _packed(entries: np.ndarray) -> bytes:
    """Byte by byte of all entries, so that the many equal high bytes compress."""
    return entries.view(np.uint8).reshape(len(entries), ENTRY.itemsize).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(ENTRY.itemsize, -1).T.copy().view(ENTRY).ravel()


def _matched(entries_of, texts: DataFrame) -> DataFrame:
    """doc, start, n, contested: stretches that repeat earlier ones, and those to compare string by string."""
    places = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _text_batches(batches):
            first, again = _split_repeats(entries_of(b))
            rows = []
            place, place_again = first["sample"] % np.uint64(places), again["sample"] % np.uint64(places)
            order, order_again = np.argsort(place, kind="stable"), np.argsort(place_again, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(places + 1))
            cuts_again = np.searchsorted(place_again[order_again], np.arange(places + 1))
            for p in range(places):
                own, own_again = first[order[cuts[p]:cuts[p + 1]]], again[order_again[cuts_again[p]:cuts_again[p + 1]]]
                if len(own) or len(own_again):
                    rows.append((p, _packed(own), _packed(own_again)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                                 ["place", "first", "again"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(entries, contested):
            return pa.RecordBatch.from_arrays(
                [pa.array(entries["doc"]), pa.array(entries["start"]), pa.array(entries["n"].astype("i4")), pa.array(np.full(len(entries), contested))],
                ["doc", "start", "n", "contested"])

        now, levels = None, Levels()
        for b in batches:
            for place, first, again in zip(*(c.to_pylist() for c in b.columns)):
                if place != now:
                    yield out(levels.contested(), True)
                    now, levels = place, Levels()
                yield out(np.concatenate([levels.add(_unpacked(first)), _unpacked(again)]), False)
        yield out(levels.contested(), True)

    return (texts.mapInArrow(index, "place int, first binary, again binary")
            .repartition("place").sortWithinPartitions("place")
            .mapInArrow(scan, "doc long, start int, n int, contested boolean"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row without the passages that earlier documents, or the same one before, hold.

    Columns: ``doc`` (struct of all columns but the text), ``text`` (what is left;
    characters cut in half are dropped), n_bytes, n_removed, n_spans and
    kept_sha256 (of the remaining bytes).  Earlier means a smaller id, or an
    earlier start in the same document; what stays is not judged again.  A null
    text is empty.  Rows that share an id count as one document and keep what
    they have in common; a null id comes before all others.
    """
    rest = [c for c in docs.columns if c != text_column]
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(FIRST_ID)).alias("id"),
                        whole_text(text_column).cast("binary").alias("text"), F.struct(*rest).alias("doc"))

    def of_batch(b: pa.RecordBatch) -> np.ndarray:
        return stretches(b.column("id").to_numpy(), b.column("text").to_pylist())

    def of_borders(b: pa.RecordBatch) -> np.ndarray:
        return single_strings(b.column("id").to_numpy(), b.column("text").to_pylist(), b.column("spans").to_pylist())

    def spans(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    found = saved(_matched(of_batch, texts.select("id", "text")), "repeated-stretches")
    borders = _matched(of_borders, texts.join(spans(found.where("contested")), "id", "left"))
    repeated = spans(found.where("not contested").unionByName(borders.where("not contested")))
    kinds = StructType([texts.schema["doc"], StructField("text", StringType()),
                        *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")], StructField("kept_sha256", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _text_batches(batches):
            rows = []
            for text, own in zip(b.column("text").to_pylist(), b.column("spans").to_pylist()):
                kept, removed, runs = text, 0, 0
                if own:
                    start, n = np.array([(s["start"], s["n"]) for s in own], np.int64).T
                    size = len(text) + 1
                    gone = np.cumsum(np.bincount(start, minlength=size) - np.bincount(start + n + WINDOW - 1, minlength=size))[:-1] > 0
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((kept.decode("utf-8", "ignore"), len(text), removed, runs, hashlib.sha256(kept).hexdigest()))
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([b.column("doc"), *(pa.array(c, k) for c, k in zip(columns, types))], kinds.names)

    return texts.join(repeated, "id", "left").select("id", "text", "doc", "spans").mapInArrow(cut, kinds)
