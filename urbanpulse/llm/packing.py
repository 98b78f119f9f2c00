"""Packing tokenised documents into training sequences of one length.

The plan depends only on how many pieces there are of each length, so the
driver makes it from one count per length.  Starting with the longest pieces,
gaps are filled exactly by a single piece, a pair or a triple of the lengths
still there, as many times at once as the counts allow; what remains goes by
best fit.  The pieces then look up their places by length and number.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from urbanpulse.llm.common import numbered, saved, whole_text

#: Words whose ids a task remembers; beyond it starts afresh.
REMEMBERED_WORDS = 400_000


#: How the tokenizer cuts a normalised word, for words of Latin letters; it cuts the others itself.
PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                   r"|[^a-z0-9\s\xaa\xb2\xb3\xb5\xb9\xba\xbc-\xbe\xdf-\xf6\xf8-\xff]+")
#: Words the pattern is meant for; the tokenizer cuts all others itself.
LATIN = re.compile(r"[!-~\xa1-\xff]*").fullmatch


class Remembered:
    """Ids of strings: each string's number, and all ids in one array."""

    def __init__(self):
        self.place: dict[str, int] = {}
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def new(self, strings: list[str]) -> list[str]:
        """Those not seen before; their ids must be added next."""
        found = list(set(strings).difference(self.place))
        self.place.update(zip(found, range(len(self.place), len(self.place) + len(found))))
        return found

    def add(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        self.sizes, self.ids = np.concatenate([self.sizes, sizes]), np.concatenate([self.ids, ids])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def joined(self, strings: list[str], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``strings`` one after another, and where each group of so many strings ends."""
        at = np.fromiter(map(self.place.__getitem__, strings), np.int64, len(strings))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends + sizes, sizes)] if len(at) else self.ids[:0]
        return ids, np.concatenate([[0], ends])[np.cumsum(counts, dtype=np.int64)]


class WordEncoder:
    """A tokenizer that never joins text across spaces, applied to each distinct word once.

    Words differ by capitals and punctuation more than the tokenizer sees, so it
    normalises new words together, and only pieces that are new get encoded.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.pieces = Remembered(), Remembered()

    def cut(self, words: list[str]) -> tuple[list[str], list[int]]:
        """The pieces of all words, and how many each has."""
        normal = self.tokenizer.normalizer.normalize_str("\0".join(words)).split("\0")
        if len(normal) != len(words):
            return words, [1] * len(words)
        pieces, counts = [], []
        for word, given in zip(normal, words):
            if word.isalpha():
                pieces.append(word)
                counts.append(1)
            else:
                own = PIECE.findall(word) if LATIN(word) else [given]
                pieces += own
                counts.append(len(own))
        return pieces, counts

    def piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each piece has, and all ids.

        Pieces go to the tokenizer by the thousand, as one text; the tokens that end
        a word tell them apart.  If they don't, each piece is encoded by itself.
        """
        def encoded(texts: list[str]) -> list[np.ndarray]:
            return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        chunks = [pieces[at:at + 1000] for at in range(0, len(pieces), 1000)]
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for chunk, own in zip(chunks, encoded([" ".join(chunk) for chunk in chunks])):
            ends = np.flatnonzero(self.last[own])
            if len(ends) == len(chunk) and ends[-1] == len(own) - 1:
                sizes.append(np.diff(ends, prepend=-1))
                ids.append(own)
            else:
                alone = encoded(chunk)
                sizes.append(np.array([len(i) for i in alone], np.int64))
                ids += alone
        return np.concatenate(sizes), np.concatenate(ids)

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` last."""
        if len(self.words.place) > REMEMBERED_WORDS:
            self.forget()
        words: list[str] = []
        counts = []
        for text in texts:
            own = text.replace("\n", " ").split(" ")
            words += own
            counts.append(len(own))
        if new := self.words.new(words):
            pieces, parts = self.cut(new)
            self.pieces.add(*self.piece_ids(self.pieces.new(pieces)))
            ids, ends = self.pieces.joined(pieces, parts)
            self.words.add(np.diff(ends, prepend=0), ids)
        flat, ends = self.words.joined(words, counts)
        return [np.append(flat[a:b], np.uint32(end_id)) for a, b in zip([0, *ends[:-1]], ends)]


@lru_cache(1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so words are encoded once for many partitions."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, length: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of at most ``length``.

    Rows: doc_id, piece, start, length, ids_crc32 and, if asked for, ids.  A null
    text is empty and gives one piece with only ``end_id``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(sent.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                doc_ids, rows = batch.column(0).to_pylist(), []
                for doc_id, ids in zip(doc_ids, encoder.encode(batch.column(1).to_pylist(), end_id)):
                    for piece, start in enumerate(range(0, len(ids), length)):
                        part = ids[start:start + length].astype("<u4")
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part), part.astype(np.int32))[:len(names)])
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns = list(zip(*rows)) or [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_column).cast("long"), whole_text(text_column)).mapInArrow(cut, schema)


class Plan:
    """Sequences by pattern: each pattern is a tuple of lengths and how often it is packed."""

    def __init__(self, counts: dict[int, int], length: int):
        self.left = np.zeros(length + 1, np.int64)
        for size, n in counts.items():
            self.left[size] = n
        self.length = length
        self.patterns: list[tuple[tuple[int, ...], int]] = []
        self.fill_exactly()
        self.fit_best()

    def pair(self, gap: int) -> tuple[int, int] | None:
        """The pair with the longest piece that fills ``gap``."""
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        there = (self.left[a] > 0) & (self.left[gap - a] > (a == gap - a))
        at = int(there.argmax()) if len(a) else 0
        return (int(a[at]), gap - int(a[at])) if len(a) and there[at] else None

    def complement(self, gap: int) -> tuple[int, ...] | None:
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if found := self.pair(gap):
            return found
        there = np.flatnonzero(self.left[:gap])
        if not len(there):
            return None
        has = np.zeros(1 << (2 * self.length).bit_length())
        has[there] = 1
        sums = np.fft.irfft(np.fft.rfft(has) ** 2, len(has))[:gap + 1] > 0.5
        for first in there[::-1][sums[gap - there[::-1]]]:
            self.left[first] -= 1
            found = self.pair(gap - int(first))
            self.left[first] += 1
            if found:
                return (int(first), *found)
        return None

    def fill_exactly(self) -> None:
        self.unfilled: list[tuple[int, int]] = []
        for size in range(self.length, 0, -1):
            while self.left[size]:
                self.left[size] -= 1
                others = self.complement(self.length - size)
                self.left[size] += 1
                if others is None:
                    self.unfilled.append((size, int(self.left[size])))
                    self.left[size] = 0
                    break
                pattern = (size, *others)
                times = min(int(self.left[s]) // pattern.count(s) for s in set(pattern))
                for s in pattern:
                    self.left[s] -= times
                self.patterns.append((pattern, times))

    def fit_best(self) -> None:
        """What has no exact complement, longest first, each into the fullest sequence with room."""
        open_by_gap: dict[int, list[list]] = {}
        for size, n in self.unfilled:
            while n:
                gap = min((g for g in open_by_gap if g >= size), default=None)
                if gap is None:
                    pattern, times = (), max(1, -(-n // (self.length // size)))
                else:
                    pattern, times = open_by_gap[gap].pop()
                    if not open_by_gap[gap]:
                        del open_by_gap[gap]
                used = min(times, n)
                room = (self.length if gap is None else gap) - size
                if times > used:
                    open_by_gap.setdefault(room + size, []).append([pattern, times - used])
                open_by_gap.setdefault(room, []).append([(*pattern, size), used])
                n -= used
        self.patterns += [(p, times) for rest in open_by_gap.values() for p, times in rest if p]

    def places(self) -> dict[int, np.ndarray]:
        """For each length: first number, first sequence and offset of its stretches, in order."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        given = np.zeros(self.length + 1, np.int64)
        sequence = 0
        for pattern, times in self.patterns:
            offset = 0
            for size in pattern:
                found.setdefault(size, []).append((int(given[size]), sequence, offset))
                given[size] += times
                offset += size
            sequence += times
        return {size: np.array(rows, np.int64) for size, rows in found.items()}


def pack_pieces(pieces: DataFrame, length: int = 4096) -> DataFrame:
    """``pieces`` with sequence_id and offset; sequences hold at most ``length`` and have no gaps.

    ``pieces`` must be stored (not computed again on each read).
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Plan(counts, length).places())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "number"))
            sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            order = np.argsort(sizes, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(sizes) else []:
                first, start, at = places.value[int(sizes[own[0]])].T
                k = np.searchsorted(first, numbers[own], "right") - 1
                sequence[own], offset[own] = start[k] + numbers[own] - first[k], at[k]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)],
                                             [*kept.schema.names, "sequence_id", "offset"])

    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (numbered(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
            .select(*pieces.columns, "number").mapInArrow(place, schema))


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = 4096, **options) -> DataFrame:
    """Every document's pieces with their places in as few sequences of ``length`` as the plan finds.

    Rows: doc_id, piece, start, length, ids_crc32, (ids,) sequence_id, offset.
    Options are those of :func:`token_pieces`.
    """
    return pack_pieces(saved(token_pieces(docs, tokenizer_json, length, **options), "token-pieces"), length)
