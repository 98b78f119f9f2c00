"""Byte-level BPE in Spark's higher-order functions.

Texts are split by the vocabulary's pattern, and each word is encoded by a fold
over its bytes that joins, step by step, the neighbours whose union has the lowest
rank.  The ranks are a literal of the query, found by the hash of a token's bytes.  Decoding
joins the tokens' bytes again.  The words that many texts of a sample hold are encoded
once and remembered; of the others, each small batch of texts encodes its own.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.common import whole_text

BUCKETS = 1 << 17
#: The 16 bits of a CRC-32 from here on differ for all two bytes.
PAIR_SHIFT = 16
#: Pairs of a word from which on most are copied, not looked at one by one.
LONG_WORD = 50
#: Texts whose words are counted to choose those to remember, and how many words that are at most.  Ids don't depend on either.
SAMPLED_TEXTS = 20_000
REMEMBERED_WORDS = 1 << 18
#: Runs of several remembered words, such as a word and a comma, that a task keeps.
KEPT_RUNS = 1 << 18
#: Texts whose other words are encoded together.
BATCH_TEXTS = 1_000
#: A word never runs on past a space that a non-space follows.
NON_SPACE = r"[^ \t\n\v\f\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
WORD_START, OTHER_SPACE = re.compile(f"(?= {NON_SPACE})"), re.compile(f" (?!{NON_SPACE})")


def runs_of(text: str) -> list[str]:
    """The text, cut before each space that a non-space follows."""
    if OTHER_SPACE.search(text):
        return WORD_START.split(text)
    first, *others = text.split(" ")
    return [first, *[" " + run for run in others]]


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: base64 of a token's bytes and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pair_place(pair: bytes) -> int:
    """Another place for each two bytes."""
    return zlib.crc32(pair) >> PAIR_SHIFT & 0xFFFF


def rank_literal(ranks: dict[bytes, int]) -> tuple[Column, int]:
    """A struct of what finds a token's rank, and the most tokens that share a bucket.

    ``first`` has a rank for each bucket and ``other`` the bucket's next one for
    each rank, -1 where there is none; ``pairs`` has the ranks of two bytes.
    """
    size = max(ranks.values(), default=-1) + 1
    by_rank, first, other, depth, pairs = [""] * size, [-1] * BUCKETS, [-1] * size, [0] * BUCKETS, [None] * (1 << 16)
    for token, rank in ranks.items():
        bucket = zlib.crc32(token) % BUCKETS
        by_rank[rank] = base64.b64encode(token).decode()
        first[bucket], other[rank] = rank, first[bucket]
        depth[bucket] += 1
        if len(token) == 2:
            pairs[_pair_place(token)] = rank
    fields = {"first": (first, "int"), "other": (other, "int"), "pairs": (pairs, "int"), "token_at": (by_rank, "binary")}
    return F.struct(*(F.from_json(F.lit(json.dumps(v)), f"array<{kind}>").alias(name) for name, (v, kind) in fields.items())), max(depth)


def _named(value: str, name: str, kind: str, then: str) -> str:
    """SQL for ``then``, of type ``kind``, which uses ``value`` by its name and so works it out once."""
    return f"aggregate(array({value}), cast(null as {kind}), (_, {name}) -> {then})"


def _rank(of: str, depth: int) -> str:
    """The rank of the bytes ``of``, null if they are no token."""
    found = "cast(null as int)"
    for k in range(depth):
        found = f"if(r < 0, null, if(get(known.token_at, r) = token, r, {found}))"
        found = _named("get(known.other, r)" if k < depth - 1 else f"get(known.first, int(crc32(token) & {BUCKETS - 1}))", "r", "int", found)
    return _named(of, "token", "int", found)


def encode_sql(depth: int) -> str:
    """SQL for the token ids of the binary ``word``.

    ``cuts`` are the places where its parts start, and its end; ``ranks`` are those
    of neighbouring parts joined, each followed by the place where it starts, so
    the least is the first of the lowest rank.
    """
    def placed(rank: str, start: str) -> str:
        return f"shiftleft(bigint({rank}), 31) + {start}"

    pair = f"get(known.pairs, int(shiftright(crc32(substring(word, i, 2)), {PAIR_SHIFT}) & 65535))"
    joined = placed(_rank("substring(word, get(cuts, i), get(cuts, i + 2) - get(cuts, i))", depth), "get(cuts, i)")
    # Of the remaining pairs, those at places at - 2 and at - 1 have the joined part on one side.
    ranks = (f"concat(slice(others, 1, greatest(at - 2, 0)), transform(sequence(greatest(at - 2, 0), least(at, size(others)) - 1), i -> {joined}), "
             "slice(others, at + 1, size(others)))")
    ranks = f"if(size(others) < {LONG_WORD}, transform(others, (r, i) -> if(i >= at, r, if(i < at - 2, r, {joined}))), {ranks})"
    state = "struct<cuts: array<int>, ranks: array<bigint>>"
    step = _named("array_remove(s.ranks, lowest)", "others", state, f"named_struct('cuts', cuts, 'ranks', {ranks})")
    step = _named("int(array_position(s.ranks, lowest))", "at", state, _named("array_remove(s.cuts, get(s.cuts, at))", "cuts", state, step))
    return _named(_rank("word", depth), "whole", "array<int>", f"""if(whole is not null, array(whole),
     aggregate(sequence(2, length(word)),
      named_struct('cuts', sequence(1, length(word) + 1), 'ranks', transform(sequence(1, length(word) - 1), i -> {placed(pair, "i")})),
      (s, _) -> {_named("array_min(s.ranks)", "lowest", state, f"if(lowest is null, s, {step})")},
      s -> transform(slice(s.cuts, 1, size(s.cuts) - 1), (cut, i) -> {_rank("substring(word, cut, get(s.cuts, i + 1) - cut)", depth)})))""")


#: SQL for the bytes of the token ids ``ids``.
DECODE = "aggregate(ids, binary(''), (whole, id) -> concat(whole, get(known.token_at, id)))"


def encoded_words(words: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``words`` (array<binary>) with ``ids``, each word's token ids, and ``decoded``, the bytes these stand for.

    The rank literal is large, so each expression holds it once and names it ``known``.
    """
    def knowing(kind: str, values: str) -> Column:
        return F.expr(f"aggregate(array(known), cast(null as {kind}), (_, known) -> {values})")

    literal, depth = rank_literal(ranks)
    return (words.withColumn("known", literal)
            .withColumn("ids", knowing("array<array<int>>", f"transform(words, word -> {encode_sql(depth)})"))
            .withColumn("decoded", knowing("array<binary>", f"transform(ids, ids -> {DECODE})"))
            .drop("known"))


def frequent_words(texts: DataFrame, ranks: dict[bytes, int], pattern: str) -> pa.Table:
    """The words that most of some sampled texts hold, with their ``ids`` and the bytes ``decoded`` from these."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex
        words_of = regex.compile(pattern).findall
        runs, words = Counter(), Counter()
        for b in batches:
            for text in b.column(0).to_pylist():
                runs.update(set(runs_of(text)))
        for run, n in runs.items():
            for word in words_of(run):
                words[word] += n
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    share = min(1.0, SAMPLED_TEXTS / max(1, texts.count()))
    counted = texts.sample(share, seed=1).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    chosen = counted.where("n > 1").orderBy(F.desc("n"), "word").limit(REMEMBERED_WORDS)
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encoded = encoded_words(chosen.repartition(parts, "word").select("word", F.array(F.col("word").cast("binary")).alias("words")), ranks)
    return encoded.select("word", F.col("ids")[0].alias("ids"), F.col("decoded")[0].alias("decoded")).toArrow()


class Runs(dict):
    """The places of the words in each run of text; a run that is new is split when it is asked for."""

    def __init__(self, remembered: list[str], pattern: str):
        import regex
        self.words_of = regex.compile(pattern).findall
        self.remembered = {word: place for place, word in enumerate(remembered)}
        super().__init__((word, (place,)) for word, place in self.remembered.items() if self.words_of(word) == [word])
        self.most = len(self) + KEPT_RUNS
        self.new_runs, self.new_words = [], {}

    def __missing__(self, run: str) -> tuple[int, ...]:
        places = []
        for word in self.words_of(run):
            place = self.remembered.get(word)
            places.append(self.new_words.setdefault(word, len(self.remembered) + len(self.new_words)) if place is None else place)
        self[run] = tuple(places)
        if len(self) > self.most or max(places, default=0) >= len(self.remembered):
            self.new_runs.append(run)
        return self[run]

    def forget(self) -> None:
        """Back to runs of remembered words alone, of which a bounded number stays."""
        for run in self.new_runs:
            del self[run]
        self.new_runs, self.new_words = [], {}


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str, id_column: str = "doc_id",
                     text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """doc_id, n_tokens, ids_sha256, decoded_sha256 and, if asked for, ids.

    The digests are of the ids as little-endian unsigned 32-bit integers and of
    the decoded bytes.  A null text is empty and has no ids.
    """
    texts = docs.select(F.col(id_column).cast("long"), whole_text(text_column).alias("text"))
    remembered = frequent_words(texts.select("text"), ranks, pattern)
    frequent, known_ids, known_bytes = (remembered.column(n).combine_chunks() for n in ("word", "ids", "decoded"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = Runs(frequent.to_pylist(), pattern)
        for b in batches:
            for start in range(0, b.num_rows, BATCH_TEXTS):
                part = b.slice(start, BATCH_TEXTS)
                places = [np.fromiter(chain.from_iterable(map(runs.__getitem__, runs_of(text))), np.int32).tobytes()
                          for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([places], pa.list_(pa.binary())),
                     pa.array([[w.encode() for w in runs.new_words]], pa.list_(pa.binary()))], ["doc_ids", "texts", "words"])
                runs.forget()

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                doc_ids, texts, ids, decoded = (b.column(n)[row].values for n in ("doc_ids", "texts", "ids", "decoded"))
                ids_of, bytes_of = pa.concat_arrays([known_ids.cast(ids.type), ids]), pa.concat_arrays([known_bytes, decoded])
                rows = []
                for doc_id, text in zip(doc_ids.to_pylist(), texts.to_pylist()):
                    at = pa.array(np.frombuffer(text, np.int32))
                    own = ids_of.take(at).flatten().to_numpy().astype("<i4", copy=False)
                    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(at)], pa.int32()), bytes_of.take(at)), b"")[0]
                    rows.append((doc_id, len(own), hashlib.sha256(own).hexdigest(), hashlib.sha256(whole.as_buffer()).hexdigest(), own)[:len(names)])
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    batches = texts.mapInArrow(split, "doc_ids array<long>, texts array<binary>, words array<binary>")
    return encoded_words(batches, ranks).select("doc_ids", "texts", "ids", "decoded").mapInArrow(
        join, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
