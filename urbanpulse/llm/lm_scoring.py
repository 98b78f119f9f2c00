"""Scoring documents by masked pseudo-likelihood.

A small bidirectional network predicts each word from the two words on either
side.  It gives the word's class, and the word's own count its share of the class.
Classes come from the corpus: a frequent word is a class of its own, the others
share one with words as frequent and with alike neighbours, and there are about
as many classes as the square root of the distinct words.  A document's score is
the sum of the log-probabilities of all its words.

Every word takes part in training: each partition trains a copy of the network on
its own words, and the copies' mean, weighted by words, starts the next round.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved, whole_text

#: The least number of classes.
CLASSES = 64
WIDTH = 16
SIDES = (-2, -1, 1, 2)
ROUNDS = 2
STEP_WORDS = 20_000
#: Words of the texts that share one word list.
BLOCK_WORDS = 300_000
#: Sums that describe a word's neighbours.
TRAITS = 8
#: What a block's rows hold besides its number: the first three its texts, the others one word of its list.
BLOCK_FIELDS = [pa.field("doc_ids", pa.list_(pa.int64())), pa.field("ends", pa.binary()), pa.field("slots", pa.binary()), pa.field("word", pa.string()),
                *(pa.field(name, pa.int64()) for name in ("slot", "n", *(f"t{k}" for k in range(TRAITS))))]


class BidirectionalNetwork:
    """Embeddings by side, a tanh layer and a softmax over groups of word classes, then over the group's classes.

    There are as many groups as classes in each.  The class after the last stands for a text's edge.
    """

    def __init__(self, classes: int = CLASSES, seed: int = 3):
        noise = np.random.default_rng(seed)
        self.groups = g = int(np.ceil(np.sqrt(classes)))
        self.edge = g * g
        self.params = [noise.normal(0, 0.1, (len(SIDES), self.edge + 1, WIDTH)).astype(np.float32), np.zeros(WIDTH, np.float32),
                       noise.normal(0, 0.1, (WIDTH, g)).astype(np.float32), np.zeros(g, np.float32),
                       noise.normal(0, 0.1, (g, WIDTH, g)).astype(np.float32), np.zeros((g, g), np.float32)]
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]
        self.step = 0

    def around(self, classes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For words of several texts on end, the classes on each side."""
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        out = np.full((len(SIDES), len(classes)), self.edge)
        for row, side in zip(out, SIDES):
            at = np.arange(max(0, -side), len(classes) - max(0, side))
            same = owner[at] == owner[at + side]
            row[at[same]] = classes[at[same] + side]
        return out

    def hidden(self, around: np.ndarray) -> np.ndarray:
        return np.tanh(sum(e[c] for e, c in zip(self.params[0], around)) + self.params[1])

    def members(self, classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each group that occurs and the places of its words."""
        groups = classes // self.groups
        order = np.argsort(groups, kind="stable")
        cuts = np.searchsorted(groups[order], np.arange(self.groups + 1))
        return ((g, order[cuts[g]:cuts[g + 1]]) for g in range(self.groups) if cuts[g] < cuts[g + 1])

    @staticmethod
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        logits = logits - logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def log_chances(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The log-probability of each word's class."""
        hidden, (_, _, upper, upper_bias, lower, lower_bias) = self.hidden(around), self.params
        out = self.log_softmax(hidden @ upper + upper_bias)[np.arange(len(classes)), classes // self.groups]
        for g, own in self.members(classes):
            out[own] += self.log_softmax(hidden[own] @ lower[g] + lower_bias[g])[np.arange(len(own)), classes[own] % self.groups]
        return out

    def slopes(self, classes: np.ndarray, around: np.ndarray) -> np.ndarray:
        """The loss' slope in all parameters, summed over the words; the loss and the words come last."""
        hidden, (_, _, upper, upper_bias, lower, lower_bias) = self.hidden(around), self.params

        def error(logits: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, float]:
            logs, rows = self.log_softmax(logits), np.arange(len(wanted))
            wrong = np.exp(logs)
            wrong[rows, wanted] -= 1
            return wrong, -logs[rows, wanted].sum(dtype=np.float64)

        upper_error, loss = error(hidden @ upper + upper_bias, classes // self.groups)
        back = upper_error @ upper.T
        lower_slope, lower_bias_slope = np.zeros_like(lower), np.zeros_like(lower_bias)
        for g, own in self.members(classes):
            wrong, more = error(hidden[own] @ lower[g] + lower_bias[g], classes[own] % self.groups)
            back[own] += wrong @ lower[g].T
            lower_slope[g], lower_bias_slope[g], loss = hidden[own].T @ wrong, wrong.sum(0), loss + more
        back *= 1 - hidden**2
        inner = [np.stack([np.bincount(c, back[:, k], self.edge + 1) for k in range(WIDTH)], axis=1) for c in around]
        parts = [np.stack(inner), back.sum(0), hidden.T @ upper_error, upper_error.sum(0), lower_slope, lower_bias_slope, [loss, len(classes)]]
        return np.concatenate([np.ravel(p).astype(np.float64) for p in parts])

    def learn(self, slopes: np.ndarray, rate: float = 0.03) -> None:
        """One Adam step on the mean slope over all words."""
        self.step, at = self.step + 1, 0
        for p, (m1, m2) in zip(self.params, self.moments):
            g = slopes[at:at + p.size].reshape(p.shape) / max(1, slopes[-1])
            at += p.size
            m1 += 0.1 * (g - m1)
            m2 += 0.01 * (g * g - m2)
            p -= (rate * m1 / (1 - 0.9**self.step) / (np.sqrt(m2 / (1 - 0.99**self.step)) + 1e-8)).astype(np.float32)


def _block(number: int, ids: list[pa.Array], texts: list[np.ndarray], places: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """A row with the texts' words as places in the block's word list, then a row per word of the list: its place, count and neighbour sums."""
    words, slots = list(places), np.concatenate(texts)
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    marks = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.int64, len(words))
    next_to = np.ones(max(0, len(slots) - 1), bool)
    next_to[ends[(ends > 0) & (ends < len(slots))] - 1] = False
    left, right = slots[:-1][next_to], slots[1:][next_to]
    traits = []
    for k in range(TRAITS):
        before, after = (marks >> k & 1) * 2.0 - 1, (marks >> (k + TRAITS) & 1) * 2.0 - 1
        traits.append(np.bincount(right, before[left], len(words)) + np.bincount(left, after[right], len(words)))
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    packed = slots.astype(np.uint16 if len(words) <= 1 << 16 else np.uint32).tobytes()
    texts_row = {"doc_ids": one(pa.concat_arrays(ids)), "ends": pa.array([ends.tobytes()]), "slots": pa.array([packed])}
    word_rows = {"word": pa.array(words, pa.string()), "slot": pa.array(np.arange(len(words)), pa.int64()),
                 "n": pa.array(np.bincount(slots, minlength=len(words)), pa.int64()),
                 **{f"t{k}": pa.array(t.astype(np.int64)) for k, t in enumerate(traits)}}
    for rows, size in ((texts_row, 1), (word_rows, len(words))):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(size, number)), *(rows[f.name] if f.name in rows else pa.nulls(size, f.type) for f in BLOCK_FIELDS)],
            ["block", *(f.name for f in BLOCK_FIELDS)])


def word_slots(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents in blocks, their words looked up in the block's word list; written once for all passes over them.

    A null text has no words; repeated rows count and are scored each time.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> defaultdict:
            places = defaultdict()
            places.default_factory = places.__len__
            return places

        number, ids, texts, places, n = TaskContext.get().partitionId() << 32, [], [], fresh(), 0
        for b in batches:
            start = 0
            for at, text in enumerate(b.column(1).to_pylist(), 1):
                words = text.split()
                texts.append(np.fromiter(map(places.__getitem__, words), np.int64, len(words)))
                n += len(words) + 1
                if n >= BLOCK_WORDS or at == b.num_rows:
                    ids.append(b.column(0).slice(start, at - start))
                    start = at
                if n >= BLOCK_WORDS:
                    yield from _block(number, ids, texts, places)
                    number, ids, texts, places, n = number + 1, [], [], fresh(), 0
        if texts:
            yield from _block(number, ids, texts, places)

    numbers = ", ".join(f"{name} long" for name in ("slot", "n", *(f"t{k}" for k in range(TRAITS))))
    return saved(docs.select(F.col(id_column).cast("long"), whole_text(text_column)).mapInArrow(
        look_up, f"block long, doc_ids array<long>, ends binary, slots binary, word string, {numbers}"), "word-slots")


@dataclass
class Vocabulary:
    """``words`` has each word's class and the log of its share of the class; a word it lacks gets ``unseen``, a class and a log-share."""

    words: DataFrame
    classes: int
    unseen: tuple[int, float]


def fit_vocabulary(words: DataFrame) -> Vocabulary:
    """Count every word of :func:`word_slots` and sort the words into classes."""
    spark, traits = words.sparkSession, [f"t{k}" for k in range(TRAITS)]
    listed = words.where("word is not null").select("word", "n", *traits)
    total, *usual = (x or 0 for x in listed.agg(*(F.sum(c) for c in ("n", *traits))).first())
    # The traits by which a word's neighbours lean to the other side than most.
    lean = sum((F.when(F.sum(t) / F.sum("n") > u / max(1, total), 1 << k).otherwise(0) for k, (t, u) in enumerate(zip(traits, usual))), F.lit(0))
    counted = saved(listed.groupBy("word").agg(F.sum("n").alias("n"), lean.cast("int").alias("lean")), "words")
    classes = max(CLASSES, int(np.ceil(counted.count() ** 0.25)) ** 2)
    placed = counted.withColumns({"own": F.when(F.col("n") * classes >= 2 * total, F.col("word")).otherwise(""),
                                  "band": F.floor(F.log2("n")).cast("int")})
    cells = sorted(placed.groupBy("own", "band", "lean").agg(F.sum("n")).collect(), key=lambda c: (c[0] == "", c[1], c[2], c[0]))
    alone = sum(c[0] != "" for c in cells)
    masses = np.array([c[3] for c in cells[alone:]], np.float64)
    shared = alone + ((np.cumsum(masses) - masses) * (classes - alone) / max(1, masses.sum())).astype(int)
    found = [*range(alone), *shared.tolist()]
    sizes = np.bincount(found, [c[3] for c in cells], classes) if cells else np.zeros(classes)
    table = spark.createDataFrame([(*c[:3], k, float(sizes[k] + 1)) for c, k in zip(cells, found)],
                                  "own string, band int, lean int, class int, size double")
    known = placed.join(F.broadcast(table), ["own", "band", "lean"]).select("word", "class", F.log(F.col("n") / F.col("size")).cast("float").alias("share"))
    return Vocabulary(known, classes, (alone, -float(np.log(sizes[alone] + 1))))


def _classified(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The blocks with the class and log-share of each word of their lists."""
    unseen = vocabulary.unseen
    listed = words.where("word is not null").select("block", F.col("slot").cast("int").alias("slot"), "word").join(vocabulary.words, "word", "left")
    # Three plain lists, filled row by row alike, take a third of the room of a list of structs.
    looked = listed.groupBy("block").agg(
        F.collect_list("slot").alias("listed"), F.collect_list(F.coalesce("class", F.lit(unseen[0]))).alias("classes"),
        F.collect_list(F.coalesce("share", F.lit(unseen[1]).cast("float"))).alias("shares"))
    return saved(words.where("doc_ids is not null").select("block", "doc_ids", "ends", "slots").join(looked, "block", "left"), "word-classes")


def _texts_on_end(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block its ids, the texts' ends, and each word's class and log-share."""
    for whole in batches:
        for at in range(whole.num_rows):
            b = whole.slice(at, 1)
            ends, packed = np.frombuffer(b.column("ends")[0].as_py(), np.int64), b.column("slots")[0].as_py()
            slots = np.frombuffer(packed, np.uint16 if len(packed) == 2 * ends[-1] else np.uint32)
            slot, kind, share = (b.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("listed", "classes", "shares"))
            slot = slot.astype(np.int64)
            classes, shares = np.zeros(len(slot), np.int64), np.zeros(len(slot))
            classes[slot], shares[slot] = kind, share
            yield b.column("doc_ids").flatten(), ends, classes[slots], shares[slots]


@dataclass
class Scorer:
    """A fitted network and vocabulary, and the documents they were fitted on with their words' classes."""

    network: BidirectionalNetwork
    vocabulary: Vocabulary
    words: DataFrame
    classified: DataFrame


def fit_scorer(words: DataFrame, rounds: int = ROUNDS) -> Scorer:
    """A vocabulary, and a network trained in ``rounds`` passes over every word of :func:`word_slots`."""
    spark, vocabulary = words.sparkSession, fit_vocabulary(words)
    classified, n_classes = _classified(words, vocabulary), vocabulary.classes
    network = BidirectionalNetwork(n_classes)
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(network.params)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = BidirectionalNetwork(n_classes), 0
            own.params = [p.copy() for p in sent.value]
            for _, ends, classes, _ in _texts_on_end(batches):
                around = own.around(classes, ends)
                for at in range(0, len(classes), STEP_WORDS):
                    own.learn(own.slopes(classes[at:at + STEP_WORDS], around[:, at:at + STEP_WORDS]))
                seen += len(classes)
            values = np.concatenate([*(p.ravel() * float(seen) for p in own.params), [seen]]) if seen else np.zeros(0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values, pa.float64())], ["at", "value"])

        summed = classified.mapInArrow(train, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        if not summed.num_rows:
            break
        values = summed.column("value").to_numpy()[np.argsort(summed.column("at").to_numpy())]
        mean, at = values / values[-1], 0
        for k, p in enumerate(network.params):
            network.params[k] = mean[at:at + p.size].reshape(p.shape).astype(np.float32)
            at += p.size
    return Scorer(network, vocabulary, words, classified)


def score_documents(words: DataFrame, scorer: Scorer) -> DataFrame:
    """doc_id, n_words, log_likelihood (summed) and per_word (its mean; null without words)."""
    sent = words.sparkSession.sparkContext.broadcast(scorer.network)
    classified = scorer.classified if words is scorer.words else _classified(words, scorer.vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, ends, classes, shares in _texts_on_end(batches):
            around = sent.value.around(classes, ends)
            logs = [sent.value.log_chances(classes[at:at + STEP_WORDS], around[:, at:at + STEP_WORDS]) for at in range(0, len(classes), STEP_WORDS)]
            sums = np.concatenate([[0], np.cumsum(np.concatenate([*logs, np.zeros(0)]) + shares)])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([ids, pa.array(ends - starts), pa.array(sums[ends] - sums[starts])],
                                             ["doc_id", "n_words", "log_likelihood"])

    return (classified.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
            .withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))
