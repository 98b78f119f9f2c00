"""A quality classifier for documents: a factorisation machine.

Inputs are hashed words and measures of a text's structure, nothing else.  Pairs
of inputs interact through low-rank factors, scored in linear time as half of
(sum of products)^2 - sum of (products^2).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from urbanpulse.llm.common import whole_text

WORD_SLOTS = 512
#: Labelled rows the model is fitted on at most.
SAMPLE_ROWS = 6000
REMEMBERED_WORDS = 500_000


def _byte_classes() -> np.ndarray:
    """Per byte: upper case, lower case, digit, other ASCII sign, white space, line feed, part of another letter."""
    chars = [chr(i) for i in range(128)]
    table = np.zeros((256, 7), np.float32)
    for i, c in enumerate(chars):
        table[i] = [c.isupper(), c.islower(), c.isdigit(), not c.isalnum() and not c.isspace(), c.isspace(), c == "\n", 0]
    table[128:, 6] = 1
    return table


class Features:
    """Texts as rows of hashed word shares and structure measures."""

    def __init__(self):
        self.slots: dict[str, int] = {}
        self.classes = _byte_classes()

    def of(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), WORD_SLOTS + 11), np.float32)
        for row, text in zip(out, texts):
            words = text.split()
            if not words:
                continue
            if len(self.slots) > REMEMBERED_WORDS:
                self.slots.clear()
            distinct = set(words)
            for w in distinct:
                if w not in self.slots:
                    self.slots[w] = zlib.crc32(w.encode("utf-8", "surrogatepass")) % WORD_SLOTS
            at = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
            row[:WORD_SLOTS] = np.sqrt(np.bincount(at, minlength=WORD_SLOTS) / len(words))
            raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
            shares = np.bincount(raw, minlength=256).astype(np.float32) @ self.classes / len(raw)
            lines = text.split("\n")
            row[WORD_SLOTS:] = [*shares, np.log1p(len(words)) / 10, len(distinct) / len(words),
                                len(raw) / len(words) / 10, len(set(lines)) / len(lines)]
        return out


class FactorisationMachine:
    """Fitted by Adam on the logistic loss, both labels with equal weight."""

    def __init__(self, rank: int = 8, steps: int = 200, rate: float = 0.02, decay: float = 1e-4, seed: int = 7,
                 word_scale: float = 0.3):
        self.rank, self.steps, self.rate, self.decay, self.seed = rank, steps, rate, decay, seed
        self.word_scale = word_scale

    def fit(self, x: np.ndarray, y: np.ndarray) -> "FactorisationMachine":
        self.mean = x.mean(0) if len(x) else np.zeros(x.shape[1], np.float32)
        self.scale = np.where(np.arange(x.shape[1]) < WORD_SLOTS, self.word_scale, (x.std(0) if len(x) else 0) + 0.02).astype(np.float32)
        noise = np.random.default_rng(self.seed)
        self.params = [p.astype(np.float32) for p in (np.zeros(1), np.zeros(x.shape[1]), noise.normal(0, 0.01, (x.shape[1], self.rank)))]
        if len(set(y)) < 2:  # nothing to tell apart: a constant score
            self.params[0][0] = 2.0 * (y.mean() if len(y) else 1) - 1
            self.params[2][:] = 0
            return self
        weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()).astype(np.float32)
        x, y = self.scaled(x), y.astype(np.float32)
        squares = x * x
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.params]
        for step in range(1, self.steps + 1):
            b, w, v = self.params
            sums = x @ v
            error = (1 / (1 + np.exp(-(b + x @ w + 0.5 * (sums**2 - squares @ v**2).sum(1)).clip(-30, 30))) - y) * weight
            slopes = [error.sum(keepdims=True), x.T @ error + self.decay * w,
                      x.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * v + self.decay * v]
            for p, g, (m1, m2) in zip(self.params, slopes, moments):
                m1 += 0.1 * (g - m1)
                m2 += 0.001 * (g * g - m2)
                p -= self.rate * (m1 / (1 - 0.9**step)) / (np.sqrt(m2 / (1 - 0.999**step)) + 1e-8)
        return self

    def scaled(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.scale).clip(-4, 4).astype(np.float32)

    def score(self, x: np.ndarray) -> np.ndarray:
        b, w, v = self.params
        x = self.scaled(x)
        return 1 / (1 + np.exp(-(b + x @ w + 0.5 * ((x @ v) ** 2 - (x * x) @ v**2).sum(1)).clip(-30, 30)))


def held_out(id_column: str = "doc_id"):
    """Whether a row's label is kept from fitting: a third of all ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on at most ``sample_rows`` labelled rows that aren't held out, picked by a hash of their id."""
    picked = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                x = features.of(part.column(0).to_pylist()).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), part.column(1)], ["x", "y"])

    rows = (docs.select(F.col("doc_id"), whole_text().alias("_text")).join(F.broadcast(picked), "doc_id")
            .select("_text", F.col("_label").cast("int")).mapInArrow(measure, "x binary, y int").collect())
    rows.sort(key=lambda r: (bytes(r.x), r.y))
    x = np.array([np.frombuffer(r.x, np.float16) for r in rows], np.float32).reshape(len(rows), WORD_SLOTS + 11)
    return FactorisationMachine().fit(x, np.array([r.y for r in rows]))


def with_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Every row's columns in the struct ``doc``, and ``score``: 0 to 1, higher for good quality.

    A null text is scored as the empty one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.select(F.struct("*").alias("doc")).schema, StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for b in batches:
            scores = [sent.value.score(features.of(b.column(1).slice(at, 500).to_pylist()))
                      for at in range(0, b.num_rows, 500)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.concatenate([*scores, []]), pa.float64())], ["doc", "score"])

    return docs.select(F.struct("*").alias("doc"), whole_text().alias("text")).mapInArrow(score, schema)
