"""Near-duplicate texts: a similarity join on word shingles through MinHash trees.

Each distinct text has one MinHash signature per tree.  Texts whose signatures
start alike share a branch; the prefix is as long as lets the trees together find
the target share of pairs at the threshold.  All texts of a branch are compared
with each other on their full shingle sets, a large branch in blocks, and the
verified links' connected groups are the classes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved, whole_text

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 14
DEPTH = 7
TARGET_RECALL = 0.99
REMEMBERED_WORDS = 500_000
#: Texts and shingles of a branch that one task compares with as many others.
BLOCK_TEXTS = 1000
BLOCK_SHINGLES = 500_000


def shortest_prefix(similarity: float = SIMILARITY, trees: int = TREES, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which ``trees`` trees find ``recall`` of the pairs with ``similarity``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


class Shingler:
    """Texts as sorted sets of 32-bit hashes of their runs of five words, case ignored."""

    def __init__(self):
        self.words: dict[str, int] = {}
        self.factors = np.random.default_rng(11).integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, text: str) -> np.ndarray:
        words = text.lower().split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        for w in words:
            if w not in self.words:
                self.words[w] = int.from_bytes(hashlib.blake2b(w.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = max(1, len(h) - SHINGLE_WORDS + 1) if len(h) else 0
        mixed = np.zeros(size, np.uint64)
        for k, factor in enumerate(self.factors[:len(h)]):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + h[k:k + size] * factor
        return np.unique((mixed ^ (mixed >> np.uint64(32))).astype(np.uint32))


def branches(sets: list[np.ndarray], prefix: int) -> np.ndarray:
    """For each non-empty set its branch in every tree: a hash of the tree and its first ``prefix`` minima."""
    odd = np.random.default_rng(12).integers(0, 1 << 31, (TREES, DEPTH, 2), np.uint32) * np.uint32(2) + np.uint32(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), TREES), np.uint64)
    for tree in range(TREES):
        branch = np.full(len(sets), tree + 1, np.uint64)
        for a, b in odd[tree, :prefix]:
            x = (flat ^ b) * a
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            branch = (branch ^ np.minimum.reduceat(x ^ (x >> np.uint32(13)), starts)) * np.uint64(0x9E3779B97F4A7C15)
            branch ^= branch >> np.uint64(29)
        out[:, tree] = branch
    return out.view(np.int64)


def _shingled(docs: DataFrame, prefix: int) -> DataFrame:
    """row, id, text -> row, id, content (a digest of the set; null without words), n_shingles, branches, shingles."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                b = whole.slice(at, 500)
                sets = [shingler.of(t) for t in b.column(2).to_pylist()]
                filled = [s for s in sets if len(s)]
                found = iter(branches(filled, prefix) if filled else ())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), b.column(1),
                     pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                     pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([next(found) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["row", "id", "content", "n_shingles", "branches", "shingles"])

    return docs.mapInArrow(measure, "row long, id long, content binary, n_shingles long, branches array<long>, shingles binary")


def _cells(distinct: DataFrame) -> DataFrame:
    """row, id, branches, n_shingles -> row, id and ``cells``: where the text meets others.

    A cell is a pair of blocks of one branch, or one block with itself.  Of
    branches with the same texts only the first tree's is used.
    """
    leaves = distinct.select("row", "id", "n_shingles", F.posexplode("branches").alias("tree", "branch"))
    shared = (leaves.groupBy("tree", "branch").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"),
                                                   F.bit_xor(F.xxhash64("row")).alias("texts")).where("n > 1")
              .groupBy("n", "texts").agg(F.min(F.struct("tree", "branch", "size")).alias("first"))
              .select("first.tree", "first.branch",
                      F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("first.size") / BLOCK_SHINGLES)).alias("blocks")))
    return (leaves.join(shared, ["tree", "branch"]).withColumn("block", F.pmod(F.xxhash64("row", "tree"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .groupBy("row", "id").agg(F.collect_list(F.struct(
                "tree", "branch", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block")).alias("cells")))


def _links_of_cell(tree: int, n_low: int, ids: np.ndarray, trees: np.ndarray, sets: list[np.ndarray],
                   threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a cell its number of links and a text it is connected with.

    The first ``n_low`` texts are compared with the others, or with each other if
    there are no others.  Pairs that share a branch of an earlier tree are left to that.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    held = np.zeros(len(codes), np.int32)
    n_links, group = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for a in range(n_low):
        after = a + 1 if n_low == len(sets) else n_low
        least, most = np.minimum(sizes[a], sizes[after:]), np.maximum(sizes[a], sizes[after:])
        fresh = (trees[after:, :tree] != trees[a, :tree]).all(1) & (least >= threshold * most)
        near = after + np.flatnonzero(fresh)
        if not len(near):
            continue
        held[own[a]] = 1
        common = np.add.reduceat(held[np.concatenate([own[b] for b in near])], np.cumsum(sizes[near]) - sizes[near])
        held[own[a]] = 0
        near = near[common / (sizes[a] + sizes[near] - common) >= threshold]
        n_links[a] += len(near)
        n_links[near] += 1
        joined = np.unique(group[[a, *near]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return n_links, ids[group]


def _linked(met: DataFrame, threshold: float) -> DataFrame:
    """Texts by cell -> id, near (a text connected with it by verified links) and n_links, the links found in the cell."""
    def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, last = [], None
        for b in batches:
            keys = np.stack([b.column(k).to_numpy() for k in ("tree", "branch", "low", "high")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and tuple(keys[start]) != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(b.slice(start, end - start))
                last = tuple(keys[start])
        if held:
            yield pa.Table.from_batches(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)])) for k in range(3)],
                                              ["id", "near", "n_links"])
        for cell in whole_cells(batches):
            low, high = cell.column("low")[0].as_py(), cell.column("high")[0].as_py()
            blocks, ids = cell.column("block").to_numpy(), cell.column("id").to_numpy()
            n_low = int((blocks == low).sum())
            if len(ids) < 2 or low != high and n_low in (0, len(ids)):
                continue
            trees = cell.column("branches").combine_chunks().flatten().to_numpy().reshape(len(ids), TREES)
            sets = [np.frombuffer(s, np.uint32) for s in cell.column("shingles").to_pylist()]
            n_links, near = _links_of_cell(cell.column("tree")[0].as_py(), n_low, ids, trees, sets, threshold)
            some = n_links > 0
            found.append((ids[some], near[some], n_links[some]))
            n += int(some.sum())
            if n > 5000:
                yield batch()
                found, n = [], 0
        yield batch()

    return met.mapInArrow(compare, "id long, near long, n_links long")


def connected(links: DataFrame) -> DataFrame:
    """node, root: each linked node's smallest connected node.

    Every round hangs a node's larger neighbours, then its smaller ones, on the
    smallest node around; the links become stars in few rounds, each linear in
    the links.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "node"))
        large = both.join(least, "node").where("near > node").select(F.col("near").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        links = saved(small.select("e.*").where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links.

    Texts are similar when their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; a shorter text is one shingle.  A class
    holds everything connected by verified links and is named by its smallest id.
    ``n_links`` counts the different texts that the document's text was found
    similar to.  Texts with the same set count as one text.  A row
    without words is a class of its own; rows with the same id share theirs.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    shingled = saved(_shingled(texts, shortest_prefix(threshold)), "shingles")
    distinct = (shingled.where("content is not null").groupBy("content")
                .agg(F.min("id").alias("id"), F.min(F.struct("row", "n_shingles", "branches")).alias("text")))
    cells = _cells(distinct.where("id is not null").select("id", "text.*"))
    # The same plan for few and for many candidates: a merge join, whose disk use follows the texts.
    met = (shingled.select("row", "branches", "shingles").join(cells.hint("merge"), "row")
           .select("id", "branches", "shingles", F.explode("cells").alias("cell")).select("cell.*", "id", "branches", "shingles")
           .repartition("tree", "branch", "low", "high").sortWithinPartitions("tree", "branch", "low", "high", "block"))
    links = saved(_linked(met, threshold), "verified-links")
    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected(links.select(F.col("id").alias("a"), F.col("near").alias("b"))).toDF("id", "root")
    classes = (distinct.select("content", "id").join(groups, "id", "left").join(degrees, "id", "left")
               .select("content", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return shingled.select("id", "content").join(classes, "content", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
