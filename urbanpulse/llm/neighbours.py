"""Nearest vectors by cosine with cross-polytope hashing.

Each table turns the unit vectors by a pseudo-rotation (random signs and a fast
Hadamard transform, three times) and files a vector under the signed axis
nearest to it.  A query looks under several of its nearest axes in every table;
what it meets there is ranked by the exact cosine of the original vectors.  A
query that meets too few is compared with all vectors of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved

TABLES = 8
#: Axes that a query looks under in each table, of twice the dimension.
PROBES = 14
#: Vectors and queries that meet at a time, on average over the axes.
BLOCK = 2000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), width)
        step *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, n: int) -> np.ndarray:
    """For each row the ``n`` signed axes nearest to it in ``table``, as numbers below twice the width."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    both = np.concatenate([x, -x], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :n]


def usable(vector: str) -> Column:
    """Vectors with a direction: no null or non-finite component and not all zero."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda c: c != 0), F.lit(False))


def _filed(vectors: DataFrame, probes: int, slices: int, copies: int, is_query: bool) -> DataFrame:
    """id, vector -> one row per table, axis and block it belongs to."""
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                b = whole.slice(at, 1000)
                ids = b.column(0).to_numpy(zero_copy_only=False)
                sizes = pc.list_value_length(b.column(1)).to_numpy(zero_copy_only=False)
                flat, ends = b.column(1).flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes)
                for size in np.unique(sizes):
                    own = np.flatnonzero(sizes == size)
                    x = np.array([flat[ends[i] - size:ends[i]] for i in own], np.float64)
                    raw = np.array([row.tobytes() for row in x], object)
                    for table in range(TABLES):
                        axes = nearest_axes(x, table, probes)
                        n = axes.shape[1]
                        for copy in range(copies):
                            block = own_block = np.abs(ids[own]) // 50 % slices
                            query_block, vector_block = (own_block, copy) if is_query else (copy, block)
                            place = ((table * 2 * size + axes.T) * 10_000 + query_block) * 10_000 + vector_block
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.broadcast_to(size, n * len(own)), pa.int32()), pa.array(place.ravel(), pa.int64()),
                                 pa.array(np.full(n * len(own), is_query)), pa.array(np.tile(ids[own], n), pa.int64()),
                                 pa.array(np.tile(raw, n), pa.binary())], ["size", "place", "is_query", "id", "vector"])

    return vectors.mapInArrow(file, "size int, place long, is_query boolean, id long, vector binary")


def _all_of_a_length(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Blocks in which each query meets every vector of its length, as rows like those of :func:`_filed`."""
    def sized(df: DataFrame) -> DataFrame:
        return df.select("id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("size"))

    vectors, queries = sized(vectors), sized(queries)
    blocks = (vectors.groupBy("size").agg((1 + F.floor(F.count("*") / BLOCK)).alias("vector_blocks"))
              .join(queries.groupBy("size").agg((1 + F.floor(F.count("*") / BLOCK)).alias("query_blocks")), "size"))

    def dealt(df: DataFrame, own: str, other: str, is_query: bool) -> DataFrame:
        return (df.join(F.broadcast(blocks), "size").withColumn(own, F.pmod(F.xxhash64("id"), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("size", F.struct("query_blocks", "vector_blocks").alias("place"), F.lit(is_query).alias("is_query"), "id", "vector"))

    return dealt(vectors, "vector_blocks", "query_blocks", False).unionByName(dealt(queries, "query_blocks", "vector_blocks", True))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` found for each of ``queries``: query_id, rank, vec_id, score.

    A query's own id is no candidate.  Ties go to the smaller id.  Vectors that
    are null, zero or hold null or non-finite components take no part, and only
    vectors of equal length are compared.
    """
    def given(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            usable("vector") & F.col("id").isNotNull())

    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    index = given(embeddings).withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    queries = given(queries)
    axes = 128
    vector_blocks = min(9_999, 1 + embeddings.count() // (axes * BLOCK))
    query_blocks = min(9_999, 1 + queries.count() * PROBES // (axes * BLOCK))

    def compare(table: pa.Table) -> pa.Table:
        asked, ids = table.column("is_query").to_numpy(), table.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        asked, ids = asked[order], ids[order]
        vectors = table.column("vector").combine_chunks()
        x = np.frombuffer(b"".join(vectors.to_pylist()), np.float64) if pa.types.is_binary(vectors.type) else vectors.flatten().to_numpy()
        x = x.reshape(len(ids), -1)[order]
        x = x / np.abs(x).max(1, keepdims=True)
        norms = np.sqrt((x * x).sum(1))
        there, found = x[~asked], []
        for at in range(0, int(asked.sum()), 256):
            own = np.flatnonzero(asked)[at:at + 256]
            scores = (x[own] @ there.T) / norms[own, None] / norms[~asked]
            scores[ids[own, None] == ids[~asked]] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(np.stack([np.repeat(ids[own], best.shape[1]), ids[~asked][best].ravel(),
                                   np.take_along_axis(scores, best, 1).ravel().view(np.int64)]))
        q, v, s = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
        real = s.view(np.float64) > -2
        return pa.table({"query_id": q[real], "vec_id": v[real], "near": s.view(np.float64)[real]})

    met = (_filed(index, 1, vector_blocks, query_blocks, False)
           .unionByName(_filed(queries, PROBES, query_blocks, vector_blocks, True))
           .groupBy("size", "place").applyInArrow(compare, "query_id long, vec_id long, near double"))

    def ranked(pairs: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (pairs.groupBy("query_id", "vec_id").agg(F.max("near").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))

    found = saved(ranked(met), "neighbours")
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    few = queries.join(enough, "id", "left_anti")
    if few.isEmpty():
        return found
    everything = _all_of_a_length(index, few).groupBy("size", "place").applyInArrow(compare, "query_id long, vec_id long, near double")
    return ranked(found.select("query_id", "vec_id", F.col("score").alias("near")).unionByName(everything))
