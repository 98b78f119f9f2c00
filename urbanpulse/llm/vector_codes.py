"""Vector codes by product quantisation, with codebooks from Lloyd's algorithm.

Vectors are cut into parts, and each part position has its own codebook.  The
parts live with the codebook entry they are assigned to, in partitions by
position, entry and salt.  In each round the owners sum up the members that live
with them, the sums of all owners give the new entries, and each owner assigns
its members again.  Only members whose entry changes move to another owner; the
others stay in the files they are in.

Everything is whole numbers, so results don't depend on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved
from urbanpulse.session import fresh_dir

#: A vector part with the codebook entry that is nearest to it.
MEMBER = "row bigint, position int, part array<bigint>, entry int, distance bigint, moves boolean"
#: Components beyond this would overflow the squares.
LARGEST = 1 << 28


def whole_vectors(embeddings: DataFrame, parts: int, scale: int, id_column: str, vector_column: str) -> DataFrame:
    """The given columns as struct ``row_data``, vec_id, and ``vector`` in whole numbers: floor(scale * x) of each component."""
    vector = F.col(vector_column)
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c.cast("double")) * scale > LARGEST))
    return (embeddings.where(vector.isNotNull() & ~F.coalesce(bad, F.lit(False)) & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
            .select(F.struct("*").alias("row_data"), F.col(id_column).alias("vec_id"),
                    F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("vector")))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, ties to the lower one, and its squared distance."""
    best = np.zeros(len(parts), np.int64)
    least = ((parts - entries[0]) ** 2).sum(1)
    for number, entry in enumerate(entries[1:], 1):
        distance = ((parts - entry) ** 2).sum(1)
        nearer = distance < least
        best[nearer], least[nearer] = number, distance[nearer]
    return best, least


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _members(rows, positions, parts, entries, distances, moves) -> pa.RecordBatch:
    """One batch of :data:`MEMBER` rows."""
    width = parts.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(parts) + 1) * width, pa.int32()), pa.array(parts.ravel()))
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(positions, pa.int32()), lists, pa.array(entries, pa.int32()),
                                       pa.array(distances), pa.array(moves)],
                                      ["row", "position", "part", "entry", "distance", "moves"])


def first_members(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The parts of all vectors, each with its nearest entry; all of them have yet to move there."""
    positions, _, width = codebooks.shape

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column(1), positions * width)
            for position in range(positions):
                parts = np.ascontiguousarray(whole[:, position * width:(position + 1) * width])
                entry, distance = nearest(parts, codebooks[position])
                yield _members(batch.column(0).to_numpy(), np.full(len(parts), position), parts, entry, distance, np.ones(len(parts), bool))

    return vectors.select("row", "vector").mapInArrow(cut, MEMBER)


def assigned_again(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members with the nearest of the new entries; ``moves`` tells whether it is another than before."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, old = (batch.column(n).to_numpy() for n in ("position", "entry"))
            parts = _matrix(batch.column("part"), width)
            entry, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
            for position in np.unique(positions):
                own = positions == position
                entry[own], distance[own] = nearest(parts[own], codebooks[position])
            yield _members(batch.column("row").to_numpy(), positions, parts, entry, distance, entry != old)

    return members.mapInArrow(assign, MEMBER)


def settled(members: DataFrame, name: str) -> DataFrame:
    """Members where they belong: those that stay are read where they were written, the others go to their entry's owners.

    An entry has as many owners as there are shuffle partitions, so one that
    holds most vectors doesn't land in one task.
    """
    spark = members.sparkSession
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, name)
    members.write.mode("overwrite").partitionBy("moves").parquet(path)
    written = spark.read.schema(MEMBER).parquet(path)
    salt = F.pmod(F.xxhash64("row"), F.lit(owners))
    arrived = saved(written.where("moves").repartition(owners, "position", "entry", salt), f"{name}-arrived")
    return written.where("not moves").unionByName(arrived)


def updated_codebooks(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its members, rounded down; entries without members stay."""
    positions, size, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((positions * size, width), np.int64), np.zeros(positions * size, np.int64)
        for batch in batches:
            at = batch.column(0).to_numpy() * size + batch.column(1).to_numpy()
            counts += np.bincount(at, minlength=len(counts))
            np.add.at(sums, at, _matrix(batch.column(2), width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, width)), pa.array(np.tile(np.arange(width), len(used))),
             pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], ["at", "component", "total", "count"])

    totals = (members.select("position", "entry", "part").mapInArrow(add_up, "at bigint, component bigint, total bigint, count bigint")
              .groupBy("at", "component").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect())
    new = codebooks.reshape(-1, width).copy()
    for r in totals:
        new[r["at"], r["component"]] = r["total"] // r["count"]
    return new.reshape(codebooks.shape)


def encoded_vectors(embeddings: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The vectors' codes and the codebooks (part position, entry, component).

    Rows hold the given columns as struct ``row_data``, ``codes`` (the entry at each
    position) and ``error``, the squared distance between the whole-number vector
    and what its codes stand for.  Codebooks start as the parts of the vectors with
    the smallest ids.

    Vectors that are null or hold null or non-finite components take no part, and
    neither do those that can't be cut into equal parts, have another length than
    the one with the smallest id, or exceed 2**28 in a component once scaled.  With
    fewer than ``size`` vectors there are as many entries.  Repeated rows are coded
    like any other.
    """
    given = whole_vectors(embeddings, parts, scale, id_column, vector_column)
    vectors = saved(given.withColumn("row", F.monotonically_increasing_id()), "vectors")
    first = vectors.orderBy("vec_id", "vector").select(F.size("vector")).first()
    if first is None:
        empty = vectors.select("row_data", F.array(F.lit(0)).alias("codes"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.zeros((parts, 0, 0), np.int64)
    vectors = vectors.where(F.size("vector") == first[0])
    start = [r.vector for r in vectors.orderBy("vec_id", "vector").select("vector").limit(size).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)

    members = first_members(vectors, codebooks)
    for number in range(rounds):
        members = settled(members, f"members-{number}")
        codebooks = updated_codebooks(members, codebooks)
        members = assigned_again(members, codebooks)
    codes = members.groupBy("row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda m: m["entry"]).alias("codes"),
        F.sum("distance").alias("error"))
    return vectors.join(codes, "row").select("row_data", "codes", "error"), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as text, by position, entry and component."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
