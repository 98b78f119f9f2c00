"""Numbering rows 1..n in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import shared_root


def with_position(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based rank of each row under the total order ``order``.

    A global ``row_number()`` window would pull every row into one task.
    Instead the rows are range-partitioned and sorted (a distributed sort),
    each row gets its index within its partition, and a per-partition offset
    (one row per partition, so bounded by the partition count) is added.
    The sorted frame is checkpointed to the shared folder first, so the
    counts and the numbering see exactly the same partitions even if a task
    is retried.  ``order`` must be total (end on a unique column).
    """
    shared_root(df.sparkSession)
    cols = list(df.columns)
    ranked = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranked.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mono").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = ranked.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    pos = (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long")
    return out.select(pos.alias(name), *cols)


#: Leading hex digits of the key's MD5 that deal rows to cells: 65,536 cells.
CELL_DIGITS = 4


def with_number(df: DataFrame, natural, name: str = "number") -> DataFrame:
    """Add ``name`` = 1, 2, ... without gaps; the same rows always get the same numbers.

    ``natural`` tells the rows apart.  Its hash deals them to cells of about equal
    size; each cell reserves a range of numbers as long as it has rows, so nothing
    is sorted beyond a cell.
    """
    shared_root(df.sparkSession)
    key = F.concat_ws("\x1f", *[F.col(c).cast("string") for c in natural])
    rows = df.withColumn("_cell", F.substring(F.md5(key), 1, CELL_DIGITS)).checkpoint(eager=True)
    before = Window.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("_cell").agg(F.count("*").alias("_n"))
              .select("_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy("_cell").orderBy(*natural))
    return (rows.withColumn("_within", within).join(F.broadcast(starts), "_cell")
            .withColumn(name, F.col("_start") + F.col("_within")).drop("_cell", "_within", "_start"))
