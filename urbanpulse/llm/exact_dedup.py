"""Exact duplicates by sorting texts.

Texts are dealt to partitions by sampled splitters of their leading characters
and SHA-256, sorted there with Spark's external sort, and each is compared in
full with its neighbour.  A text with very many copies is dealt out in pieces;
the pieces' first rows, a bounded number, settle which copy stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.llm.common import saved, whole_text

#: A text is dealt out in pieces once it holds more than 1 / (this x partitions) of all rows.
PIECES_PER_PARTITION = 4
PLACE = ["_head", "_digest", "_piece"]


def _sorted_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row as struct ``_row`` with its run of equal neighbours.

    ``_first`` marks the run's row with the largest id; ``_keep`` is that id and
    ``_size`` the run's length.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = whole_text(text_column)
    digest = F.sha2(text.cast("binary"), 256)
    limit = max(1, docs.count() // (PIECES_PER_PARTITION * partitions))
    # At most PIECES_PER_PARTITION x partitions texts have that many copies, so this side is small.
    frequent = (docs.groupBy(digest.alias("_digest")).agg(F.count("*").alias("_copies"))
                .where(F.col("_copies") > limit)
                .select("_digest", F.ceil(F.col("_copies") / limit).alias("_pieces")))
    rows = (docs.select(F.struct("*").alias("_row"), F.col(id_column).alias("_id"), text.alias("_text"),
                        F.substring(text, 1, 16).alias("_head"), digest.alias("_digest"))
            .join(F.broadcast(frequent), "_digest", "left")
            .withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
            .withColumn("_piece", F.pmod(F.xxhash64("_id"), F.col("_pieces"))))
    neighbours = Window.partitionBy(*PLACE).orderBy("_text", F.desc_nulls_last("_id"))
    run = Window.partitionBy(*PLACE, "_run")
    return (rows.repartitionByRange(partitions, *PLACE)
            .withColumn("_first", ~F.col("_text").eqNullSafe(F.lag("_text").over(neighbours)))
            .withColumn("_run", F.sum(F.col("_first").cast("int")).over(neighbours))
            .withColumn("_keep", F.max("_id").over(run))
            .withColumn("_size", F.count("*").over(run)))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; null counts as empty.  The row with the
    largest id of each group stays, and exactly one row does, also where whole
    rows repeat.  A null id loses to any other.
    """
    runs = saved(_sorted_runs(docs, id_column, text_column)
                 .select("_id", "_digest", "_piece", "_pieces", "_first", "_keep", "_size"), "text-runs")
    # Up to two pieces per limit's worth of rows: a bounded number of first rows.
    whole = (runs.where((F.col("_pieces") > 1) & F.col("_first")).groupBy("_digest")
             .agg(F.max(F.struct("_keep", "_piece")).alias("_top"), F.sum("_size").alias("_total")))
    in_pieces = F.col("_top").isNotNull()
    return (runs.join(F.broadcast(whole), "_digest", "left")
            .select(F.col("_id").alias("doc_id"),
                    F.when(in_pieces, F.col("_top._keep")).otherwise(F.col("_keep")).alias("keep_id"),
                    F.coalesce("_total", "_size").alias("group_size"),
                    (F.col("_first") & (~in_pieces | (F.col("_top._piece") == F.col("_piece")))).alias("kept"),
                    F.col("_digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each distinct text, the one with the largest id."""
    first = _sorted_runs(docs, id_column, text_column).where("_first")
    last_piece = Window.partitionBy("_digest").orderBy(F.desc_nulls_last("_keep"), "_piece")
    in_pieces = (first.where("_pieces > 1").withColumn("_place", F.row_number().over(last_piece))
                 .where("_place = 1"))
    return first.where("_pieces = 1").select("_row.*").unionByName(in_pieces.select("_row.*"))
