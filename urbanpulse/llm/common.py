"""Helpers the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.session import fresh_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Later steps then read files that outlive any executor instead of computing
    the frame again.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``group``.

    A group is numbered in as many cells as there are shuffle partitions, each
    starting where the cells before it end, so one large group doesn't meet in
    one task.  ``order`` should tell rows apart; rows equal in it may swap.
    """
    cells = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
              .select(group, "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (df.withColumn("_within", within).join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_cell", "_start", "_within"))
