"""A warehouse of Parquet tables in one shared folder.

Each table lives under ``<root>/<table>/`` as numbered versions
(``v00001``, ``v00002``, ...).  A replace writes the next version and
becomes visible only when Spark's commit marker (``_SUCCESS``) is there, so
readers never see a half-written table and a failed replace leaves the old
one in place.  Appends add files to the current version.  Old versions are
kept; nothing here deletes data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from urbanpulse.schemas import STAR_DDL, star_schema


#: Tables stored in two: the rows that meet the condition are few and change, so upserts rewrite them without the others.
CHANGING_ROWS = {"dim_vehicle": "vehicle_type != 'Standard'"}


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout
    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list:
        fs, p = _hadoop(self.spark, self.table_dir(table))
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        done = []
        for n in sorted(x for x in names if x.startswith("v") and x[1:].isdigit()):
            mfs, marker = _hadoop(self.spark, f"{self.table_dir(table)}/{n}/_SUCCESS")
            if mfs.exists(marker):
                done.append(n)
        return done

    def current(self, table: str) -> str | None:
        v = self.versions(table)
        return f"{self.table_dir(table)}/{v[-1]}" if v else None

    @staticmethod
    def parts(table: str) -> dict[str, str]:
        """The stored tables that make up ``table``, with the condition on the rows of each."""
        changing = CHANGING_ROWS.get(table)
        return {table: f"not coalesce({changing}, false)", f"{table}_changing": f"coalesce({changing}, false)"} if changing else {table: "true"}

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def _next(self, table: str) -> str:
        fs, p = _hadoop(self.spark, self.table_dir(table))
        used = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
        nums = [int(n[1:]) for n in used if n.startswith("v") and n[1:].isdigit()]
        return f"{self.table_dir(table)}/v{(max(nums) if nums else 0) + 1:05d}"

    # -- reads and writes
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        first, *others = self.parts(table)
        df = self.read_part(first, schema)
        for part in others:
            if self.exists(part):
                df = df.unionByName(self.read_part(part, schema))
        return df

    def read_part(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.current(table)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no table {table} in {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    @staticmethod
    def _balanced(df: DataFrame, partition_by) -> DataFrame:
        """Group rows of a partition value into few tasks before a partitioned write.

        The rebalance hint lets AQE split a skewed value (one busy day) across
        tasks and merge small ones, so the write makes neither one huge task
        nor a small file per task and value.
        """
        return df.hint("rebalance", *partition_by) if partition_by else df

    def replace(self, table: str, df: DataFrame, partition_by=None, balance: bool = True) -> None:
        """``balance=False`` is for rows that all have the same partition value: they are not shuffled for the write."""
        for part, condition in self.parts(table).items():
            self.replace_part(part, df.where(condition) if condition != "true" else df, partition_by, balance)

    def replace_part(self, table: str, df: DataFrame, partition_by=None, balance: bool = True) -> None:
        path = self._next(table)
        writer = (self._balanced(df, partition_by) if balance else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def append(self, table: str, df: DataFrame, partition_by=None, balance: bool = True) -> None:
        for part, condition in self.parts(table).items():
            self._append(part, df.where(condition) if condition != "true" else df, partition_by, balance)

    def _append(self, table: str, df: DataFrame, partition_by, balance: bool) -> None:
        path = self.current(table)
        if path is None:
            self.replace_part(table, df, partition_by, balance)
            return
        writer = (self._balanced(df, partition_by) if balance else df).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    def create_if_missing(self, table: str, schema: T.StructType, partition_by=None) -> bool:
        if self.exists(table):
            return False
        self.replace(table, self.spark.createDataFrame([], schema), partition_by)
        return True

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0


STAR_TABLES = tuple(STAR_DDL)


def star_table_schema(table: str) -> T.StructType:
    return star_schema(table)
