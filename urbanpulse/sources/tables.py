"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.schemas import FEEDS, Feed


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def landed_feed(spark: SparkSession, folder: str, feed: Feed | str) -> DataFrame:
    """A feed's landed rows: wire columns plus source_file, file_row and landed_at."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    return read_table(spark, folder, feed.table)


def stream_table(spark: SparkSession, folder: str, name: str, schema, **options) -> DataFrame:
    """The table ``name`` as a file stream, whether it is one Parquet file or a folder of them."""
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    # A pattern that only matches the table itself: a plain path may not name a single file.
    return reader.parquet(table_path(folder, name)[:-1] + "[t]")
