"""Windowed monitors computed as streams.

Message counts add up, so each micro-batch stores its own and readers sum them:
no state, no watermark, and a topic that lags behind the others loses nothing.
Road conditions need each event once: all ids that have been counted stay in the
query's state on disk, and the rows of open windows are carried from batch to
batch until the windows are final.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.functions.timeparse import parse_event_time
from urbanpulse.operators.analytics import road_conditions
from urbanpulse.operators.clean import LANDING_ORDER, nan_to_null
from urbanpulse.streaming.sinks import finished_folders, read_batches, state_on_disk, write_batches, write_each_batch


# ---------------------------------------------------------------- topic throughput

def throughput_counts(messages: DataFrame, topics, width: str = "30 seconds") -> DataFrame:
    return (messages.groupBy(F.window("timestamp", width).alias("w"))
            .agg(*[F.count_if(F.col("topic") == t).alias(t) for t in topics], F.count("*").alias("total"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *topics, "total"))


def throughput_schema(topics) -> T.StructType:
    return T.StructType([T.StructField("window_start", T.TimestampType()),
                         T.StructField("window_end", T.TimestampType())]
                        + [T.StructField(t, T.LongType()) for t in topics]
                        + [T.StructField("total", T.LongType())])


def start_throughput(messages: DataFrame, topics, out: str, checkpoint: str, trigger=None,
                     width: str = "30 seconds"):
    return write_batches(messages.select("topic", "timestamp"), out, checkpoint, trigger, output_mode="append",
                         transform=lambda batch: throughput_counts(batch, topics, width))


def read_throughput(spark: SparkSession, out: str, topics) -> DataFrame:
    counts = (read_batches(spark, out, throughput_schema(topics)).groupBy("window_start", "window_end")
              .agg(*[F.sum(c).alias(c) for c in (*topics, "total")]))
    active = sum((F.col(t) > 0).cast("int") for t in topics)
    return counts.select("window_start", "window_end", *topics, "total", active.cast("int").alias("active_topics"))


# ---------------------------------------------------------------- road conditions

ROAD_SCHEMA = T.StructType([
    T.StructField("road_id", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()), T.StructField("average_speed", T.DoubleType()),
    T.StructField("vehicle_count", T.LongType()), T.StructField("congestion_level", T.StringType())])
_READING = ("id", "camera_id", "device_id", "timestamp", "speed", *LANDING_ORDER)


def _time(value: dt.datetime | None):
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def first_readings(camera_rows: DataFrame) -> DataFrame:
    """Each id of a micro-batch as it first landed; ``is_new`` tells whether it did so in this batch.

    The state holds every id for good, so start the query in :func:`state_on_disk`.
    """
    return (camera_rows.where("id is not null").select(*_READING, F.current_timestamp().alias("batch_time")).groupBy("id")
            .agg(F.min_by(F.struct(*_READING[1:]), F.struct(*LANDING_ORDER)).alias("first"),
                 F.min("batch_time").alias("since"), F.max("batch_time").alias("seen"))
            .select("id", "first.*", (F.col("since") == F.col("seen")).alias("is_new")))


def start_road_conditions(camera_rows: DataFrame, out: str, checkpoint: str, trigger=None,
                          width: str = "5 minutes", lateness: dt.timedelta = dt.timedelta(minutes=10)):
    """Camera rows in landing order → per camera and window: mean speed, distinct devices, label.

    An id counts once, as it first landed, whenever it comes back.  A row more than
    ``lateness`` older than the newest event of earlier batches is late and
    ignored.  A window that ends before the allowance is final, and its rows are
    no longer carried.
    """
    spark = camera_rows.sparkSession

    def fold(batch: DataFrame, number: int) -> None:
        rows = (batch.where("is_new").select(*_READING)
                .withColumns({"timestamp": parse_event_time("timestamp"), "speed": nan_to_null("speed")})
                .where("timestamp is not null"))
        limit = None
        if number > 0:
            before = spark.read.parquet(f"{out}/rows/batch={number - 1}")
            limit = spark.read.parquet(f"{out}/clock/batch={number - 1}").first()[0]
            if limit is not None:
                rows = rows.where(F.col("timestamp") >= _time(limit))
            rows = before.where("not final").select(*_READING).unionByName(rows)
        newest = rows.agg(F.max("timestamp")).first()[0]
        limit = max((t for t in (limit, newest and newest - lateness) if t is not None), default=None)
        (rows.withColumn("final", F.coalesce(F.window("timestamp", width)["end"] <= _time(limit), F.lit(False)))
         .write.mode("overwrite").parquet(f"{out}/rows/batch={number}"))
        spark.range(1).select(_time(limit).alias("late_before")).write.mode("overwrite").parquet(f"{out}/clock/batch={number}")
        done = spark.read.parquet(f"{out}/rows/batch={number}").where("final")
        road_conditions(done, width).write.mode("overwrite").parquet(f"{out}/final/batch={number}")

    with state_on_disk(spark):
        return write_each_batch(first_readings(camera_rows), fold, checkpoint, trigger, name=out, output_mode="update")


def read_road_conditions(spark: SparkSession, out: str, width: str = "5 minutes") -> DataFrame:
    """Final windows, and open ones as they stand."""
    written = finished_folders(spark, f"{out}/final", "batch")
    if not written:
        return spark.createDataFrame([], ROAD_SCHEMA)
    final = read_batches(spark, f"{out}/final", ROAD_SCHEMA).drop("batch")
    open_rows = spark.read.parquet(f"{out}/rows/batch={written[-1]}").where("not final")
    return final.unionByName(road_conditions(open_rows, width))
