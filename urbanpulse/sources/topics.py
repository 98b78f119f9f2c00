"""Broker topics: subscribe, and turn event tables back into keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.schemas import FEEDS, Feed


def read_topic(spark: SparkSession, topic: str, fmt: str = "kafka", **options) -> DataFrame:
    """Subscribe to one topic from the latest offset, tolerating data loss.

    The format is a parameter so the same plan runs on a file or rate
    stream where no broker is available.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = (reader.option("subscribe", topic).option("startingOffsets", "latest")
                  .option("failOnDataLoss", "false"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def publish_events(events: DataFrame, feed: Feed | str) -> DataFrame:
    """Events → (topic, key, value): the id's UTF-8 bytes and the wire fields as JSON.

    Nulls are written as JSON null and text is unchanged, so decoding the
    messages gives back the rows' wire fields.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    body = F.to_json(F.struct(*[F.col(f.name) for f in feed.wire.fields]),
                     {"ignoreNullFields": "false"})
    return events.select(F.lit(feed.topic).alias("topic"),
                         F.encode(F.col("id"), "UTF-8").alias("key"),
                         F.encode(body, "UTF-8").alias("value"))


def write_topic(messages: DataFrame, fmt: str = "kafka", **options) -> None:
    """Write (topic, key, value) rows to the broker (or any batch sink)."""
    writer = messages.write.format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
