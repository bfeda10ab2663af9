"""Streaming sources of the raw post feed: ``(feed_offset, received_at, payload)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import SCHEMAS


def file_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1, glob: str | None = None) -> DataFrame:
    """Stream Parquet feed files as they land in ``path`` (oldest first)."""
    reader = spark.readStream.schema(SCHEMAS["posts"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def line_feed(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Newline-delimited messages from a directory (``text``) or a ``socket`` source.

    The line itself is the payload and the arrival time is the processing time.
    These sources carry no offsets, so the key is a 64-bit hash of the line:
    a redelivered identical line maps to the same key and is dropped as a replay.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    return raw.select(
        F.xxhash64("value").alias("feed_offset"),
        F.current_timestamp().alias("received_at"),
        F.col("value").alias("payload"),
    )


def kafka_feed(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to one topic; keys are ignored.

    ``feed_offset`` is the Kafka offset, unique for a single-partition topic;
    for more partitions the partition number goes into the high bits.
    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    offset = F.shiftleft(F.col("partition").cast("bigint"), 40) + F.col("offset")
    return raw.select(offset.alias("feed_offset"), F.col("timestamp").alias("received_at"),
                      F.col("value").cast("string").alias("payload"))
