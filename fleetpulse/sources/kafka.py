"""Kafka topics as the message tables that the streaming jobs read and write."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Stream a topic with the columns of a stored message table: text key and value, arrival time."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    rows = reader.option("startingOffsets", "earliest").options(**options).load()
    return rows.select(
        "offset", "partition", F.col("key").cast("string"), F.col("value").cast("string"), F.col("timestamp").alias("record_ts")
    )


def topic_writer(servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A function that sends messages (key, value) to a topic, a key's messages to one partition."""

    def send(messages: DataFrame) -> None:
        messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()

    return send
