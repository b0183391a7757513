"""Kafka sink for ticks. Publishing requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.messages import tick_to_json
from tickloom.settings import Broker

RECORD_SCHEMA = "key binary, value binary"


def to_records(ticks: DataFrame) -> DataFrame:
    """Serialize each tick to a Kafka record, keyed by symbol so that a symbol's ticks share a partition."""
    return ticks.select(
        F.col("symbol").cast("binary").alias("key"),
        tick_to_json().cast("binary").alias("value"),
    )


def publish_ticks(
    ticks: DataFrame, broker: Broker | None = None, path: str | None = None
) -> None:
    """Publish ticks to the broker's topic or, without a broker, append the same records to ``path`` as Parquet.

    Delivery is at-least-once: a retried task may send duplicates, which the silver layer removes.
    """
    writer = to_records(ticks).write.mode("append")
    if broker:
        writer.format("kafka").options(**broker.options(), topic=broker.topic).save()
    elif path:
        writer.parquet(path)
    else:
        raise ValueError("give a broker or a folder to publish to")
