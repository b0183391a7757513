"""Kafka source. A live subscription requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schemas import BROKER_RECORD_SCHEMA
from tickloom.settings import Broker

RECORDS_PER_BATCH = 100_000_000


def subscription_options(
    broker: Broker, records_per_batch: int | None = None
) -> dict[str, str]:
    """Return source options for the topic. New streams start at the earliest offsets; checkpointed streams resume."""
    rate_limit = {"maxOffsetsPerTrigger": str(records_per_batch or RECORDS_PER_BATCH)}
    return {
        **broker.options(),
        "subscribe": broker.topic,
        "startingOffsets": "earliest",
        **rate_limit,
    }


def to_broker_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the library's column names, which avoid SQL keywords."""
    return kafka_df.select(
        *(name.removeprefix("kafka_") for name in BROKER_RECORD_SCHEMA.names)
    ).toDF(*BROKER_RECORD_SCHEMA.names)


def subscribe(
    spark: SparkSession, broker: Broker, records_per_batch: int | None = None
) -> DataFrame:
    """Stream records from the broker's topic."""
    options = subscription_options(broker, records_per_batch)
    return to_broker_records(spark.readStream.format("kafka").options(**options).load())
