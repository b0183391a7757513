"""Map Kafka and file sources to the bronze schema. Messages are kept raw, without validation or deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.parsing import with_tick_fields
from tickloom.schemas import RAW_MESSAGE_SCHEMA


def bronze_from_records(records: DataFrame, ingestion_time: Column) -> DataFrame:
    """Convert Kafka records to bronze rows, decoding the key and value as UTF-8."""
    return _to_bronze_schema(
        records,
        topic=F.col("topic"),
        kafka_partition=F.col("kafka_partition"),
        kafka_offset=F.col("kafka_offset"),
        source_timestamp=F.col("kafka_timestamp"),
        message_key=F.col("kafka_key"),
        raw_json=F.col("kafka_value"),
        ingestion_time=ingestion_time,
        source_type=F.lit("kafka"),
    )


def bronze_from_lines(lines: DataFrame, ingestion_time: Column) -> DataFrame:
    """Convert tick file lines to bronze rows. As with Kafka records, the message key is the symbol."""
    return _to_bronze_schema(
        with_tick_fields(lines, "line", ["symbol"]),
        source_timestamp=F.col("modified_time"),
        message_key=F.col("symbol"),
        raw_json=F.col("line"),
        ingestion_time=ingestion_time,
        source_type=F.lit("files"),
    )


def _to_bronze_schema(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select(
        *(
            columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
            for f in RAW_MESSAGE_SCHEMA
        )
    )
