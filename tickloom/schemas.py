"""Explicit schema definitions. The library never infers a schema from messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_BROKER_POSITION = _fields(
    topic=StringType(), kafka_partition=IntegerType(), kafka_offset=LongType()
)
_INGESTION_FIELDS = _fields(ingestion_time=TimestampType(), source_type=StringType())

# The fields of a tick message, in the order that producers send them.
TICK_SCHEMA = StructType(
    _fields(
        event_id=StringType(),
        symbol=StringType(),
        event_time=TimestampType(),
        price=DoubleType(),
        volume=LongType(),
        bid=DoubleType(),
        ask=DoubleType(),
        exchange=StringType(),
        sequence_number=LongType(),
        producer_time=TimestampType(),
        anomaly_hint=StringType(),
    )
)

# A parsed tick with its ingestion time and source metadata.
LOADED_TICK_SCHEMA = StructType(
    TICK_SCHEMA.fields + _INGESTION_FIELDS + _BROKER_POSITION
)

RAW_MESSAGE_SCHEMA = StructType(
    _BROKER_POSITION
    + _fields(
        source_timestamp=TimestampType(),
        message_key=StringType(),
        raw_json=StringType(),
    )
    + _INGESTION_FIELDS
)

BROKER_RECORD_SCHEMA = StructType(
    _BROKER_POSITION
    + _fields(
        kafka_timestamp=TimestampType(),
        kafka_key=BinaryType(),
        kafka_value=BinaryType(),
    )
)

TICK_FILE_SCHEMA = StructType(
    _fields(file_name=StringType(), modified_time=TimestampType(), body=StringType())
)

LISTING_SCHEMA = StructType(
    _fields(symbol=StringType(), asset_class=StringType(), base_price=DoubleType())
)

TICK_FIELDS = tuple(TICK_SCHEMA.names)
REQUIRED_FIELDS = ("event_id", "symbol", "event_time", "price", "volume")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``. Unlike ``createDataFrame([])``, this starts no Python workers."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
