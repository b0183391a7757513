"""Exactly-once ingestion into the bronze table. The file and Kafka sources each have their own checkpoint."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import timestamp_or_now
from tickloom.operators.bronze import bronze_from_lines, bronze_from_records
from tickloom.sources.files import stream_lines
from tickloom.storage.folders import SharedPath
from tickloom.storage.tables import BRONZE
from tickloom.storage.warehouse import Warehouse


def build_file_ingestion_stream(
    warehouse: Warehouse,
    folder: str,
    clock: datetime | None = None,
    files_per_batch: int | None = None,
    max_file_age: timedelta | None = None,
) -> DataStreamWriter:
    """Append the lines of each new file in ``folder``, which is created if missing. Ingested files are left in place."""
    SharedPath(warehouse.spark, folder).make_folder()
    lines_df = stream_lines(warehouse.spark, folder, files_per_batch, max_file_age)
    return warehouse.stream_into(
        BRONZE, bronze_from_lines(lines_df, timestamp_or_now(clock)), "files"
    )


def build_record_ingestion_stream(
    warehouse: Warehouse,
    kafka_df: DataFrame,
    clock: datetime | None = None,
    use_broker_time: bool = False,
) -> DataStreamWriter:
    """Append each new Kafka record to the bronze table.

    ``use_broker_time`` uses the broker timestamp as the ingestion time. Set it for replays, or every
    tick will appear delayed by the age of the archive.
    """
    ingestion_time = (
        F.col("kafka_timestamp") if use_broker_time else timestamp_or_now(clock)
    )
    return warehouse.stream_into(
        BRONZE, bronze_from_records(kafka_df, ingestion_time), "kafka"
    )
