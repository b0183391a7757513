"""Read archives: directories that store each stage's tick data as a ``<name>.parquet`` file or subdirectory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schemas import (
    BROKER_RECORD_SCHEMA,
    LISTING_SCHEMA,
    LOADED_TICK_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    TICK_FILE_SCHEMA,
)
from tickloom.sources.files import KEEP_OLD_FILES

SCHEMAS = {
    "tick_files": TICK_FILE_SCHEMA,
    "kafka_ticks": BROKER_RECORD_SCHEMA,
    "bronze_ticks": RAW_MESSAGE_SCHEMA,
    "parsed_ticks": LOADED_TICK_SCHEMA,
    "silver_ticks": LOADED_TICK_SCHEMA,
    "listed_symbols": LISTING_SCHEMA,
}


def archive_path(archive_dir: str, table_name: str) -> str:
    """Return the path of an archived table."""
    return f"{str(archive_dir).rstrip('/')}/{table_name}.parquet"


def read_archive(spark: SparkSession, archive_dir: str, table_name: str) -> DataFrame:
    """Read an archived table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        archive_path(archive_dir, table_name)
    )


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream a single Parquet file, or a directory that may receive new files."""
    # The streaming file source accepts a single file only through a glob pattern.
    pattern = re.sub(r"([^/]+)/*$", r"{\1}", path)
    return spark.readStream.schema(schema).options(**KEEP_OLD_FILES).parquet(pattern)
