"""Constants and archive readers shared by the built-in jobs."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.scaling.spread import repartition_if_underutilized
from tickloom.settings import Thresholds
from tickloom.sources.archive import read_archive

# The trading days that the jobs replay. Fixed timestamps make their results reproducible.
ARCHIVE_OPEN = datetime(2025, 3, 3, tzinfo=timezone.utc)
LAST_DAY = datetime(2025, 3, 5, tzinfo=timezone.utc)
ARCHIVE_CLOSE = datetime(2025, 3, 5, 21, tzinfo=timezone.utc)

# Thresholds used by the jobs that recompute stored anomalies.
REVISED_THRESHOLDS = Thresholds(volume=5_000, relative_spread=0.04, delay_seconds=30)


def read_tick_files(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived landing folder, one row per file, repartitioning for parallelism if needed."""
    return repartition_if_underutilized(read_archive(spark, archive, "tick_files"))


def read_broker_records(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived Kafka records."""
    return read_archive(spark, archive, "kafka_ticks")


def read_raw_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived bronze table."""
    return read_archive(spark, archive, "bronze_ticks")


def read_new_delivery(spark: SparkSession, archive: str) -> DataFrame:
    """Read parsed ticks that have not yet been validated or deduplicated."""
    return read_archive(spark, archive, "parsed_ticks")


def read_tick_history(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived silver ticks."""
    return read_archive(spark, archive, "silver_ticks")


def listings(spark: SparkSession, archive: str) -> DataFrame:
    """Read the symbols that producers are configured to send."""
    return read_archive(spark, archive, "listed_symbols")
