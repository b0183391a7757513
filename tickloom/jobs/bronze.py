"""Ingestion and maintenance jobs for the bronze table."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, timestamp_or_now, window_index
from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    ARCHIVE_OPEN,
    read_broker_records,
    read_raw_messages,
    read_tick_files,
)
from tickloom.operators.parsing import with_tick_fields
from tickloom.operators.summaries import summarize_bronze
from tickloom.plans.flow import Flow, run_flow
from tickloom.plans.maintenance import TARGET_FILE_BYTES, compact_bronze
from tickloom.settings import SCRATCH_SITE, Broker, Site
from tickloom.sources.archive import archive_path
from tickloom.sources.replay import Replay, land_files
from tickloom.storage.scratch import create_scratch_folder
from tickloom.storage.tables import BRONZE
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.bronze import build_record_ingestion_stream
from tickloom.streaming.runner import run_available_now


def bronze_ingest_files(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Land the archived tick files, stream them into bronze, and return its rows with each message's event ID.

    Every non-blank line is kept, including malformed and duplicate ones, so downstream layers can always be rebuilt.
    """
    flow = Flow.at(spark, site)
    land_files(read_tick_files(spark, archive), flow.landing_folder)
    bronze = run_flow(spark, flow, stop_after="bronze").read(BRONZE)
    return with_tick_fields(bronze, fields=["event_id"]).select(
        *bronze.columns, "event_id"
    )


def bronze_ingest_kafka(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    broker: Broker | None = None,
) -> DataFrame:
    """Stream Kafka payloads and offsets into bronze, using the archived records if no broker is given.

    Nothing is parsed or filtered. Topic, partition and offset trace each row back to its source record.
    """
    records_path = archive_path(archive, "kafka_ticks")
    flow = Flow.at(
        spark, site, source_mode="kafka", broker=broker, record_archive=records_path
    )
    return run_flow(spark, flow, stop_after="bronze").read(BRONZE)


def bronze_restart_files(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Simulate four nightly file loads, the last with no new files, and count rows per load and message key.

    Files stay in the landing folder; only the checkpoint prevents them from being ingested twice.
    """
    files = read_tick_files(spark, archive)
    flow = Flow.at(spark, site)
    night_1, night_2, night_3, night_4 = (
        ARCHIVE_OPEN + days * DAY for days in (1, 2, 3, 4)
    )
    before_night_1, before_night_2 = (
        F.col("modified_time") < timestamp_or_now(cutoff)
        for cutoff in (night_1, night_2)
    )
    for run_time, is_new in {
        night_1: before_night_1,
        night_2: before_night_2 & ~before_night_1,
        night_3: ~before_night_2,
    }.items():
        land_files(files.filter(is_new), flow.landing_folder)
        run_flow(spark, replace(flow, clock=run_time), stop_after="bronze")
    bronze = run_flow(spark, replace(flow, clock=night_4), stop_after="bronze").read(
        BRONZE
    )
    return bronze.groupBy("ingestion_time", "message_key").agg(
        F.count("*").alias("bronze_rows")
    )


def bronze_restart_kafka(spark: SparkSession, archive: str) -> DataFrame:
    """Simulate a Kafka ingestion crash and restart, then count the ingested rows per partition.

    The worst case is a crash after the rows are written but before the checkpoint is committed. Deleting the
    second load's commit file reproduces that state, so the restart reprocesses its batch.
    """
    folder = create_scratch_folder(spark, "ticks")
    warehouse = Warehouse(spark, str(folder), folder.name)
    first_run_time = ARCHIVE_OPEN + DAY + 18 * HOUR
    commits_dir = (
        warehouse.feed_progress(BRONZE, "kafka").removeprefix(f"{folder}/") + "/commits"
    )
    with Replay(
        read_broker_records(spark, archive), "kafka_timestamp", cuts=[first_run_time]
    ) as replay:
        for _, run_time in zip(replay, (first_run_time, ARCHIVE_CLOSE), strict=True):
            run_available_now(
                spark, build_record_ingestion_stream(warehouse, replay.stream, run_time)
            )
        last_batch_id = max(
            int(name) for name in (folder.path / commits_dir).names() if name.isdigit()
        )
        folder.remove(f"{commits_dir}/{last_batch_id}")
        for run_time in (ARCHIVE_CLOSE + HOUR, ARCHIVE_CLOSE + 2 * HOUR):
            run_available_now(
                spark, build_record_ingestion_stream(warehouse, replay.stream, run_time)
            )

    by_partition = warehouse.read(BRONZE).groupBy("topic", "kafka_partition")
    return by_partition.agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct("kafka_offset").alias("distinct_offsets"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_if(F.col("ingestion_time") == timestamp_or_now(first_run_time)).alias(
            "first_run_rows"
        ),
    )


def bronze_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw message count and the latest ingestion time.

    Check this first when the dashboard goes stale.
    """
    return summarize_bronze(read_raw_messages(spark, archive))


def bronze_compaction(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write the archived bronze table as hourly files, compact it, and report daily statistics before and after.

    Frequent loads create many small files, which slow every scan. Row counts are verified before the swap.
    """
    warehouse = Warehouse.at(spark, site)
    warehouse.replace(
        BRONZE, _repartition_by_hour(read_raw_messages(spark, archive)), arranged=True
    )
    return compact_bronze(warehouse, target_file_bytes)


def _repartition_by_hour(bronze: DataFrame) -> DataFrame:
    """Repartition so that no file mixes ingestion hours, scaling the files per hour with table size."""
    hours_per_day = DAY // HOUR
    files_per_hour = max(1, math.ceil(bronze.rdd.getNumPartitions() / 3))
    hour = F.pmod(window_index("ingestion_time", HOUR), F.lit(hours_per_day)).cast(
        "int"
    )
    with_file_id = bronze.withColumn(
        "file", hour * files_per_hour + F.spark_partition_id() % files_per_hour
    )
    return with_file_id.repartitionById(hours_per_day * files_per_hour, "file").drop(
        "file"
    )
