"""End-to-end pipeline runs from source to gold."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, timestamp_or_now
from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    LAST_DAY,
    REVISED_THRESHOLDS,
    read_broker_records,
    read_raw_messages,
    read_tick_files,
)
from tickloom.operators.dashboards import drop_kpi_metadata
from tickloom.operators.feed_audits import count_copies_by_source
from tickloom.plans.flow import Flow, run_flow
from tickloom.plans.gold import count_layers_by_symbol, rebuild_gold
from tickloom.plans.maintenance import compact_bronze
from tickloom.plans.silver import rebuild_silver
from tickloom.plans.validation import build_table_inventory, validate
from tickloom.schemas import REQUIRED_FIELDS
from tickloom.settings import DEFAULT_THRESHOLDS, SCRATCH_SITE, Broker, Site, Thresholds
from tickloom.sources.archive import archive_path
from tickloom.sources.replay import Replay, land_files
from tickloom.storage import updates
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import (
    ANOMALIES,
    BRONZE,
    HEALTH,
    KPIS,
    RECENT_ANOMALIES,
    SILVER,
    SYMBOL_COUNTS,
)
from tickloom.storage.warehouse import Warehouse


def full_run_files(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Land the archived tick files, run all layers as of ``clock``, and return the health table.

    This is the scheduled run for a file source. ``clock`` is used as the ingestion time of every tick.
    """
    flow = Flow.at(spark, site, thresholds=thresholds, clock=clock)
    land_files(read_tick_files(spark, archive), flow.landing_folder)
    return run_flow(spark, flow).read(HEALTH)


def full_run_kafka(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Replay the archived Kafka records through all layers and return the anomaly table.

    The broker timestamp is used as the ingestion time, so latency reflects the live feed rather than the replay.
    """
    source_options = {
        "source_mode": "kafka",
        "record_archive": archive_path(archive, "kafka_ticks"),
        "use_broker_time": True,
    }
    flow = Flow.at(spark, site, thresholds=thresholds, **source_options)
    return run_flow(spark, flow).read(ANOMALIES)


def full_run_restart(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Simulate two daily runs, stopping the second after silver and restarting it, and return the KPIs.

    Shows that a failed run needs no cleanup: each line is ingested exactly once, and late ticks update earlier windows.
    """
    files_df = read_tick_files(spark, archive)
    yesterday_flow = Flow.at(spark, site, clock=ARCHIVE_CLOSE - DAY)
    uploaded_before_cutoff = F.col("modified_time") < timestamp_or_now(
        yesterday_flow.clock
    )
    land_files(files_df.filter(uploaded_before_cutoff), yesterday_flow.landing_folder)
    run_flow(spark, yesterday_flow)

    today_flow = replace(yesterday_flow, clock=ARCHIVE_CLOSE)
    land_files(files_df.filter(~uploaded_before_cutoff), today_flow.landing_folder)
    run_flow(spark, today_flow, stop_after="silver")
    return drop_kpi_metadata(run_flow(spark, today_flow).read(KPIS))


def full_run_both_sources(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    broker: Broker | None = None,
) -> DataFrame:
    """Ingest files and Kafka records into one database over two daily runs and return the silver ticks.

    Bronze is compacted between runs. Each source has its own checkpoint, and events are deduplicated across sources.
    Each tick includes its count of valid copies per source and its anomaly count.
    """
    files_df = read_tick_files(spark, archive)
    yesterday = ARCHIVE_CLOSE - DAY
    uploaded_before_cutoff = F.col("modified_time") < timestamp_or_now(yesterday)
    with Replay(
        read_broker_records(spark, archive), "kafka_timestamp", cuts=[yesterday]
    ) as kafka_replay:
        flow = Flow.at(
            spark,
            site,
            broker=broker,
            record_archive=kafka_replay.pattern,
            use_broker_time=True,
        )
        for _, clock, upload_filter in zip(
            kafka_replay,
            (yesterday, ARCHIVE_CLOSE),
            (uploaded_before_cutoff, ~uploaded_before_cutoff),
            strict=True,
        ):
            land_files(files_df.filter(upload_filter), flow.landing_folder)
            for mode in BRONZE.feeds:
                warehouse = run_flow(
                    spark, replace(flow, source_mode=mode, clock=clock)
                )
            if clock == yesterday:
                compact_bronze(warehouse)

    anomaly_counts_df = (
        warehouse.read(ANOMALIES)
        .groupBy("event_id")
        .agg(F.count("*").alias("anomaly_count"))
    )
    ticks_df = warehouse.read(SILVER).select(
        *REQUIRED_FIELDS, "ingestion_time", "source_type"
    )
    ticks_with_counts_df = ticks_df.join(
        count_copies_by_source(warehouse.read(BRONZE)), "event_id"
    )
    return ticks_with_counts_df.join(anomaly_counts_df, "event_id", "left").fillna(
        {"anomaly_count": 0}
    )


def layer_rerun(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = REVISED_THRESHOLDS,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Simulate a silver-only rerun after a load, then a gold-only rerun with new thresholds.

    Returns per-symbol counts for each stage, showing that a threshold change requires no reparsing.
    The reruns locate their tables by database name alone.
    """
    warehouse = Warehouse.at(spark, site)
    messages_df = read_raw_messages(spark, archive)
    flow = Flow(database=warehouse.database, clock=clock)
    is_initial_load = F.col("ingestion_time") < timestamp_or_now(LAST_DAY)

    def snapshot_counts(stage: str, stage_warehouse: Warehouse) -> DataFrame:
        count_columns = (
            "silver_rows",
            "kpi_rows",
            "anomaly_rows",
            "kpi_trades",
            "health_events",
            "health_anomalies",
        )
        return materialize(
            count_layers_by_symbol(stage_warehouse).select(
                F.lit(stage).alias("stage"), "symbol", *count_columns
            )
        )

    warehouse.replace(BRONZE, messages_df.filter(is_initial_load), arranged=True)
    first_run_df = snapshot_counts(
        "first_run", run_flow(spark, flow, start_at="silver")
    )
    updates.append(warehouse, BRONZE, messages_df.filter(~is_initial_load))
    silver_only_df = snapshot_counts(
        "silver_only", run_flow(spark, flow, start_at="silver", stop_after="silver")
    )
    gold_only_df = snapshot_counts(
        "gold_only",
        run_flow(spark, replace(flow, thresholds=thresholds), start_at="gold"),
    )
    return first_run_df.union(silver_only_df).union(gold_only_df)


def validation_report(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Build all layers from the archived landing table and return a single-row validation summary.

    Also writes the per-symbol counts and the most recent anomalies to audit tables.
    """
    warehouse = _build_all_layers(spark, archive, site)
    validation = validate(warehouse)
    warehouse.replace(SYMBOL_COUNTS, validation.symbol_counts)
    warehouse.replace(RECENT_ANOMALIES, validation.newest_anomalies)
    return validation.summary


def table_inventory(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Build all layers from the archived landing table and return each table's row, file and byte counts.

    A table with many small files needs compaction.
    """
    return build_table_inventory(_build_all_layers(spark, archive, site))


def _build_all_layers(spark: SparkSession, archive: str, site: Site) -> Warehouse:
    warehouse = Warehouse.at(spark, site)
    rebuild_silver(
        warehouse,
        warehouse.replace(BRONZE, read_raw_messages(spark, archive), arranged=True),
    )
    rebuild_gold(warehouse, warehouse.read(SILVER))
    return warehouse
