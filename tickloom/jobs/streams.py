"""Structured Streaming jobs that replay an archive.

The archive is replayed in several batches. After each batch the query processes all available data and stops, so
every subsequent batch also exercises a restart from the checkpoint. Each job returns its final table.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    read_broker_records,
    read_raw_messages,
    read_tick_files,
    read_tick_history,
)
from tickloom.operators.dashboards import drop_kpi_metadata
from tickloom.operators.parsing import parse_ticks
from tickloom.plans.incremental import apply_incremental_load
from tickloom.settings import DEFAULT_THRESHOLDS, SCRATCH_SITE, Site, Thresholds
from tickloom.sources.replay import Replay
from tickloom.storage import tables
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.bronze import build_record_ingestion_stream
from tickloom.streaming.final_minutes import ALLOWED_LATENESS, final_kpis
from tickloom.streaming.gold import (
    live_anomalies,
    live_health,
    live_kpis,
    live_sliding_vwap,
)
from tickloom.streaming.monitors import live_silences, build_source_match_stream
from tickloom.streaming.runner import run_available_now
from tickloom.streaming.silver import append_only_silver, build_silver_and_gold_stream

# Replay copies its input, so each job selects only the columns it needs.
_TIME_COLUMNS = ("symbol", "event_time", "ingestion_time")
_TRADE_COLUMNS = (*_TIME_COLUMNS, "price", "volume")
_QUOTED_TRADE_COLUMNS = (*_TRADE_COLUMNS, "bid", "ask")
_EVENT_COLUMNS = (*_QUOTED_TRADE_COLUMNS, "event_id", "sequence_number", "anomaly_hint")


def stream_silver(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Clean and deduplicate a stream of raw messages, appending each event to silver once.

    The first valid record to arrive is written and never updated, so downstream queries can stream from the table.
    """
    messages_df = read_raw_messages(spark, archive).drop(
        "source_timestamp", "message_key"
    )
    return _replay_through_job(messages_df, append_only_silver, site).read(
        tables.SILVER
    )


def stream_symbol_kpis(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Update the one-minute KPIs as cleaned ticks arrive, including late ticks.

    Windows are never delayed or finalized, so the table always matches a batch aggregation of the ticks received.
    """
    ticks_df = read_tick_history(spark, archive).select(*_QUOTED_TRADE_COLUMNS)
    return _replay_through_job(ticks_df, live_kpis, site).read(tables.KPIS)


def stream_anomalies(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Emit each anomaly alert exactly once as cleaned ticks arrive."""
    job = partial(live_anomalies, thresholds=thresholds)
    ticks_df = read_tick_history(spark, archive).select(*_EVENT_COLUMNS)
    return _replay_through_job(ticks_df, job, site).read(tables.ANOMALIES)


def stream_market_health(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Update each symbol's last price, totals and freshness as cleaned ticks arrive.

    A late tick is included in the totals but never overwrites a newer price.
    """
    ticks_df = read_tick_history(spark, archive).select(*_EVENT_COLUMNS)
    return _replay_through_job(ticks_df, partial(live_health, clock=clock), site).read(
        tables.HEALTH
    )


def stream_sliding_vwap(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Maintain VWAP and volume per symbol over a five-minute window that slides every minute."""
    ticks_df = read_tick_history(spark, archive).select(*_TRADE_COLUMNS)
    return _replay_through_job(ticks_df, live_sliding_vwap, site).read(
        tables.SLIDING_VWAP
    )


def stream_stale_alerts(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Track activity gaps longer than five minutes per symbol, updating them when late ticks arrive.

    A gap that is still open at ``clock`` has a null ``resumed_time``.
    """
    ticks_df = read_tick_history(spark, archive).select(*_TIME_COLUMNS)
    return _replay_through_job(
        ticks_df, partial(live_silences, clock=clock), site
    ).read(tables.ACTIVITY_GAPS)


def stream_final_kpis(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    allowance: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Emit each one-minute window's KPIs once, after the allowed lateness (two minutes by default).

    Intended for consumers that cannot handle updates. The latest windows are still open and so are not in the result.
    Ticks that arrive too late are stored separately with all columns, so they can be merged into silver later.
    """
    job = partial(final_kpis, allowance=allowance)
    return _replay_through_job(read_tick_history(spark, archive), job, site).read(
        tables.FINAL_KPIS
    )


def stream_source_match(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Match events across the Kafka and file streams and measure the file source's lag.

    The lag is the latency that switching from Kafka to files would add to each tick.
    """
    warehouse = Warehouse.at(spark, site)
    with (
        Replay(
            read_broker_records(spark, archive).select(
                "kafka_timestamp", "kafka_value"
            ),
            "kafka_timestamp",
        ) as kafka_replay,
        Replay(read_tick_files(spark, archive), "modified_time") as file_replay,
    ):
        writer = build_source_match_stream(
            warehouse, kafka_replay.stream, file_replay.stream
        )
        for _ in zip_longest(kafka_replay, file_replay):
            run_available_now(spark, writer)
    return warehouse.read(tables.SOURCE_MATCHES)


def stream_kafka_to_gold(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Stream Kafka records through bronze, silver and gold, and return the one-minute KPIs.

    After every batch the tables match a full rebuild, even if an original arrives after its duplicate.
    """
    warehouse = Warehouse.at(spark, site)
    with Replay(read_broker_records(spark, archive), "kafka_timestamp") as replay:
        bronze_writer = build_record_ingestion_stream(
            warehouse, replay.stream, use_broker_time=True
        )
        silver_gold_writer = build_silver_and_gold_stream(warehouse, thresholds, clock)
        for _ in replay:
            run_available_now(spark, bronze_writer, silver_gold_writer)
    if not warehouse.exists(tables.KPIS):
        # Empty input triggers no micro-batch, so the tables still need to be created.
        apply_incremental_load(
            warehouse, parse_ticks(warehouse.read(tables.BRONZE)), thresholds, clock
        )
    return drop_kpi_metadata(warehouse.read(tables.KPIS))


def _replay_through_job(
    rows: DataFrame, job: Callable[[Warehouse, DataFrame], DataStreamWriter], site: Site
) -> Warehouse:
    """Replay ``rows`` through a streaming job in ingestion order and return the site's warehouse."""
    warehouse = Warehouse.at(rows.sparkSession, site)
    with Replay(rows, "ingestion_time") as replay:
        writer = job(warehouse, replay.stream)
        for _ in replay:
            run_available_now(warehouse.spark, writer)
    return warehouse
