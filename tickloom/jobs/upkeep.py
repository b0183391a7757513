"""Maintenance jobs for live tables: refresh, restatement and retention."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, MINUTE, timestamp_or_now, window_start
from tickloom.jobs.common import ARCHIVE_CLOSE, LAST_DAY, listings, read_tick_history
from tickloom.operators.dashboards import drop_kpi_metadata
from tickloom.operators.summaries import sum_counts_by_symbol
from tickloom.plans.gold import count_layers_by_symbol, rebuild_gold
from tickloom.plans.history import get_archive_warehouse, correct_symbols, expire_ticks
from tickloom.settings import SCRATCH_SITE, Site
from tickloom.storage.scratch import create_scratch_folder
from tickloom.storage.tables import (
    ANOMALIES,
    CORRECTIONS,
    EXPIRED,
    HEALTH,
    KPIS,
    SILVER,
)
from tickloom.storage.warehouse import Warehouse

RETENTION_CUTOFFS = (LAST_DAY - DAY, LAST_DAY - 6 * HOUR)


class _SimulatedFailure(Exception):
    """Raised to deliberately abort a refresh."""


def dashboard_during_refresh(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Simulate a daily gold refresh that fails once and return a second session's dashboard snapshot at each stage.

    The failure occurs after the first new table is written but before it is swapped in. The dashboard keeps
    showing yesterday's data until the retry succeeds.
    """
    warehouse = Warehouse.at(spark, site)
    ticks_df = read_tick_history(spark, archive)
    yesterday = clock - DAY
    reader_session = spark.newSession()
    snapshots_path = str(create_scratch_folder(spark, "sightings"))

    def snapshot_dashboard(stage: str) -> None:
        _read_dashboard(reader_session, warehouse).select(
            F.lit(stage).alias("moment"), "*"
        ).write.mode("append").parquet(snapshots_path)

    def inject_failure(_: DataFrame) -> None:
        raise _SimulatedFailure

    rebuild_gold(
        warehouse,
        ticks_df.filter(F.col("ingestion_time") < timestamp_or_now(yesterday)),
        clock=yesterday,
    )
    snapshot_dashboard("before")
    with suppress(_SimulatedFailure):
        rebuild_gold(warehouse, ticks_df, clock=clock, check=inject_failure)
    snapshot_dashboard("failed")
    rebuild_gold(warehouse, ticks_df, clock=clock)
    snapshot_dashboard("after")
    return spark.read.parquet(snapshots_path)


def symbol_restatement(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Build silver and gold from the tick history, correct misspelled symbols, and return the restated KPIs.

    Each instrument then appears under a single symbol. Each one-minute window includes its count of corrected ticks.
    """
    warehouse = _store_history(spark, archive, site)
    correct_symbols(warehouse, listings(spark, archive), clock=ARCHIVE_CLOSE)
    count_sources = {
        "corrected_ticks": warehouse.read(CORRECTIONS).withColumnRenamed(
            "new_symbol", "symbol"
        ),
        "anomaly_count": warehouse.read(ANOMALIES),
    }
    kpis_df = drop_kpi_metadata(warehouse.read(KPIS))
    minute_start = window_start("event_time", MINUTE).alias("window_start")
    output_columns = [*kpis_df.columns, *count_sources]
    for count_column, source_df in count_sources.items():
        kpis_df = kpis_df.join(
            source_df.groupBy(minute_start, "symbol").agg(
                F.count("*").alias(count_column)
            ),
            list(KPIS.key),
            "left",
        )
    return kpis_df.fillna(0, list(count_sources)).select(*output_columns)


def history_retention(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    expired_location: str | None = None,
    cutoffs: Sequence[datetime] = RETENTION_CUTOFFS,
) -> DataFrame:
    """Build silver and gold, archive expired ticks at each cutoff, and return live and archived counts per symbol.

    Retention bounds the size of the live tables. Every tick is either live or archived, and gold covers the live ticks.
    """
    warehouse = _store_history(spark, archive, site)
    archive_warehouse = get_archive_warehouse(warehouse, expired_location)
    for cutoff in cutoffs:
        expire_ticks(warehouse, cutoff, archive_warehouse, ARCHIVE_CLOSE)
    archived_columns = F.lit(1).alias("archived_ticks"), F.col("volume").alias(
        "archived_volume"
    )
    expired_df = archive_warehouse.read(EXPIRED).select("symbol", *archived_columns)
    live_columns = (
        F.col("silver_rows").alias("live_ticks"),
        "kpi_rows",
        "anomaly_rows",
        "health_events",
        "health_anomalies",
    )
    earliest_live_df = (
        warehouse.read(SILVER)
        .groupBy("symbol")
        .agg(F.min("event_time").alias("earliest_live_time"))
    )
    return (
        count_layers_by_symbol(warehouse, expired_df)
        .select(*expired_df.columns, *live_columns)
        .join(earliest_live_df, "symbol", "left")
    )


def _store_history(spark: SparkSession, archive: str, site: Site) -> Warehouse:
    warehouse = Warehouse.at(spark, site)
    rebuild_gold(
        warehouse,
        warehouse.replace(SILVER, read_tick_history(spark, archive)),
        clock=ARCHIVE_CLOSE,
    )
    return warehouse


def _read_dashboard(reader_session: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Read the gold tables by name in ``reader_session`` and join each symbol's health to its KPI and anomaly totals."""
    kpis_df, anomalies_df, health_df = (
        reader_session.table(warehouse.name_of(table))
        for table in (KPIS, ANOMALIES, HEALTH)
    )
    totals_df = sum_counts_by_symbol(
        kpis_df.select("symbol", F.col("trade_count").alias("kpi_trades")),
        anomalies_df.select("symbol", F.lit(1).alias("anomaly_rows")),
    )
    dashboard_df = health_df.select(
        "symbol", "last_price", "total_events", "total_anomalies", "freshness_status"
    )
    return dashboard_df.join(totals_df, "symbol", "left").fillna(
        0, totals_df.columns[1:]
    )
