"""Jobs that build and update the gold tables and serve dashboard queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import DAY
from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    LAST_DAY,
    REVISED_THRESHOLDS,
    read_new_delivery,
    read_tick_history,
)
from tickloom.operators import dashboards
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.kpis import symbol_kpis
from tickloom.plans.gold import (
    summarize_gold,
    rebuild_anomalies,
    rebuild_gold,
    rebuild_health,
    rebuild_kpis,
)
from tickloom.plans.incremental import add_to_kpis, with_merge_action
from tickloom.plans.maintenance import backfill_anomalies
from tickloom.settings import DEFAULT_THRESHOLDS, SCRATCH_SITE, Site, Thresholds
from tickloom.storage.tables import ANOMALIES, KPIS
from tickloom.storage.warehouse import Warehouse

BACKFILL_DAY = (LAST_DAY - DAY).date()


def gold_symbol_kpis(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Build and return the table of one-minute trading KPIs per symbol.

    Each row has the trade count, volume, price range, VWAP, mean spread and maximum latency.
    Minutes without ticks are omitted.
    """
    return rebuild_kpis(Warehouse.at(spark, site), read_tick_history(spark, archive))


def gold_anomalies(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build and return the table of ticks that violate the volume, spread, latency or price-jump rule.

    There is one row per tick and violated rule, with the observed value and its threshold.
    """
    return rebuild_anomalies(
        Warehouse.at(spark, site), read_tick_history(spark, archive), thresholds
    )


def gold_market_health(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Build and return the table of each symbol's last price, totals and freshness as of ``clock``.

    A symbol is stale if its last tick is more than five minutes before ``clock``.
    """
    return rebuild_health(
        Warehouse.at(spark, site), read_tick_history(spark, archive), clock=clock
    )


def gold_refresh(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime = ARCHIVE_CLOSE,
) -> DataFrame:
    """Rebuild all three gold tables and return their summary counts.

    The KPI and health tables must both account for every tick.
    """
    warehouse = Warehouse.at(spark, site)
    rebuild_gold(warehouse, read_tick_history(spark, archive), thresholds, clock)
    return summarize_gold(warehouse)


def kpi_late_upsert(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Write the historical KPIs, upsert the new batch, and return the KPIs with each row's merge action.

    Only windows containing new ticks are recomputed, but the result matches a full rebuild.
    """
    warehouse = Warehouse.at(spark, site)
    history_df = read_tick_history(spark, archive)
    warehouse.replace(KPIS, with_merge_action(symbol_kpis(history_df)), hourly=True)
    return add_to_kpis(warehouse, history_df, read_new_delivery(spark, archive))


def anomaly_backfill_day(
    spark: SparkSession,
    archive: str,
    *,
    site: Site = SCRATCH_SITE,
    day: date = BACKFILL_DAY,
    thresholds: Thresholds = REVISED_THRESHOLDS,
) -> DataFrame:
    """Write anomalies partitioned by day, backfill one day with new thresholds, and return the full table.

    Use this to correct a day processed with the wrong thresholds. Other partitions are not rewritten.
    """
    warehouse = Warehouse.at(spark, site)
    ticks_df = read_tick_history(spark, archive)
    rebuild_anomalies(warehouse, ticks_df)
    backfill_anomalies(warehouse, ticks_df, day, thresholds)
    return warehouse.table(ANOMALIES).drop("gold_processed_time")


def dashboard_health_board(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Return the latest price and freshness per symbol from the health table."""
    return dashboards.health_board(gold_market_health(spark, archive, site=site))


def dashboard_kpi_trend(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Return the stored one-minute KPIs as a time series, newest first."""
    return dashboards.kpi_trend(gold_symbol_kpis(spark, archive, site=site))


def dashboard_anomaly_list(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Return all stored anomalies, newest first."""
    return dashboards.anomaly_list(gold_anomalies(spark, archive, site=site))


def dashboard_anomaly_counts(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Count the stored anomalies by type and severity, most frequent first."""
    return dashboards.anomaly_counts(gold_anomalies(spark, archive, site=site))


def anomalies_per_symbol(spark: SparkSession, archive: str) -> DataFrame:
    """Return the symbols with anomalies, most affected first."""
    return dashboards.symbol_anomalies(
        detect_anomalies(read_tick_history(spark, archive))
    )


def recent_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Return the 25 most recent anomalies."""
    return dashboards.newest_anomalies(
        detect_anomalies(read_tick_history(spark, archive))
    )
