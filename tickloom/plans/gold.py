"""Rebuild the gold tables from cleaned ticks. Each single-table rebuild returns the stored table."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_or_now
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.health import (
    compute_health,
    aggregate_symbol_states,
    with_anomaly_counts,
)
from tickloom.operators.kpis import symbol_kpis
from tickloom.operators.summaries import sum_counts_by_symbol, summarize_gold_table
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage.tables import ANOMALIES, HEALTH, KPIS, SILVER
from tickloom.storage.warehouse import Check, Warehouse


def with_computed_time(df: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Add the ``gold_processed_time`` audit column."""
    return df.withColumn("gold_processed_time", timestamp_or_now(clock))


def rebuild_kpis(
    warehouse: Warehouse, ticks: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Overwrite the per-minute KPI table."""
    return warehouse.replace(KPIS, with_computed_time(symbol_kpis(ticks), clock))


def rebuild_anomalies(
    warehouse: Warehouse,
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> DataFrame:
    """Overwrite the anomaly table with the ticks that match an anomaly rule."""
    return warehouse.replace(
        ANOMALIES, with_computed_time(detect_anomalies(ticks, thresholds), clock)
    )


def rebuild_health(
    warehouse: Warehouse,
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> DataFrame:
    """Overwrite only the health table, counting anomalies in the same scan."""
    return warehouse.replace(
        HEALTH, compute_health(aggregate_symbol_states(ticks, thresholds), clock)
    )


def rebuild_gold(
    warehouse: Warehouse,
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
    check: Check | None = None,
    hourly: bool = False,
) -> None:
    """Overwrite all three gold tables with one processing time. Health is built last, using the stored anomalies.

    ``check`` can reject each table before it is committed. ``hourly`` partitioning suits later incremental updates.
    """
    clock = clock or datetime.now(timezone.utc)
    warehouse.replace(
        KPIS, with_computed_time(symbol_kpis(ticks), clock), check, hourly=hourly
    )
    anomalies = warehouse.replace(
        ANOMALIES,
        with_computed_time(detect_anomalies(ticks, thresholds), clock),
        check,
        hourly=hourly,
    )
    warehouse.replace(
        HEALTH,
        compute_health(
            with_anomaly_counts(aggregate_symbol_states(ticks), anomalies), clock
        ),
        check,
    )


def summarize_gold(warehouse: Warehouse) -> DataFrame:
    """Return one row per gold table with its row count, symbol count and the number of ticks it covers."""
    kpis = summarize_gold_table(KPIS.name, warehouse.read(KPIS), F.sum("trade_count"))
    anomalies = summarize_gold_table(
        ANOMALIES.name, warehouse.read(ANOMALIES), F.count_distinct("event_id")
    )
    health = summarize_gold_table(
        HEALTH.name, warehouse.read(HEALTH), F.sum("total_events")
    )
    return kpis.unionByName(anomalies).unionByName(health)


def count_layers_by_symbol(warehouse: Warehouse, *extra_counts: DataFrame) -> DataFrame:
    """Return per-symbol counts from silver, each gold table and any ``extra_counts``, for reconciliation."""
    one = F.lit(1)
    return sum_counts_by_symbol(
        warehouse.read(SILVER).select("symbol", one.alias("silver_rows")),
        warehouse.read(KPIS).select(
            "symbol", one.alias("kpi_rows"), F.col("trade_count").alias("kpi_trades")
        ),
        warehouse.read(ANOMALIES).select("symbol", one.alias("anomaly_rows")),
        warehouse.read(HEALTH).select(
            "symbol",
            F.col("total_events").alias("health_events"),
            F.col("total_anomalies").alias("health_anomalies"),
        ),
        *extra_counts,
    )
