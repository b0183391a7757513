"""Dashboard datasets, each derived from a single gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ALERT_COLUMNS = (
    "event_time",
    "symbol",
    "anomaly_type",
    "observed_value",
    "threshold",
    "severity",
    "anomaly_hint",
)


def health_board(health: DataFrame) -> DataFrame:
    """Return each symbol's latest price, totals and freshness status, ordered by symbol."""
    metrics = (
        "total_events",
        "total_volume",
        "total_anomalies",
        "max_event_delay_seconds",
    )
    return health.select(
        "symbol", "latest_event_time", "last_price", *metrics, "freshness_status"
    ).orderBy("symbol")


def drop_kpi_metadata(kpis: DataFrame) -> DataFrame:
    """Return the KPI table without the metadata columns added by the job that wrote it."""
    price_cols = ("avg_price", "min_price", "max_price", "vwap", "avg_spread")
    return kpis.select(
        "window_start",
        "window_end",
        "symbol",
        "trade_count",
        "total_volume",
        *price_cols,
        "max_event_delay_seconds"
    )


def kpi_trend(kpis: DataFrame) -> DataFrame:
    """Return all per-minute KPIs, ordered by newest window first and then by symbol."""
    return drop_kpi_metadata(kpis).orderBy(F.desc("window_start"), "symbol")


def anomaly_list(anomalies: DataFrame) -> DataFrame:
    """Return all anomalies, newest first."""
    return anomalies.select(*_ALERT_COLUMNS).orderBy(F.desc("event_time"))


def newest_anomalies(anomalies: DataFrame, count: int = 25) -> DataFrame:
    """Return the latest ``count`` anomalies, breaking ties deterministically.

    Runs as a per-partition top-N, which avoids a full sort.
    """
    return (
        anomalies.orderBy(F.desc("event_time"), "event_id", "anomaly_type")
        .limit(count)
        .select(*_ALERT_COLUMNS)
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Count anomalies by type and severity, most frequent first."""
    counts = anomalies.groupBy("anomaly_type", "severity").agg(
        F.count("*").alias("anomaly_count")
    )
    return counts.orderBy(F.desc("anomaly_count"), "anomaly_type")


def symbol_anomalies(anomalies: DataFrame) -> DataFrame:
    """Return total and high-severity anomaly counts and the latest anomaly time per symbol, highest total first."""
    counts = anomalies.groupBy("symbol").agg(
        F.count("*").alias("total_anomalies"),
        F.count_if(F.col("severity") == "high").alias("high_anomalies"),
        F.max("event_time").alias("latest_anomaly_time"),
    )
    return counts.orderBy(F.desc("total_anomalies"), "symbol")
