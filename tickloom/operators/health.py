"""Current and historical data freshness per symbol."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.rules import count_rule_violations
from tickloom.functions.ticks import (
    TRADE_ORDER,
    delay_seconds,
    merged_volume,
    sortable_trade,
    total_volume,
)
from tickloom.functions.times import (
    MINUTE,
    to_epoch_micros,
    timestamp_or_now,
    to_micros,
    micros_between,
)
from tickloom.scaling.lookup import Lookup
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds

STALE_AFTER = 5 * MINUTE


def is_stale(
    latest_time: Column | str, now: Column, stale_after: timedelta = STALE_AFTER
) -> Column:
    """Check whether the time since ``latest_time`` is strictly greater than ``stale_after``."""
    return micros_between(latest_time, now) > to_micros(stale_after)


def _freshness_status(now: Column, stale_after: timedelta) -> Column:
    stale = is_stale("last_trade.event_time", now, stale_after)
    return F.when(stale, "STALE").otherwise("FRESH").alias("freshness_status")


def _last_trade_columns() -> list[Column]:
    return [
        F.col("last_trade.event_time").alias("latest_event_time"),
        F.col("last_trade.price").alias("last_price"),
    ]


def aggregate_symbol_states(
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute the last trade, totals and anomaly count per symbol, or per other ``keys``. Supports streaming input.

    Taking the max of trade structs forces a sort-based aggregation. Batch input therefore gets its totals and latest
    event time from a hash aggregation first, and only the trades at that timestamp are compared.
    """
    last_trade = F.max(sortable_trade()).alias("last_trade")
    aggregates = [
        F.count("*").alias("total_events"),
        total_volume(),
        F.max(delay_seconds()).alias("max_event_delay_seconds"),
        F.sum(count_rule_violations(thresholds)).alias("total_anomalies"),
    ]
    if ticks.isStreaming:
        return ticks.groupBy(*keys).agg(last_trade, *aggregates)
    totals_lookup = Lookup(
        ticks.groupBy(*keys).agg(F.max("event_time").alias("event_time"), *aggregates)
    )
    latest_trades = totals_lookup.join(
        ticks.select(*keys, *TRADE_ORDER, "price"), [*keys, "event_time"]
    )
    return latest_trades.groupBy(*totals_lookup.rows.drop("event_time").columns).agg(
        last_trade
    )


def merge_symbol_states(states: DataFrame) -> DataFrame:
    """Merge per-period results of ``aggregate_symbol_states`` into one state per symbol."""
    return states.groupBy("symbol").agg(
        F.max("last_trade").alias("last_trade"),
        F.sum("total_events").alias("total_events"),
        merged_volume().alias("total_volume"),
        F.max("max_event_delay_seconds").alias("max_event_delay_seconds"),
        F.sum("total_anomalies").alias("total_anomalies"),
    )


def with_anomaly_counts(
    states: DataFrame, anomalies: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Set ``total_anomalies`` from an anomaly table, so the two agree regardless of how that table was built."""
    states_with_counts = states.join(
        anomalies.groupBy(*keys).count(), list(keys), "left"
    )
    return states_with_counts.withColumn(
        "total_anomalies", F.coalesce("count", F.lit(0))
    ).drop("count")


def compute_health(
    states: DataFrame,
    clock: datetime | None = None,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Build the health table from symbol states, evaluating freshness as of ``clock`` (default: now)."""
    return states.select(
        "symbol",
        *_last_trade_columns(),
        "total_events",
        "total_volume",
        "max_event_delay_seconds",
        "total_anomalies",
        timestamp_or_now(clock).alias("health_checked_time"),
        _freshness_status(timestamp_or_now(clock), stale_after),
    )


def compute_health_history(
    ticks: DataFrame,
    first_check: datetime,
    last_check: datetime,
    check_interval: timedelta = 15 * MINUTE,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Reconstruct periodic point-in-time health checks, each using only the ticks ingested by its check time.

    Ticks are pre-aggregated to the first check at or after their ingestion, so the running state is computed
    over at most one row per symbol and check. Each state is then forward-filled until the next check with new ticks.
    """
    start = to_epoch_micros(first_check)
    end = to_epoch_micros(last_check)
    step = to_micros(check_interval)
    ingested_at = F.greatest(F.unix_micros("ingestion_time"), F.lit(start))
    increments = (
        ticks.withColumn(
            "check", ingested_at + F.pmod(start - ingested_at, F.lit(step))
        )
        .filter(F.col("check") <= end)
        .groupBy("symbol", "check")
        .agg(F.count("*").alias("ticks"), F.max(sortable_trade()).alias("trade"))
    )
    running_window = Window.partitionBy("symbol").orderBy("check")
    states = increments.withColumns(
        {
            "total_events": F.sum("ticks").over(running_window),
            "last_trade": F.max("trade").over(running_window),
            "holds_until": F.coalesce(
                F.lead("check").over(running_window) - step, F.lit(end)
            ),
        }
    )
    checks = states.withColumn(
        "check", F.explode(F.sequence("check", "holds_until", F.lit(step)))
    )
    now = F.timestamp_micros("check")
    return checks.select(
        now.alias("check_time"),
        "symbol",
        "total_events",
        *_last_trade_columns(),
        _freshness_status(now, stale_after),
    )
