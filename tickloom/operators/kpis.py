"""Trading KPIs per symbol and time window.

Metrics are kept as partial aggregates for as long as possible. These merge exactly, enabling map-side combining,
rollups to coarser windows without a second scan, and incremental streaming updates. Averages are computed last.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    delay_seconds,
    merged_volume,
    notional_value,
    spread,
    total_volume,
    total_volume_as_double,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    to_interval_string,
    shift,
    window_start,
)
from tickloom.scaling.lookup import Lookup

ROLLUP_GRAINS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}
SLIDING_WIDTH = 5 * MINUTE

WINDOW_KEY = ("window_start", "symbol")

_MERGE_AGGREGATES = {
    "trade_count": F.sum,
    "total_volume": merged_volume,
    "volume_weight": F.sum,
    "price_total": F.sum,
    "min_price": F.min,
    "max_price": F.max,
    "notional_total": F.sum,
    "spread_total": F.sum,
    "quote_count": F.sum,
    "max_event_delay_seconds": F.max,
}


def aggregate_window_totals(
    ticks: DataFrame, width: timedelta = MINUTE, *extra_aggregates: Column
) -> DataFrame:
    """Compute mergeable totals and ``extra_aggregates`` per symbol and event-time window. Supports streaming input."""
    aggregates = [
        F.sum("price").alias("price_total"),
        F.sum(spread()).alias("spread_total"),
        F.count(spread()).alias("quote_count"),
        F.max(delay_seconds()).alias("max_event_delay_seconds"),
    ]
    return _aggregate_turnover(ticks, width, *aggregates, *extra_aggregates)


def aggregate_minute_turnover(ticks: DataFrame) -> DataFrame:
    """Compute the price and volume subset of ``aggregate_window_totals`` per minute. Supports streaming input."""
    return _aggregate_turnover(ticks, MINUTE)


def _aggregate_turnover(
    ticks: DataFrame, width: timedelta, *extra_aggregates: Column
) -> DataFrame:
    aggregates = [
        F.count("*").alias("trade_count"),
        total_volume(),
        total_volume_as_double().alias("volume_weight"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum(notional_value()).alias("notional_total"),
        *extra_aggregates,
    ]
    if not ticks.isStreaming:
        return ticks.groupBy(
            window_start("event_time", width).alias("window_start"), "symbol"
        ).agg(*aggregates)
    # Grouping by F.window is slower, but it is required for the watermark to evict state.
    windows = ticks.groupBy(
        F.window("event_time", to_interval_string(width)), "symbol"
    ).agg(*aggregates)
    return windows.select(
        F.col("window.start").alias("window_start"), *windows.columns[1:]
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge rows from ``aggregate_window_totals``."""
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_AGGREGATES.items()]


def kpi_columns(window_end: Column) -> list[Column | str]:
    """Return the output KPI columns derived from window totals."""
    return [
        "window_start",
        window_end.alias("window_end"),
        "symbol",
        "trade_count",
        "total_volume",
        (F.col("price_total") / F.col("trade_count")).alias("avg_price"),
        "min_price",
        "max_price",
        F.try_divide("notional_total", "volume_weight").alias("vwap"),
        F.try_divide("spread_total", "quote_count").alias("avg_spread"),
        "max_event_delay_seconds",
    ]


def symbol_kpis(ticks: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Compute trade count, volume, price range, VWAP, average spread and maximum delay per symbol and window.

    Supports streaming input.
    """
    return aggregate_window_totals(ticks, width).select(
        *kpi_columns(shift("window_start", width))
    )


def rolled_up_kpis(
    ticks: DataFrame, grains: Mapping[str, timedelta] = ROLLUP_GRAINS
) -> DataFrame:
    """Compute KPIs at several named time grains in one scan. Each grain must be a multiple of the finest."""
    min_width = min(grains.values())
    if any(width % min_width for width in grains.values()):
        raise ValueError("every grain must be a multiple of the finest one")
    windows = [
        F.struct(
            F.lit(grain).alias("grain"),
            window_start("window_start", width).alias("window_start"),
            shift(window_start("window_start", width), width).alias("window_end"),
        )
        for grain, width in grains.items()
    ]
    return (
        aggregate_window_totals(ticks, min_width)
        .select(F.inline(F.array(*windows)), "symbol", *_MERGE_AGGREGATES)
        .groupBy("grain", "window_start", "window_end", "symbol")
        .agg(*rollup_aggregates())
        .select("grain", *kpi_columns(F.col("window_end")))
    )


def sliding_vwap(ticks: DataFrame, width: timedelta = SLIDING_WIDTH) -> DataFrame:
    """Compute trade count, volume, VWAP and price range per symbol over whole-minute windows sliding by one minute."""
    return aggregate_sliding_kpis(
        explode_sliding_windows(aggregate_minute_turnover(ticks), width), width
    )


def explode_sliding_windows(
    minute_totals: DataFrame, width: timedelta = SLIDING_WIDTH
) -> DataFrame:
    """Emit each ``aggregate_minute_turnover`` row once per sliding window containing it, keyed by window start."""
    window_starts = (
        shift("window_start", -offset * MINUTE) for offset in range(width // MINUTE)
    )
    return minute_totals.withColumn("window_start", F.explode(F.array(*window_starts)))


def aggregate_sliding_kpis(
    partial_totals: DataFrame, width: timedelta = SLIDING_WIDTH
) -> DataFrame:
    """Aggregate the output of ``explode_sliding_windows`` into KPIs per symbol and sliding window."""
    return partial_totals.groupBy(
        "window_start", shift("window_start", width).alias("window_end"), "symbol"
    ).agg(
        F.sum("trade_count").alias("trade_count"),
        merged_volume().alias("total_volume"),
        F.try_divide(F.sum("notional_total"), F.sum("volume_weight")).alias("vwap"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def get_kpi_keys(ticks: DataFrame) -> DataFrame:
    """Return the distinct ``(window_start, symbol)`` keys of the KPI rows that the ticks contribute to."""
    return ticks.select(
        window_start("event_time", MINUTE).alias("window_start"), "symbol"
    ).distinct()


def filter_ticks_by_kpi_keys(ticks: DataFrame, kpi_keys: Lookup) -> DataFrame:
    """Return the ticks that contribute to the KPI rows identified by ``kpi_keys``."""
    keyed_ticks = ticks.withColumn("window_start", window_start("event_time", MINUTE))
    return kpi_keys.matching(keyed_ticks, WINDOW_KEY).drop("window_start")
