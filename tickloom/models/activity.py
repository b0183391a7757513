"""Forecast per-symbol tick counts for the next day."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    MINUTE,
    timestamp_or_now,
    time_sequence,
    window_index,
    window_start,
)
from tickloom.storage.scratch import materialize

SLOT = 30 * MINUTE

# Prior weight of the market-wide intraday profile, as a pseudo-count of ticks per symbol.
_MARKET_WEIGHT = 200


def forecast_activity(
    ticks: DataFrame,
    start: datetime,
    num_slots: int,
    history: timedelta,
    slot: timedelta = SLOT,
) -> DataFrame:
    """Forecast per-symbol tick counts for ``num_slots`` windows from ``start``.

    Ticks before ``start`` are the training data and are assumed to span ``history``. The expected count is the
    symbol's daily rate times its share for that time of day, with thinly traded symbols' shares shrunk toward
    the market's. The forecast is the median of a Poisson distribution with that mean, since the median minimizes
    absolute error. Actual counts and a constant baseline are included for evaluation.
    """
    if DAY % slot:
        raise ValueError("the slot must divide a day")
    is_past = F.col("event_time") < timestamp_or_now(start)
    counts = materialize(
        ticks.filter(F.col("event_time") < timestamp_or_now(start + num_slots * slot))
        .groupBy(
            "symbol",
            window_start("event_time", slot).alias("window_start"),
            is_past.alias("is_past"),
        )
        .count()
    )
    time_of_day = F.pmod(window_index("window_start", slot), F.lit(DAY // slot)).alias(
        "time_of_day"
    )
    symbol_counts = (
        counts.filter("is_past")
        .groupBy("symbol", time_of_day)
        .agg(F.sum("count").alias("own"))
    )
    market_counts = symbol_counts.groupBy("time_of_day").agg(
        F.sum("own").alias("ticks")
    )
    market_profile = market_counts.select(
        "time_of_day",
        (F.col("ticks") / F.sum("ticks").over(Window.partitionBy())).alias("market"),
    )

    first_window = window_start(timestamp_or_now(start), slot)
    windows = time_sequence(
        first_window,
        window_start(timestamp_or_now(start + (num_slots - 1) * slot), slot),
        slot,
    )
    grid = (
        symbol_counts.groupBy("symbol")
        .agg(F.sum("own").alias("total"))
        .withColumn("window_start", F.explode(windows))
        .select("*", time_of_day)
        .join(symbol_counts, ["symbol", "time_of_day"], "left")
        .join(market_profile, "time_of_day", "left")
        .join(counts.filter(~F.col("is_past")), ["symbol", "window_start"], "left")
        .fillna(0, ["own", "market", "count"])
    )
    total = F.col("total")
    share = (F.col("own") + _MARKET_WEIGHT * F.col("market")) / (total + _MARKET_WEIGHT)
    # The Poisson median is closely approximated by floor(mean + 1/3).
    median = F.floor(total / (history / DAY) * share + 1 / 3)
    return grid.select(
        "symbol",
        "window_start",
        median.cast("double").alias("predicted_trades"),
        F.col("count").alias("actual_trades"),
        (total / (history / slot)).alias("baseline_trades"),
    )
