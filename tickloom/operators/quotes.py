"""Spread and trading cost metrics derived from the quotes attached to trades."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_valid_quote,
    mid_price,
    spread,
    total_volume,
    total_volume_as_double,
)
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    shift,
    utc_date,
    window_start,
)
from tickloom.operators.prices import drop_hinted_jumps
from tickloom.scaling.ordered import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)

# Relative tolerance for floating-point rounding when testing whether a price equals the mid price.
_ROUNDING = 1e-12


def compute_hourly_weighted_spread(
    ticks: DataFrame, max_quote_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute the time-weighted average spread per symbol and hour. A quote applies until it is replaced or expires."""
    quotes = ticks.filter(has_valid_quote()).select(
        "symbol", *TRADE_ORDER, spread().alias("spread")
    )
    quotes_with_next = with_lag_lead(
        quotes, ["symbol"], TRADE_ORDER, {"next_time": ("event_time", 1)}
    )
    quote_intervals = quotes_with_next.withColumn(
        "until", F.least("next_time", shift("event_time", max_quote_age))
    )

    first_hour, last_hour = (
        F.unix_micros(window_start(bound, HOUR)) for bound in ("event_time", "until")
    )
    hourly_intervals = (
        quote_intervals.withColumn(
            "hour", F.explode(F.sequence(first_hour, last_hour, F.lit(to_micros(HOUR))))
        )
        .withColumn("hour_start", F.timestamp_micros("hour"))
        .withColumn(
            "stood",
            micros_between(
                F.greatest("event_time", "hour_start"),
                F.least("until", shift("hour_start", HOUR)),
            ),
        )
        .filter(F.col("stood") > 0)
    )
    return hourly_intervals.groupBy("symbol", "hour_start").agg(
        F.sum("stood").alias("quoted_microseconds"),
        (F.sum(F.col("spread") * F.col("stood")) / F.sum("stood")).alias(
            "weighted_spread"
        ),
    )


def compute_trading_costs(
    ticks: DataFrame, horizon: timedelta = 5 * MINUTE
) -> DataFrame:
    """Decompose the effective spread into price impact and realized spread per day, symbol and exchange.

    A trade above the mid price is a buy and one below is a sell. Price impact is the mid's move in the trade's
    direction after ``horizon``, on any exchange. Instead of an as-of join, trades are shifted by ``horizon``, unioned
    with the quotes and forward-filled with the latest quote. All three metrics are volume-weighted fractions of the mid.
    """
    price = F.col("price")
    mid = F.col("mid")
    future_mid = F.col("latest.mid")
    quotes = (
        drop_hinted_jumps(ticks)
        .filter(has_valid_quote())
        .withColumn("mid", mid_price())
    )
    quote_updates = quotes.select(
        "symbol",
        F.col("event_time").alias("time"),
        F.struct(*TRADE_ORDER, "mid").alias("quote"),
    )
    shifted_trades = quotes.filter(F.abs(price - mid) > price * _ROUNDING).select(
        "symbol",
        shift("event_time", horizon).alias("time"),
        "event_id",
        "event_time",
        "exchange",
        "volume",
        price,
        mid,
    )
    timeline = quote_updates.unionByName(shifted_trades, allowMissingColumns=True)
    filled = with_running_aggregates(
        timeline,
        ["symbol"],
        ["time"],
        {"latest": RunningAggregate(F.max, F.col("quote"))},
    )
    price_diffs = {
        "effective_spread": price - mid,
        "price_impact": future_mid - mid,
        "realized_spread": price - future_mid,
    }
    weight = 2 * F.signum(price - mid) * F.col("volume") / mid
    return (
        filled.filter(F.isnotnull("event_time"))
        .groupBy(utc_date("event_time").alias("trade_date"), "symbol", "exchange")
        .agg(
            F.count("*").alias("trade_count"),
            total_volume(),
            *(
                (F.sum(weight * diff) / total_volume_as_double()).alias(name)
                for name, diff in price_diffs.items()
            ),
        )
    )
