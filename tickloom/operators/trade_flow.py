"""Statistics that depend on the exact order of a symbol's trades."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_valid_quote,
    mid_price,
    volume_sum_to_long,
    spread,
    volume_as_decimal,
)
from tickloom.functions.times import MINUTE, utc_date, window_start
from tickloom.operators.prices import candle_aggregates, drop_hinted_jumps
from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)

# The quote rule cannot infer the aggressor side for a price within this fraction of the spread from the mid price.
_MID_PRICE_TOLERANCE = 0.2

_SYMBOL_DAY = ["symbol", "trade_date"]


def compute_signed_volumes(ticks: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute buyer- and seller-initiated volume and the order flow imbalance (-1 to 1) per symbol and window.

    The quote rule classifies trades clearly above the mid price as buys and those below as sells. Otherwise, the tick
    rule uses the previous trade's price (based on Lee and Ready, 1991). If the price is unchanged, the trade is unsigned.
    """
    mid_offset = F.col("price") - mid_price()
    quote_sign = F.when(
        has_valid_quote() & (F.abs(mid_offset) > _MID_PRICE_TOLERANCE * spread()),
        F.signum(mid_offset),
    )
    trades = ticks.select(
        "symbol", *TRADE_ORDER, "price", "volume", quote_sign.alias("by_quote")
    )
    trades_with_prev = with_lag_lead(
        trades, ["symbol"], TRADE_ORDER, {"previous": ("price", -1)}
    )
    side = F.coalesce(
        "by_quote", F.signum(F.col("price") - F.col("previous")), F.lit(0)
    )
    signs = {"buy_volume": 1, "sell_volume": -1, "unsigned_volume": 0}
    volumes = trades_with_prev.groupBy(
        "symbol", window_start("event_time", interval).alias("window_start")
    ).agg(
        *(
            F.sum(F.when(side == sign, volume_as_decimal()).otherwise(0)).alias(name)
            for name, sign in signs.items()
        )
    )
    buy_volume = F.col("buy_volume")
    sell_volume = F.col("sell_volume")
    imbalance = F.try_divide(
        (buy_volume - sell_volume).cast("double"), buy_volume + sell_volume
    )
    return volumes.withColumns(
        {
            "imbalance": imbalance,
            **{name: volume_sum_to_long(F.col(name)) for name in signs},
        }
    )


def build_volume_bars(ticks: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Build candlesticks that each cover an equal share of a symbol's daily volume, so active periods get more bars.

    A trade that spans several bars is split across them and counted in each. Bar volumes differ by at most one unit,
    so bars are missing only when the daily volume is less than ``bars_per_day``.
    """
    trades = ticks.select(
        "symbol",
        utc_date("event_time").alias("trade_date"),
        *TRADE_ORDER,
        "price",
        "volume",
    )
    daily_totals = Lookup(
        trades.groupBy(*_SYMBOL_DAY).agg(F.sum(volume_as_decimal()).alias("day_volume"))
    )
    running = with_running_aggregates(
        trades,
        _SYMBOL_DAY,
        TRADE_ORDER,
        {"so_far": RunningAggregate(F.sum, volume_as_decimal())},
    )
    cum_volume = F.col("so_far")
    daily_volume = F.col("day_volume")
    prev_cum_volume = cum_volume - F.col("volume")

    def get_bar_index(volume_position: Column) -> Column:
        return F.call_function(
            "div", volume_position * bars_per_day - 1, daily_volume
        ).cast("int")

    def get_volume_offset(bar_index: Column) -> Column:
        # Spark's integer division would truncate the quotient to 64 bits.
        return (
            daily_volume * bar_index - daily_volume * bar_index % bars_per_day
        ) / bars_per_day

    bar_start = get_volume_offset(F.col("bar_number"))
    bar_end = get_volume_offset(F.col("bar_number") + 1)
    return (
        daily_totals.join(running, _SYMBOL_DAY)
        .withColumn(
            "bar_number",
            F.explode(
                F.sequence(
                    get_bar_index(prev_cum_volume + 1), get_bar_index(cum_volume)
                )
            ),
        )
        .withColumn(
            "volume",
            (
                F.least(cum_volume, bar_end) - F.greatest(prev_cum_volume, bar_start)
            ).cast("bigint"),
        )
        .filter(F.col("volume") > 0)
        .groupBy(*_SYMBOL_DAY, "bar_number")
        .agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            *candle_aggregates(),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute the maximum relative drawdown from the running peak per symbol and day, and when it first occurred."""
    trade_date = utc_date("event_time").alias("trade_date")
    trades = drop_hinted_jumps(ticks).select(
        "symbol", trade_date, *TRADE_ORDER, "price"
    )
    peaks = with_running_aggregates(
        trades,
        _SYMBOL_DAY,
        TRADE_ORDER,
        {"peak": RunningAggregate(F.max, F.col("price"))},
    )
    trough_sort_key = F.struct(
        (F.col("price") / F.col("peak")).alias("left"), "event_time", "peak", "price"
    )
    return (
        peaks.groupBy(*_SYMBOL_DAY)
        .agg(F.min(trough_sort_key).alias("worst"))
        .select(
            *_SYMBOL_DAY,
            (1 - F.col("worst.left")).alias("max_drawdown"),
            F.col("worst.peak").alias("peak_price"),
            F.col("worst.price").alias("trough_price"),
            F.col("worst.event_time").alias("trough_time"),
        )
    )
