"""Price series and trading statistics.

Window functions partitioned by symbol run only on bars, whose count is bounded by the time range, never on ticks.
"""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    PRICE_JUMP,
    has_hint,
    volume_sum_to_long,
    notional_value,
    sortable_trade,
    total_volume,
    total_volume_as_double,
    vwap,
    volume_as_decimal,
)
from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    shift,
    time_sequence,
    utc_date,
    window_index,
    window_start,
)
from tickloom.scaling.ordered import RunningAggregate, with_running_aggregates
from tickloom.storage.scratch import materialize

# Spans, in bars, of the standard fast and slow exponential moving averages (EMAs).
TREND_SPANS = {"fast_average": 12, "slow_average": 26}

# EMA weights within a chunk of bars are bounded by e to this power, leaving ample headroom for prices in a double.
_MAX_WEIGHT_EXPONENT = 300


def drop_hinted_jumps(ticks: DataFrame) -> DataFrame:
    """Filter out producer-flagged single-tick price jumps, which would dominate any price movement metric."""
    return ticks.filter(~has_hint(PRICE_JUMP))


def build_candlesticks(ticks: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Aggregate ticks into OHLCV bars with trade count and notional value per symbol and window."""
    # Selecting the first and last trade uses a sort-based aggregate, which is faster with time as the leading key.
    bars = ticks.groupBy(
        window_start("event_time", interval).alias("window_start"), "symbol"
    ).agg(*candle_aggregates())
    return bars.select("symbol", "window_start", *bars.columns[2:])


def candle_aggregates() -> list[Column]:
    """Return the aggregate expressions for one candlestick."""
    return [
        F.min(sortable_trade())["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(sortable_trade())["price"].alias("close_price"),
        F.count("*").alias("trade_count"),
        total_volume(),
        F.sum(notional_value()).alias("notional_value"),
    ]


def resample_prices(ticks: DataFrame, interval: timedelta = 5 * MINUTE) -> DataFrame:
    """Resample prices to fixed windows, forward-filling gaps between a symbol's first and last tick of each day."""
    if DAY % interval:
        raise ValueError("the window width must divide a day")
    bars = ticks.groupBy(
        window_start("event_time", interval).alias("bar"), "symbol"
    ).agg(
        F.max(sortable_trade()).alias("last"),
        F.count("*").alias("trades"),
        F.try_sum("volume").alias("volume"),
    )
    next_bar = F.lead("bar").over(
        Window.partitionBy("symbol", utc_date("bar")).orderBy("bar")
    )
    is_filled = F.col("window_start") > F.col("bar")
    return (
        bars.withColumn("holds_until", F.coalesce(shift(next_bar, -interval), "bar"))
        .withColumn(
            "window_start", F.explode(time_sequence("bar", "holds_until", interval))
        )
        .select(
            "symbol",
            "window_start",
            F.col("last.price").alias("last_price"),
            F.col("last.event_time").alias("last_event_time"),
            F.when(is_filled, 0).otherwise(F.col("trades")).alias("trade_count"),
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("total_volume"),
            is_filled.alias("filled"),
        )
    )


def vwap_so_far(ticks: DataFrame) -> DataFrame:
    """Return each trade with its symbol's running trade count, volume and VWAP from UTC midnight through its timestamp."""
    trade_cols = ["event_id", "symbol", "event_time", "price"]
    aggregates = {
        "running_trades": RunningAggregate(F.sum, F.lit(1).cast("bigint")),
        "running_volume": RunningAggregate(F.sum, volume_as_decimal()),
        "running_notional": RunningAggregate(F.sum, notional_value()),
    }
    trades = ticks.select(
        *trade_cols, "volume", window_index("event_time", DAY).alias("day")
    )
    totals = with_running_aggregates(
        trades, ["symbol", "day"], ["event_time"], aggregates
    )
    volume = volume_sum_to_long(F.col("running_volume"))
    running_vwap = F.try_divide("running_notional", "running_volume")
    return totals.select(
        *trade_cols,
        "running_trades",
        volume.alias("running_volume"),
        running_vwap.alias("running_vwap"),
    )


def compute_ema_trends(
    ticks: DataFrame,
    spans: Mapping[str, int] = TREND_SPANS,
    interval: timedelta = MINUTE,
) -> DataFrame:
    """Compute each bar's VWAP and its EMAs over the symbol's full history, with alpha = 2 / (span + 1).

    The recurrence is linear, so it can be split into time chunks. Within a chunk, the EMA is
    ``decay * seed + weighted_sum``, computed with ordinary window functions. Folding the chunks' final
    ``(decay, weighted_sum)`` pairs, about one per day, gives each chunk its ``seed``. The lookback stops where
    the decay underflows a double, so its length does not grow with the history.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must be at least 2 bars")
    decay_factors = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    bars_per_chunk = min(
        DAY // MINUTE,
        int(_MAX_WEIGHT_EXPONENT / -math.log(min(decay_factors.values()))),
    )
    chunk_window = Window.partitionBy("symbol", "stretch").orderBy("window_start")
    bars = (
        ticks.groupBy(
            "symbol", window_start("event_time", interval).alias("window_start")
        )
        .agg(vwap().alias("vwap"))
        .withColumn("stretch", window_index("window_start", bars_per_chunk * interval))
        .withColumn("step", F.row_number().over(chunk_window))
    )

    def compute_partial_ema(decay_factor: float) -> Column:
        decay = F.pow(F.lit(decay_factor), "step")
        weighted_sum = (
            (1 - decay_factor) * decay * F.sum(F.col("vwap") / decay).over(chunk_window)
        )
        return F.struct(decay.alias("fade"), weighted_sum.alias("own"))

    def advance_ema(seed: Column, partial_ema: Column) -> Column:
        return partial_ema["fade"] * seed + partial_ema["own"]

    partial_emas = bars.withColumns(
        {name: compute_partial_ema(factor) for name, factor in decay_factors.items()}
    )
    chunks = partial_emas.groupBy("symbol", "stretch").agg(
        F.count("*").alias("steps"),
        F.min_by("vwap", "step").alias("opening"),
        *(F.max_by(name, "step").alias(name) for name in spans),
    )
    symbol_window = Window.partitionBy("symbol").orderBy("stretch")
    lookback_bars = bars_per_chunk + math.ceil(
        math.log(math.ulp(0), max(decay_factors.values()))
    )
    lookback_window = (
        Window.partitionBy("symbol").orderBy("steps").rangeBetween(-lookback_bars, -1)
    )
    history = chunks.withColumns(
        {
            "opening": F.first("opening").over(symbol_window),
            "steps": F.sum("steps").over(symbol_window),
        }
    )
    history = history.withColumns(
        {name: F.collect_list(name).over(lookback_window) for name in spans}
    )
    seeds = history.select(
        "symbol",
        "stretch",
        *(
            F.aggregate(name, "opening", advance_ema).alias(f"{name}_start")
            for name in spans
        ),
    )
    ema_cols = (
        advance_ema(F.col(f"{name}_start"), F.col(name)).alias(name) for name in spans
    )
    return partial_emas.join(seeds, ["symbol", "stretch"]).select(
        "symbol", "window_start", "vwap", *ema_cols
    )


def compute_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute the close per symbol and traded minute, with the log return and ``minutes`` since the day's previous close.

    Flagged price jumps are excluded from the close, so a minute with only jumps has a null close and return.
    """
    closes = ticks.groupBy(
        window_start("event_time", MINUTE).alias("window_start"), "symbol"
    ).agg(
        F.max(F.when(~has_hint(PRICE_JUMP), sortable_trade()))["price"].alias(
            "close_price"
        )
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("window_start")

    def lag_non_null(col: Column) -> Column:
        return F.last(col, ignorenulls=True).over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    close = F.col("close_price")
    minute_index = F.when(close.isNotNull(), window_index("window_start", MINUTE))
    return closes.withColumn("trade_date", utc_date("window_start")).withColumns(
        {
            "log_return": F.log(close / lag_non_null(close)),
            "minutes": minute_index - lag_non_null(minute_index),
        }
    )


def compute_daily_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility (not annualized) and the largest absolute minute return per symbol and day."""
    return (
        compute_minute_returns(ticks)
        .filter(F.isnotnull("close_price"))
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("log_return").alias("return_count"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("realized_volatility"),
            F.max(F.abs("log_return")).alias("max_abs_return"),
        )
    )


def rank_hourly_movers(ticks: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each hour's ``top_n`` gainers and losers, ranked by open-to-close return."""
    price_change = F.col("price_change")
    rank_window = Window.partitionBy("hour_start", "direction").orderBy(
        F.abs(price_change).desc(), "symbol"
    )
    return (
        build_candlesticks(drop_hinted_jumps(ticks), HOUR)
        .withColumnRenamed("window_start", "hour_start")
        .withColumn("price_change", F.col("close_price") / F.col("open_price") - 1)
        .filter(price_change != 0)
        .withColumn("direction", F.when(price_change > 0, "up").otherwise("down"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start",
            "direction",
            "place",
            "symbol",
            "open_price",
            "close_price",
            "price_change",
        )
    )


def compute_venue_shares(ticks: DataFrame) -> DataFrame:
    """Compute each exchange's totals and volume share per symbol and day. A null exchange forms its own group."""
    venue_totals = ticks.groupBy(
        utc_date("event_time").alias("trade_date"), "symbol", "exchange"
    ).agg(
        F.count("*").alias("trade_count"),
        total_volume(),
        F.sum(notional_value()).alias("notional_value"),
        vwap().alias("vwap"),
        total_volume_as_double().alias("weight"),
    )
    daily_volume = F.sum("weight").over(Window.partitionBy("trade_date", "symbol"))
    return venue_totals.withColumn(
        "volume_share", F.try_divide("weight", daily_volume)
    ).drop("weight")


def compute_asset_class_indices(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute an index per asset class and traded minute: 100 times the constituents' mean ratio of price to base price.

    A constituent is included from its first trade, at its last price regardless of age. Each minute close is
    forward-filled over the class's traded minutes until the next close, so nothing is subtracted from a running sum.
    """
    constituents = listings.filter(F.col("base_price") > 0)
    minute = window_start("event_time", MINUTE).alias("window_start")
    closes = (
        drop_hinted_jumps(ticks)
        .groupBy(minute, "symbol")
        .agg(F.max(sortable_trade())["price"].alias("price"))
    )
    closes = materialize(closes.join(constituents, "symbol"))
    class_window = Window.partitionBy("asset_class")
    step_cols = {
        "step": F.row_number().over(class_window.orderBy("window_start")),
        "steps": F.count("*").over(class_window),
    }
    traded_minutes = closes.groupBy("asset_class", "window_start").agg(
        F.count("*").alias("traded_members")
    )
    traded_minutes = materialize(traded_minutes.withColumns(step_cols))

    fill_end_step = F.coalesce(
        F.lead("step").over(Window.partitionBy("symbol").orderBy("step")) - 1, "steps"
    )
    price = F.col("price")
    base_price = F.col("base_price")
    index_levels = (
        closes.join(traded_minutes, ["asset_class", "window_start"])
        .withColumn("stands_until", fill_end_step)
        .withColumn("step", F.explode(F.sequence("step", "stands_until")))
        .groupBy("asset_class", "step")
        .agg(
            F.count("*").alias("member_count"),
            (100 * F.avg(price / base_price)).alias("index_level"),
            F.count_if(price > base_price).alias("above_base"),
            F.count_if(price < base_price).alias("below_base"),
        )
    )
    return traded_minutes.join(index_levels, ["asset_class", "step"]).select(
        "asset_class",
        "window_start",
        "member_count",
        "traded_members",
        "index_level",
        "above_base",
        "below_base",
    )
