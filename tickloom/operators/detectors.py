"""Anomaly detection against per-symbol baselines, for cases where fixed thresholds and hints are insufficient."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    PRICE_JUMP,
    TRADE_ORDER,
    has_hint,
    volume_sum_to_long,
    notional_value,
    relative_spread,
    volume_as_decimal,
)
from tickloom.functions.times import MINUTE, shift, utc_date, window_index
from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from tickloom.scaling.quantiles import exact_percentiles
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds

_TICK_COLUMNS = ("event_id", "symbol", "event_time")


def price_jumps(
    ticks: DataFrame, min_change: float = 0.05, lookback: int = 5
) -> DataFrame:
    """Return ticks priced at least ``min_change`` away from the median of the symbol's previous ``lookback`` ticks.

    Using the median instead of the last price avoids flagging the reversion to normal as a second jump.
    """
    lag_specs = {f"price_{lag}": ("price", -lag) for lag in range(1, lookback + 1)}
    trades = ticks.select(
        "symbol", *TRADE_ORDER, "price", has_hint(PRICE_JUMP).alias("hinted")
    )
    return (
        with_lag_lead(trades, ["symbol"], TRADE_ORDER, lag_specs)
        .filter(F.col(f"price_{lookback}").isNotNull())
        .withColumn(
            "reference_price", F.sort_array(F.array(*lag_specs))[(lookback - 1) // 2]
        )
        .withColumn("price_change", F.col("price") / F.col("reference_price") - 1)
        .filter(F.abs("price_change") >= min_change)
        .select(*_TICK_COLUMNS, "price", "reference_price", "price_change", "hinted")
    )


def detect_volume_outliers(
    ticks: DataFrame, factor: float = 8, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return ticks with at least ``factor`` times the exact median volume for their symbol and day."""
    keys = ["symbol", "day"]
    trades = ticks.select(*_TICK_COLUMNS, "volume", utc_date("event_time").alias("day"))
    medians = Lookup(exact_percentiles(trades, keys, {"median_volume": ("volume", 50)}))
    spikes = medians.join(trades, keys).filter(
        F.col("volume") >= F.try_multiply("median_volume", F.lit(factor))
    )
    return spikes.select(
        *_TICK_COLUMNS,
        "volume",
        "median_volume",
        (F.col("volume") / F.col("median_volume")).alias("volume_ratio"),
        (F.col("volume") >= thresholds.volume).alias("over_fixed_threshold"),
    )


def detect_previous_day_breaches(ticks: DataFrame, percentile: int = 99) -> DataFrame:
    """Find volumes and relative spreads above the exact ``percentile`` of the symbol's previous trading day.

    These thresholds adapt to each symbol and are known before the day begins. Every symbol with an earlier
    trading day is checked; ``previous_day_ticks`` gives the sample size behind its threshold.
    """
    keys = ["symbol", "day"]
    metrics = {
        "volume_spike": F.col("volume").cast("double"),
        "wide_spread": relative_spread(),
    }
    trades = ticks.withColumns({"day": utc_date("event_time"), **metrics}).select(
        *_TICK_COLUMNS, "day", *metrics
    )
    next_day = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    day_counts = (
        trades.groupBy(*keys)
        .agg(F.count("*").alias("previous_day_ticks"))
        .withColumn("applies_on", next_day)
    )
    percentile_specs = {f"{name}_limit": (name, percentile) for name in metrics}
    baselines = exact_percentiles(trades, keys, percentile_specs).join(day_counts, keys)
    limits = Lookup(
        baselines.select(
            "symbol",
            F.col("applies_on").alias("day"),
            "previous_day_ticks",
            *percentile_specs,
        )
    )

    stack_args = (
        arg for name in metrics for arg in (F.lit(name), name, f"{name}_limit")
    )
    unpivot_expr = F.stack(F.lit(len(metrics)), *stack_args).alias(
        "anomaly_type", "observed_value", "threshold"
    )
    observations = limits.join(trades, keys).select(
        *_TICK_COLUMNS, unpivot_expr, "previous_day_ticks"
    )
    return observations.filter(F.col("observed_value") > F.col("threshold"))


def summarize_spike_windows(
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    span: timedelta = MINUTE,
) -> DataFrame:
    """Return each volume spike with the symbol's trade count, volume and VWAP in the ``span`` before and after it.

    A range join would pair every spike with every nearby tick. Instead, time is split into tumbling windows of
    length ``span``, so each range is the tail of one window plus the head of the next. Each spike adds four probe
    rows to the ticks, and each probe reads one running total. Totals are never subtracted, so a very large volume
    just outside the range causes no loss of precision.
    """
    spike_cols = (*_TICK_COLUMNS, "price", "volume")
    metrics = {
        "trades": F.lit(1).cast("bigint"),
        "units": volume_as_decimal(),
        "notional": notional_value(),
    }

    def build_probe(side: str, offset: timedelta, rank: int, part: str) -> Column:
        time = shift("event_time", offset).alias("time")
        return F.struct(
            F.lit(side).alias("side"),
            time,
            F.lit(rank).alias("rank"),
            F.lit(part).alias("part"),
        )

    # Ticks have rank 0, so a probe sorts before (-1) or after (1) the ticks with the same timestamp.
    boundaries = [
        build_probe("before", -span, -1, "tail"),
        build_probe("before", timedelta(0), -1, "head"),
        build_probe("after", timedelta(0), 1, "tail"),
        build_probe("after", span, 1, "head"),
    ]
    probes = ticks.filter(F.col("volume") >= thresholds.volume).select(
        "symbol", F.inline(F.array(*boundaries)), F.struct(*spike_cols).alias("spike")
    )
    # event_id distinguishes identical trades so a skewed timestamp can be split across tasks; it is not shuffled.
    trades = ticks.withColumns(
        {"time": F.col("event_time"), "rank": F.lit(0), **metrics}
    ).select("symbol", "event_id", "time", "rank", *metrics)
    timeline = trades.unionByName(probes, allowMissingColumns=True).withColumn(
        "window", window_index("time", span)
    )
    running_sums = {
        f"{part}_{name}": RunningAggregate(F.sum, F.col(name), onward=part == "tail")
        for part in ("head", "tail")
        for name in metrics
    }
    probe_totals = with_running_aggregates(
        timeline, ["symbol", "window"], ["time", "rank"], running_sums
    ).filter(F.col("rank") != 0)

    def sum_metric(name: str, side: str) -> Column:
        partial_sum = F.when(F.col("part") == "head", F.col(f"head_{name}")).otherwise(
            F.col(f"tail_{name}")
        )
        return F.coalesce(F.sum(F.when(F.col("side") == side, partial_sum)), F.lit(0))

    sides = ("before", "after")
    return probe_totals.groupBy(
        *(F.col("spike")[name].alias(name) for name in spike_cols)
    ).agg(
        *(sum_metric("trades", side).alias(f"trades_{side}") for side in sides),
        *(
            volume_sum_to_long(sum_metric("units", side)).alias(f"volume_{side}")
            for side in sides
        ),
        *(
            F.try_divide(sum_metric("notional", side), sum_metric("units", side)).alias(
                f"vwap_{side}"
            )
            for side in sides
        ),
    )
