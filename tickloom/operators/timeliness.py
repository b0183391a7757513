"""Measure tick latency by pipeline stage and the late data that different watermark delays would drop."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    delay_seconds,
    volume_sum_to_long,
    volume_as_decimal,
)
from tickloom.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_micros,
    micros_between,
    shift,
    window_start,
)
from tickloom.scaling.ordered import RunningAggregate, with_running_aggregates
from tickloom.scaling.quantiles import exact_percentiles
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage.scratch import materialize

ALLOWED_LATENESS_SECONDS = (0, 30, 60, 120, 300, 3600)


def compute_late_data_losses(
    ticks: DataFrame, allowances: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Report the late ticks, late volume and affected minute windows for each allowed lateness in seconds.

    A tick is late if the watermark had already closed its minute window, meaning the window ended at least
    the allowed lateness before the maximum event time of all earlier batches.
    """
    batch_totals = materialize(
        ticks.groupBy(
            "ingestion_time",
            window_start("event_time", MINUTE).alias("minute"),
            "symbol",
        ).agg(
            F.count("*").alias("ticks"),
            F.sum(volume_as_decimal()).alias("volume"),
            F.max("event_time").alias("newest"),
        )
    )
    # Within a batch, preceding rows belong to the same or earlier minutes, so they cannot close the current window.
    order_cols = ["ingestion_time", "minute", "symbol"]
    running_max = with_running_aggregates(
        batch_totals,
        [],
        order_cols,
        {"front": RunningAggregate(F.max, F.col("newest"))},
    )
    lateness_us = micros_between(shift("minute", MINUTE), "front")

    late_totals = [
        F.sum(F.when(lateness_us >= seconds * to_micros(SECOND), F.col(metric))).alias(
            f"{metric}_{index}"
        )
        for index, seconds in enumerate(allowances)
        for metric in ("ticks", "volume")
    ]
    window_totals = running_max.groupBy("symbol", "minute").agg(
        F.sum("ticks").alias("ticks"), *late_totals
    )
    report_structs = [
        F.struct(
            F.lit(seconds).alias("allowed_seconds"),
            F.coalesce(F.sum("ticks"), F.lit(0)).alias("total_ticks"),
            F.coalesce(F.sum(f"ticks_{index}"), F.lit(0)).alias("late_ticks"),
            volume_sum_to_long(F.sum(f"volume_{index}")).alias("late_volume"),
            F.count(f"ticks_{index}").alias("affected_windows"),
        )
        for index, seconds in enumerate(allowances)
    ]
    return window_totals.agg(F.array(*report_structs).alias("report")).select(
        F.inline("report")
    )


def compute_lag_by_stage(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute exact percentiles of producer lag and ingestion lag, in microseconds, per source and ingestion hour."""
    group_keys = ["source_type", "ingestion_hour"]
    lags = ticks.select(
        "source_type",
        window_start("ingestion_time", HOUR).alias("ingestion_hour"),
        micros_between("event_time", "producer_time").alias("producer_lag"),
        micros_between("producer_time", "ingestion_time").alias("load_lag"),
        (delay_seconds() >= thresholds.delay_seconds).alias("delayed"),
    )
    sent_late = F.col("producer_lag") >= thresholds.delay_seconds * to_micros(SECOND)
    counts = lags.groupBy(*group_keys).agg(
        F.count("*").alias("tick_count"),
        F.count("producer_lag").alias("timed_count"),
        F.count_if("delayed").alias("delayed_ticks"),
        F.count_if(F.col("delayed") & sent_late).alias("delayed_at_source"),
    )
    percentile_specs = {
        f"{lag}_p{pct}": (lag, pct)
        for lag in ("producer_lag", "load_lag")
        for pct in (50, 95)
    }
    return counts.join(
        exact_percentiles(lags, group_keys, percentile_specs), group_keys, "left"
    ).select(
        *group_keys,
        "tick_count",
        "timed_count",
        *percentile_specs,
        "delayed_ticks",
        "delayed_at_source",
    )
