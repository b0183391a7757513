"""Detect activity gaps in which a symbol has no ticks for longer than the staleness threshold.

Such a gap cannot fit inside a window of the threshold's length, so only the first and last tick of each window
are needed. Each symbol and day reduces to one row with at most 288 windows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, timestamp_or_now, shift, window_start
from tickloom.operators.health import STALE_AFTER, is_stale

_WINDOW_COLUMNS = ("window_start", "first_event_time", "last_event_time")


def aggregate_active_windows(ticks: DataFrame) -> DataFrame:
    """Return the first and last event time per symbol and window, with its ``day_start``. Supports streaming input."""
    bounds = [
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    ]
    windows = ticks.groupBy(
        "symbol", window_start("event_time", STALE_AFTER).alias("window_start")
    ).agg(*bounds)
    return windows.withColumn("day_start", window_start("window_start", DAY))


def aggregate_active_days(windows: DataFrame) -> DataFrame:
    """Return one row per symbol and day with its first event time (``opens``) and ``windows``, merging duplicates."""
    merged_windows = windows.groupBy("symbol", "day_start", "window_start").agg(
        F.min("first_event_time").alias("first_event_time"),
        F.max("last_event_time").alias("last_event_time"),
    )
    sorted_windows = F.sort_array(F.collect_list(F.struct(*_WINDOW_COLUMNS))).alias(
        "windows"
    )
    return merged_windows.groupBy("symbol", "day_start").agg(
        F.min("first_event_time").alias("opens"), sorted_windows
    )


def explode_active_windows(days: DataFrame) -> DataFrame:
    """Explode the output of ``aggregate_active_days`` back into one row per symbol and window."""
    return days.select("symbol", "day_start", F.inline("windows"))


def with_next_day_open(days: DataFrame) -> DataFrame:
    """Add ``next_day_opens`` to the output of ``aggregate_active_days``; null on a symbol's last active day."""
    return days.withColumn(
        "next_day_opens",
        F.lead("opens").over(Window.partitionBy("symbol").orderBy("day_start")),
    )


def find_activity_gaps(days: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Find gaps starting on days from ``with_next_day_open``. ``resumed_time`` is null for a gap ongoing at ``clock``."""

    def build_gap(window: Column, index: Column) -> Column:
        resumed_time = F.coalesce(
            F.get("windows", index + 1)["first_event_time"], "next_day_opens"
        )
        return F.struct(
            window["last_event_time"].alias("last_event_time"),
            resumed_time.alias("resumed_time"),
        )

    gaps = days.select("symbol", F.inline(F.transform("windows", build_gap)))
    stale_gaps = gaps.filter(
        is_stale("last_event_time", F.coalesce("resumed_time", timestamp_or_now(clock)))
    )
    stale_from = shift("last_event_time", STALE_AFTER).alias("stale_from")
    return stale_gaps.select("symbol", "last_event_time", stale_from, "resumed_time")
