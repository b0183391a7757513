"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of data volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import delay_seconds, relative_spread
from tickloom.functions.times import utc_date
from tickloom.operators.parsing import with_tick_fields

# 2**15 HyperLogLog registers give a standard error of 0.6 percent.
_REGISTER_BITS = 15

# The quantile sketch's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def build_daily_id_sketches(bronze: DataFrame) -> DataFrame:
    """Count messages with an event ID and build a HyperLogLog sketch of the IDs per ingestion date."""
    messages_with_id = with_tick_fields(bronze, fields=["event_id"]).filter(
        F.col("event_id").isNotNull()
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("event_id"), _REGISTER_BITS)
    return messages_with_id.groupBy(
        utc_date("ingestion_time").alias("ingestion_date")
    ).agg(F.count("*").alias("messages"), sketch.alias("id_sketch"))


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Return message counts and estimated distinct events per day and for ``all`` days. Filter the input for a range."""
    daily = sketches.select(
        F.col("ingestion_date").cast("string").alias("period"),
        "messages",
        F.hll_sketch_estimate("id_sketch").alias("approx_events"),
    )
    overall = sketches.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("id_sketch")).alias("approx_events"),
    )
    return daily.unionByName(overall)


def estimate_delay_quantiles(ticks: DataFrame) -> DataFrame:
    """Compute the approximate p50, p95 and p99 delay and the exact maximum per symbol and source."""
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        delay_seconds(), [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    return ticks.groupBy("symbol", "source_type").agg(
        F.count("*").alias("tick_count"),
        *(
            estimates[index].alias(f"delay_p{pct}")
            for index, pct in enumerate(percentiles)
        ),
        F.max(delay_seconds()).alias("max_delay"),
    )


def propose_thresholds(ticks: DataFrame, alert_rate: float = 0.01) -> DataFrame:
    """Estimate per-symbol volume and relative spread thresholds that about ``alert_rate`` of the ticks reach."""
    return ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"),
        F.count(relative_spread()).alias("quote_count"),
        F.percentile_approx("volume", 1 - alert_rate, _RANK_ACCURACY).alias(
            "volume_threshold"
        ),
        F.percentile_approx(relative_spread(), 1 - alert_rate, _RANK_ACCURACY).alias(
            "spread_threshold"
        ),
    )


def find_hot_keys(
    records: DataFrame, min_share: float = 0.02, error: float = 0.002
) -> DataFrame:
    """Return every message key with at least ``min_share`` of all records, and none below ``min_share - 2 * error``.

    Uses a single-pass frequent-items sketch whose count error is at most ``error`` times the total record count.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("the error must be positive and less than half the share")
    # The sketch's error bound is 3.5 / sketch_size of the total record count.
    sketch_size = math.ceil(4 / error)
    k = math.ceil(1 / (min_share - 2 * error)) + 1
    top_k = F.call_function(
        "approx_top_k",
        F.col("kafka_key").cast("string"),
        F.lit(k),
        F.lit(max(sketch_size, k)),
    )
    counts = records.agg(
        top_k.alias("top"), F.count("*").alias("total_records")
    ).select(F.inline("top"), "total_records")
    hot_keys = counts.filter(
        F.col("item").isNotNull()
        & (F.col("count") >= (min_share - error) * F.col("total_records"))
    )
    return hot_keys.toDF("message_key", "approx_records", "total_records")
