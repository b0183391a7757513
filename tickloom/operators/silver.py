"""Silver layer transformations: validate, deduplicate and enrich parsed ticks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    delay_seconds,
    is_valid,
    mid_price,
    notional_value,
    spread,
)
from tickloom.functions.times import timestamp_or_now
from tickloom.scaling.lookup import Lookup
from tickloom.schemas import LOADED_TICK_SCHEMA

# Deduplication keeps the first record by these columns, ascending with nulls last. The original is sent first and is
# the only record guaranteed to have the correct anomaly hint. The other columns are deterministic tie-breakers.
_ARRIVAL_ORDER = ("producer_time", "ingestion_time", "kafka_offset")
DEDUP_ORDER = (
    *_ARRIVAL_ORDER,
    *(
        name
        for name in LOADED_TICK_SCHEMA.names
        if name not in (*_ARRIVAL_ORDER, "event_id")
    ),
)


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that have an event ID, symbol and event time, and a positive price and volume."""
    return ticks.filter(is_valid())


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Keep one tick per event. Spark also applies the rank limit before the shuffle, so duplicates do not cause skew."""
    dedup_window = Window.partitionBy("event_id").orderBy(
        *map(F.asc_nulls_last, DEDUP_ORDER)
    )
    return (
        ticks.withColumn("_copy", F.row_number().over(dedup_window))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Return the first valid record per event. Validation runs first so an invalid duplicate cannot mask a valid one."""
    return deduplicate_ticks(filter_valid_ticks(ticks))


def with_derived_metrics(ticks: DataFrame) -> DataFrame:
    """Add spread, mid price, notional value and delay."""
    return ticks.withColumns(
        {
            "spread": spread(),
            "mid_price": mid_price(),
            "notional_value": notional_value(),
            "event_delay_seconds": delay_seconds(),
        }
    )


def silver_rows(cleaned_ticks: DataFrame, clock: datetime | None = None) -> DataFrame:
    """Convert cleaned ticks to the silver table schema."""
    return with_derived_metrics(cleaned_ticks).withColumn(
        "silver_processed_time", timestamp_or_now(clock)
    )


def filter_new_ticks(candidates: Lookup, target: DataFrame) -> DataFrame:
    """Return candidates whose event ID is not in ``target``. Only the ID column of ``target`` is read."""
    return candidates.rows.join(
        candidates.matching(target.select("event_id"), ["event_id"]),
        "event_id",
        "left_anti",
    )


def compute_merge_changes(
    candidates: Lookup, target: DataFrame, compare: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Return the candidates to upsert. ``displaces`` holds the replaced row's ID, symbol and time, or null for inserts.

    Candidates must be unique per event. A candidate replaces the existing row if it sorts strictly earlier by the
    ``compare`` columns. ``target`` may be shuffled, so filter a large table to the possible matches first.
    """
    replaced_key = F.struct("event_id", "symbol", "event_time").alias("displaces")
    existing = target.select(
        "event_id", replaced_key, _nulls_last_sort_key(compare).alias("_rival")
    )
    joined = candidates.rows.join(existing, "event_id", "left")
    return joined.filter(
        F.isnull("displaces") | (_nulls_last_sort_key(compare) < F.col("_rival"))
    ).drop("_rival")


def _nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by ``columns``, ascending with nulls last."""
    return F.struct(
        *(
            field
            for name in columns
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        )
    )
