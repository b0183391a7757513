"""Streaming jobs that update individual gold tables from cleaned ticks.

By default, ticks are counted however late they arrive, so state holds a row per symbol and window. To bound it, set
``horizon`` as a watermark delay: windows that far behind the latest event time are evicted and no longer updated.
Aggregations emit full values rather than deltas, so batch writes are idempotent.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import to_interval_string
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.health import compute_health, aggregate_symbol_states
from tickloom.operators.kpis import (
    explode_sliding_windows,
    aggregate_minute_turnover,
    aggregate_sliding_kpis,
    symbol_kpis,
)
from tickloom.scaling.lookup import Lookup
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage import updates
from tickloom.storage.partitions import collect_hours
from tickloom.storage.tables import (
    ANOMALIES,
    HEALTH,
    KPIS,
    MINUTE_TURNOVER,
    SLIDING_VWAP,
)
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.runner import build_foreach_batch_writer


def live_kpis(
    warehouse: Warehouse, ticks: DataFrame, horizon: timedelta | None = None
) -> DataStreamWriter:
    """Upsert the minute windows changed by each batch into the KPI table."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates.upsert(warehouse, KPIS, batch_df)

    return build_foreach_batch_writer(
        symbol_kpis(_with_optional_watermark(ticks, horizon)),
        warehouse,
        KPIS.name,
        "update",
        process_batch,
    )


def live_sliding_vwap(
    warehouse: Warehouse, ticks: DataFrame, horizon: timedelta | None = None
) -> DataStreamWriter:
    """Upsert the five-minute windows (one-minute slide) changed by each batch.

    Each tick is aggregated once, into its minute. Affected windows are then recomputed from the stored minute totals.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_minutes = Lookup(batch_df, hours=collect_hours(MINUTE_TURNOVER))
        updates.upsert(warehouse, MINUTE_TURNOVER, changed_minutes.rows)
        hours_to_read = {
            hour + offset
            for hour in changed_minutes.measures["hours"]
            for offset in (-1, 0, 1)
        }
        affected_windows = Lookup(
            explode_sliding_windows(changed_minutes.rows)
            .select(*SLIDING_VWAP.key)
            .distinct()
        )
        turnover_df = affected_windows.matching(
            explode_sliding_windows(warehouse.read(MINUTE_TURNOVER, hours_to_read)),
            SLIDING_VWAP.key,
        )
        updates.upsert(warehouse, SLIDING_VWAP, aggregate_sliding_kpis(turnover_df))

    return build_foreach_batch_writer(
        aggregate_minute_turnover(_with_optional_watermark(ticks, horizon)),
        warehouse,
        SLIDING_VWAP.name,
        "update",
        process_batch,
    )


def live_anomalies(
    warehouse: Warehouse, ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataStreamWriter:
    """Append each anomaly exactly once. The query is stateless and needs no shuffle."""
    return warehouse.stream_into(ANOMALIES, detect_anomalies(ticks, thresholds))


def live_health(
    warehouse: Warehouse,
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Replace the health table after each batch. All symbols are re-evaluated because inactive ones become stale."""

    def process_batch(states_df: DataFrame, _: int) -> None:
        warehouse.replace(HEALTH, compute_health(states_df, clock))

    return build_foreach_batch_writer(
        aggregate_symbol_states(ticks, thresholds),
        warehouse,
        HEALTH.name,
        "complete",
        process_batch,
    )


def _with_optional_watermark(ticks: DataFrame, horizon: timedelta | None) -> DataFrame:
    return (
        ticks
        if horizon is None
        else ticks.withWatermark("event_time", to_interval_string(horizon))
    )
