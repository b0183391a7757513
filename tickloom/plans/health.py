"""Incrementally update the health table without a full scan of silver or the anomaly table.

Health is rolled up from a small table of hourly per-symbol states, in which only the affected hours are recomputed.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tickloom.functions.times import HOUR, window_start
from tickloom.operators.health import (
    compute_health,
    merge_symbol_states,
    aggregate_symbol_states,
    with_anomaly_counts,
)
from tickloom.storage import updates
from tickloom.storage.partitions import Hours
from tickloom.storage.tables import ANOMALIES, HEALTH, HOUR_STATES, SILVER
from tickloom.storage.warehouse import Warehouse


def rebuild_hour_states(warehouse: Warehouse) -> None:
    """Rebuild the hourly state table from the stored ticks and anomalies."""
    ticks, anomalies = (
        updates.recovered(warehouse, table) for table in (SILVER, ANOMALIES)
    )
    warehouse.replace(HOUR_STATES, _aggregate_hour_states(ticks, anomalies))


def restate_health(
    warehouse: Warehouse, ticks: DataFrame, hours: Hours, clock: datetime | None = None
) -> None:
    """Refresh the health table using the stored anomalies. ``ticks`` must contain every current tick in ``hours``."""
    if not warehouse.is_current(HOUR_STATES):
        rebuild_hour_states(warehouse)
    if hours:
        updates.replace_hours(
            warehouse,
            HOUR_STATES,
            _aggregate_hour_states(ticks, warehouse.read(ANOMALIES, hours)),
            hours,
        )
    warehouse.replace(
        HEALTH,
        compute_health(
            merge_symbol_states(updates.recovered(warehouse, HOUR_STATES)), clock
        ),
    )


def recount_anomalies(warehouse: Warehouse, hours: Hours) -> None:
    """Refresh the anomaly counts in the health table, if it exists, after the anomalies in ``hours`` change."""
    if warehouse.is_current(HOUR_STATES):
        states = updates.recovered(warehouse, HOUR_STATES, hours)
        anomalies = warehouse.read(ANOMALIES, hours)
        updated_states = with_anomaly_counts(
            states, _with_hour_start(anomalies), HOUR_STATES.key
        )
        updates.replace_hours(warehouse, HOUR_STATES, updated_states, hours)
    if warehouse.exists(HEALTH):
        warehouse.replace(
            HEALTH,
            with_anomaly_counts(warehouse.read(HEALTH), warehouse.read(ANOMALIES)),
        )


def _aggregate_hour_states(ticks: DataFrame, anomalies: DataFrame) -> DataFrame:
    return with_anomaly_counts(
        aggregate_symbol_states(_with_hour_start(ticks), keys=HOUR_STATES.key),
        _with_hour_start(anomalies),
        HOUR_STATES.key,
    )


def _with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", window_start("event_time", HOUR))
