"""Incrementally load a batch of ticks into existing tables without a full rebuild.

Each step derives its changes from the stored data, and writes the table that records the ticks last.
This makes the steps idempotent, so they are safe to rerun after a partial or completed run.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, to_micros, shift
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.kpis import (
    kpi_columns,
    get_kpi_keys,
    symbol_kpis,
    filter_ticks_by_kpi_keys,
    aggregate_window_totals,
)
from tickloom.operators.silver import (
    clean_ticks,
    compute_merge_changes,
    silver_rows,
    filter_new_ticks,
)
from tickloom.plans.gold import rebuild_gold, with_computed_time
from tickloom.plans.health import rebuild_hour_states, restate_health
from tickloom.plans.id_index import add_to_index, find_duplicate_candidates
from tickloom.scaling.lookup import Lookup
from tickloom.schemas import LOADED_TICK_SCHEMA
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage import updates
from tickloom.storage.partitions import collect_hours
from tickloom.storage.scratch import materialize, materialize_and_measure
from tickloom.storage.tables import ANOMALIES, HOUR_STATES, KPIS, LATE_ARRIVALS, SILVER
from tickloom.storage.warehouse import Warehouse


def with_merge_action(df: DataFrame) -> DataFrame:
    """Initialize the ``merge_action`` column, which records the last merge operation applied to each row."""
    return df.withColumn("merge_action", F.lit("kept"))


def merge_into_silver(
    warehouse: Warehouse, batch: DataFrame, clock: datetime | None = None
) -> DataFrame:
    """Upsert a batch into silver, replacing a stored event only if the new ``producer_time`` is strictly earlier.

    Returns the stored table. Reads only partitions with duplicates, and rewrites only those with replaced rows.
    """
    candidates = Lookup(clean_ticks(batch), hours=collect_hours(SILVER))
    existing_matches = find_duplicate_candidates(warehouse, candidates.rows)
    changes = materialize(
        compute_merge_changes(candidates, existing_matches, compare=("producer_time",))
    )
    action = F.when(F.isnull("displaces"), "inserted").otherwise("replaced")
    _apply_silver_changes(
        warehouse, changes.withColumn("merge_action", action), candidates, clock
    )
    return warehouse.read(SILVER)


def add_to_kpis(
    warehouse: Warehouse,
    history: DataFrame,
    batch: DataFrame,
    clock: datetime | None = None,
) -> DataFrame:
    """Merge a batch's new events into the KPI table built from ``history``, and return the table.

    Affected minute windows are recomputed from all their ticks, so the KPIs match a full rebuild.
    Accepted events are appended to the late arrivals table so that later batches take them into account.
    """
    existing_ticks = history.select(*LOADED_TICK_SCHEMA.names)
    if warehouse.exists(LATE_ARRIVALS):
        existing_ticks = existing_ticks.unionByName(
            filter_new_ticks(Lookup(warehouse.read(LATE_ARRIVALS)), history)
        )
    unseen_ticks = filter_new_ticks(Lookup(clean_ticks(batch)), existing_ticks)
    new_ticks, metrics = materialize_and_measure(
        unseen_ticks, hours=collect_hours(LATE_ARRIVALS)
    )

    ticks = _filter_to_affected_minutes(existing_ticks, new_ticks).withColumn(
        "is_new", F.lit(False)
    )
    action = (
        F.when(F.bool_and("is_new"), "inserted")
        .otherwise("updated")
        .alias("merge_action")
    )
    totals = aggregate_window_totals(
        ticks.unionByName(new_ticks.withColumn("is_new", F.lit(True))), MINUTE, action
    )
    kpis = totals.select(*kpi_columns(shift("window_start", MINUTE)), "merge_action")
    updates.upsert(warehouse, KPIS, with_computed_time(kpis, clock))
    updates.append_unseen(warehouse, LATE_ARRIVALS, new_ticks, metrics["hours"])
    return warehouse.read(KPIS)


def apply_incremental_load(
    warehouse: Warehouse,
    batch: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> None:
    """Apply a batch to silver and the three gold tables, with the same result as a full rebuild.

    The first batch after a full rebuild repartitions the tables by hour. Later batches read only the ID index,
    the hourly states, and the ticks in the affected hours.
    """
    if not warehouse.exists(SILVER):
        _partition_tables_by_hour(
            warehouse, silver_rows(clean_ticks(batch), clock), thresholds, clock
        )
        return
    if not warehouse.is_current(HOUR_STATES):
        _partition_tables_by_hour(
            warehouse, updates.recovered(warehouse, SILVER), thresholds, clock
        )
    candidates = Lookup(clean_ticks(batch), hours=collect_hours(SILVER))
    changes = materialize(
        compute_merge_changes(
            candidates, find_duplicate_candidates(warehouse, candidates.rows)
        )
    )
    update_gold(
        warehouse,
        changes.drop("displaces"),
        _get_displaced_keys(changes),
        thresholds,
        clock,
    )
    _apply_silver_changes(warehouse, changes, candidates, clock)


def update_gold(
    warehouse: Warehouse,
    added: DataFrame,
    replaced: DataFrame,
    thresholds: Thresholds,
    clock: datetime | None,
) -> None:
    """Update gold for materialized ticks about to be written to silver, and for the stored rows they replace.

    Incoming event IDs and KPI keys are matched with a key-only shuffle join. Only existing keys may be broadcast.
    """
    affected_ticks = added.select(*replaced.columns).unionByName(replaced)
    affected_keys = Lookup(get_kpi_keys(affected_ticks), hours=collect_hours(KPIS))
    hours = affected_keys.measures["hours"]

    incoming_ticks = added.select(*LOADED_TICK_SCHEMA.names)
    existing_ticks = warehouse.read(SILVER, hours).select(*LOADED_TICK_SCHEMA.names)
    retained_ticks = Lookup(replaced.select("event_id")).not_matching(
        existing_ticks, ["event_id"]
    )
    matched_keys = Lookup(
        affected_keys.matching_by_shuffle(get_kpi_keys(existing_ticks), KPIS.key)
    )
    kpis = materialize(
        with_computed_time(
            symbol_kpis(
                filter_ticks_by_kpi_keys(retained_ticks, matched_keys).union(
                    incoming_ticks
                )
            ),
            clock,
        )
    )
    stale_kpis = affected_keys.matching_by_shuffle(
        updates.recovered(warehouse, KPIS, hours), KPIS.key
    )
    updates.change(warehouse, KPIS, kpis, stale_kpis, hours)

    # An interrupted run may have written anomalies for any incoming tick, not just those that replace a stored row.
    event_ids = added.select("event_id").hint("merge")
    stale_anomalies = updates.recovered(warehouse, ANOMALIES, hours).join(
        event_ids, "event_id", "left_semi"
    )
    updates.change(
        warehouse,
        ANOMALIES,
        with_computed_time(detect_anomalies(added, thresholds), clock),
        stale_anomalies,
        hours,
    )
    restate_health(warehouse, retained_ticks.union(incoming_ticks), hours, clock)


def _partition_tables_by_hour(
    warehouse: Warehouse,
    silver: DataFrame,
    thresholds: Thresholds,
    clock: datetime | None,
) -> None:
    rebuild_gold(
        warehouse,
        warehouse.replace(SILVER, silver, hourly=True),
        thresholds,
        clock,
        hourly=True,
    )
    rebuild_hour_states(warehouse)


def _apply_silver_changes(
    warehouse: Warehouse, changes: DataFrame, candidates: Lookup, clock: datetime | None
) -> None:
    add_to_index(warehouse, changes)
    updates.change(
        warehouse,
        SILVER,
        silver_rows(changes, clock),
        _get_displaced_keys(changes),
        candidates.measures["hours"],
    )


def _get_displaced_keys(changes: DataFrame) -> DataFrame:
    return changes.filter(F.isnotnull("displaces")).select("displaces.*")


def _filter_to_affected_minutes(ticks: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Return the ticks that share a KPI key with ``new_ticks``. A literal time range filter enables file skipping."""
    start_micros = F.unix_micros("window_start")
    affected_keys = Lookup(
        get_kpi_keys(new_ticks),
        start=F.min(start_micros),
        end=F.max(start_micros) + to_micros(MINUTE),
    )
    start, end = (
        F.timestamp_micros(F.lit(bound).cast("bigint"))
        for bound in affected_keys.measures.values()
    )
    return filter_ticks_by_kpi_keys(
        ticks.filter(F.col("event_time").between(start, end)), affected_keys
    )
