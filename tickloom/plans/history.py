"""Corrections and retention for historical data. Silver is updated last, so an interrupted run is safe to retry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import timestamp_or_now, utc_date
from tickloom.operators.kpis import symbol_kpis
from tickloom.operators.tick_audits import audit_listing_coverage
from tickloom.plans.gold import with_computed_time
from tickloom.plans.health import restate_health
from tickloom.plans.incremental import update_gold
from tickloom.scaling.lookup import Lookup
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage import updates
from tickloom.storage.partitions import collect_hours
from tickloom.storage.scratch import materialize_and_measure
from tickloom.storage.tables import ANOMALIES, CORRECTIONS, EXPIRED, KPIS, SILVER
from tickloom.storage.warehouse import Warehouse


def correct_symbols(
    warehouse: Warehouse,
    listings: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> None:
    """Normalize stored symbols that differ from a listed symbol only in case or padding, and update gold.

    Each correction is recorded with the event ID and the old and new symbols.
    """
    silver = updates.recovered(warehouse, SILVER)
    suggestions = audit_listing_coverage(silver, listings).select(
        "symbol", F.col("likely_symbol").alias("new_symbol")
    )
    symbol_mapping = Lookup(suggestions.dropna())
    affected_ticks, metrics = materialize_and_measure(
        symbol_mapping.join(silver, ["symbol"]), hours=collect_hours(SILVER)
    )
    audit_records = affected_ticks.select(
        "event_id", "event_time", F.col("symbol").alias("old_symbol"), "new_symbol"
    )
    updates.append_unseen(warehouse, CORRECTIONS, audit_records, metrics["hours"])

    corrected_ticks = affected_ticks.withColumn("symbol", F.col("new_symbol"))
    update_gold(warehouse, corrected_ticks, affected_ticks, thresholds, clock)
    updates.change(warehouse, SILVER, corrected_ticks, affected_ticks, metrics["hours"])


def get_archive_warehouse(
    warehouse: Warehouse, location: str | None = None
) -> Warehouse:
    """Return the warehouse for expired ticks: a separate database at ``location`` if given, else ``warehouse``."""
    return (
        Warehouse(warehouse.spark, location, f"{warehouse.database}_archive")
        if location
        else warehouse
    )


def expire_ticks(
    warehouse: Warehouse,
    cutoff: datetime,
    archive: Warehouse,
    clock: datetime | None = None,
) -> None:
    """Move ticks older than ``cutoff`` to the archive table unchanged, and remove them from gold.

    Partitions after the cutoff are not rewritten.
    """
    silver = updates.recovered(warehouse, SILVER)
    is_retained = F.col("event_time") >= timestamp_or_now(cutoff)
    candidate_ticks = warehouse.table(SILVER).filter(
        F.col(SILVER.date_column) <= utc_date(timestamp_or_now(cutoff))
    )
    expired_ticks = candidate_ticks.filter(~is_retained).select(*silver.columns)
    (hours,) = expired_ticks.agg(collect_hours(SILVER)).first()
    updates.append_unseen(archive, EXPIRED, expired_ticks, hours)

    ticks, anomalies = (
        updates.recovered(warehouse, table, hours).filter(is_retained)
        for table in (SILVER, ANOMALIES)
    )
    updates.replace_hours(
        warehouse, KPIS, with_computed_time(symbol_kpis(ticks), clock), hours
    )
    updates.replace_hours(warehouse, ANOMALIES, anomalies, hours)
    restate_health(warehouse, ticks, hours, clock)
    updates.replace_hours(warehouse, SILVER, ticks, hours)
