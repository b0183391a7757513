"""Finalized, append-only minute KPIs for consumers that cannot handle updates.

A window closes when the maximum event time ingested (the ``front`` column) reaches its end plus the allowed
lateness. Spark's watermark follows the same rule, but silently drops late ticks and advances only between batches.
This watermark advances with each ingestion timestamp, so a backlog processed in one batch gives the same result as
a live run, and late ticks are retained. Every tick is in exactly one of three tables: final, open or quarantined.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import MINUTE, to_micros, shift, window_start
from tickloom.operators.kpis import (
    WINDOW_KEY,
    kpi_columns,
    rollup_aggregates,
    aggregate_window_totals,
)
from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import RunningAggregate, with_running_aggregates
from tickloom.storage import updates
from tickloom.storage.partitions import collect_hours
from tickloom.storage.scratch import materialize_and_measure
from tickloom.storage.tables import FINAL_KPIS, OPEN_MINUTES, QUARANTINE
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.runner import build_foreach_batch_writer

ALLOWED_LATENESS = 2 * MINUTE

_INGESTION_WINDOW_KEY = ("ingestion_time", "window_start")


def final_kpis(
    warehouse: Warehouse, ticks: DataFrame, allowance: timedelta = ALLOWED_LATENESS
) -> DataStreamWriter:
    """Append each minute's KPIs when its window closes, and quarantine ticks that arrive later."""
    if allowance < timedelta(0):
        raise ValueError("the allowed lateness cannot be negative")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _finalize_minute_windows(warehouse, batch_df, batch_id, allowance)

    return build_foreach_batch_writer(
        ticks, warehouse, FINAL_KPIS.name, "append", process_batch
    )


def _finalize_minute_windows(
    warehouse: Warehouse, batch_df: DataFrame, batch_id: int, allowance: timedelta
) -> None:
    """Process one micro-batch. Open windows are written last and record ``batch_id``, so retries are idempotent."""
    open_df = warehouse.read(OPEN_MINUTES) if warehouse.exists(OPEN_MINUTES) else None
    # The latest window is never closed, so the maximum event time can always be restored from the open windows.
    last_batch_id, max_event_micros = (
        (None, None)
        if open_df is None
        else open_df.agg(F.max("batch"), F.max("front")).first()
    )
    if last_batch_id is not None and last_batch_id >= batch_id:
        return

    ticks = batch_df.withColumn("window_start", window_start("event_time", MINUTE))
    late_keys, max_event_micros = _advance_watermark(ticks, max_event_micros, allowance)
    late_df = late_keys.matching(ticks, _INGESTION_WINDOW_KEY).drop("window_start")
    updates.append_unseen(warehouse, QUARANTINE, late_df, late_keys.measures["hours"])

    totals_df = aggregate_window_totals(
        late_keys.not_matching(ticks, _INGESTION_WINDOW_KEY)
    )
    if open_df is not None:
        totals_df = (
            totals_df.unionByName(open_df.drop("batch", "front"))
            .groupBy(*WINDOW_KEY)
            .agg(*rollup_aggregates())
        )
    totals_df, metrics = materialize_and_measure(
        totals_df, hours=collect_hours(FINAL_KPIS)
    )
    windows_df = totals_df.withColumns(
        {"front": _as_long(max_event_micros), "batch": _as_long(batch_id)}
    )
    final_df = windows_df.filter(_is_window_closed(allowance)).select(
        *kpi_columns(shift("window_start", MINUTE))
    )
    updates.append_unseen(warehouse, FINAL_KPIS, final_df, metrics["hours"])
    warehouse.replace(OPEN_MINUTES, windows_df.filter(~_is_window_closed(allowance)))


def _advance_watermark(
    ticks: DataFrame, max_event_micros: int | None, allowance: timedelta
) -> tuple[Lookup, int | None]:
    """Return the late (ingestion time, window start) keys and the new maximum event time in epoch microseconds."""
    # Cap event time at ingestion time so a future-dated tick cannot close windows early.
    max_event_expr = F.greatest(
        F.max(F.unix_micros(F.least("event_time", "ingestion_time"))),
        _as_long(max_event_micros),
    )
    ingestion_windows_df, metrics = materialize_and_measure(
        ticks.groupBy(*_INGESTION_WINDOW_KEY).agg(max_event_expr.alias("reached")),
        front=F.max("reached"),
    )
    # Within one ingestion time, the running maximum covers only this window and earlier ones, which cannot close it.
    running_max_df = with_running_aggregates(
        ingestion_windows_df,
        [],
        _INGESTION_WINDOW_KEY,
        {"front": RunningAggregate(F.max, F.col("reached"))},
    )
    return (
        Lookup(
            running_max_df.filter(_is_window_closed(allowance)),
            hours=collect_hours(FINAL_KPIS),
        ),
        metrics["front"],
    )


def _is_window_closed(allowance: timedelta) -> Column:
    return F.unix_micros("window_start") + to_micros(MINUTE + allowance) <= F.col(
        "front"
    )


def _as_long(value: int | None) -> Column:
    return F.lit(value).cast("bigint")
