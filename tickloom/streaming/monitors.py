"""Feed monitoring: activity gap detection and reconciliation of the Kafka and file sources."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import DAY, utc_date, window_start
from tickloom.operators.feed_audits import match_sources
from tickloom.operators.silences import (
    aggregate_active_days,
    aggregate_active_windows,
    find_activity_gaps,
    explode_active_windows,
    with_next_day_open,
)
from tickloom.scaling.lookup import Lookup
from tickloom.storage import updates
from tickloom.storage.partitions import collect_hours, expand_to_full_days
from tickloom.storage.scratch import materialize, materialize_and_measure
from tickloom.storage.tables import ACTIVE_DAYS, ACTIVITY_GAPS, SOURCE_MATCHES
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.runner import build_foreach_batch_writer


def live_silences(
    warehouse: Warehouse, ticks: DataFrame, clock: datetime | None = None
) -> DataStreamWriter:
    """Maintain the activity gaps table as late ticks shorten, split or remove gaps.

    State holds each symbol's first and last tick per five-minute window, and each batch emits only changed windows.
    Gaps are recomputed for each symbol's affected days, and only gaps that differ are written.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        changed_windows = Lookup(batch_df, hours=collect_hours(ACTIVE_DAYS))
        _upsert_activity(warehouse, changed_windows)
        _update_silent_periods(
            warehouse,
            _get_days_to_recompute(warehouse.read(ACTIVE_DAYS), changed_windows.rows),
            clock,
        )

    return build_foreach_batch_writer(
        aggregate_active_windows(ticks),
        warehouse,
        ACTIVITY_GAPS.name,
        "update",
        process_batch,
    )


def build_source_match_stream(
    warehouse: Warehouse, kafka_df: DataFrame, files_df: DataFrame
) -> DataStreamWriter:
    """Maintain the table of events seen in both sources, regardless of the delay between their arrivals."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        _upsert_matches(warehouse, batch_df)

    return build_foreach_batch_writer(
        match_sources(kafka_df, files_df),
        warehouse,
        SOURCE_MATCHES.name,
        "update",
        process_batch,
    )


def _upsert_activity(warehouse: Warehouse, changed_windows: Lookup) -> None:
    windows_df = changed_windows.rows
    if warehouse.exists(ACTIVE_DAYS):
        existing_df = updates.recovered(
            warehouse, ACTIVE_DAYS, changed_windows.measures["hours"]
        )
        windows_df = windows_df.unionByName(
            explode_active_windows(
                changed_windows.matching(existing_df, ACTIVE_DAYS.key)
            )
        )
    updates.upsert(warehouse, ACTIVE_DAYS, aggregate_active_days(windows_df))


def _get_days_to_recompute(days_df: DataFrame, changed_df: DataFrame) -> Lookup:
    """Return each symbol's changed days, days whose last gap ends in one, and its last day, which depends on the clock."""
    join_keys = list(ACTIVE_DAYS.key)
    flagged_df = days_df.join(
        changed_df.select(*join_keys, F.lit(True).alias("changed")).distinct(),
        join_keys,
        "left",
    )
    next_changed = F.lead("changed", default=True).over(
        Window.partitionBy("symbol").orderBy("day_start")
    )
    affected_df = (
        with_next_day_open(flagged_df)
        .withColumn("due", F.col("changed") | next_changed)
        .filter("due")
    )
    return Lookup(
        affected_df.select(*join_keys, "next_day_opens"),
        hours=collect_hours(ACTIVE_DAYS),
    )


def _update_silent_periods(
    warehouse: Warehouse, affected_days: Lookup, clock: datetime | None
) -> None:
    activity_df = affected_days.join(
        warehouse.read(ACTIVE_DAYS, affected_days.measures["hours"]), ACTIVE_DAYS.key
    )
    gaps_df = materialize(find_activity_gaps(activity_df, clock))
    if not warehouse.exists(ACTIVITY_GAPS):
        warehouse.replace(ACTIVITY_GAPS, gaps_df, hourly=True)
        return
    candidates_df = updates.recovered(
        warehouse, ACTIVITY_GAPS, expand_to_full_days(affected_days.measures["hours"])
    )
    keyed_df = candidates_df.withColumn(
        "day_start", window_start("last_event_time", DAY)
    )
    existing_df = affected_days.matching(keyed_df, ACTIVE_DAYS.key).select(
        *gaps_df.columns
    )
    inserts_df, metrics = materialize_and_measure(
        gaps_df.subtract(existing_df), hours=collect_hours(ACTIVITY_GAPS)
    )
    updates.change(
        warehouse,
        ACTIVITY_GAPS,
        inserts_df,
        existing_df.subtract(gaps_df),
        metrics["hours"],
    )


def _upsert_matches(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Upsert source matches. An hourly partition is rewritten only if an earlier duplicate changes one of its rows."""
    # An earlier duplicate moves a match back in time, so its existing row is dated between its first and last duplicates.
    min_date = F.min(utc_date("first_kafka_time"))
    max_date = F.max(utc_date("last_kafka_time"))
    batch_df, date_range = materialize_and_measure(
        batch_df, first=min_date.cast("string"), last=max_date.cast("string")
    )
    matches_df = batch_df.drop("last_kafka_time")
    if not warehouse.exists(SOURCE_MATCHES):
        warehouse.replace(SOURCE_MATCHES, matches_df, hourly=True)
        return

    updates.recovered(warehouse, SOURCE_MATCHES)
    in_date_range = F.col(SOURCE_MATCHES.date_column).between(
        date_range["first"], date_range["last"]
    )
    existing_df = (
        warehouse.table(SOURCE_MATCHES)
        .filter(in_date_range)
        .select("event_id", F.struct(*matches_df.columns).alias("old"))
    )
    diff_df = matches_df.join(existing_df, "event_id", "left").filter(
        ~F.col("old").eqNullSafe(F.struct(*matches_df.columns))
    )
    changes_df, metrics = materialize_and_measure(
        diff_df, hours=collect_hours(SOURCE_MATCHES)
    )
    outdated_df = changes_df.filter(F.isnotnull("old")).select("old.*")
    updates.change(
        warehouse, SOURCE_MATCHES, changes_df.drop("old"), outdated_df, metrics["hours"]
    )
