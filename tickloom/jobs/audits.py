"""Audits of feed completeness, consistency and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.times import MINUTE
from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    ARCHIVE_OPEN,
    read_broker_records,
    listings,
    read_new_delivery,
    read_raw_messages,
    read_tick_files,
    read_tick_history,
)
from tickloom.operators import feed_audits, sketches, tick_audits, timeliness
from tickloom.operators.health import compute_health_history
from tickloom.settings import SCRATCH_SITE, Site
from tickloom.storage.tables import DAILY_ID_SKETCHES
from tickloom.storage.warehouse import Warehouse


def layer_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Count rejected, duplicate and retained bronze messages per hour.

    The three counts sum to the hourly total, which explains why silver has fewer rows than bronze.
    """
    return feed_audits.reconcile_layers(read_raw_messages(spark, archive))


def duplicate_event_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate events in the new delivery and report whether they conflict.

    Duplicates conflict if their values differ or if only some carry the price jump hint.
    """
    return feed_audits.find_duplicate_events(read_new_delivery(spark, archive))


def schema_drift_report(spark: SparkSession, archive: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, and when each was first seen.

    Returns one row per field and JSON type, exposing new fields and type changes such as number to string.
    """
    return feed_audits.profile_json_fields(read_raw_messages(spark, archive))


def source_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile the Kafka feed against the file feed, event by event.

    Run this before switching sources to see which events would be lost or changed.
    """
    return feed_audits.reconcile_sources(
        read_broker_records(spark, archive), read_tick_files(spark, archive)
    )


def kafka_partition_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report offset gaps and skew for each Kafka partition.

    A missing offset is a record the consumer never received; a large share of records indicates a hot partition.
    """
    return feed_audits.audit_partitions(read_broker_records(spark, archive))


def tick_file_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count valid and malformed lines per landed file, and flag truncated or duplicate files.

    This distinguishes interrupted and repeated uploads from errors in the tick data itself.
    """
    return feed_audits.audit_files(read_tick_files(spark, archive))


def sequence_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find ranges of missing sequence numbers, which indicate lost ticks.

    Returns one row per symbol and gap, with the surrounding tick timestamps for searching the producer's logs.
    """
    return tick_audits.find_sequence_gaps(read_tick_history(spark, archive))


def symbol_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Find listed symbols with no trades, and traded symbols that are unlisted or misspelled.

    An unlisted symbol that differs from a listed one only in case or padding is reported with that match.
    """
    return tick_audits.audit_listing_coverage(
        read_tick_history(spark, archive), listings(spark, archive)
    )


def quote_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Report missing, crossed and otherwise suspect quotes per symbol and exchange.

    The quality checks do not validate quotes, so these ticks reach silver and distort its spreads.
    """
    return tick_audits.audit_quote_quality(read_tick_history(spark, archive))


def lateness_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count the ticks that each allowed lateness setting would drop.

    Use this to choose how long a one-minute window stays open before its results are finalized.
    """
    return timeliness.compute_late_data_losses(read_tick_history(spark, archive))


def latency_breakdown(spark: SparkSession, archive: str) -> DataFrame:
    """Split latency into producer lag and ingestion lag, per source and hour.

    Shows whether delay alerts come from late producers or slow ingestion. Percentiles are exact.
    """
    return timeliness.compute_lag_by_stage(read_tick_history(spark, archive))


def freshness_history(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct point-in-time snapshots of the health dashboard at 15-minute intervals.

    Each snapshot uses only the ticks ingested by then, so outages stay visible even if the ticks arrived later.
    """
    interval = 15 * MINUTE
    return compute_health_history(
        read_tick_history(spark, archive),
        ARCHIVE_OPEN + interval,
        ARCHIVE_CLOSE,
        interval,
    )


def approx_distinct_events(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Store daily event ID sketches and use them to estimate distinct events per day and overall.

    Sketches are mergeable, so any date range can be checked for duplicates without rescanning the messages.
    """
    daily_sketches = sketches.build_daily_id_sketches(read_raw_messages(spark, archive))
    return sketches.estimate_distinct_events(
        Warehouse.at(spark, site).replace(DAILY_ID_SKETCHES, daily_sketches)
    )


def approx_delay_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate median and tail latency per symbol and source.

    Requires only a single pass, so it is cheap to run for service-level monitoring.
    """
    return sketches.estimate_delay_quantiles(read_tick_history(spark, archive))


def approx_hot_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Find message keys that account for at least two percent of Kafka traffic.

    Hot keys overload their partitions. Memory usage is independent of key cardinality.
    """
    return sketches.find_hot_keys(read_broker_records(spark, archive))
