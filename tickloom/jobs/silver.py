"""Jobs that parse raw messages and build and update the silver tick table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.common import read_new_delivery, read_raw_messages, read_tick_history
from tickloom.operators import parsing, rejects
from tickloom.operators.summaries import summarize_silver, symbol_counts
from tickloom.plans.incremental import merge_into_silver, with_merge_action
from tickloom.plans.silver import rebuild_silver, split_rejects
from tickloom.settings import SCRATCH_SITE, Site
from tickloom.storage.tables import SILVER
from tickloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def tick_parse(spark: SparkSession, archive: str) -> DataFrame:
    """Parse raw messages into typed tick columns, with nulls for unparseable values.

    Returns one row per message, without validation or deduplication.
    """
    return parsing.parse_ticks(read_raw_messages(spark, archive))


def silver_parse_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count the raw messages in which each required field parses, before data quality checks.

    A count far below the total identifies the field that is causing rows to be dropped from silver.
    """
    return parsing.profile_parsing(read_raw_messages(spark, archive))


def parse_debug_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Count the raw messages that strictly match the producer format and log a sample.

    The difference from the lenient profile shows how much of the feed uses quoted numbers or other timestamp formats.
    """
    bronze_df = read_raw_messages(spark, archive)
    for (sample_json,) in (
        parsing.parse_strict_sample(bronze_df)
        .select(F.to_json(F.struct("*")))
        .collect()
    ):
        log.info("strictly parsed: %s", sample_json)
    return parsing.profile_strict_parsing(bronze_df)


def parse_debug_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return 20 strictly parsed messages with raw and parsed timestamps for debugging parse failures."""
    return parsing.parse_strict_sample(read_raw_messages(spark, archive))


def parsed_sample(spark: SparkSession, archive: str) -> DataFrame:
    """Return 20 parsed messages to preview a landing table of any size."""
    return parsing.parse_sample(read_raw_messages(spark, archive))


def silver_build(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Parse, validate, deduplicate and enrich the raw messages, and return the stored silver table.

    The table has one row per event: the earliest-sent valid record, with its spread, mid price, trade value and latency.
    """
    warehouse = Warehouse.at(spark, site)
    rebuild_silver(warehouse, read_raw_messages(spark, archive))
    return warehouse.read(SILVER)


def silver_quarantine(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Write accepted and rejected raw messages to separate tables and return the rejects with their reasons.

    Together the two tables contain exactly the input rows, so an invalid message can be repaired and replayed.
    """
    return split_rejects(Warehouse.at(spark, site), read_raw_messages(spark, archive))


def quarantine_repair(spark: SparkSession, archive: str) -> DataFrame:
    """Repair rejected messages that are recoverable from their own content and return them as a batch for silver.

    A repaired tick may duplicate a stored event; the merge into silver determines which record is kept.
    """
    return rejects.repair_ticks(read_raw_messages(spark, archive))


def lost_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return events for which no valid record arrived, so they can be requested again."""
    return rejects.find_unrecovered_events(read_raw_messages(spark, archive))


def silver_incremental_merge(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Write the tick history to silver, upsert the new batch, and return the table with each row's merge action.

    New events are inserted, and a late-arriving original replaces its stored duplicate.
    """
    warehouse = Warehouse.at(spark, site)
    warehouse.replace(
        SILVER, with_merge_action(read_tick_history(spark, archive)), hourly=True
    )
    return merge_into_silver(warehouse, read_new_delivery(spark, archive))


def silver_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Return the row count, distinct ID count, time range and maximum latency of the cleaned ticks.

    The two counts match if deduplication succeeded.
    """
    return summarize_silver(read_tick_history(spark, archive))


def rows_per_symbol(spark: SparkSession, archive: str) -> DataFrame:
    """Return each symbol's tick count, price range and volume, most active first.

    Useful for spotting misspelled symbols and implausible prices.
    """
    return symbol_counts(read_tick_history(spark, archive))
