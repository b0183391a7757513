"""Row counts and value ranges for each layer, used to validate a pipeline run."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import delay_seconds, total_volume


def summarize_bronze(bronze: DataFrame) -> DataFrame:
    """Return one row with the message count and the latest ingestion time."""
    return bronze.agg(
        F.count("*").alias("bronze_rows"),
        F.max("ingestion_time").alias("latest_ingestion_time"),
    )


def summarize_silver(ticks: DataFrame) -> DataFrame:
    """Return one row with the tick count, exact distinct ID count, event time range and maximum delay.

    Equal counts confirm deduplication. Distinct IDs are counted in a separate aggregation so only IDs are shuffled.
    """
    totals = ticks.agg(
        F.count("*").alias("silver_rows"),
        F.min("event_time").alias("earliest_event_time"),
        F.max("event_time").alias("latest_event_time"),
        F.max(delay_seconds()).alias("max_event_delay_seconds"),
    )
    id_count = ticks.agg(F.count_distinct("event_id").alias("distinct_event_ids"))
    return combine_single_rows(totals, id_count).select(
        "silver_rows", "distinct_event_ids", *totals.columns[1:]
    )


def symbol_counts(ticks: DataFrame) -> DataFrame:
    """Return each symbol's tick count, price range and volume, ordered by descending tick count."""
    counts = ticks.groupBy("symbol").agg(
        F.count("*").alias("events"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        total_volume(),
    )
    return counts.orderBy(F.desc("events"), "symbol")


def summarize_gold_table(
    table_name: str, gold: DataFrame, tick_count_agg: Column
) -> DataFrame:
    """Return one row with a gold table's row count, distinct symbol count and tick count from ``tick_count_agg``."""
    return gold.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.coalesce(tick_count_agg, F.lit(0)).alias("tick_count"),
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row without a join."""
    unioned = _union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def sum_counts_by_symbol(*dfs: DataFrame) -> DataFrame:
    """Union the inputs and sum each non-key column by ``symbol``, defaulting to 0. Uses one shuffle and no join."""
    unioned = _union_by_name(dfs)
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in unioned.drop("symbol").columns
    )
    return unioned.groupBy("symbol").agg(*sums)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
