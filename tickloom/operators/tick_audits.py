"""Audit cleaned ticks for data quality issues that validation does not catch."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import has_positive_spread, relative_spread
from tickloom.scaling.ordered import with_lag_lead


def find_sequence_gaps(ticks: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers per symbol, with the event times before and after each gap."""
    order_cols = ["sequence_number", "event_time", "tie"]
    sequenced_ticks = ticks.filter(F.col("sequence_number").isNotNull()).withColumn(
        "tie", F.hash("event_id")
    )
    lag_specs = {"previous": ("sequence_number", -1), "time_before": ("event_time", -1)}
    ticks_with_prev = with_lag_lead(
        sequenced_ticks.select("symbol", *order_cols), ["symbol"], order_cols, lag_specs
    )
    seq_num = F.col("sequence_number")
    prev_seq_num = F.col("previous")
    return ticks_with_prev.filter(seq_num > F.try_add(prev_seq_num, F.lit(1))).select(
        "symbol",
        (prev_seq_num + 1).alias("gap_start"),
        (seq_num - 1).alias("gap_end"),
        F.try_subtract(seq_num - 1, prev_seq_num).alias("missing_count"),
        "time_before",
        F.col("event_time").alias("time_after"),
    )


def audit_listing_coverage(ticks: DataFrame, listings: DataFrame) -> DataFrame:
    """Classify each traded or listed symbol as active, silent or unlisted, suggesting a listing for likely typos."""
    traded = ticks.groupBy("symbol").agg(
        F.count("*").alias("ticks"), F.max("event_time").alias("latest_event_time")
    )
    symbol_lookup = listings.groupBy(_normalized_symbol().alias("spelling")).agg(
        F.min("symbol").alias("listed_as")
    )
    is_unlisted = F.isnull("is_listed")
    return (
        traded.join(listings.withColumn("is_listed", F.lit(True)), "symbol", "full")
        .join(symbol_lookup, _normalized_symbol() == F.col("spelling"), "left")
        .select(
            "symbol",
            F.when(is_unlisted, "unlisted")
            .when(F.isnull("ticks"), "silent")
            .otherwise("active")
            .alias("status"),
            "asset_class",
            F.coalesce("ticks", F.lit(0)).alias("tick_count"),
            "latest_event_time",
            F.when(is_unlisted, F.col("listed_as")).alias("likely_symbol"),
        )
    )


def _normalized_symbol() -> Column:
    """Trim the symbol and uppercase only ASCII letters; ``upper`` would conflate symbols that differ in other letters."""
    return F.translate(F.trim("symbol"), string.ascii_lowercase, string.ascii_uppercase)


def audit_quote_quality(ticks: DataFrame) -> DataFrame:
    """Count quotes by quality class per symbol and exchange. Each tick is assigned to the first matching class."""
    bid, ask = F.col("bid"), F.col("ask")
    quote_classes = {
        "missing_quotes": bid.isNull() | ask.isNull(),
        "nonpositive_quotes": (bid <= 0) | (ask <= 0),
        "crossed_quotes": bid > ask,
        "locked_quotes": bid == ask,
        "outside_quotes": ~F.col("price").between(bid, ask),
        "sound_quotes": F.lit(True),
    }
    first_match = F.coalesce(
        *(
            F.when(condition, index)
            for index, condition in enumerate(quote_classes.values())
        )
    )
    return (
        ticks.withColumn("quote_class", first_match)
        .groupBy("symbol", "exchange")
        .agg(
            F.count("*").alias("tick_count"),
            *(
                F.count_if(F.col("quote_class") == index).alias(name)
                for index, name in enumerate(quote_classes)
            ),
            F.avg(F.when(has_positive_spread(), relative_spread())).alias(
                "avg_relative_spread"
            ),
        )
    )
