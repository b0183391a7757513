"""Tick metrics, predicates and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort order for trades within a symbol: ascending, nulls first. The event ID breaks all remaining ties.
TRADE_ORDER = ("event_time", "sequence_number", "event_id")

PRICE_JUMP = "price_jump"


def spread() -> Column:
    """Return ask minus bid; null if either is missing, negative for a crossed quote."""
    return F.col("ask") - F.col("bid")


def mid_price() -> Column:
    """Return the midpoint of the bid and ask."""
    return (F.col("ask") + F.col("bid")) / 2


def relative_spread() -> Column:
    """Return the spread as a fraction of the trade price."""
    return F.try_divide(spread(), F.col("price"))


def notional_value() -> Column:
    """Return the trade value: price times volume."""
    return F.col("price") * F.col("volume")


def delay_seconds(end_column: str = "ingestion_time") -> Column:
    """Return the seconds from ``event_time`` to ``end_column``, flooring both to whole seconds first.

    Measuring to ``ingestion_time`` includes the wait for the next load; measuring to ``producer_time`` does not.
    """
    return F.unix_seconds(end_column) - F.unix_seconds("event_time")


def has_hint(hint: str) -> Column:
    """Check whether the producer's anomaly hint equals ``hint``; false for a null hint."""
    return F.col("anomaly_hint").eqNullSafe(hint)


def has_valid_quote() -> Column:
    """Check that the quote is positive and not crossed."""
    return (F.col("bid") > 0) & (F.col("bid") <= F.col("ask"))


def has_positive_spread() -> Column:
    """Check that the quote is positive and neither crossed nor locked."""
    return (F.col("bid") > 0) & (F.col("bid") < F.col("ask"))


def quality_checks() -> dict[str, Column]:
    """Return the checks a tick must pass to enter silver, keyed by rejection reason, in reporting order."""
    return {
        "missing_event_id": F.col("event_id").isNotNull(),
        "missing_symbol": F.col("symbol").isNotNull(),
        "bad_event_time": F.col("event_time").isNotNull(),
        "bad_price": F.col("price").isNotNull() & (F.col("price") > 0),
        "bad_volume": F.col("volume").isNotNull() & (F.col("volume") > 0),
    }


def is_valid() -> Column:
    """Return whether a tick passes every quality check; never null."""
    valid = F.lit(True)
    for check in quality_checks().values():
        valid &= check
    return valid


def sortable_trade() -> Column:
    """Build a struct of the trade sort key and price, whose min and max give the open and close."""
    return F.struct(*TRADE_ORDER, "price")


def vwap() -> Column:
    """Aggregate ticks into a volume-weighted average price."""
    return F.try_divide(F.sum(notional_value()), total_volume_as_double())


def total_volume_as_double() -> Column:
    """Sum the volume as a double to avoid overflow."""
    return F.sum(F.col("volume").cast("double"))


def total_volume() -> Column:
    """Sum the volume exactly, returning null on 64-bit overflow so that one extreme tick cannot fail a job."""
    return F.try_sum("volume").alias("total_volume")


def volume_as_decimal() -> Column:
    """Cast the volume to a decimal so that sums stay exact beyond 64 bits, even when re-aggregated."""
    return F.col("volume").cast("decimal(20, 0)")


def volume_sum_to_long(total: Column) -> Column:
    """Cast a sum of ``volume_as_decimal`` to bigint; 0 for a null sum, null on 64-bit overflow."""
    return F.coalesce(total, F.lit(0)).try_cast("bigint")


def merged_volume(name: str = "total_volume") -> Column:
    """Sum partial ``total_volume`` aggregates; return null if any of them is null."""
    return F.when(F.count(name) == F.count("*"), F.try_sum(name))
