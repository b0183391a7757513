"""Match each trade with the prevailing best bid and ask across all exchanges.

This is an as-of join against all of a symbol's exchanges at once. Ticks are partitioned into blocks of about equal
size. Each block receives the few quotes still active from other blocks, is sorted by Spark, and is scanned once,
one Arrow batch at a time. A symbol or timestamp can span multiple tasks and does not have to fit in memory.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import TRADE_ORDER, has_valid_quote
from tickloom.functions.times import MINUTE, to_micros, shift
from tickloom.scaling.blocks import BLOCK, FIRST, Blocks
from tickloom.session import register_module_by_value

register_module_by_value(__name__)

_QUOTE_COLUMNS = [*TRADE_ORDER, "bid", "ask"]
_RESULT_SCHEMA = (
    "event_id string, symbol string, event_time timestamp, price double, "
    "exchange_count bigint, best_bid double, best_ask double"
)


def best_quotes(ticks: DataFrame, max_age: timedelta = MINUTE) -> DataFrame:
    """Return each trade with the best bid and ask among the exchanges' latest quotes no older than ``max_age``.

    A quote is a tick with a known exchange and a positive bid that does not exceed its ask. Quotes with the
    same timestamp as the trade are eligible, including the trade's own quote.
    """
    ticks = ticks.select(
        "symbol",
        F.when(has_valid_quote(), F.col("exchange")).alias("quoted_on"),
        "price",
        *_QUOTE_COLUMNS
    )
    blocks = Blocks(ticks, ["symbol"], ["event_time"])
    assigned_ticks = blocks.deal(ticks)
    block_rows = assigned_ticks.select(
        *ticks.columns, BLOCK, F.lit(True).alias("is_own")
    )
    if blocks.splits_groups:
        block_rows = block_rows.unionByName(
            _propagate_boundary_quotes(assigned_ticks, blocks, max_age),
            allowMissingColumns=True,
        )
    # A tick is both a quote and a trade. Quotes sort first within a timestamp, so a trade never depends on a later row.
    is_trade = F.col("is_trade")
    events = blocks.gather(block_rows).withColumn(
        "is_trade", F.explode(F.lit([False, True]))
    )
    events = events.filter(
        F.when(is_trade, F.col("is_own")).otherwise(F.isnotnull("quoted_on"))
    )
    sorted_events = events.sortWithinPartitions(
        "symbol", "event_time", is_trade, *TRADE_ORDER[1:]
    ).drop(BLOCK, "is_own")
    quoted_trades = sorted_events.mapInArrow(
        partial(_sweep_batches, max_age=to_micros(max_age)), _RESULT_SCHEMA
    )
    return quoted_trades.withColumn(
        "outside_quote", ~F.col("price").between(F.col("best_bid"), F.col("best_ask"))
    )


def _propagate_boundary_quotes(
    assigned_ticks: DataFrame, blocks: Blocks, max_age: timedelta
) -> DataFrame:
    """Replicate each block's last quote per exchange up to the block where it expires or is superseded."""
    quotes = assigned_ticks.filter(blocks.in_hot_group & F.isnotnull("quoted_on"))
    quotes_with_expiry = quotes.withColumn("expiry", shift("event_time", max_age))
    last_quotes = (
        blocks.span(
            quotes_with_expiry, ["expiry"], first="expires_from", last="expires_in"
        )
        # The generator prevents predicate pushdown, which would repeat both block searches inside the filter.
        .select(
            "*",
            F.explode(F.array(F.col(FIRST) < F.col("expires_in"))).alias("reaches_out"),
        )
        .filter("reaches_out")
        .groupBy("symbol", "quoted_on", FIRST)
        .agg(
            F.max(F.struct(*_QUOTE_COLUMNS)).alias("quote"),
            F.max("expires_in").alias("expires_in"),
        )
    )
    next_quote_block = F.lead(FIRST).over(
        Window.partitionBy("symbol", "quoted_on").orderBy(FIRST)
    )
    active_quotes = last_quotes.withColumn(
        "until", F.least("expires_in", next_quote_block)
    )
    return active_quotes.select(
        "symbol",
        "quoted_on",
        "quote.*",
        F.explode(F.sequence(FIRST, "until")).alias(BLOCK),
    )


def _sweep_batches(
    batches: Iterator[pa.RecordBatch], max_age: int
) -> Iterator[pa.RecordBatch]:
    """Process sorted batches, carrying only the active quotes (one per exchange) into the next batch."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        quoted_trades, active_quotes = _sweep(
            pa.Table.from_batches([*carryover, batch]).combine_chunks(), max_age
        )
        carryover = active_quotes.to_batches()
        yield from quoted_trades.to_batches()


def _sweep(events: pa.Table, max_age: int) -> tuple[pa.Table, pa.Table]:
    """Return the trades with their best bid and ask, and the quotes still active at the end.

    ``events`` must be sorted, so that each quote is active over one contiguous range of rows.
    """
    is_quote = ~events["is_trade"].to_numpy()
    quotes = events.filter(is_quote)
    times = _monotonic_times(events, max_age)
    num_rows = len(events)
    quote_times = times[is_quote]
    starts = np.searchsorted(times, quote_times)
    ends = np.minimum(
        np.searchsorted(times, quote_times + max_age, side="right"),
        _next_quote_starts(quotes, starts, num_rows),
    )

    counts = np.cumsum(
        np.bincount(starts, minlength=num_rows + 1)
        - np.bincount(ends, minlength=num_rows + 1)
    )[:-1]
    bids = _covering_max(starts, ends, quotes["bid"].to_numpy(), num_rows)
    asks = -_covering_max(starts, ends, -quotes["ask"].to_numpy(), num_rows)
    result_columns = {
        "event_id": events["event_id"],
        "symbol": events["symbol"],
        "event_time": events["event_time"].cast(pa.timestamp("us", "UTC")),
        "price": events["price"],
        "exchange_count": counts,
        "best_bid": pa.array(bids, mask=counts == 0),
        "best_ask": pa.array(asks, mask=counts == 0),
    }
    return pa.table(result_columns).filter(events["is_trade"]), quotes.filter(
        ends == num_rows
    )


def _monotonic_times(events: pa.Table, max_age: int) -> np.ndarray:
    """Map event times to a monotonic scale, with a gap between symbols large enough to expire every quote."""
    elapsed = np.diff(events["event_time"].cast(pa.int64()).to_numpy())
    steps = np.where(
        np.diff(_dictionary_encode(events["symbol"])) == 0,
        np.minimum(elapsed, max_age + 1),
        max_age + 1,
    )
    return np.concatenate([[0], np.cumsum(steps)])


def _next_quote_starts(
    quotes: pa.Table, starts: np.ndarray, num_rows: int
) -> np.ndarray:
    """For each quote, return the start index of the same exchange's next quote, or ``num_rows`` if there is none."""
    exchanges = _dictionary_encode(quotes["quoted_on"])
    order = np.argsort(exchanges, kind="stable")
    has_next = exchanges[order[:-1]] == exchanges[order[1:]]
    next_starts = np.full(len(starts), num_rows)
    next_starts[order[:-1][has_next]] = starts[order[1:][has_next]]
    return next_starts


def _dictionary_encode(strings: pa.ChunkedArray) -> np.ndarray:
    return strings.combine_chunks().dictionary_encode().indices.to_numpy()


def _covering_max(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """For each row index, return the maximum value whose range ``[start, end)`` covers it.

    Uses a reverse sparse table: each range is the union of two ranges of power-of-two length, which are
    halved level by level down to single rows.
    """
    levels = np.frexp(ends - starts)[1] - 1
    maxima = np.full(num_rows, -np.inf)
    for level in range(levels.max(initial=0), -1, -1):
        width, level_mask = 2**level, levels == level
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        np.maximum.at(maxima, starts[level_mask], values[level_mask])
        np.maximum.at(maxima, ends[level_mask] - width, values[level_mask])
    return maxima
