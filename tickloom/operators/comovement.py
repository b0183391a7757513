"""Co-movement statistics for symbols, computed from log returns between the median prices of short bars."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, window_index
from tickloom.operators.prices import drop_hinted_jumps
from tickloom.scaling.components import connected_components
from tickloom.scaling.quantiles import exact_percentiles
from tickloom.storage.scratch import materialize

# A tile of the returns matrix spans two panels of about PANEL_SYMBOLS symbols each, and TILE_BARS bars.
PANEL_SYMBOLS = 128
TILE_BARS = 2048

# A variance below this fraction of the sum of squares is rounding error, so the series is treated as constant.
_NOISE_TOLERANCE = 1e-13

_PAIR_SUMS = ("shared_returns", "sum_a", "sum_b", "squares_a", "squares_b", "products")


def compute_bar_returns(ticks: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute and materialize ``(symbol, bar, log_return)`` wherever a symbol traded in two consecutive bars.

    A bar's price is its exact median, which is robust to outliers.
    """
    prices = drop_hinted_jumps(ticks).select(
        "symbol", window_index("event_time", width).alias("bar"), "price"
    )
    bars = exact_percentiles(prices, ["symbol", "bar"], {"median": ("price", 50)})
    # A bar's price is the end price of its own return and the start price of the next bar's return.
    endpoints = bars.withColumn("ahead", F.explode(F.lit([0, 1])))
    end_price, start_price = (
        F.max(F.when(F.col("ahead") == offset, F.col("median"))) for offset in (0, 1)
    )
    grouped = endpoints.groupBy("symbol", (F.col("bar") + F.col("ahead")).alias("bar"))
    return materialize(
        grouped.agg(F.log(end_price / start_price).alias("log_return")).dropna()
    )


def compute_pair_sums(
    returns: DataFrame, panel_symbols: int = PANEL_SYMBOLS, tile_bars: int = TILE_BARS
) -> DataFrame:
    """Compute sums over shared bars for every symbol pair that has any, with ``symbol_a < symbol_b``.

    Uses block matrix multiplication, since a self-join would produce one row per pair and bar. Symbols are
    hash-partitioned into panels, and each task multiplies two panels over thousands of bars at once.
    """
    num_panels = max(
        1, math.ceil(returns.select("symbol").distinct().count() / panel_symbols)
    )

    def multiply_panels(tile_key: tuple, tile_pdf: pd.DataFrame) -> pd.DataFrame:
        matrix = tile_pdf.pivot(
            index=["panel", "symbol"], columns="bar", values="log_return"
        )
        panel_ids = matrix.index.get_level_values("panel")
        left = matrix[panel_ids == tile_key[0]]
        right = matrix[panel_ids == tile_key[1]]
        (x, has_x), (y, has_y) = (
            (side.fillna(0).to_numpy(), side.notna().to_numpy(float))
            for side in (left, right)
        )
        sums = [
            has_x @ has_y.T,
            x @ has_y.T,
            has_x @ y.T,
            (x * x) @ has_y.T,
            has_x @ (y * y).T,
            x @ y.T,
        ]
        row_idx, col_idx = np.nonzero(
            np.triu(sums[0], 1) if tile_key[0] == tile_key[1] else sums[0]
        )
        symbols = [
            left.index.get_level_values("symbol")[row_idx],
            right.index.get_level_values("symbol")[col_idx],
        ]
        return pd.DataFrame(
            dict(enumerate([*symbols, *(total[row_idx, col_idx] for total in sums)]))
        )

    tile_sums = (
        returns.withColumn("panel", F.pmod(F.hash("symbol"), F.lit(num_panels)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_panels - 1))))
        .groupBy(
            F.least("panel", "partner").alias("left_panel"),
            F.greatest("panel", "partner").alias("right_panel"),
            F.floor(F.col("bar") / tile_bars).alias("period"),
        )
        .applyInPandas(
            multiply_panels,
            "symbol_a string, symbol_b string, "
            + ", ".join(f"{n} double" for n in _PAIR_SUMS),
        )
    )
    is_ordered = F.col("symbol_a") < F.col("symbol_b")
    ordered_pairs = tile_sums.withColumns(
        {
            f"{name}_{side}": F.when(is_ordered, F.col(f"{name}_{side}")).otherwise(
                F.col(f"{name}_{other}")
            )
            for name in ("symbol", "sum", "squares")
            for side, other in ("ab", "ba")
        }
    )
    return ordered_pairs.groupBy("symbol_a", "symbol_b").agg(
        *(F.sum(name).alias(name) for name in _PAIR_SUMS)
    )


def compute_correlations(pair_sums: DataFrame, min_shared: int = 3) -> DataFrame:
    """Compute Pearson correlations from the output of ``compute_pair_sums``.

    The correlation is null when either symbol's returns are constant over the shared bars.
    """
    count = F.col("shared_returns")

    def centred_norm(side: str) -> Column:
        squares = F.col(f"squares_{side}")
        centred_squares = squares - F.col(f"sum_{side}") ** 2 / count
        return F.when(
            centred_squares > _NOISE_TOLERANCE * squares, F.sqrt(centred_squares)
        )

    corr = (F.col("products") - F.col("sum_a") * F.col("sum_b") / count) / (
        centred_norm("a") * centred_norm("b")
    )
    clamped_corr = F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
    return pair_sums.where(count >= min_shared).select(
        "symbol_a",
        "symbol_b",
        count.cast("bigint").alias("shared_returns"),
        clamped_corr.alias("correlation"),
    )


def find_correlated_groups(
    ticks: DataFrame, min_correlation: float = 0.7, min_shared: int = 15
) -> DataFrame:
    """Group all symbols into connected components of strong correlations, each labelled by its smallest symbol."""
    pairs = compute_correlations(
        compute_pair_sums(compute_bar_returns(ticks)), min_shared
    ).where(F.col("correlation") >= min_correlation)
    both_directions = F.stack(
        F.lit(2), "symbol_a", "symbol_b", "symbol_b", "symbol_a"
    ).alias("node", "other")
    edges = materialize(pairs.select(both_directions))
    components = connected_components(edges)
    members = (
        components.join(
            components.groupBy("component").agg(F.count("*").alias("size")), "component"
        )
        .join(edges.groupBy("node").agg(F.count("*").alias("links")), "node")
        .withColumnRenamed("node", "symbol")
    )
    return (
        ticks.select("symbol")
        .distinct()
        .join(members, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("component", "symbol").alias("group_symbol"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.coalesce("links", F.lit(0)).alias("link_count"),
        )
    )


def compute_market_betas(returns: DataFrame, min_observations: int = 5) -> DataFrame:
    """Fit an OLS regression of each symbol's returns on the mean return of all other symbols in the same bar."""
    # Sum the preceding and following symbols instead of subtracting the symbol's own return from the total,
    # so that rounding error does not add variance to a flat market.
    preceding = (
        Window.partitionBy("bar")
        .orderBy("symbol")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    following = preceding.orderBy(F.desc("symbol"))
    peer_sum = sum(
        F.coalesce(F.sum("log_return").over(window), F.lit(0.0))
        for window in (preceding, following)
    )
    peer_count = sum(F.count("*").over(window) for window in (preceding, following))
    returns_with_market = returns.withColumn(
        "market", F.try_divide(peer_sum, peer_count)
    ).dropna()

    asset = F.col("log_return")
    market = F.col("market")
    market_varies, asset_varies = (
        F.min(series) < F.max(series) for series in (market, asset)
    )
    regressions = returns_with_market.groupBy("symbol").agg(
        F.count("*").alias("observations"),
        F.when(market_varies, F.regr_slope(asset, market)).alias("beta"),
        F.when(market_varies, F.regr_intercept(asset, market)).alias("alpha"),
        F.when(
            market_varies & asset_varies,
            F.regr_slope(asset, market) * F.regr_slope(market, asset),
        ).alias("r_squared"),
    )
    return regressions.where(F.col("observations") >= min_observations)
