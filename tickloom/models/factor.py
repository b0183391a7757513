"""Estimate the dominant market factor as the leading eigenvector of the Gram matrix of symbol returns.

The Gram matrix is never materialized. Block Lanczos iteration solves the equivalent problem over bars, whose count
is bounded by the time range. Each matrix product takes a single pass over the data, regardless of the symbol count.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.storage.scratch import materialize_and_measure

_BLOCK_SIZE = 24
_MAX_BASIS = 8 * _BLOCK_SIZE
# Convergence tolerance for the eigenvector. If the top two eigenvalues tie, stop at a round-off-level residual.
_TOLERANCE = 1e-6
_ROUNDING = 1e-12


def fit_leading_factor(returns: DataFrame, min_returns: int = 5) -> DataFrame:
    """Return each symbol's factor ``loading`` and the share of total variation explained by the factor.

    Missing returns are treated as 0, and each symbol's returns are L2-normalized so volatile symbols do not dominate.
    The loadings form a unit vector with a non-negative sum.
    """
    by_symbol = returns.groupBy("symbol").agg(
        F.collect_list(F.struct("bar", "log_return")).alias("cells"),
        F.count("*").alias("return_count"),
        F.sqrt(F.sum(F.col("log_return") ** 2)).alias("length"),
    )
    eligible = by_symbol.where(
        (F.col("return_count") >= min_returns) & (F.col("length") > 0)
    )
    normalized = F.transform(
        "cells.log_return", lambda value: value / F.col("length")
    ).alias("moves")
    rows = eligible.select(
        "symbol", "return_count", F.col("cells.bar").alias("bars"), normalized
    )
    series, metrics = materialize_and_measure(rows, symbols=F.count("*"))
    if not metrics["symbols"]:
        return series.select(
            "symbol",
            "return_count",
            F.lit(0.0).alias("loading"),
            F.lit(0.0).alias("explained_share"),
        )

    market = (
        series.select(F.inline(F.arrays_zip("bars", "moves")))
        .groupBy("bars")
        .sum("moves")
        .toArrow()
    )
    bars, totals = (column.to_numpy() for column in market.sort_by("bars").columns)
    eigenvalue, factor = _leading_eigenpair(
        lambda block: _gram_product(series, bars, block), len(bars)
    )
    weights = factor * np.copysign(eigenvalue**-0.5, totals @ factor)

    @F.pandas_udf("double")
    def compute_loading(symbol_bars: pd.Series, moves: pd.Series) -> pd.Series:
        return pd.Series(
            [
                weights[np.searchsorted(bars, ids)] @ values
                for ids, values in zip(symbol_bars, moves)
            ]
        )

    explained_share = F.lit(eigenvalue / metrics["symbols"]).alias("explained_share")
    return series.select(
        "symbol",
        "return_count",
        compute_loading("bars", "moves").alias("loading"),
        explained_share,
    )


def _gram_product(series: DataFrame, bars: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ block``, where X has one row per symbol and one column per bar."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(block)
        for batch in batches:
            for symbol_bars, moves in zip(batch["bars"], batch["moves"]):
                indices = np.searchsorted(bars, symbol_bars)
                total[indices] += np.outer(moves, moves @ block[indices])
        yield pd.DataFrame(np.column_stack([np.arange(len(bars)), total]))

    vector_cols = [f"vector_{i}" for i in range(block.shape[1])]
    partials = series.mapInPandas(
        compute_partial_sums,
        ", ".join(f"{name} double" for name in ["place", *vector_cols]),
    )
    summed = partials.groupBy("place").sum(*vector_cols).toArrow().sort_by("place")
    return np.column_stack([column.to_numpy() for column in summed.columns[1:]])


def _leading_eigenpair(
    multiply: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair by block Lanczos iteration.

    Extends the basis with the residuals of the top Ritz vectors, and restarts from the top vectors when it is full.
    """
    basis, products = np.empty((size, 0)), np.empty((size, 0))
    block = np.linalg.qr(
        np.random.default_rng(0).normal(size=(size, min(size, _BLOCK_SIZE)))
    )[0]
    while True:
        basis, products = np.hstack([basis, block]), np.hstack(
            [products, multiply(block)]
        )
        values, vectors = (
            array[..., ::-1] for array in np.linalg.eigh(basis.T @ products)
        )
        residuals = (
            products @ vectors[:, :_BLOCK_SIZE]
            - basis @ vectors[:, :_BLOCK_SIZE] * values[:_BLOCK_SIZE]
        )
        eigengap = values[0] - values[1:2].sum()
        max_residual = max(_TOLERANCE * eigengap, _ROUNDING * values[0])
        if np.linalg.norm(residuals[:, 0]) <= max_residual or basis.shape[1] == size:
            return float(values[0]), basis @ vectors[:, 0]
        if basis.shape[1] >= _MAX_BASIS:
            basis, products = (
                matrix @ vectors[:, : _MAX_BASIS // 2] for matrix in (basis, products)
            )
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
