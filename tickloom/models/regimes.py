"""Detect calm and turbulent market regimes with a two-state hidden Markov model of minute returns.

Returns are standardized per symbol so that all symbols can share one model, with a scale and a self-transition
probability per state. The model is fitted by expectation-maximization (Baum-Welch). Each symbol-day is one
sequence of at most 1440 minutes. Tasks smooth sequences in batches and return only sufficient statistics.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.prices import compute_minute_returns
from tickloom.storage.scratch import materialize

# Emissions follow a heavy-tailed Student's t distribution, so a single outlier does not trigger a regime change.
_DEGREES_OF_FREEDOM = 5

# Pseudo-count, in minutes, that smooths each sufficient statistic toward the current model.
_PRIOR_MINUTES = 1

_SUFFICIENT_STATS = ("minutes", "energy", "stays", "departures")


class RegimeModel(NamedTuple):
    """Scales of standardized returns and self-transition probabilities, each ordered as (calm, turbulent)."""

    scales: tuple[float, float] = (0.7, 1.7)
    persistence: tuple[float, float] = (0.97, 0.94)


def build_daily_sequences(ticks: DataFrame) -> DataFrame:
    """Materialize minute bars and standardized returns per symbol and day. Missing returns become NaN."""
    returns = compute_minute_returns(ticks).withColumn(
        "move", F.col("log_return") / F.sqrt("minutes")
    )
    daily = materialize(
        returns.groupBy("symbol", "trade_date").agg(
            F.sort_array(
                F.collect_list(F.struct("window_start", "log_return", "move"))
            ).alias("bars"),
            F.sum(F.sqrt(F.abs("move"))).alias("roots"),
            F.count("move").alias("moves"),
        )
    )
    # Estimate the scale as mean(sqrt(|move|)) ** 2, which is robust to a few extreme moves.
    scales = daily.groupBy("symbol").agg(
        (F.try_divide(F.sum("roots"), F.sum("moves")) ** 2).alias("typical")
    )
    scaled = F.transform(
        "bars",
        lambda bar: F.coalesce(
            F.try_divide(bar["move"], F.col("typical")), F.lit(np.nan)
        ),
    )
    return materialize(
        daily.join(scales, "symbol").select("symbol", "bars", scaled.alias("moves"))
    )


def fit_regimes(
    sequences: DataFrame, max_iterations: int = 1_000, tolerance: float = 0.01
) -> RegimeModel:
    """Fit the model, one Spark job per iteration, until every parameter's relative change is within ``tolerance``.

    Raises ``RuntimeError`` if the model does not converge within ``max_iterations``.
    """
    model = RegimeModel()
    for _ in range(max_iterations):
        updated_model = _run_em_step(model, sequences)
        if np.allclose(updated_model, model, rtol=tolerance):
            return updated_model
        model = updated_model
    raise RuntimeError(
        f"the regimes did not converge in {max_iterations} iterations; the last model was {model}"
    )


def label_minutes(model: RegimeModel, sequences: DataFrame) -> DataFrame:
    """Return each minute's log return, posterior probability of turbulence given the full day, and likeliest regime."""
    smooth = _make_smoother(model)

    @F.pandas_udf("array<double>")
    def predict_turbulence(moves: pd.Series) -> pd.Series:
        posteriors, _ = smooth(moves)
        return pd.Series([posterior[:, 1] for posterior in posteriors])

    minutes = sequences.withColumn("chance", predict_turbulence("moves")).select(
        "symbol", F.inline(F.arrays_zip("bars", "chance"))
    )
    return minutes.select(
        "symbol",
        "bars.window_start",
        "bars.log_return",
        F.col("chance").alias("turbulent_probability"),
        F.when(F.col("chance") > 0.5, "turbulent").otherwise("calm").alias("regime"),
    )


def _run_em_step(model: RegimeModel, sequences: DataFrame) -> RegimeModel:
    smooth = _make_smoother(model)

    def compute_sufficient_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"state": [0, 1], **smooth(batch["moves"])[1]})

    schema = "state int, " + ", ".join(f"{name} double" for name in _SUFFICIENT_STATS)
    sums = [
        F.sum(F.when(F.col("state") == state, F.col(name)))
        for name in _SUFFICIENT_STATS
        for state in (0, 1)
    ]
    totals = (
        sequences.select("moves")
        .mapInPandas(compute_sufficient_stats, schema)
        .agg(*sums)
        .first()
    )
    minutes, sum_squares, stays, transitions = np.nan_to_num(
        np.array(totals, float)
    ).reshape(len(_SUFFICIENT_STATS), 2)
    scales = np.sqrt(
        (sum_squares + _PRIOR_MINUTES * np.square(model.scales))
        / (minutes + _PRIOR_MINUTES)
    )
    persistence = (stays + _PRIOR_MINUTES * np.array(model.persistence)) / (
        transitions + _PRIOR_MINUTES
    )
    state_order = np.argsort(scales)
    # Floor the scales to prevent a state from collapsing onto zero-return minutes.
    return RegimeModel(
        tuple(np.maximum(scales, 0.1)[state_order].tolist()),
        tuple(persistence[state_order].tolist()),
    )


def _make_smoother(
    model: RegimeModel,
) -> Callable[[pd.Series], tuple[list[np.ndarray], dict[str, np.ndarray]]]:
    """Build a batched forward-backward pass returning per-sequence posteriors and per-state sufficient statistics."""
    scales, (stay_calm, stay_turbulent) = np.array(model.scales), model.persistence
    transition = np.array(
        [[stay_calm, 1 - stay_calm], [1 - stay_turbulent, stay_turbulent]]
    )
    stationary_probs = np.array([1 - stay_turbulent, 1 - stay_calm]) / (
        2 - stay_calm - stay_turbulent
    )

    def normalize_rows(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=1, keepdims=True)

    def smooth(moves: pd.Series) -> tuple[list[np.ndarray], dict[str, np.ndarray]]:
        lengths = np.array([len(sequence) for sequence in moves])
        starts = np.cumsum(lengths) - lengths
        squares = np.square(np.concatenate(list(moves)))[:, None]
        t_base = 1 + squares / (_DEGREES_OF_FREEDOM * scales**2)
        likelihood = np.nan_to_num(
            t_base ** (-(_DEGREES_OF_FREEDOM + 1) / 2) / scales, nan=1.0
        )
        # Flattened indices for each time step after the first, across all sequences.
        step_indices = [
            starts[lengths > step] + step for step in range(1, lengths.max())
        ]

        forward = normalize_rows(stationary_probs * likelihood)
        backward = np.ones_like(likelihood)
        for indices in step_indices:
            forward[indices] = normalize_rows(
                (forward[indices - 1] @ transition) * likelihood[indices]
            )
        transition_counts = np.zeros((2, 2))
        for indices in reversed(step_indices):
            weighted_backward = likelihood[indices] * backward[indices]
            backward[indices - 1] = normalize_rows(weighted_backward @ transition.T)
            joint = (
                forward[indices - 1, :, None]
                * transition
                * weighted_backward[:, None, :]
            )
            transition_counts += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(
                axis=0
            )

        posterior = normalize_rows(forward * backward)
        stats = {
            "minutes": (posterior * ~np.isnan(squares)).sum(axis=0),
            "energy": np.nansum(
                posterior
                * squares
                * (_DEGREES_OF_FREEDOM + 1)
                / (_DEGREES_OF_FREEDOM * t_base),
                axis=0,
            ),
            "stays": transition_counts.diagonal(),
            "departures": transition_counts.sum(axis=1),
        }
        return np.split(posterior, starts[1:]), stats

    return smooth
