"""Validate models against held-out data, synthetic data with known structure and reference computations."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from tests.building import (
    DAY_SECONDS,
    at,
    make_edge_case_ticks,
    make_df,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.functions.times import DAY
from tickloom.jobs import models
from tickloom.models import activity, factor, jumps, liquidity, outliers, regimes
from tickloom.operators.comovement import compute_correlations, compute_pair_sums
from tickloom.operators.prices import compute_ema_trends


@pytest.fixture(scope="module")
def large_archive(archive):
    return str(Path(archive).with_name("sf0.1"))


@pytest.fixture(scope="module")
def returns():
    """Build a bar-by-symbol returns matrix with one common factor, noise and about a third of the values missing."""
    rng = np.random.default_rng(1)
    values = (
        np.outer(rng.normal(size=60), rng.uniform(-1, 2, size=12))
        + rng.normal(size=(60, 12)) / 4
    )
    return pd.DataFrame(values, columns=[f"S{i}" for i in range(12)]).mask(
        rng.random((60, 12)) < 1 / 3
    )


def make_returns_df(spark, returns_pdf):
    long_pdf = (
        returns_pdf.rename_axis("bar")
        .reset_index()
        .melt("bar", var_name="symbol", value_name="log_return")
    )
    return spark.createDataFrame(
        pa.Table.from_pandas(long_pdf.dropna(), preserve_index=False)
    )


def test_jump_classifier_meets_f1_threshold_on_held_out_day(spark, archive):
    scores_df = models.price_jump_classifier(spark, archive)
    precision, recall = jumps.compute_precision_recall(scores_df).first()
    assert 2 * precision * recall / (precision + recall) >= 0.75
    assert all(
        0 <= score <= 1 for score in collect_sorted_values(scores_df, "jump_score")
    )


def test_reloaded_jump_model_gives_same_scores_without_hints(spark, tmp_path):
    ticks_df = make_df(spark, make_edge_case_ticks(600))
    model = jumps.train(jumps.build_jump_examples(ticks_df))
    model.save(str(tmp_path / "model"))
    unlabeled_df = jumps.build_jump_examples(
        ticks_df.withColumn("anomaly_hint", F.lit(None).cast("string"))
    )
    assert_same_rows(
        jumps.score(
            LogisticRegressionModel.load(str(tmp_path / "model")), unlabeled_df
        ).drop("is_jump"),
        jumps.score(model, jumps.build_jump_examples(ticks_df)).drop("is_jump"),
    )


def test_outlier_scores_meet_auc_threshold_against_anomaly_hints(spark, archive):
    scores_pdf = (
        models.tick_outlier_scores(spark, archive).toPandas().dropna(subset="hinted")
    )
    ranks = scores_pdf["outlier_score"].rank()
    is_anomaly = scores_pdf["hinted"].astype(bool)
    assert (ranks[is_anomaly].mean() - (is_anomaly.sum() + 1) / 2) / (
        ~is_anomaly
    ).sum() >= 0.9


def test_every_tick_gets_finite_outlier_score_without_hints(spark):
    rows = [
        *make_edge_case_ticks(500),
        tick(symbol="LONE", bid=None, producer_time=None),
    ]
    scores = collect_sorted_values(
        outliers.score_outliers(make_df(spark, rows).drop("anomaly_hint")),
        "outlier_score",
    )
    assert len(scores) == len(rows) and all(map(math.isfinite, scores))


def test_forecast_beats_constant_and_zero_baselines_on_held_out_day(
    spark, archive, large_archive
):
    for archive_path in (archive, large_archive):
        forecast_pdf = models.activity_forecast(spark, archive_path).toPandas()
        actual = forecast_pdf["actual_trades"]
        assert set(forecast_pdf.groupby("symbol").size()) == {42}
        assert (forecast_pdf["predicted_trades"] - actual).abs().sum() < (
            forecast_pdf["baseline_trades"] - actual
        ).abs().sum()
        assert (forecast_pdf["predicted_trades"] - actual).abs().sum() < actual.sum()


def test_forecast_has_no_leakage_from_target_day(spark):
    def run_forecast(rows):
        return activity.forecast_activity(make_df(spark, rows), at(0), 4, DAY).drop(
            "actual_trades"
        )

    history = [tick(second - DAY_SECONDS) for second in range(0, 4_000, 10)]
    assert_same_rows(
        run_forecast([*history, tick(0), tick(1), tick(2, symbol="NEW")]),
        run_forecast(history),
    )


def test_liquidity_clusters_are_compact_and_assigned_by_nearest_centroid(
    spark, archive
):
    clusters_pdf = models.liquidity_clusters(spark, archive).toPandas()
    log_features = np.log(clusters_pdf[["median_volume", "median_spread"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf["cluster"]).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(clusters_pdf)), clusters_pdf["cluster"]
    ]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= 0.4 * (scaled_features**2).to_numpy().sum()


def test_four_distinct_profiles_produce_four_clusters(spark):
    volumes = [1] * 30 + [10, 11, 10**9]
    ticks_df = make_df(
        spark,
        [
            tick(symbol=f"S{n}", volume=volume)
            for n, volume in enumerate(volumes)
            for _ in range(5)
        ],
    )
    clusters_df = liquidity.cluster_profiles(
        liquidity.build_liquidity_profiles(ticks_df)
    )
    assert set(collect_sorted_values(clusters_df, "cluster")) == {0, 1, 2, 3}


def test_tiled_correlations_match_pandas(spark, returns):
    correlations_df = compute_correlations(
        compute_pair_sums(
            make_returns_df(spark, returns), panel_symbols=4, tile_bars=25
        )
    )
    actual = {
        (a, b): value
        for a, b, value in collect_sorted_values(
            correlations_df, "symbol_a", "symbol_b", "correlation"
        )
    }
    expected = returns.corr()
    assert actual == pytest.approx(
        {(a, b): expected[a][b] for a in expected for b in expected if a < b}
    )


def test_market_factor_is_leading_eigenvector(spark, returns):
    returns_df = make_returns_df(
        spark, returns.assign(FLAT=0.0, RARE=returns["S0"].head(4))
    )
    factor_pdf = factor.fit_leading_factor(returns_df).toPandas().set_index("symbol")
    normalized_returns = returns.fillna(0) / np.linalg.norm(returns.fillna(0), axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        normalized_returns.T @ normalized_returns
    )
    expected = dict(
        zip(
            returns.columns,
            eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()),
            strict=True,
        )
    )
    assert factor_pdf["loading"].to_dict() == pytest.approx(expected, abs=1e-6)
    assert factor_pdf["explained_share"].to_numpy() == pytest.approx(
        eigenvalues[-1] / 12
    )


def test_market_factor_separates_two_large_sectors_of_nearly_equal_size(spark):
    rng = np.random.default_rng(4)
    sector_factors = np.linalg.qr(rng.normal(size=(260, 2)))[0]
    returns_pdf = pd.DataFrame(
        sector_factors[:, [0] * 501 + [1] * 500] + rng.normal(size=(260, 1_001)) / 2_000
    ).add_prefix("S")
    loadings = (
        factor.fit_leading_factor(make_returns_df(spark, returns_pdf))
        .toPandas()
        .set_index("symbol")["loading"]
    )
    leading_vector = np.linalg.svd(
        returns_pdf / np.linalg.norm(returns_pdf, axis=0), full_matrices=False
    )[2][0]
    assert loadings[returns_pdf.columns].to_numpy() == pytest.approx(
        leading_vector * np.sign(leading_vector.sum()), abs=1e-6
    )


def test_scores_do_not_depend_on_event_ids_of_tied_ticks(spark):
    prices = [90.0, 100.0, 130.0, 130.0, 101.0, 150.0]
    rows = [
        tick(second, price=price) for second, price in zip([0, 1, 2, 2, 3, 4], prices)
    ]
    is_tied = F.col("event_id").isin([row["event_id"] for row in rows[2:4]])
    for result_df in (
        outliers.score_outliers(make_df(spark, rows)),
        jumps.build_jump_examples(make_df(spark, rows)),
    ):
        assert result_df.where(is_tied).drop("event_id").distinct().count() == 1


def test_archive_regimes_persist_and_have_larger_returns_when_turbulent(
    spark, large_archive
):
    regimes_pdf = (
        models.volatility_regimes(spark, large_archive)
        .toPandas()
        .sort_values("window_start")
    )
    by_symbol = regimes_pdf.groupby("symbol")
    gap_minutes = by_symbol["window_start"].diff() / pd.Timedelta(minutes=1)
    median_abs_returns = (
        (regimes_pdf["log_return"].abs() / np.sqrt(gap_minutes))
        .groupby([regimes_pdf["symbol"], regimes_pdf["regime"]])
        .median()
    )
    volatility_ratios = (
        median_abs_returns[:, "turbulent"] / median_abs_returns[:, "calm"]
    ).dropna()
    assert volatility_ratios.median() > 2 and (volatility_ratios > 1).mean() > 0.95
    assert (regimes_pdf["regime"] == by_symbol["regime"].shift()).mean() > 0.8


def test_fit_regimes_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        regimes.fit_regimes(
            regimes.build_daily_sequences(make_df(spark, make_edge_case_ticks(300))),
            max_iterations=1,
        )


def test_synthetic_regimes_are_recovered_at_any_volatility_scale(spark):
    rng = np.random.default_rng(2)
    is_turbulent = np.arange(1_800) % 300 >= 220
    rows = [
        tick(symbol="LONE", anomaly_hint="price_jump"),
        *(tick(60 * n, symbol="FLAT") for n in range(30)),
    ]
    for symbol, base_volatility in {"STEADY": 1e-4, "WILD": 1e-2}.items():
        prices = np.exp(
            np.cumsum(
                rng.normal(size=1_800) * base_volatility * np.where(is_turbulent, 4, 1)
            )
        )
        rows += [
            tick(60 * minute, symbol=symbol, price=price)
            for minute, price in enumerate(prices)
        ]
    sequences_df = regimes.build_daily_sequences(make_df(spark, rows))
    model = regimes.fit_regimes(sequences_df)
    labels_pdf = (
        regimes.label_minutes(model, sequences_df)
        .toPandas()
        .sort_values("window_start")
    )

    assert (
        len(labels_pdf) == len(rows)
        and labels_pdf["turbulent_probability"].between(0, 1).all()
    )
    assert 3 < model.scales[1] / model.scales[0] < 5
    for symbol, symbol_pdf in labels_pdf.groupby("symbol"):
        expected = is_turbulent if symbol in ("STEADY", "WILD") else False
        assert ((symbol_pdf["regime"] == "turbulent") == expected).mean() > 0.95


def test_ema_trends_match_pandas_over_long_history(spark):
    prices = 100 * np.exp(np.cumsum(np.random.default_rng(3).normal(size=5_000) / 100))
    ticks_df = make_df(
        spark, [tick(60 * minute, price=price) for minute, price in enumerate(prices)]
    )
    spans = {"quick": 2, "sluggish": 2_000}
    trends_pdf = (
        compute_ema_trends(ticks_df, spans).toPandas().sort_values("window_start")
    )
    for name, span in spans.items():
        assert trends_pdf[name].to_numpy() == pytest.approx(
            pd.Series(prices).ewm(span=span, adjust=False).mean(), rel=1e-9
        )
