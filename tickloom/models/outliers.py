"""Unsupervised outlier scoring of ticks relative to their symbol, without fixed thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import TRADE_ORDER, has_positive_spread, relative_spread
from tickloom.functions.times import SECOND, to_micros, micros_between
from tickloom.models.features import with_price_context
from tickloom.scaling.lookup import Lookup
from tickloom.storage.scratch import materialize

_SIGNALS = ("move", "size", "width", "lag")

# Histogram bin width for the log-scale signals.
_BIN_WIDTH = 0.05

# Lower bound on the scale, to avoid inflated z-scores for symbols with a few near-identical ticks.
_MIN_SCALE = 0.3

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Price moves are measured in units of this log distance.
_MOVE_UNIT = 0.002


def score_outliers(ticks: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each tick's ``outlier_score`` (0 is least anomalous), followed by any ``extra_cols``.

    Four signals are measured on a log scale: distance from neighboring prices, volume, spread and producer
    lag. Each is converted to a robust z-score using per-symbol quartiles, and the outlier score is the L2 norm
    of the positive z-scores. Missing signals contribute 0.
    """
    lag = F.greatest(
        micros_between("event_time", "producer_time"), F.lit(0)
    ) / to_micros(SECOND)
    features = ticks.select(
        "symbol",
        *TRADE_ORDER,
        "price",
        F.log("volume").alias("size"),
        F.when(has_positive_spread(), F.log(relative_spread())).alias("width"),
        F.log1p(lag).alias("lag"),
        *extra_cols,
    )
    extra_names = features.columns[len(features.columns) - len(extra_cols) :]
    moves = with_price_context(features).withColumn(
        "move", F.log1p(F.col("from_median") / _MOVE_UNIT)
    )
    signals = materialize(moves.select("event_id", "symbol", *_SIGNALS, *extra_names))

    z_scores = (
        (F.col(name) - F.col(f"{name}_centre")) / F.col(f"{name}_scale")
        for name in _SIGNALS
    )
    l2_norm = F.sqrt(sum(F.greatest(z_score, F.lit(0.0)) ** 2 for z_score in z_scores))
    with_stats = Lookup(_compute_scaling_stats(signals)).join(signals, ["symbol"])
    return with_stats.select(
        "event_id", "symbol", l2_norm.alias("outlier_score"), *extra_names
    )


def _compute_scaling_stats(signals: DataFrame) -> DataFrame:
    """Compute each signal's center and scale per symbol. Histograms, unlike sketches, do not depend on row order."""
    values = signals.unpivot("symbol", list(_SIGNALS), "signal", "value").filter(
        F.isnotnull("value")
    )
    bins = values.groupBy(
        "symbol", "signal", F.floor(F.col("value") / _BIN_WIDTH).alias("bin")
    ).count()
    window = Window.partitionBy("symbol", "signal")
    cdf = bins.withColumn(
        "share",
        F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window),
    )

    def quantile(name: str, q: float) -> Column:
        return (
            F.min(
                F.when((F.col("signal") == name) & (F.col("share") >= q), F.col("bin"))
            )
            + 0.5
        ) * _BIN_WIDTH

    def robust_scale(name: str) -> Column:
        return F.greatest(
            (quantile(name, 0.75) - quantile(name, 0.25)) / _NORMAL_IQR,
            F.lit(_MIN_SCALE),
        )

    return cdf.groupBy("symbol").agg(
        *(quantile(name, 0.5).alias(f"{name}_centre") for name in _SIGNALS),
        *(robust_scale(name).alias(f"{name}_scale") for name in _SIGNALS),
    )
