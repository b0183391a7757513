"""Cluster symbols by liquidity so that similar symbols can share alert thresholds."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import has_positive_spread, relative_spread
from tickloom.scaling.quantiles import exact_percentiles
from tickloom.storage.scratch import materialize

_MEDIANS = {"median_volume": ("volume", 50), "median_spread": ("spread", 50)}


def build_liquidity_profiles(ticks: DataFrame, min_ticks: int = 5) -> DataFrame:
    """Compute the exact median volume and relative spread per symbol with at least ``min_ticks`` two-sided quotes."""
    quotes = ticks.filter(has_positive_spread()).select(
        "symbol", "volume", relative_spread().alias("spread")
    )
    eligible_symbols = (
        quotes.groupBy("symbol").count().filter(F.col("count") >= min_ticks)
    )
    return exact_percentiles(quotes, ["symbol"], _MEDIANS).join(
        eligible_symbols, "symbol", "left_semi"
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, num_runs: int = 3) -> DataFrame:
    """Add a ``cluster`` column using k-means on standardized log features, keeping the best of ``num_runs`` fits."""
    profiles = materialize(profiles)
    stats = profiles.agg(
        F.count_distinct(*_MEDIANS).alias("points"),
        *(
            F.struct(F.avg(F.log(name)), F.stddev_pop(F.log(name))).alias(name)
            for name in _MEDIANS
        ),
    ).first()
    if stats.points < 2:
        return profiles.withColumn("cluster", F.lit(0))

    standardized = (
        (F.log(name) - stats[name][0]) / (stats[name][1] or 1) for name in _MEDIANS
    )
    points = profiles.withColumn("features", array_to_vector(F.array(*standardized)))
    models = [
        KMeans(k=k, seed=seed, tol=0, maxIter=200, predictionCol="cluster").fit(points)
        for seed in range(num_runs)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )
