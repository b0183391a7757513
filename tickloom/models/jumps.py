"""Price jump classifier that uses anomaly hints as training labels and can score any tick."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import PRICE_JUMP, TRADE_ORDER, has_hint
from tickloom.models.features import with_price_context
from tickloom.storage.scratch import materialize

_FEATURES = ("from_median", "from_nearest")

# Bin width and maximum bin index for log distances. Larger distances add no information and are clipped.
_STEP = 0.002
_STEPS = 30


def build_jump_examples(ticks: DataFrame) -> DataFrame:
    """Return each tick's binned features and an ``is_jump`` label derived from its hint."""
    labeled = ticks.select(
        "symbol", *TRADE_ORDER, "price", has_hint(PRICE_JUMP).alias("is_jump")
    )
    binned_features = (
        F.least(F.floor(F.col(name) / _STEP), F.lit(_STEPS)).alias(name)
        for name in _FEATURES
    )
    return with_price_context(labeled).select(
        "event_id", "symbol", "event_time", "is_jump", *binned_features
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to all examples.

    The features have low cardinality, so identical examples are aggregated in one pass and the optimizer
    iterates over at most a few thousand weighted rows, regardless of the tick count.
    """
    weighted = examples.groupBy(*_FEATURES, "is_jump").agg(
        F.count("*").cast("double").alias("weight")
    )
    # A pseudo-example of weight 0.5 per class keeps the fit well defined when one or both classes are missing.
    prior = examples.sparkSession.range(2).select(
        *((F.col("id") * _STEPS).alias(name) for name in _FEATURES),
        (F.col("id") == 1).alias("is_jump"),
        F.lit(0.5).alias("weight"),
    )
    features = array_to_vector(F.array(*_FEATURES).cast("array<double>")).alias(
        "features"
    )
    train_data = weighted.unionByName(prior).select(
        features, F.col("is_jump").cast("double").alias("label"), "weight"
    )
    return LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4).fit(
        materialize(train_data).coalesce(1)
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Compute each example's jump probability and its prediction at a 0.5 threshold, using column expressions."""
    log_odds = model.intercept + sum(
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return examples.select(
        "event_id",
        "symbol",
        "is_jump",
        probability.alias("jump_score"),
        (probability >= 0.5).alias("predicted_jump"),
    )


def compute_precision_recall(scores: DataFrame) -> DataFrame:
    """Return one row with the precision and recall of the predictions against the hint labels."""
    true_positives = F.count_if(F.col("is_jump") & F.col("predicted_jump"))
    return scores.agg(
        F.try_divide(true_positives, F.count_if("predicted_jump")).alias("precision"),
        F.try_divide(true_positives, F.count_if("is_jump")).alias("recall"),
    )
