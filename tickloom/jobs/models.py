"""Model training and scoring jobs. Predictive models train on earlier days and hold out the last day for scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.rules import get_all_rules
from tickloom.functions.times import timestamp_or_now
from tickloom.jobs.common import (
    ARCHIVE_CLOSE,
    ARCHIVE_OPEN,
    LAST_DAY,
    read_tick_history,
)
from tickloom.models import activity, factor, jumps, liquidity, outliers, regimes
from tickloom.operators.comovement import compute_bar_returns
from tickloom.settings import SCRATCH_SITE, Site
from tickloom.storage.folders import ManagedFolder
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import JUMP_SCORES
from tickloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def price_jump_classifier(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Train and save a price-jump classifier, score the last day, and log precision and recall.

    Labels come from anomaly hints. Features use only neighbouring prices, so the model can score feeds without hints.
    """
    warehouse = Warehouse.at(spark, site)
    examples_df = materialize(
        jumps.build_jump_examples(read_tick_history(spark, archive))
    )
    is_training_row = F.col("event_time") < timestamp_or_now(LAST_DAY)
    model = jumps.train(examples_df.filter(is_training_row))
    model_path = str(
        ManagedFolder(warehouse.location / "_models", "price_jump").path / "model"
    )
    model.save(model_path)
    scores_df = warehouse.replace(
        JUMP_SCORES, jumps.score(model, examples_df.filter(~is_training_row))
    )
    log.info(
        "price jump model %s: %s",
        model_path,
        jumps.compute_precision_recall(scores_df).first().asDict(),
    )
    return scores_df


def tick_outlier_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Return each tick's outlier score within its symbol and whether the producer flagged it as anomalous.

    Scoring is unsupervised and needs no thresholds. The hint is included only for evaluation.
    """
    hint = F.col("anomaly_hint")
    is_hinted_anomaly = F.when(
        hint.isin([rule.name for rule in get_all_rules()]), True
    ).when(hint == "normal", False)
    return outliers.score_outliers(
        read_tick_history(spark, archive), is_hinted_anomaly.alias("hinted")
    )


def activity_forecast(spark: SparkSession, archive: str) -> DataFrame:
    """Return each symbol's forecast and actual tick counts for each half hour of the last day.

    The forecast uses only earlier days. It supports capacity planning and helps distinguish outages from normal inactivity.
    """
    num_slots = (ARCHIVE_CLOSE - LAST_DAY) // activity.SLOT
    return activity.forecast_activity(
        read_tick_history(spark, archive), LAST_DAY, num_slots, LAST_DAY - ARCHIVE_OPEN
    )


def liquidity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Group symbols into four clusters by typical trade size and spread.

    Symbols in the same cluster can share alert thresholds, which helps those with sparse data.
    """
    return liquidity.cluster_profiles(
        liquidity.build_liquidity_profiles(read_tick_history(spark, archive))
    )


def market_factor(spark: SparkSession, archive: str) -> DataFrame:
    """Fit the leading common factor of returns and return each symbol's loading.

    The explained variance ratio measures market-wide comovement.
    """
    return factor.fit_leading_factor(
        compute_bar_returns(read_tick_history(spark, archive))
    )


def volatility_regimes(spark: SparkSession, archive: str) -> DataFrame:
    """Label each symbol's traded minutes with a calm or turbulent volatility regime.

    Alerts can then account for high-volatility periods such as the open, the close and news events.
    """
    sequences = regimes.build_daily_sequences(read_tick_history(spark, archive))
    model = regimes.fit_regimes(sequences)
    log.info("volatility regimes: %s", model)
    return regimes.label_minutes(model, sequences)
