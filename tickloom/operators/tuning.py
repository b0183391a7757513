"""Reports for tuning anomaly thresholds."""

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.rules import AnomalyRule, get_threshold_rules
from tickloom.functions.ticks import has_positive_spread, has_hint, relative_spread
from tickloom.scaling.lookup import Lookup
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage.scratch import materialize

CANDIDATE_THRESHOLDS = {
    "volume_spike": (2_500, 5_000, 10_000, 20_000, 50_000),
    "wide_spread": (0.005, 0.01, 0.02, 0.04, 0.08),
    "delayed_event": (15, 30, 60, 120, 300),
}


def compare_rules_to_hints(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a confusion matrix per symbol and threshold rule, against the producer's hint of the same name."""

    def build_confusion_matrix(rule: AnomalyRule) -> Column:
        is_flagged = rule.matches
        is_hinted = has_hint(rule.name)
        both, rule_only, hint_only = map(
            F.count_if,
            (is_flagged & is_hinted, is_flagged & ~is_hinted, ~is_flagged & is_hinted),
        )
        return F.struct(
            F.lit(rule.name).alias("anomaly_type"),
            both.alias("both_count"),
            rule_only.alias("rule_only"),
            hint_only.alias("hint_only"),
            (F.count("*") - both - rule_only - hint_only).alias("neither_count"),
            F.try_divide(both, both + hint_only).alias("hint_recall"),
            F.try_divide(both, both + rule_only).alias("hint_precision"),
        )

    rule_metrics = F.array(
        *map(build_confusion_matrix, get_threshold_rules(thresholds))
    )
    return (
        ticks.groupBy("symbol")
        .agg(rule_metrics.alias("rules"))
        .select("symbol", F.inline("rules"))
    )


def count_alerts_by_threshold(
    ticks: DataFrame, candidates: Mapping[str, Sequence[float]] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the ticks and symbols that each candidate threshold would flag, in a single scan."""
    observed_by_rule = {rule.name: rule.observed for rule in get_threshold_rules()}
    rule_thresholds = [
        (rule, float(threshold))
        for rule, thresholds in candidates.items()
        for threshold in thresholds
    ]
    trials = {f"trial{index}": pair for index, pair in enumerate(rule_thresholds)}
    counts_by_symbol = ticks.groupBy("symbol").agg(
        F.count("*").alias("ticks"),
        *(
            F.count_if(observed_by_rule[rule] >= threshold).alias(trial)
            for trial, (rule, threshold) in trials.items()
        ),
    )
    trial_metrics = [
        F.struct(
            F.lit(rule).alias("anomaly_type"),
            F.lit(threshold).alias("threshold"),
            F.coalesce(F.sum(trial), F.lit(0)).alias("flagged_ticks"),
            F.count_if(F.col(trial) > 0).alias("flagged_symbols"),
            F.try_divide(F.sum(trial), F.sum("ticks")).alias("flagged_share"),
        )
        for trial, (rule, threshold) in trials.items()
    ]
    return counts_by_symbol.agg(F.array(*trial_metrics).alias("report")).select(
        F.inline("report")
    )


def estimate_baseline_spreads(
    ticks: DataFrame, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Estimate each symbol's baseline relative spread using sigma clipping.

    Each iteration permanently drops values more than ``num_stddevs`` standard deviations from the current mean, until
    convergence or ``max_iterations``. The retained values always form an interval, so the state is one row per symbol,
    and each iteration is a single map-side aggregation over the symbols that have not yet converged.
    """
    if num_stddevs < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every value"
        )
    spreads = ticks.filter(has_positive_spread()).select(
        "symbol", relative_spread().alias("value")
    )
    spread = F.col("value")
    mean = F.col("mean_spread")
    max_deviation = num_stddevs * F.col("stddev_spread")
    min_spread = F.col("min_kept_spread")
    max_spread = F.col("max_kept_spread")
    has_outliers = (min_spread < max_spread) & (
        F.greatest(mean - min_spread, max_spread - mean) > max_deviation
    )
    aggregates = [
        F.count("*").alias("kept_count"),
        F.avg(spread).alias("mean_spread"),
        F.stddev_pop(spread).alias("stddev_spread"),
        F.min(spread).alias("min_kept_spread"),
        F.max(spread).alias("max_kept_spread"),
    ]

    spreads.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        initial_state = spreads.groupBy("symbol").agg(
            F.count("*").alias("quote_count"), F.lit(0).alias("rounds"), *aggregates
        )
        state = materialize(initial_state)
        for iteration in range(1, max_iterations + 1):
            unconverged = Lookup(state.filter(has_outliers))
            if not unconverged.count:
                break
            inliers = unconverged.join(spreads, ["symbol"]).filter(
                spread.between(min_spread, max_spread)
                & (F.abs(spread - mean) <= max_deviation)
            )
            updated_state = inliers.groupBy("symbol", "quote_count").agg(
                F.lit(iteration).alias("rounds"), *aggregates
            )
            state = materialize(state.filter(~has_outliers).unionByName(updated_state))
    finally:
        spreads.unpersist()
    return state.select(
        "symbol",
        "quote_count",
        "kept_count",
        "rounds",
        mean,
        "stddev_spread",
        max_spread,
    )
