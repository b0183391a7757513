"""Rule-based anomaly detection and sessionization for ticks."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.rules import AnomalyRule, get_all_rules
from tickloom.functions.times import MINUTE, to_micros, micros_between, window_start
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds


def detect_anomalies(
    ticks: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per tick and violated rule, in a single scan with no shuffle. Supports streaming input.

    Each rule is evaluated once per tick, so ``(event_id, anomaly_type)`` is unique whenever ``event_id`` is.
    """
    rules = get_all_rules(thresholds)
    rule_results = [
        F.struct(
            rule.matches.alias("matches"),
            F.lit(rule.name).alias("anomaly_type"),
            rule.observed.cast("double").alias("observed_value"),
            F.lit(rule.threshold).cast("double").alias("threshold"),
            F.lit(rule.severity).alias("severity"),
        )
        for rule in rules
    ]
    return (
        ticks.filter(_any_rule_violated(rules))
        .select(
            "event_id",
            "symbol",
            "event_time",
            F.inline(F.array(*rule_results)),
            "anomaly_hint",
        )
        .filter("matches")
        .drop("matches")
    )


def sessionize_anomalies(
    ticks: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    gap: timedelta = MINUTE,
) -> DataFrame:
    """Return one row per episode: a run of a symbol's anomalies with at most ``gap`` between consecutive ones.

    Anomalies in the same tumbling window of width ``gap`` always share an episode, so they are pre-aggregated
    per window. Only these aggregates, whose count is bounded by the time range, are sorted per symbol.
    """
    rules = sorted(get_all_rules(thresholds), key=lambda rule: rule.name)
    window_stats = (
        ticks.filter(_any_rule_violated(rules))
        .groupBy("symbol", window_start("event_time", gap))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("ticks"),
            *(F.count_if(rule.matches).alias(rule.name) for rule in rules),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first_time")
    idle_micros = micros_between(F.lag("last_time").over(symbol_window), "first_time")
    violated_by_rule = {rule.name: F.sum(rule.name) > 0 for rule in rules}
    is_high_severity = reduce(
        or_, (violated_by_rule[rule.name] for rule in rules if rule.severity == "high")
    )
    return (
        window_stats.withColumn("opens", idle_micros > to_micros(gap))
        .withColumn("episode", F.count_if("opens").over(symbol_window))
        .groupBy("symbol", "episode")
        .agg(
            F.min("first_time").alias("episode_start"),
            F.max("last_time").alias("episode_end"),
            sum(F.sum(rule.name) for rule in rules).alias("anomaly_count"),
            F.sum("ticks").alias("tick_count"),
            F.concat_ws(
                ",", *(F.when(flag, name) for name, flag in violated_by_rule.items())
            ).alias("anomaly_types"),
            F.when(is_high_severity, "high").otherwise("medium").alias("severity"),
        )
        .drop("episode")
    )


def _any_rule_violated(rules: list[AnomalyRule]) -> Column:
    return reduce(or_, (rule.matches for rule in rules))
