"""Anomaly rules shared by batch jobs, streaming jobs and tuning reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    PRICE_JUMP,
    delay_seconds,
    has_hint,
    relative_spread,
)
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds


@dataclass(frozen=True)
class AnomalyRule:
    """Detection rule for one anomaly type. Without a threshold, it matches the producer hint of the same name."""

    name: str
    observed: Column
    threshold: float | None
    severity: str

    @property
    def matches(self) -> Column:
        """Whether a tick violates the rule; false when the observed metric is null."""
        if self.threshold is None:
            return has_hint(self.name)
        return F.coalesce(self.observed >= self.threshold, F.lit(False))


def get_threshold_rules(
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> list[AnomalyRule]:
    """Return the rules that compare a metric against a threshold."""
    return [
        AnomalyRule("volume_spike", F.col("volume"), thresholds.volume, "high"),
        AnomalyRule(
            "wide_spread", relative_spread(), thresholds.relative_spread, "medium"
        ),
        AnomalyRule(
            "delayed_event", delay_seconds(), thresholds.delay_seconds, "medium"
        ),
    ]


def get_all_rules(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> list[AnomalyRule]:
    """Return the threshold rules plus the hint-based price jump rule."""
    return [
        *get_threshold_rules(thresholds),
        AnomalyRule(PRICE_JUMP, F.col("price"), None, "high"),
    ]


def count_rule_violations(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Count the rules a tick violates, which equals the number of anomaly rows it produces."""
    return sum(rule.matches.cast("int") for rule in get_all_rules(thresholds))
