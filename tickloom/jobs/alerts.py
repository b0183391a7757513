"""Jobs that detect anomalies beyond the fixed rules, add context to them and tune the rules."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.common import read_tick_history
from tickloom.operators import detectors, tuning
from tickloom.operators.anomalies import sessionize_anomalies
from tickloom.operators.sketches import propose_thresholds
from tickloom.settings import SCRATCH_SITE, Site
from tickloom.storage.tables import PROPOSED_THRESHOLDS
from tickloom.storage.warehouse import Warehouse


def computed_price_jumps(spark: SparkSession, archive: str) -> DataFrame:
    """Detect price jumps from prices alone, regardless of producer hints.

    Flags ticks that deviate five percent or more from the median of the previous five. Useful for feeds without hints.
    """
    return detectors.price_jumps(read_tick_history(spark, archive))


def relative_volume_spikes(spark: SparkSession, archive: str) -> DataFrame:
    """Detect volume spikes relative to each symbol's daily median.

    A single fixed threshold misses spikes in thinly traded symbols and flags every trade of a low-priced coin.
    This job uses eight times the daily median instead.
    """
    return detectors.detect_volume_outliers(read_tick_history(spark, archive))


def adaptive_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Detect volumes and spreads above the 99th percentile of the symbol's previous trading day.

    Unlike a same-day median, these thresholds are known before the first trade. Each alert includes
    the number of ticks used to compute its threshold.
    """
    return detectors.detect_previous_day_breaches(read_tick_history(spark, archive))


def anomaly_context(spark: SparkSession, archive: str) -> DataFrame:
    """Summarize trading in the minute before and after each volume spike.

    Comparing the two windows shows whether the spike moved the market.
    """
    return detectors.summarize_spike_windows(read_tick_history(spark, archive))


def anomaly_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Sessionize each symbol's anomalies into incidents.

    An incident ends when its symbol has no anomaly for over a minute, so a burst is reported once.
    """
    return sessionize_anomalies(read_tick_history(spark, archive))


def rule_hint_agreement(spark: SparkSession, archive: str) -> DataFrame:
    """Compare the threshold rules against producer hints for each symbol.

    Low recall suggests the threshold is too high for the symbol; low precision suggests it is too low.
    """
    return tuning.compare_rules_to_hints(read_tick_history(spark, archive))


def threshold_sweep(spark: SparkSession, archive: str) -> DataFrame:
    """Count the alerts each candidate threshold would raise.

    Evaluates five thresholds per rule in a single scan, to help choose ones with a manageable alert volume.
    """
    return tuning.count_alerts_by_threshold(read_tick_history(spark, archive))


def approx_threshold_calibration(
    spark: SparkSession, archive: str, *, site: Site = SCRATCH_SITE
) -> DataFrame:
    """Store and return per-symbol volume and spread thresholds that would flag about one percent of ticks."""
    return Warehouse.at(spark, site).replace(
        PROPOSED_THRESHOLDS, propose_thresholds(read_tick_history(spark, archive))
    )


def clipped_spread_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate each symbol's baseline relative spread by iteratively removing outliers.

    A plain mean and standard deviation would be inflated by the outliers that alerts are meant to catch.
    """
    return tuning.estimate_baseline_spreads(read_tick_history(spark, archive))
