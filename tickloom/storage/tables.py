"""Warehouse table definitions: names, keys and partitioning."""

from dataclasses import dataclass

SOURCE_MODES = ("files", "kafka")


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table.

    Attributes:
        name: The table name in the database.
        key: The columns that identify a row.
        dated_by: The timestamp column whose UTC date partitions the table.
        date_column: The name of the date partition column.
        split_by: The partition column for a table that is not partitioned by date.
        bucketed_by: The bucketing column for an unpartitioned table, used to join without shuffling the table.
        feeds: The streams that may append to the table, each with its own checkpoint.
        derived_from: The upstream tables. Replacing any of them makes this table stale.
    """

    name: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    date_column: str = "event_date"
    split_by: str | None = None
    bucketed_by: str | None = None
    feeds: tuple[str, ...] = ("stream",)
    derived_from: tuple["Table", ...] = ()


BRONZE = Table(
    "bronze_ticks_raw",
    dated_by="ingestion_time",
    date_column="ingestion_date",
    feeds=SOURCE_MODES,
)
SILVER = Table("silver_ticks_clean", ("event_id",), "event_time")
KPIS = Table("gold_symbol_kpis", ("window_start", "symbol"), "window_start")
ANOMALIES = Table("gold_anomalies", ("event_id", "anomaly_type"), "event_time")
HEALTH = Table("gold_market_health", ("symbol",))

CORE_TABLES = (BRONZE, SILVER, KPIS, ANOMALIES, HEALTH)

ID_INDEX = Table("silver_id_index", bucketed_by="id_hash", derived_from=(SILVER,))
HOUR_STATES = Table(
    "gold_symbol_hours",
    ("hour_start", "symbol"),
    "hour_start",
    derived_from=(SILVER, ANOMALIES),
)

CHECKED = Table("bronze_ticks_checked", split_by="is_rejected")
EXPIRED = Table("silver_ticks_expired", ("event_id",), "event_time")
CORRECTIONS = Table(
    "silver_symbol_corrections", ("event_id", "old_symbol", "new_symbol"), "event_time"
)
LATE_ARRIVALS = Table("silver_late_arrivals", ("event_id",), "event_time")
QUARANTINE = Table("silver_ticks_set_aside", ("event_id",), "event_time")
FINAL_KPIS = Table("gold_final_kpis", ("window_start", "symbol"), "window_start")
OPEN_MINUTES = Table("gold_open_minutes", ("window_start", "symbol"))
MINUTE_TURNOVER = Table(
    "gold_minute_turnover", ("window_start", "symbol"), "window_start"
)
SLIDING_VWAP = Table("gold_sliding_vwap", ("window_start", "symbol"), "window_start")
ACTIVE_DAYS = Table("gold_active_days", ("day_start", "symbol"), "day_start")
ACTIVITY_GAPS = Table(
    "gold_silent_spells", ("symbol", "last_event_time"), "last_event_time"
)
SOURCE_MATCHES = Table(
    "audit_source_matches", ("event_id",), "first_kafka_time", "kafka_date"
)
DAILY_ID_SKETCHES = Table("audit_daily_id_sketches", ("ingestion_date",))
SYMBOL_COUNTS = Table("audit_symbol_counts", ("symbol",))
RECENT_ANOMALIES = Table("audit_recent_anomalies")
PROPOSED_THRESHOLDS = Table("model_proposed_thresholds", ("symbol",))
JUMP_SCORES = Table("model_jump_scores", ("event_id",))
