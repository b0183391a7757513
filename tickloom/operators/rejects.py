"""Classify and repair messages that fail validation, and find events that have no valid record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.messages import parse_json_fields, read_number
from tickloom.functions.ticks import is_valid, quality_checks
from tickloom.functions.times import DAY, to_micros
from tickloom.operators.parsing import with_tick_fields
from tickloom.schemas import LOADED_TICK_SCHEMA, REQUIRED_FIELDS

# Microseconds per epoch unit that producers may send (s, ms, us), and the maximum distance from the ingestion time.
_EPOCH_UNITS = (1_000_000, 1_000, 1)
_PLAUSIBLE_AGE = 7 * DAY


def with_reject_reason(bronze: DataFrame) -> DataFrame:
    """Add ``reject_reason``: the first check that each raw message fails, or null for a valid tick."""
    reason = F.when(~F.col("is_json_object"), "not_json_object")
    for error_code, check in quality_checks().items():
        reason = reason.when(~check, error_code)
    return with_tick_fields(bronze, fields=REQUIRED_FIELDS).select(
        *bronze.columns, reason.alias("reject_reason")
    )


def repair_ticks(rejected: DataFrame) -> DataFrame:
    """Repair invalid messages and return those that become valid, in the loaded tick schema plus ``repaired_fields``.

    Repairs use only the message itself: a missing symbol falls back to the message key, a numeric time is read as an
    epoch in the unit that puts it near the ingestion time, and a volume such as 12.0 or 1e3 is cast to an integer.
    """
    raw_fields = parse_json_fields(
        "raw_json", {"event_time": "string", "volume": "string"}
    )
    invalid_ticks = (
        with_tick_fields(rejected).filter(~is_valid()).withColumn("sent", raw_fields)
    )
    volume = read_number(F.col("sent.volume"))
    repairs = {
        "symbol": F.col("message_key"),
        "event_time": _epoch_to_timestamp(read_number(F.col("sent.event_time"))),
        "volume": F.when((volume % 1 == 0) & (F.abs(volume) < 2**53), volume).cast(
            "bigint"
        ),
    }
    repaired_ticks = invalid_ticks.withColumns(
        {
            "repaired_fields": F.concat_ws(
                ",", *(F.when(F.isnull(name), name) for name in repairs)
            ),
            **{name: F.coalesce(name, repair) for name, repair in repairs.items()},
        }
    )
    return repaired_ticks.filter(is_valid()).select(
        *LOADED_TICK_SCHEMA.names, "repaired_fields"
    )


def find_unrecovered_events(bronze: DataFrame) -> DataFrame:
    """Return events that have no valid record, with all their failed checks, for the producer to resend."""
    checks = {
        error_code: check
        for error_code, check in quality_checks().items()
        if error_code != "missing_event_id"
    }
    ticks_with_id = with_tick_fields(bronze, fields=REQUIRED_FIELDS).filter(
        F.isnotnull("event_id")
    )
    events = ticks_with_id.groupBy("event_id").agg(
        F.count("*").alias("rejected_copies"),
        F.concat_ws(
            ",",
            *(
                F.when(~F.bool_and(check), error_code)
                for error_code, check in checks.items()
            ),
        ).alias("faults"),
        F.max("ingestion_time").alias("last_ingestion_time"),
        F.bool_or(is_valid()).alias("recovered"),
    )
    return events.filter(~F.col("recovered")).drop("recovered")


def _epoch_to_timestamp(epoch: Column) -> Column:
    ingestion_us = F.unix_micros("ingestion_time")
    candidates = (
        F.when(
            F.abs(epoch * unit - ingestion_us) <= to_micros(_PLAUSIBLE_AGE),
            epoch * unit,
        )
        for unit in _EPOCH_UNITS
    )
    return F.timestamp_micros(F.round(F.coalesce(*candidates)).cast("bigint"))
