"""Rebuild the silver tick table and quarantine rejected messages."""

import json
import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.operators.parsing import (
    parse_count_aggregates,
    profile_parsing,
    parse_ticks,
)
from tickloom.operators.rejects import with_reject_reason
from tickloom.operators.silver import clean_ticks, silver_rows
from tickloom.operators.summaries import summarize_silver
from tickloom.storage.tables import CHECKED, SILVER
from tickloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "bronze_ticks_rejected"
ACCEPTED = "bronze_ticks_accepted"


def rebuild_silver(
    warehouse: Warehouse, bronze: DataFrame, clock: datetime | None = None
) -> dict[str, Any]:
    """Overwrite the silver table, then log and return the parsing and output metrics.

    Parse counts are collected by an ``Observation`` during the write, so no message is parsed twice.
    """
    observation = Observation()
    ticks = parse_ticks(bronze).observe(observation, *parse_count_aggregates())
    silver = warehouse.replace(SILVER, silver_rows(clean_ticks(ticks), clock))
    row_json = F.to_json(
        F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"}
    )
    summary = json.loads(summarize_silver(silver).select(row_json).first()[0])
    # If there are no valid ticks, Spark prunes the plan along with its observed metrics.
    metrics = (
        observation.get
        if summary["silver_rows"]
        else profile_parsing(bronze).first().asDict()
    ) | summary
    log.info("rebuilt %s: %s", warehouse.name_of(SILVER), metrics)
    return metrics


def split_rejects(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Rebuild the accepted and quarantine views of raw messages, and return the rejected rows with their reasons.

    Messages are parsed and written once, into two partitions that are committed atomically. Each view reads one.
    """
    classified = with_reject_reason(bronze).withColumn(
        CHECKED.split_by, F.isnotnull("reject_reason")
    )
    checked = warehouse.replace(CHECKED, classified)
    columns = ", ".join(bronze.columns)
    source_table = warehouse.name_of(CHECKED)
    warehouse.catalog.point(
        ACCEPTED, f"SELECT {columns} FROM {source_table} WHERE NOT {CHECKED.split_by}"
    )
    warehouse.catalog.point(
        QUARANTINE,
        f"SELECT {columns}, reject_reason FROM {source_table} WHERE {CHECKED.split_by}",
    )
    return checked.filter(CHECKED.split_by).drop(CHECKED.split_by)
