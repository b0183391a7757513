"""Streaming jobs that parse, validate and deduplicate bronze messages."""

from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.times import to_interval_string
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.silver import filter_valid_ticks, with_derived_metrics
from tickloom.plans.incremental import apply_incremental_load
from tickloom.settings import DEFAULT_THRESHOLDS, Thresholds
from tickloom.storage.tables import BRONZE, SILVER
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.runner import build_foreach_batch_writer


def append_only_silver(
    warehouse: Warehouse, bronze: DataFrame, memory: timedelta | None = None
) -> DataStreamWriter:
    """Append each event once, as soon as any valid record for it arrives. Written rows are never updated.

    By default, event IDs stay in state indefinitely because duplicates can arrive at any time. For a stream in
    ingestion order, ``memory`` bounds state with a watermark: duplicates ingested further apart may pass as new.
    """
    ticks = deduplicate_within_arrow_batches(filter_valid_ticks(parse_ticks(bronze)))
    if memory is None:
        deduplicated_df = ticks.dropDuplicates(["event_id"])
    else:
        deduplicated_df = ticks.withWatermark(
            "ingestion_time", to_interval_string(memory)
        ).dropDuplicatesWithinWatermark(["event_id"])
    return warehouse.stream_into(SILVER, with_derived_metrics(deduplicated_df))


def build_silver_and_gold_stream(
    warehouse: Warehouse,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    clock: datetime | None = None,
) -> DataStreamWriter:
    """Incrementally update silver and all gold tables from bronze, matching the result of a full rebuild.

    Unlike ``append_only_silver``, this lets a late-arriving original replace its duplicate in both silver and gold.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        apply_incremental_load(warehouse, parse_ticks(batch_df), thresholds, clock)

    return build_foreach_batch_writer(
        warehouse.read_stream(BRONZE),
        warehouse,
        "silver_and_gold",
        "append",
        process_batch,
    )


def deduplicate_within_arrow_batches(ticks: DataFrame) -> DataFrame:
    """Deduplicate by event ID within each Arrow batch, without state or a shuffle.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would otherwise go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch["event_id"].unique(), batch["event_id"]))

    return ticks.mapInArrow(deduplicate, ticks.schema)
