"""End-to-end flow from a source through the bronze, silver and gold layers."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.plans.gold import rebuild_gold
from tickloom.plans.silver import rebuild_silver
from tickloom.plans.validation import missing_tables
from tickloom.schemas import BROKER_RECORD_SCHEMA
from tickloom.settings import (
    DEFAULT_DATABASE,
    DEFAULT_THRESHOLDS,
    Broker,
    Site,
    Thresholds,
)
from tickloom.sources.archive import stream_parquet
from tickloom.sources.kafka import subscribe
from tickloom.storage import updates
from tickloom.storage.tables import BRONZE, SILVER, SOURCE_MODES
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.bronze import (
    build_file_ingestion_stream,
    build_record_ingestion_stream,
)
from tickloom.streaming.runner import run_available_now

LAYERS = ("bronze", "silver", "gold")


class FlowCheckError(RuntimeError):
    """Raised when the output tables of a run fail validation."""


@dataclass(frozen=True)
class Flow:
    """Configuration for a flow.

    Attributes:
        location: Shared directory for tables and checkpoints. Defaults to the location of the existing database.
        database: Database in which the tables are registered.
        source_mode: ``files`` or ``kafka``. Both modes can write to the same database, with separate checkpoints.
        landing_folder: Input directory for tick files. Defaults to ``raw_ticks`` under ``location``.
        file_memory: Maximum file age relative to the newest file; older files are ignored. Unlimited by default.
        broker: Subscription settings for ``kafka`` mode.
        record_archive: Parquet file or directory of records to read when no broker is configured.
        use_broker_time: Use the broker timestamp as the ingestion time. Recommended for replays.
        batch_size: Maximum number of files or records per micro-batch. Defaults to the source's own limit.
        thresholds: Thresholds for the anomaly rules.
        clock: Processing time of the run. Defaults to the current time.
    """

    location: str | None = None
    database: str = DEFAULT_DATABASE
    source_mode: str = "files"
    landing_folder: str | None = None
    file_memory: timedelta | None = None
    broker: Broker | None = None
    record_archive: str | None = None
    use_broker_time: bool = False
    batch_size: int | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    clock: datetime | None = None

    def __post_init__(self) -> None:
        if self.source_mode not in SOURCE_MODES:
            raise ValueError(
                f"source mode must be one of {SOURCE_MODES}, not {self.source_mode!r}"
            )
        if self.source_mode == "kafka" and not (self.broker or self.record_archive):
            raise ValueError("kafka mode needs a broker or a record archive")

    @classmethod
    def at(cls, spark: SparkSession, site: Site, **settings: Any) -> "Flow":
        """Create a flow with the given settings, using the site's warehouse and its default ``landing_folder``."""
        warehouse = Warehouse.at(spark, site)
        return cls(
            str(warehouse.location),
            warehouse.database,
            landing_folder=_default_landing_path(warehouse),
            **settings,
        )


def build_ingestion_writer(warehouse: Warehouse, flow: Flow) -> DataStreamWriter:
    """Build the stream writer that ingests the flow's source into bronze."""
    if flow.source_mode == "files":
        landing_path = flow.landing_folder or _default_landing_path(warehouse)
        return build_file_ingestion_stream(
            warehouse, landing_path, flow.clock, flow.batch_size, flow.file_memory
        )
    if flow.broker:
        records = subscribe(warehouse.spark, flow.broker, flow.batch_size)
    else:
        records = stream_parquet(
            warehouse.spark, flow.record_archive, BROKER_RECORD_SCHEMA
        )
    return build_record_ingestion_stream(
        warehouse, records, flow.clock, flow.use_broker_time
    )


def run_flow(
    spark: SparkSession, flow: Flow, start_at: str = "bronze", stop_after: str = "gold"
) -> Warehouse:
    """Ingest new data into bronze, fully rebuild silver and gold, and validate the result.

    Safe to schedule: rerunning after a failure at any point neither loses nor duplicates rows. A run that starts at
    a later layer reads only the layer directly upstream, and fails without making changes if that layer is missing.
    """
    if not {start_at, stop_after} <= set(LAYERS) or LAYERS.index(
        start_at
    ) > LAYERS.index(stop_after):
        raise ValueError(
            f"a run covers some of {LAYERS} in this order, not {start_at!r} to {stop_after!r}"
        )
    layers = LAYERS[LAYERS.index(start_at) : LAYERS.index(stop_after) + 1]
    warehouse = Warehouse(spark, flow.location, flow.database)
    if "bronze" in layers:
        run_available_now(spark, build_ingestion_writer(warehouse, flow))

    clock = flow.clock or datetime.now(timezone.utc)
    if "silver" in layers:
        metrics = rebuild_silver(warehouse, warehouse.read(BRONZE), clock)
        if metrics["silver_rows"] != metrics["distinct_event_ids"]:
            raise FlowCheckError(
                f"event ids repeat in {warehouse.name_of(SILVER)}: {metrics}"
            )
    if "gold" in layers:
        rebuild_gold(
            warehouse, updates.recovered(warehouse, SILVER), flow.thresholds, clock
        )
    if layers == LAYERS and (missing := missing_tables(warehouse)):
        raise FlowCheckError(f"missing from {warehouse.database}: {', '.join(missing)}")
    return warehouse


def _default_landing_path(warehouse: Warehouse) -> str:
    return str(warehouse.location / "raw_ticks")
