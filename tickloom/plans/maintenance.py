"""Table maintenance: backfills and compaction."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, timestamp_or_now
from tickloom.operators.anomalies import detect_anomalies
from tickloom.plans.gold import with_computed_time
from tickloom.plans.health import recount_anomalies
from tickloom.scaling.lookup import Lookup
from tickloom.schemas import RAW_MESSAGE_SCHEMA
from tickloom.settings import Thresholds
from tickloom.storage import updates
from tickloom.storage.partitions import hours_of_day
from tickloom.storage.tables import ANOMALIES, BRONZE
from tickloom.storage.warehouse import Warehouse

TARGET_FILE_BYTES = 128 * 1024 * 1024

_DATE_COLUMN = BRONZE.date_column


def backfill_anomalies(
    warehouse: Warehouse,
    ticks: DataFrame,
    day: date,
    thresholds: Thresholds,
    clock: datetime | None = None,
) -> None:
    """Recompute and overwrite one UTC day of anomalies, even if none are found, then refresh the health counts."""
    start = datetime.combine(day, time.min, timezone.utc)
    day_ticks = ticks.filter(
        (F.col("event_time") >= timestamp_or_now(start))
        & (F.col("event_time") < timestamp_or_now(start + DAY))
    )
    updates.replace_hours(
        warehouse,
        ANOMALIES,
        with_computed_time(detect_anomalies(day_ticks, thresholds), clock),
        hours_of_day(day),
    )
    recount_anomalies(warehouse, hours_of_day(day))


def compact_bronze(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the files in each bronze date partition, and return one summary row per day.

    The compacted table is committed only if every day's row count is unchanged. Streams can keep appending during
    and after compaction. The original small files they wrote are no longer read, but are not deleted.
    """
    if target_file_bytes < 1:
        raise ValueError("the target file size must be positive")
    high_water_marks = warehouse.stream_marks(BRONZE)
    bronze = warehouse.table_with_files(BRONZE, until=high_water_marks)
    plan_lookup = Lookup(
        _plan_compaction(bronze, target_file_bytes), total_files=F.sum("files")
    )
    compaction_plan = plan_lookup.rows

    def validate_row_counts(compacted: DataFrame) -> None:
        counts = (
            compacted.groupBy(_DATE_COLUMN)
            .count()
            .join(compaction_plan, _DATE_COLUMN, "full")
        )
        if not counts.filter(
            ~F.col("count").eqNullSafe(F.col("rows_before"))
        ).isEmpty():
            raise RuntimeError(
                f"compaction changed the row counts; {warehouse.name_of(BRONZE)} was left as it was"
            )

    # Hashing the source file and row index distributes duplicate rows evenly and is deterministic across task retries.
    salted = plan_lookup.join(
        bronze.withColumn("origin", F.xxhash64("file.file_path", "file.row_index")),
        [_DATE_COLUMN],
    )
    partition_id = (F.col("first_file") + F.pmod("origin", "files")).cast("int")
    repartitioned = salted.repartitionById(
        plan_lookup.measures["total_files"] or 1, partition_id
    ).select(*RAW_MESSAGE_SCHEMA.names)
    warehouse.replace(
        BRONZE,
        repartitioned,
        validate_row_counts,
        arranged=True,
        until=high_water_marks,
    )
    return _summarize_compaction(
        warehouse.table_with_files(BRONZE, until=high_water_marks), compaction_plan
    )


def _plan_compaction(bronze: DataFrame, target_file_bytes: int) -> DataFrame:
    """Return each day's current row and file counts, target file count and first output file index."""
    file_stats = bronze.groupBy(
        _DATE_COLUMN, "file.file_path", "file.file_size"
    ).count()
    daily_stats = file_stats.groupBy(_DATE_COLUMN).agg(
        F.sum("count").alias("rows_before"),
        F.count("*").alias("files_before"),
        F.ceil(F.sum("file_size") / target_file_bytes).alias("files"),
    )
    return daily_stats.withColumn(
        "first_file", F.sum("files").over(Window.orderBy(_DATE_COLUMN)) - F.col("files")
    )


def _summarize_compaction(
    compacted: DataFrame, compaction_plan: DataFrame
) -> DataFrame:
    """Summarize each compacted day. Payloads are compared by SHA-256 so the distinct count does not shuffle them."""
    distinct_columns = [
        F.unhex(F.sha2(name, 256)) if name == "raw_json" else name
        for name in RAW_MESSAGE_SCHEMA.names
    ]
    daily_stats = compacted.groupBy(_DATE_COLUMN).agg(
        F.count("*").alias("bronze_rows"),
        F.count_distinct(F.struct(*distinct_columns)).alias("distinct_rows"),
        F.coalesce(F.sum(F.octet_length("raw_json")), F.lit(0)).alias("payload_bytes"),
        F.max("ingestion_time").alias("latest_ingestion_time"),
    )
    file_counts = compacted.groupBy(_DATE_COLUMN).agg(
        F.count_distinct("file.file_path").alias("files_after")
    )
    return daily_stats.join(
        compaction_plan.select(_DATE_COLUMN, "files_before"), _DATE_COLUMN
    ).join(file_counts, _DATE_COLUMN)
