"""Source feed audits for data loss, duplicates, malformed files and schema drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.ticks import PRICE_JUMP, has_hint, is_valid
from tickloom.functions.times import HOUR, micros_between, window_start
from tickloom.operators.parsing import with_tick_fields
from tickloom.operators.silver import filter_valid_ticks
from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import with_lag_lead
from tickloom.schemas import REQUIRED_FIELDS, TICK_FIELDS
from tickloom.sources.files import explode_body_lines
from tickloom.storage.scratch import materialize

_TRADE_COLUMNS = ("symbol", "event_time", "price", "volume")

# Maps the prefix of a variant value's Spark type name to its JSON type. All other types are numbers.
_JSON_KINDS = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Count bronze messages per ingestion hour as rejected, duplicate or kept in silver.

    Messages are parsed once and aggregated in a single pass with two grouping sets: by hour to count them,
    and by event to find the ingestion hour of the copy that deduplication keeps.
    """
    ticks = with_tick_fields(bronze, fields=(*REQUIRED_FIELDS, "producer_time")).select(
        window_start("ingestion_time", HOUR).alias("hour"),
        F.when(is_valid(), F.col("event_id")).alias("event"),
        is_valid().alias("valid"),
        F.struct(
            F.isnull("producer_time").alias("untimed"),
            "producer_time",
            "ingestion_time",
        ).alias("arrival"),
    )
    groups = ticks.groupingSets([["hour"], ["event"]], "hour", "event").agg(
        F.count("*").alias("rows"),
        F.count_if("valid").alias("valid_rows"),
        F.min("arrival").alias("first"),
    )
    is_hour_group = F.col("hour").isNotNull()
    bronze_count, valid_count = (
        F.sum(F.when(is_hour_group, F.col(name))) for name in ("rows", "valid_rows")
    )
    return groups.groupBy(
        F.coalesce("hour", window_start("first.ingestion_time", HOUR)).alias(
            "ingestion_hour"
        )
    ).agg(
        bronze_count.alias("bronze_rows"),
        (bronze_count - valid_count).alias("rejected_rows"),
        (valid_count - F.count("event")).alias("duplicate_rows"),
        F.count("event").alias("kept_rows"),
    )


def find_duplicate_events(ticks: DataFrame) -> DataFrame:
    """Return events with multiple valid copies, their version count, and whether only some have a price jump hint."""
    versions = (
        filter_valid_ticks(ticks)
        .groupBy("event_id", *_TRADE_COLUMNS, "bid", "ask")
        .agg(
            F.count("*").alias("rows"),
            F.min("ingestion_time").alias("first"),
            F.max("ingestion_time").alias("last"),
            F.count_if(has_hint("duplicate_event")).alias("marked"),
            F.count_if(has_hint(PRICE_JUMP)).alias("jumps"),
        )
    )
    events = versions.groupBy("event_id").agg(
        F.sum("rows").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first").alias("first_ingestion_time"),
        F.max("last").alias("last_ingestion_time"),
        F.sum("marked").alias("marked_copies"),
        F.sum("jumps").between(1, F.sum("rows") - 1).alias("jump_at_risk"),
    )
    return events.filter(F.col("copies") > 1)


def profile_json_fields(bronze: DataFrame) -> DataFrame:
    """Profile top-level JSON fields: observed types, first and last seen times, and whether they are in the schema."""
    messages = bronze.select(
        "ingestion_time",
        F.explode(F.array(F.try_parse_json("raw_json"))).alias("message"),
    )
    entries = messages.lateralJoin(
        bronze.sparkSession.tvf.variant_explode(F.col("message").outer())
    )
    fields = entries.filter(F.isnotnull("key"))
    type_stats = fields.groupBy(
        "key", F.substring_index(F.schema_of_variant("value"), "<", 1).alias("type")
    ).agg(
        F.count("*").alias("rows"),
        F.min("ingestion_time").alias("first"),
        F.max("ingestion_time").alias("last"),
    )
    kind = F.coalesce(
        *(F.when(F.col("type") == name, kind) for name, kind in _JSON_KINDS.items()),
        F.lit("number")
    )
    profile = type_stats.groupBy(
        F.col("key").alias("field_name"), kind.alias("value_kind")
    ).agg(
        F.sum("rows").alias("messages"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    return profile.withColumn("declared", F.col("field_name").isin(*TICK_FIELDS))


def _union_feeds(records: DataFrame, files: DataFrame) -> DataFrame:
    """Union Kafka and file messages. Each row has exactly one of ``kafka_timestamp`` and ``modified_time`` set."""
    kafka_messages = records.select(
        F.col("kafka_value").cast("string").alias("raw_json"), "kafka_timestamp"
    )
    file_messages = explode_body_lines(files).select(
        F.col("line").alias("raw_json"), "modified_time"
    )
    return kafka_messages.unionByName(file_messages, allowMissingColumns=True)


def count_copies_by_source(bronze: DataFrame) -> DataFrame:
    """Count the valid messages ingested from each source per event."""
    valid_ticks = with_tick_fields(bronze, fields=REQUIRED_FIELDS).filter(is_valid())
    source = F.col("source_type")
    counts = F.count_if(source == "kafka").alias("kafka_copies"), F.count_if(
        source == "files"
    ).alias("file_copies")
    return valid_ticks.groupBy("event_id").agg(*counts)


def reconcile_sources(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count each event's copies per source and check whether both sources delivered the same trades for its ID."""
    ticks = filter_valid_ticks(
        with_tick_fields(_union_feeds(records, files), fields=REQUIRED_FIELDS)
    )
    versions = ticks.groupBy("event_id", *_TRADE_COLUMNS).agg(
        F.count("kafka_timestamp").alias("in_kafka"),
        F.count("modified_time").alias("in_files"),
    )
    status = (
        F.when(F.sum("in_files") == 0, "kafka_only")
        .when(F.sum("in_kafka") == 0, "files_only")
        .when(F.min(F.least("in_kafka", "in_files")) > 0, "same")
        .otherwise("differs")
    )
    return versions.groupBy("event_id").agg(
        F.sum("in_kafka").alias("kafka_copies"),
        F.sum("in_files").alias("file_copies"),
        status.alias("status"),
    )


def match_sources(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return events present in both sources, with the first arrival time in each. Supports streaming input.

    Uses a union and a single aggregation instead of a join, so duplicate events cause no fan-out.
    """
    ids = with_tick_fields(_union_feeds(records, files), fields=["event_id"]).filter(
        F.col("event_id").isNotNull()
    )
    arrival_times = ids.groupBy("event_id").agg(
        F.min("kafka_timestamp").alias("first_kafka_time"),
        F.min("modified_time").alias("first_file_time"),
        micros_between(F.min("kafka_timestamp"), F.min("modified_time")).alias(
            "file_lag_microseconds"
        ),
        F.max("kafka_timestamp").alias("last_kafka_time"),
    )
    return arrival_times.filter(F.col("file_lag_microseconds").isNotNull())


def audit_partitions(records: DataFrame) -> DataFrame:
    """Report offset gaps and load per Kafka partition."""
    partition_keys = ["topic", "kafka_partition"]
    offsets = records.select(
        *partition_keys, "kafka_offset", F.octet_length("kafka_value").alias("bytes")
    )
    lagged_offsets = with_lag_lead(
        offsets, partition_keys, ["kafka_offset"], {"previous": ("kafka_offset", -1)}
    )
    gap_size = F.greatest(F.col("kafka_offset") - F.col("previous") - 1, F.lit(0))
    audit = lagged_offsets.groupBy(*partition_keys).agg(
        F.count("*").alias("records"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count_if(gap_size > 0).alias("gap_count"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        F.count_if(F.isnull("bytes")).alias("null_values"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("value_bytes"),
    )
    return audit.withColumn(
        "topic_share",
        F.col("records") / F.sum("records").over(Window.partitionBy("topic")),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each archived file's valid and malformed line counts, truncation, and any earlier upload it duplicates.

    File contents are compared by SHA-256 and never shuffled.
    """
    body = F.col("body")
    hashed_files = files.withColumns(
        {
            "cut_off": (body != "") & ~body.endswith("\n"),
            "digest": F.when(body != "", F.sha2(body, 256)),
        }
    )
    lines = with_tick_fields(
        explode_body_lines(hashed_files, keep_empty_files=True), "line", REQUIRED_FIELDS
    )
    file_stats = materialize(
        lines.groupBy("file_name", "modified_time", "cut_off", "digest").agg(
            F.count("line").alias("message_lines"),
            (F.count("line") - F.count_if("is_json_object")).alias("broken_lines"),
            F.count_if(is_valid()).alias("valid_ticks"),
        )
    )
    originals = (
        file_stats.groupBy("digest")
        .agg(
            F.min(F.struct("modified_time", "file_name"))["file_name"].alias(
                "original"
            ),
            F.count("*").alias("files"),
        )
        .filter(F.col("files") > 1)
    )
    copy_of = F.nullif(F.col("original"), F.col("file_name")).alias("copy_of")
    return (
        Lookup(originals)
        .join(file_stats, ["digest"], "left")
        .select(
            "file_name",
            "message_lines",
            "broken_lines",
            "valid_ticks",
            "cut_off",
            copy_of,
        )
    )
