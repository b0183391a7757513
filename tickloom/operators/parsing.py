"""Parse raw messages into typed ticks. Malformed input yields nulls and never fails the job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickloom.functions.messages import (
    is_well_formed,
    parse_json_fields,
    parse_field,
    parse_producer_time,
)
from tickloom.schemas import (
    LOADED_TICK_SCHEMA,
    REQUIRED_FIELDS,
    TICK_SCHEMA,
    TICK_FIELDS,
)

SAMPLE_ROWS = 20


def with_tick_fields(
    messages: DataFrame,
    json_col: Column | str = "raw_json",
    fields: Sequence[str] = TICK_FIELDS,
) -> DataFrame:
    """Add the typed tick ``fields`` of each message and an ``is_json_object`` flag.

    Each field is read as a string and then cast, so quoted numbers are accepted and one unparseable
    field does not affect the others. All fields are null unless the message is a complete JSON object.
    """
    raw_fields = F.col("_text")
    well_formed = is_well_formed(raw_fields)
    typed_cols = {
        name: F.when(
            well_formed, parse_field(raw_fields[name], TICK_SCHEMA[name], json_col)
        )
        for name in fields
    }
    parsed = messages.withColumn(
        "_text", parse_json_fields(json_col, dict.fromkeys(fields, "string"))
    )
    return _with_pushdown_barrier(
        parsed, **typed_cols, is_json_object=well_formed
    ).drop("_text")


def _with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator to block predicate pushdown, which would re-parse the JSON per predicate."""
    packed_cols = F.struct(*(F.col(f"_{name}").alias(name) for name in columns))
    temp_cols = {f"_{name}": expr for name, expr in columns.items()}
    return (
        rows.withColumns(temp_cols)
        .select("*", F.inline(F.array(packed_cols)))
        .drop(*temp_cols)
    )


def parse_ticks(bronze: DataFrame) -> DataFrame:
    """Return one typed tick per raw message with its ingestion metadata, including invalid rows and duplicates."""
    return with_tick_fields(bronze).select(*LOADED_TICK_SCHEMA.names)


def parse_count_aggregates() -> list[Column]:
    """Return aggregate expressions for the parsed row count and the non-null count of each required field."""
    non_null_counts = (
        F.count(name).alias(f"non_null_{name}") for name in REQUIRED_FIELDS
    )
    return [F.count(F.lit(1)).alias("parsed_rows_before_filter"), *non_null_counts]


def profile_parsing(bronze: DataFrame) -> DataFrame:
    """Return one row with the message count and the number of parsed values for each required field."""
    return with_tick_fields(bronze, fields=REQUIRED_FIELDS).agg(
        *parse_count_aggregates()
    )


def parse_sample(bronze: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Parse an arbitrary sample of messages. Only the sample is read and parsed, regardless of table size."""
    sample_fields = (*REQUIRED_FIELDS, "bid", "ask", "anomaly_hint")
    return with_tick_fields(bronze.limit(num_rows), fields=sample_fields).select(
        *sample_fields
    )


def parse_strict(bronze: DataFrame) -> DataFrame:
    """Parse messages strictly, expecting unquoted numbers and the producer's timestamp format.

    Comparing the result with lenient parsing shows how much of a feed depends on that leniency.
    ``event_time`` remains a string, and ``parsed_event_time`` holds the strictly parsed timestamp.
    """
    names = (*REQUIRED_FIELDS, "anomaly_hint")
    field_types = {
        f.name: "string" if f.dataType == TimestampType() else f.dataType.simpleString()
        for f in TICK_SCHEMA
    }
    parsed = bronze.withColumn(
        "_typed",
        parse_json_fields("raw_json", {name: field_types[name] for name in names}),
    )
    # A failure may be a type mismatch in one field or malformed JSON; only failed rows are parsed a second time.
    well_formed = is_well_formed(F.col("_typed")) | is_well_formed(
        parse_json_fields("raw_json", dict.fromkeys(names, "string"))
    )
    ticks = _with_pushdown_barrier(
        parsed, tick=F.when(well_formed, F.col("_typed"))
    ).select("tick.*")
    parsed_time = parse_producer_time(F.col("event_time")).alias("parsed_event_time")
    return ticks.select(
        "event_id",
        "symbol",
        "event_time",
        parsed_time,
        "price",
        "volume",
        "anomaly_hint",
    )


def profile_strict_parsing(bronze: DataFrame) -> DataFrame:
    """Return one row with the message count and the number of strictly parsed values for each required field."""
    return parse_strict(bronze).agg(
        F.count("*").alias("bronze_rows_checked"),
        F.count("event_id").alias("parsed_event_ids"),
        F.count("symbol").alias("parsed_symbols"),
        F.count("event_time").alias("parsed_event_time_strings"),
        F.count("parsed_event_time").alias("parsed_event_timestamps"),
        F.count("price").alias("parsed_prices"),
        F.count("volume").alias("parsed_volumes"),
    )


def parse_strict_sample(bronze: DataFrame, num_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Strictly parse an arbitrary sample of messages, returning both the raw and parsed event time."""
    return parse_strict(bronze.limit(num_rows))
