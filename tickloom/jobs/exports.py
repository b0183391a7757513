"""Jobs that export ticks to files or Kafka. Both return the data as a downstream consumer would read it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs.common import read_new_delivery, read_tick_history
from tickloom.operators.parsing import with_tick_fields
from tickloom.schemas import TICK_FIELDS
from tickloom.settings import Broker
from tickloom.sinks.files import EVENTS_PER_CHUNK, write_tick_files
from tickloom.sinks.kafka import RECORD_SCHEMA, publish_ticks, to_records
from tickloom.sources.files import read_lines
from tickloom.storage.scratch import create_scratch_folder


def export_tick_files(
    spark: SparkSession,
    archive: str,
    *,
    folder: str | None = None,
    events_per_chunk: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Write the new delivery as chunked JSON Lines files, and return the ticks read back from the folder.

    Another deployment can ingest the exported folder just as it would a producer's files.
    """
    folder = folder or str(create_scratch_folder(spark, "export"))
    write_tick_files(read_new_delivery(spark, archive), folder, events_per_chunk)
    return with_tick_fields(read_lines(spark, folder), "line").select(*TICK_FIELDS)


def publish_kafka_records(
    spark: SparkSession,
    archive: str,
    *,
    broker: Broker | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish silver ticks as Kafka records keyed by symbol, and return each record with its parsed tick fields.

    Records are sent to the broker's topic. Without a broker, they are written to a folder and read back.
    """
    ticks = read_tick_history(spark, archive)
    folder = folder or str(create_scratch_folder(spark, "records"))
    publish_ticks(ticks, broker, folder)
    records = (
        to_records(ticks)
        if broker
        else spark.read.schema(RECORD_SCHEMA).parquet(folder)
    )
    messages = records.select(
        *(
            F.col(name).cast("string").alias(f"message_{name}")
            for name in records.columns
        )
    )
    return with_tick_fields(messages, "message_value").select(
        *messages.columns, *TICK_FIELDS
    )
