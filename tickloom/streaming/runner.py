"""Helpers for configuring and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.session import WRITE_SETTINGS, default_settings, task_slots
from tickloom.storage.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(spark: SparkSession, *jobs: DataStreamWriter) -> None:
    """Run the jobs sequentially, each until it has processed all input available when it started."""
    with default_settings(spark, _stream_settings(spark)):
        for job in jobs:
            query = job.trigger(availableNow=True).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()


def run_continuously(
    spark: SparkSession,
    *jobs: DataStreamWriter,
    every: str = "10 seconds",
    until: Callable[[], bool] = lambda: False
) -> None:
    """Run the jobs concurrently, stopping when ``until()`` is true. If one fails, stop them all and raise its error."""
    queries = []
    with default_settings(spark, _stream_settings(spark)):
        try:
            for job in jobs:
                queries.append(job.trigger(processingTime=every).start())
            while (
                not any(query.awaitTermination(1) for query in queries) and not until()
            ):
                continue
        finally:
            for query in queries:
                query.stop()


def build_foreach_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that passes each micro-batch and its ID to ``process_batch``, which must be idempotent."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", warehouse.progress_folder(stream_name))


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    return {
        **WRITE_SETTINGS,
        # Late ticks are always accepted, so state is never evicted and must be stored on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count costs a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Each shuffle partition has its own state store, however little data it holds.
        "spark.sql.shuffle.partitions": str(task_slots(spark)),
        # Avoid launching one listing task per file for a batch of small files.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            task_slots(spark)
        ),
        # By default a task reads at most 32 files, however small, which produces small output files.
        "spark.sql.files.openCostInBytes": "128k",
    }
