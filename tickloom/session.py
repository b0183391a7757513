"""SparkSession setup. The library runs in any session; these settings are optional tuning."""

import re
import secrets
import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Unlike the legacy default, this encoding has min/max statistics, so time filters skip row groups. It is also
# about a third faster to write and to read.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

RECOMMENDED_SETTINGS = {
    **WRITE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These two settings let restarted streams and repeated steps reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression takes longer than many small jobs do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For streaming checkpoints on local disk, where the default file manager spawns several processes per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    If ``master`` is omitted, it is taken from ``spark-submit``.
    """
    builder = SparkSession.builder.appName("tickloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_append_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the settings for appending files to an existing directory.

    The attempt ID is random because Hadoop commits all task output under that ID, even from an earlier failed job.
    """
    return default_settings(
        spark,
        WRITE_SETTINGS
        | {"mapreduce.job.application.attempt.id": str(secrets.randbits(31))},
    )


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, as in tests."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism
