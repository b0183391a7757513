"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickloom.session import default_settings, is_local_mode
from tickloom.storage.folders import ManagedFolder, SharedPath

# Shuffle files upstream of a checkpoint are never read again, but by default they remain until garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create an empty scratch folder on shared storage."""
    return ManagedFolder(SharedPath(spark, get_checkpoint_root(spark)), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so they are computed once and survive executor loss."""
    get_checkpoint_root(rows.sparkSession)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        replanned_df = rows.select("*")
    return replanned_df.checkpoint()


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and collect small aggregates as observed metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get
