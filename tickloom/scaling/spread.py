"""Increase the parallelism of scans whose rows are expensive to process."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import task_slots


def repartition_if_underutilized(scan: DataFrame) -> DataFrame:
    """Repartition a Parquet scan only if it would leave most of the cluster idle.

    One task reads a whole row group, and a well-compressed one can hold millions of messages. Counting the
    non-empty partitions reads only the file footers.
    """
    slots = task_slots(scan.sparkSession)
    (active_tasks,) = (
        scan.select(F.spark_partition_id().alias("task"))
        .agg(F.size(F.collect_set("task")))
        .first()
    )
    return scan.repartition(slots) if 0 < 2 * active_tasks < slots else scan
