"""In-place table updates that let an interrupted job be rerun safely.

Parquet has no row-level updates, so new rows are appended and only partitions with removed rows are rewritten.
Rewrites are staged first: if a job fails during the overwrite, the next job completes it from the staged copy.
"""

import json
import logging

from pyspark.sql import DataFrame

from tickloom.scaling.lookup import Lookup
from tickloom.session import WRITE_SETTINGS, use_append_settings, default_settings
from tickloom.storage.folders import ManagedFolder, SharedPath
from tickloom.storage.partitions import Hours, collect_hours, in_hours
from tickloom.storage.tables import Table
from tickloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGED = "_staged"
_PENDING = "_pending.json"
_PUBLISHED = "_published.json"


def upsert(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Insert rows, replacing existing rows with the same key and hour. ``rows`` is evaluated only once."""
    if warehouse.exists(table):
        incoming = Lookup(rows, hours=collect_hours(table))
        _replace_rows(
            warehouse, table, incoming.rows, incoming.measures["hours"], incoming
        )
    else:
        warehouse.replace(table, rows, hourly=True)


def change(
    warehouse: Warehouse,
    table: Table,
    inserts_df: DataFrame,
    dropped: DataFrame,
    hours: Hours,
) -> None:
    """Delete existing rows that match ``dropped`` on key and hour, and insert ``inserts_df``.

    ``inserts_df`` must fall within ``hours``. It is read more than once during the update, so materialize it first.
    """
    delete_keys = Lookup(
        dropped.select(*dict.fromkeys([*table.key, table.dated_by])),
        hours=collect_hours(table),
    )
    _replace_rows(warehouse, table, inserts_df, hours, delete_keys)


def replace_hours(
    warehouse: Warehouse, table: Table, rows: DataFrame, hours: Hours
) -> None:
    """Overwrite ``hours`` with the ``rows`` that fall within them, clearing any hour that has no new rows.

    ``rows`` may be derived from the table itself. Files in other partitions are not touched.
    """
    *_, layout = warehouse.storage_of(table)
    kept = recovered(warehouse, table, layout.widened(hours) - set(hours))
    _overwrite(warehouse, table, kept, rows, hours)


def append_unseen(
    warehouse: Warehouse, table: Table, rows: DataFrame, hours: Hours
) -> None:
    """Append rows whose key is absent from ``hours``, leaving existing rows unchanged. All rows must be in ``hours``."""
    if warehouse.exists(table):
        append(
            warehouse,
            table,
            rows.join(warehouse.read(table, hours), list(table.key), "left_anti"),
            hours,
        )
    else:
        warehouse.replace(table, rows)


def append(
    warehouse: Warehouse, table: Table, rows: DataFrame, hours: Hours | None = None
) -> None:
    """Append rows to a table, filtered to ``hours`` if given."""
    name, _, layout = warehouse.storage_of(table)
    if hours is not None:
        if not hours:
            return
        # Register partitions first so a retry sees any files that an interrupted append left in a new partition.
        warehouse.catalog.add_partitions(name, layout.partitions(hours))
        rows = rows.filter(in_hours(table, hours))
    output_df = layout.with_time_columns(layout.gathered(rows)).select(
        *warehouse.table(table).columns
    )
    with use_append_settings(rows.sparkSession):
        output_df.write.insertInto(warehouse.catalog.qualified(name))


def recovered(
    warehouse: Warehouse, table: Table, hours: Hours | None = None
) -> DataFrame:
    """Complete any interrupted overwrite, then read the table. Writers should read through this function."""
    _, folder, _ = warehouse.storage_of(table)
    for name in folder.names():
        if name.startswith(_STAGED) and (folder / name / _PENDING).exists():
            _publish(warehouse, table, folder / name)
            log.warning(
                "finished a stopped job's update; its staged copy %s is no longer needed",
                folder / name,
            )
    return warehouse.read(table, hours)


def _replace_rows(
    warehouse: Warehouse,
    table: Table,
    inserts_df: DataFrame,
    hours: Hours,
    delete_keys: Lookup,
) -> None:
    """Apply deletes and inserts. Retained rows are not shuffled if ``delete_keys`` can be broadcast."""
    *_, layout = warehouse.storage_of(table)
    deletes_df = delete_keys.matching(
        recovered(warehouse, table, delete_keys.measures["hours"]), table.key
    )
    rewrite_hours = layout.widened(
        deletes_df.agg(collect_hours(table)).first()[0] if delete_keys.count else []
    )
    if rewrite_hours:
        kept = delete_keys.not_matching(warehouse.read(table, rewrite_hours), table.key)
        _overwrite(warehouse, table, kept, inserts_df, rewrite_hours)
    append(warehouse, table, inserts_df, set(hours) - rewrite_hours)


def _overwrite(
    warehouse: Warehouse,
    table: Table,
    kept: DataFrame,
    inserts_df: DataFrame,
    hours: Hours,
) -> None:
    """Overwrite the partitions covering ``hours`` with ``kept`` plus the rows of ``inserts_df`` in those hours."""
    if not hours:
        return
    if warehouse.is_streamed(table):
        raise ValueError(
            f"a stream appends to {warehouse.name_of(table)}, and its rows cannot be changed"
        )
    _, folder, layout = warehouse.storage_of(table)
    rows = kept.union(
        layout.gathered(inserts_df.filter(in_hours(table, hours)).select(*kept.columns))
    )
    staging = ManagedFolder(folder, _STAGED)
    with default_settings(warehouse.spark, WRITE_SETTINGS):
        layout.with_time_columns(rows).write.partitionBy(layout.columns).mode(
            "append"
        ).parquet(str(staging))
    (staging.path / _PENDING).create_text(json.dumps(layout.partitions(hours)))
    _publish(warehouse, table, staging.path)
    staging.remove()


def _publish(warehouse: Warehouse, table: Table, staging: SharedPath) -> None:
    name, folder, _ = warehouse.storage_of(table)
    staged_df = warehouse.spark.read.schema(warehouse.table(table).schema).parquet(
        str(staging)
    )
    with default_settings(warehouse.spark, WRITE_SETTINGS):
        staged_df.write.insertInto(warehouse.catalog.qualified(name), overwrite=True)
    for partition in json.loads((staging / _PENDING).read_text()):
        partition_path = "/".join(
            f"{column}={value}" for column, value in partition.items()
        )
        if (folder / partition_path).exists() and not (
            staging / partition_path
        ).exists():
            warehouse.catalog.empty_partition(name, partition)
    (staging / _PENDING).rename(staging / _PUBLISHED)
