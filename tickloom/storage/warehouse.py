"""A database of plain Parquet tables that stay readable while they are replaced.

* Each table alternates between blue and green folders. It is exposed as a view, which is switched once the new
  build is complete and registered. The swap is atomic for readers, and a failed rebuild changes nothing.
* Streams append to sibling folders, each with its own file sink metadata log. The view includes batches written
  since the last replacement, so multiple streams can feed one table and it can be compacted while they run.

See ``storage.updates`` for in-place updates. Apart from its streams, a table must have only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.session import WRITE_SETTINGS, default_settings
from tickloom.settings import DEFAULT_DATABASE, SCRATCH_SITE, Site
from tickloom.storage.catalog import Database, database_location
from tickloom.storage.folders import SharedPath
from tickloom.storage.partitions import Hours, PartitionLayout, in_hours
from tickloom.storage.scratch import create_scratch_folder
from tickloom.storage.tables import CORE_TABLES, Table

Check = Callable[[DataFrame], None]

_BUILD_SLOTS = ("blue", "green")
_MANIFEST_FILE = "_complete.json"
_STREAM_METADATA_DIR = "_spark_metadata"
_BATCH_COLUMN = "batch_millis"


class _BuildManifest(NamedTuple):
    """Commit marker for a table build, recording its layout, compacted stream batches and upstream build numbers."""

    number: int
    columns: str
    hourly: bool
    buckets: int
    absorbed: dict[str, int]
    basis: list[int | None]


class Warehouse:
    """Manages the tables of one database at a shared location, creating the database and location if missing.

    If no location is given, the database must already exist in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        database: str = DEFAULT_DATABASE,
    ):
        self.spark = spark
        self.database = database
        self.location = SharedPath(
            spark, location or database_location(spark, database)
        )
        self.catalog = Database(spark, database, str(self.location))
        self._listed: dict[str, tuple[_BuildManifest, tuple[str, ...]]] = {}

    @classmethod
    def at(cls, spark: SparkSession, site: Site = SCRATCH_SITE) -> "Warehouse":
        """Open the site's warehouse, or create a scratch one if the site has no location or existing database."""
        if (
            site.location
            or site.database
            and spark.catalog.databaseExists(site.database)
        ):
            return cls(spark, site.location, site.database or DEFAULT_DATABASE)
        folder = create_scratch_folder(spark, "ticks")
        return cls(spark, str(folder), site.database or folder.name)

    def name_of(self, table: Table) -> str:
        """Return the table's qualified SQL name."""
        return self.catalog.qualified(table.name)

    def progress_folder(self, stream_name: str) -> str:
        """Return a stream's checkpoint location."""
        return f"{self.location}/_progress/{stream_name}"

    def feed_progress(self, table: Table, feed: str) -> str:
        """Return the checkpoint location for one of the table's feeds."""
        return self.progress_folder(_part_name(table, feed))

    def exists(self, table: Table) -> bool:
        """Return whether any session has built the table, and if so register it in this session's catalog."""
        build = self._live_build(table)
        if build:
            self._register(table, build)
        return build is not None

    def is_current(self, table: Table) -> bool:
        """Return whether the table exists and no upstream table has been replaced since it was built."""
        return self.exists(table) and self._live_build(table).basis == self._basis(
            table
        )

    def use(self, tables: Iterable[Table] = CORE_TABLES) -> None:
        """Register and refresh ``tables``, then make this the current database. No metastore is required."""
        for table in filter(self.exists, tables):
            for part in (self._live_build(table).number, *self._feeds(table)):
                self.spark.catalog.refreshTable(
                    self.catalog.qualified(_part_name(table, part))
                )
        self.spark.sql(f"USE {self.database}")

    def storage_of(self, table: Table) -> tuple[str, SharedPath, PartitionLayout]:
        """Return the name, folder and partition layout of the external table backing the view."""
        build = self._build(table)
        return (
            _part_name(table, build.number),
            self._folder(table, build),
            PartitionLayout(table, build.hourly),
        )

    def table(self, table: Table) -> DataFrame:
        """Return the table's current contents, including partition columns."""
        return reduce(DataFrame.unionByName, self._parts(table, self._build(table)))

    def table_with_files(
        self, table: Table, until: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Return the table with a ``file`` metadata column, excluding batches after the ``stream_marks`` in ``until``."""
        parts = self._parts(table, self._build(table), until)
        return reduce(
            DataFrame.unionByName,
            (part.withColumn("file", F.col("_metadata")) for part in parts),
        )

    def read(self, table: Table, hours: Hours | None = None) -> DataFrame:
        """Read the table without its time partition columns. If given, ``hours`` filters rows and prunes partitions."""
        build = self._build(table)
        df = reduce(DataFrame.unionByName, self._parts(table, build))
        layout = PartitionLayout(table, build.hourly)
        if hours is not None:
            df = df.filter(layout.holding(hours) & in_hours(table, hours))
        return df.drop(*layout.time_columns)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        check: Check | None = None,
        *,
        hourly: bool = False,
        arranged: bool = False,
        until: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Replace the table's data and schema with those of ``rows``, and return the stored rows.

        ``check`` validates the written rows before the commit and may raise to keep the old table. Use ``hourly``
        partitions for tables that will be updated in place. Set ``arranged`` to write without repartitioning.
        Stream batches after the timestamps in ``until`` remain part of the table.
        """
        layout = PartitionLayout(table, hourly)
        output_df = layout.with_time_columns(
            rows if arranged else layout.gathered(rows)
        )
        build = self._next_build(
            layout, output_df, self.stream_marks(table) if until is None else until
        )
        folder = self._folder(table, build)
        with default_settings(rows.sparkSession, WRITE_SETTINGS):
            if table.bucketed_by:
                output_df.write.insertInto(
                    self._list_folder(table, build), overwrite=True
                )
            else:
                writer = output_df.write.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                )
                writer.partitionBy(layout.columns).parquet(str(folder))
        if check:
            check(self.spark.read.schema(build.columns).parquet(str(folder)))
        self._complete(table, build)
        return self.read(table)

    def stream_into(
        self, table: Table, rows: DataFrame, feed: str = Table.feeds[0]
    ) -> DataStreamWriter:
        """Return a writer that appends a stream to one of the table's feeds with exactly-once semantics."""
        layout = PartitionLayout(table)
        live_build = self._live_build(table)
        output_df = layout.with_time_columns(rows)
        if not live_build:
            self._complete(table, self._next_build(layout, output_df, {}))
        elif live_build.hourly:
            raise ValueError(
                f"{self.name_of(table)} is changed in place, which would miss a stream's rows"
            )
        for feed_name in table.feeds:
            (self._feed_folder(table, feed_name) / _STREAM_METADATA_DIR).make_folder()
        self._register(table, self._live_build(table))
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across retries.
        writer = output_df.withColumn(
            _BATCH_COLUMN, F.unix_millis(F.current_timestamp())
        ).writeStream.format("parquet")
        return writer.partitionBy(*layout.columns, _BATCH_COLUMN).options(
            path=str(self._feed_folder(table, feed)),
            checkpointLocation=self.feed_progress(table, feed),
        )

    def read_stream(self, table: Table) -> DataFrame:
        """Read the rows appended by the table's feeds as a stream. Compaction does not re-emit them."""
        if not self._feeds(table):
            raise LookupError(f"no stream appends to {self.name_of(table)}")
        reader = self.spark.readStream.schema(_feed_schema_ddl(self._build(table)))
        feed_dfs = (
            reader.parquet(str(self._feed_folder(table, feed))) for feed in table.feeds
        )
        return reduce(DataFrame.union, feed_dfs).drop(table.date_column, _BATCH_COLUMN)

    def stream_marks(self, table: Table) -> dict[str, int]:
        """Return the latest batch timestamp (high-water mark) of each feed that has appended rows to the table."""
        if not self._feeds(table):
            return {}
        build = self._build(table)
        latest_marks = {
            feed: df.agg(F.max(_BATCH_COLUMN)).first()[0]
            for feed, df in self._streamed_since(table, build).items()
        }
        return build.absorbed | {
            feed: mark for feed, mark in latest_marks.items() if mark
        }

    def is_streamed(self, table: Table) -> bool:
        """Return whether streams have appended rows since the table was last replaced."""
        return self.stream_marks(table) != self._build(table).absorbed

    def _parts(
        self,
        table: Table,
        build: _BuildManifest,
        until: Mapping[str, int] | None = None,
    ) -> list[DataFrame]:
        """Return one DataFrame for the build and one for each feed's uncompacted batches."""
        name = self.catalog.qualified(_part_name(table, build.number))
        self.spark.catalog.refreshTable(name)
        feed_dfs = self._streamed_since(table, build)
        if until is not None:
            feed_dfs = {
                feed: df.filter(F.col(_BATCH_COLUMN) <= until.get(feed, 0))
                for feed, df in feed_dfs.items()
            }
        return [
            self.spark.table(name),
            *(df.drop(_BATCH_COLUMN) for df in feed_dfs.values()),
        ]

    def _streamed_since(
        self, table: Table, build: _BuildManifest
    ) -> dict[str, DataFrame]:
        def read_feed(feed: str) -> DataFrame:
            return self.spark.read.schema(_feed_schema_ddl(build)).parquet(
                str(self._feed_folder(table, feed))
            )

        return {
            feed: read_feed(feed).filter(_uncompacted_batch_filter(build, feed))
            for feed in self._listed[table.name][1]
        }

    def _folder(self, table: Table, build: _BuildManifest) -> SharedPath:
        return self.location / f"{table.name}/{_BUILD_SLOTS[build.number % 2]}"

    def _feed_folder(self, table: Table, feed: str) -> SharedPath:
        return self.location / f"{table.name}/from_{feed}"

    def _feeds(self, table: Table) -> tuple[str, ...]:
        return (
            table.feeds
            if (
                self._feed_folder(table, table.feeds[-1]) / _STREAM_METADATA_DIR
            ).exists()
            else ()
        )

    def _live_build(self, table: Table) -> _BuildManifest | None:
        manifest_paths = (
            self.location / f"{table.name}/{slot}/{_MANIFEST_FILE}"
            for slot in _BUILD_SLOTS
        )
        return max(
            (
                _BuildManifest(**json.loads(path.read_text()))
                for path in manifest_paths
                if path.exists()
            ),
            default=None,
        )

    def _build(self, table: Table) -> _BuildManifest:
        if not self.exists(table):
            raise LookupError(f"{self.name_of(table)} has not been built")
        return self._listed[table.name][0]

    def _next_build(
        self, layout: PartitionLayout, df: DataFrame, compacted_marks: Mapping[str, int]
    ) -> _BuildManifest:
        live_build = self._live_build(layout.table)
        return _BuildManifest(
            number=live_build.number + 1 if live_build else 0,
            columns=df.schema.toNullable().toDDL(),
            hourly=layout.hourly,
            buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            absorbed=dict(compacted_marks),
            basis=self._basis(layout.table),
        )

    def _complete(self, table: Table, build: _BuildManifest) -> None:
        (self._folder(table, build) / _MANIFEST_FILE).create_text(
            json.dumps(build._asdict())
        )

    def _basis(self, table: Table) -> list[int | None]:
        return [
            build and build.number
            for build in map(self._live_build, table.derived_from)
        ]

    def _list_folder(self, table: Table, build: _BuildManifest) -> str:
        name = _part_name(table, build.number)
        layout_clause = _partition_clause(PartitionLayout(table, build.hourly).columns)
        if table.bucketed_by:
            layout_clause = (
                f"CLUSTERED BY ({table.bucketed_by}) INTO {build.buckets} BUCKETS"
            )
        self.catalog.list_folder(
            name, build.columns, layout_clause, str(self._folder(table, build))
        )
        return self.catalog.qualified(name)

    def _register(self, table: Table, build: _BuildManifest) -> None:
        """Register the build and all its partitions before pointing the table's view at it."""
        feeds = self._feeds(table)
        partition_columns = PartitionLayout(table).columns
        if self._listed.get(table.name) == (build, feeds):
            return
        sources = [self._list_folder(table, build)]
        if partition_columns:
            self.spark.catalog.recoverPartitions(sources[0])
        for feed in feeds:
            name, layout_clause = _part_name(table, feed), _partition_clause(
                [*partition_columns, _BATCH_COLUMN]
            )
            self.catalog.list_folder(
                name,
                _feed_schema_ddl(build),
                layout_clause,
                str(self._feed_folder(table, feed)),
            )
            sources.append(
                f"{self.catalog.qualified(name)} WHERE {_uncompacted_batch_filter(build, feed)}"
            )
        columns = ", ".join(
            f"`{name}`" for name in StructType.fromDDL(build.columns).names
        )
        self.catalog.point(
            table.name,
            " UNION ALL ".join(f"SELECT {columns} FROM {source}" for source in sources),
        )
        if build.number >= len(_BUILD_SLOTS):
            self.catalog.forget(_part_name(table, build.number - len(_BUILD_SLOTS)))
        self._listed[table.name] = build, feeds


def _part_name(table: Table, part: int | str) -> str:
    """Return the catalog name of a build or feed. Each build gets a new name to avoid stale cached file listings."""
    return f"{table.name}__{part}"


def _partition_clause(columns: list[str]) -> str:
    return f"PARTITIONED BY ({', '.join(columns)})" if columns else ""


def _feed_schema_ddl(build: _BuildManifest) -> str:
    return f"{build.columns}, {_BATCH_COLUMN} bigint"


def _uncompacted_batch_filter(build: _BuildManifest, feed: str) -> str:
    return f"{_BATCH_COLUMN} > {build.absorbed.get(feed, 0)}"
