"""DDL that registers a warehouse in the catalog: an external table per directory and a view per logical table."""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tickloom.schemas import create_empty_df

_VERSION_PROPERTY = "tickloom.version"


def database_location(spark: SparkSession, name: str) -> str:
    """Return the location of an existing database in the session's catalog."""
    if not spark.catalog.databaseExists(_validate_database_name(name)):
        raise LookupError(f"the catalog has no database {name}; give its location")
    return unquote(spark.catalog.getDatabase(name).locationUri)


class Database:
    """A database in the session's catalog, created if missing."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self._name = _validate_database_name(name)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(location)}"
        )

    def qualified(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self._name}.{name}"

    def list_folder(
        self, name: str, schema_ddl: str, layout_clause: str, location: str
    ) -> None:
        """Register a directory as an external table. ``layout_clause`` defines its partitioning or bucketing."""
        definition = f"({schema_ddl}) USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {layout_clause}"
        definition += f" LOCATION {_quote_literal(location)}"
        if (current_definition := self._version_of(name)) != definition:
            if current_definition:
                self.forget(name)
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} {definition} {_version_property_clause(definition)}"
            )

    def forget(self, name: str) -> None:
        """Drop an external table from the catalog without deleting its data."""
        if self._version_of(name):
            self._spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def point(self, name: str, query: str) -> None:
        """Create or update a view. An existing view is altered, since replacing it would briefly leave it missing."""
        if self._version_of(name):
            self._spark.sql(f"ALTER VIEW {self.qualified(name)} AS {query}")
        else:
            self._spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} {_version_property_clause('view')} AS {query}"
            )

    def add_partitions(
        self, name: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        """Register partitions in the catalog, so that queries see any files written to them."""
        self._spark.sql(
            f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {' '.join(map(_partition_clause, partitions))}"
        )

    def empty_partition(self, name: str, partition: Mapping[str, str]) -> None:
        """Truncate a partition by overwriting it with no rows, which a dynamic overwrite cannot do."""
        table = self.qualified(name)
        empty_df = create_empty_df(self._spark, self._spark.table(table).schema).drop(
            *partition
        )
        self._spark.sql(
            f"INSERT OVERWRITE {table} {_partition_clause(partition)} SELECT * FROM {{nothing}}",
            nothing=empty_df,
        )

    def _version_of(self, name: str) -> str | None:
        if not self._spark.catalog.tableExists(self.qualified(name)):
            return None
        properties = dict(
            self._spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )
        if _VERSION_PROPERTY not in properties:
            raise ValueError(
                f"{self.qualified(name)} was not made by a warehouse; replacing it could delete its data"
            )
        return properties[_VERSION_PROPERTY]


def _validate_database_name(database: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)?", database, re.ASCII):
        raise ValueError(f"not a database name: {database!r}")
    return database


def _version_property_clause(version: str) -> str:
    return f"TBLPROPERTIES ('{_VERSION_PROPERTY}' = {_quote_literal(version)})"


def _partition_clause(partition: Mapping[str, str]) -> str:
    return f"PARTITION ({', '.join(f'{column} = {_quote_literal(value)}' for column, value in partition.items())})"


def _quote_literal(value: object) -> str:
    escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
