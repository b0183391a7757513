"""Read-only validation of a warehouse after a run."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.dashboards import newest_anomalies
from tickloom.operators.summaries import (
    combine_single_rows,
    summarize_bronze,
    summarize_silver,
    symbol_counts,
)
from tickloom.schemas import LOADED_TICK_SCHEMA, create_empty_df
from tickloom.storage.tables import (
    ANOMALIES,
    BRONZE,
    CORE_TABLES,
    HEALTH,
    KPIS,
    SILVER,
    Table,
)
from tickloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class ValidationReport:
    """Validation results for manual sign-off of a run."""

    missing_tables: list[str]
    summary: DataFrame
    symbol_counts: DataFrame
    newest_anomalies: DataFrame


def missing_tables(
    warehouse: Warehouse, expected: Sequence[Table] = CORE_TABLES
) -> list[str]:
    """Return the names of expected tables that have not been built or are not registered in the catalog."""
    built = {table.name for table in expected if warehouse.exists(table)}
    registered = {
        row.tableName
        for row in warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}").collect()
    }
    return [table.name for table in expected if table.name not in built & registered]


def build_table_inventory(
    warehouse: Warehouse, expected: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return one row per expected table with its presence flag, row count, file count and total size."""
    missing = missing_tables(warehouse)

    def summarize_table(table: Table) -> DataFrame:
        if table.name in missing:
            file_stats = warehouse.spark.range(0).select(
                F.col("id").alias("count"), F.col("id").alias("file_size")
            )
        else:
            file_stats = (
                warehouse.table_with_files(table)
                .groupBy("file.file_path", "file.file_size")
                .count()
            )
        return file_stats.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.name not in missing).alias("is_present"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("file_size"), F.lit(0)).alias("total_bytes"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, expected))


def validate(warehouse: Warehouse) -> ValidationReport:
    """Build a validation report for all layers. Missing tables are reported and treated as empty."""
    missing = missing_tables(warehouse)
    empty_ticks = create_empty_df(warehouse.spark, LOADED_TICK_SCHEMA)

    def read_or_default(table: Table, default: DataFrame = empty_ticks) -> DataFrame:
        return default if table.name in missing else warehouse.read(table)

    silver = read_or_default(SILVER)
    anomalies = read_or_default(ANOMALIES, detect_anomalies(empty_ticks))
    metrics = combine_single_rows(
        summarize_bronze(read_or_default(BRONZE)),
        summarize_silver(silver),
        read_or_default(KPIS).agg(F.count("*").alias("kpi_rows")),
        anomalies.agg(F.count("*").alias("anomaly_rows")),
        read_or_default(HEALTH).agg(F.count("*").alias("market_health_rows")),
    )
    summary = metrics.select(
        F.lit(len(missing)).cast("bigint").alias("missing_tables"), "*"
    )
    return ValidationReport(
        missing, summary, symbol_counts(silver), newest_anomalies(anomalies)
    )
