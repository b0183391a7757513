"""Compare results as multisets of rows, with a tolerance for differences in floating-point summation order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.jobs.expected import RUN_DEPENDENT_COLUMNS, load_expected_sql


def run_sql(archive: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(archive).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: pa.Table, job_name: str, archive: str) -> None:
    run_dependent_columns = RUN_DEPENDENT_COLUMNS.get(job_name, [])
    assert not any(actual[name].null_count for name in run_dependent_columns)
    assert_same_rows(
        actual.drop_columns(run_dependent_columns),
        run_sql(archive, load_expected_sql(job_name)),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            assert _close(*pair), (
                name,
                actual.slice(index, 1).to_pylist(),
                expected.slice(index, 1).to_pylist(),
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data if isinstance(data, pa.Table) else data.toArrow()
    utc_fields = [
        (f.name, pa.timestamp("us", "UTC") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(utc_fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
