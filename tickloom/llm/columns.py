"""Helpers for adding computed columns to DataFrames with arbitrary column names."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_SIZE = 4 << 20


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key from hashes of the ID and content columns.

    Including the ID spreads identical texts across tasks to avoid skew. Only duplicate rows share a key.
    """
    return F.struct(
        F.xxhash64(id_column).alias("id"), F.xxhash64(*content_columns).alias("content")
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once per row, regardless of downstream filters."""
    return explode_structs(df, F.array(struct_column))


def explode_structs(df: DataFrame, struct_array: Column) -> DataFrame:
    """Explode an array of structs into one row per element, with the struct fields as columns."""
    temp_column = unique_column_name(df, "result")
    exploded_df = df.withColumn(temp_column, F.explode(struct_array))
    fields = exploded_df.schema[temp_column].dataType.names
    return exploded_df.withColumns(
        {field: F.col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Return slices grouping strings or lists that start in the same block of ``chunk_size`` bytes or elements.

    Values are never split across chunks.
    """
    if pa.types.is_primitive(values.type):
        return iter([slice(len(values))])
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // chunk_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_chunks(
    func_factory: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    *inputs: Column,
) -> Column:
    """Compute a column with an Arrow UDF, splitting each batch into chunks based on the size of the first input.

    ``func_factory`` runs once per task and returns the function to apply to each chunk.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            arrays = batch.flatten()
            for chunk_slice in iter_chunk_slices(arrays[0]):
                yield func(*(array[chunk_slice] for array in arrays))

    input_struct = F.struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    return F.arrow_udf(compute, result_type)(input_struct)


def map_rows(func: Callable, result_type: str, *inputs: Column) -> Column:
    """Compute a column by calling ``func`` on each row's inputs, transferring the data in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_chunk(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return map_chunks(lambda: apply_to_chunk, result_type, *inputs)
