"""Scan a corpus against a broadcast side table that each task needs in memory."""

import math
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickloom.storage.scratch import materialize

_BYTES_PER_ROW = 32


def scan_with_broadcast_index(
    df: DataFrame,
    side_df: DataFrame,
    build_index: Callable[[list[Row]], object],
    scan: Callable[[DataFrame, Broadcast], DataFrame],
    max_bytes: int,
) -> DataFrame:
    """Build and broadcast an index over a side table of strings, then ``scan`` ``df`` with it.

    If the side table's estimated size exceeds ``max_bytes``, it is hash-partitioned into parts of about that size.
    Each partition is processed in a separate pass, so ``scan`` must merge its results with those of earlier passes.
    """
    side_df = side_df.distinct()
    (size_bytes,) = side_df.agg(
        F.sum(F.octet_length(F.concat_ws("", *side_df.columns)) + _BYTES_PER_ROW)
    ).first()
    num_partitions = max(1, math.ceil((size_bytes or 0) / max_bytes))
    for partition in range(num_partitions):
        side_rows = side_df.filter(
            F.pmod(F.xxhash64(*side_df.columns), F.lit(num_partitions)) == partition
        ).collect()
        df = scan(
            materialize(df) if partition else df,
            df.sparkSession.sparkContext.broadcast(build_index(side_rows)),
        )
    return df
