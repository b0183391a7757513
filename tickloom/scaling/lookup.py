"""Size-aware joins between a large table and a derived lookup that is usually, but not always, small.

Spark does not know an aggregate's size until it has started shuffling the other side of the join.
Measuring the lookup first avoids that shuffle and ensures that only data of known size is broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.storage.scratch import materialize_and_measure

BROADCAST_BYTES_SETTING = "spark.tickloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_BYTES_PER_VALUE = 16


class Lookup:
    """The small side of a join, materialized and measured in a single pass.

    Attributes:
        rows: The materialized DataFrame.
        count: The row count.
        measures: The results of any additional small ``aggregates``, computed in the same pass.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column):
        size_aggs = {
            name: F.sum(F.octet_length(name))
            for name, dtype in rows.dtypes
            if dtype in ("string", "binary")
        }
        self.rows, metrics = materialize_and_measure(
            rows, _rows=F.count("*"), **size_aggs, **aggregates
        )
        self.measures = {name: metrics[name] for name in aggregates}
        self.count = metrics["_rows"]
        self._bytes = {
            name: _BYTES_PER_VALUE * self.count + (metrics.get(name) or 0)
            for name in rows.columns
        }
        # Nested columns are not measured, so they are never broadcast.
        self._bytes |= {
            name: math.inf
            for name, dtype in rows.dtypes
            if dtype.startswith(("array", "map", "struct"))
        }

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup, by broadcast if it is small enough and by shuffle if not. Null keys never match."""
        if self._may_broadcast(self.rows.columns):
            return df.join(F.broadcast(self.rows), list(keys), how)
        # AQE splits a skewed key only if no downstream operator relies on the join's partitioning, and none
        # can rely on this hash. It also gives the join a numeric sort key, regardless of the key types.
        aliases = {key: f"_lookup_{key}" for key in keys}
        hash_match = F.xxhash64(*keys) == F.xxhash64(
            *(F.col(aliases[key]).try_cast(df.schema[key].dataType) for key in keys)
        )
        key_matches = (F.col(key) == F.col(aliases[key]) for key in keys)
        reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
        return reordered.join(
            self.rows.withColumnsRenamed(aliases), [hash_match, *key_matches], how
        ).drop(*aliases.values())

    def matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi join ``df`` to the lookup. Only the key columns count toward the broadcast threshold."""
        return self._filter(df, keys, "left_semi")

    def matching_by_shuffle(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Semi join by shuffle, for keys that are new in every batch, where broadcasts would add up to the whole stream.

        ``df`` should be narrow or bucketed by the join keys. Uses sort-merge only if the keys are too large to hash in a task.
        """
        lookup_keys = self.rows.select(*keys).hint(
            "shuffle_hash" if self._may_broadcast(keys) else "merge"
        )
        return df.join(lookup_keys, list(keys), "left_semi").select(*df.columns)

    def not_matching(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup (anti join)."""
        return self._filter(df, keys, "left_anti")

    def _filter(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        lookup_keys = self.rows.select(*keys)
        filtered = df.join(
            F.broadcast(lookup_keys) if self._may_broadcast(keys) else lookup_keys,
            list(keys),
            how,
        )
        return filtered.select(*df.columns)

    def _may_broadcast(self, columns: Sequence[str]) -> bool:
        threshold = int(
            self.rows.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        return sum(self._bytes[name] for name in columns) <= threshold
