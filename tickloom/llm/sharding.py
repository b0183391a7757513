"""Sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Shards fill a prime-sized lookup table round-robin, each following its own permutation of the slots. Slot counts
differ by at most one between shards, and few slots are reassigned when a shard is added or removed. Assigning
a row takes one hash and one lookup in the broadcast table, using built-in Spark functions and no shuffle.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import unique_column_name

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 20


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Increasing the count preserves existing names, and therefore most assignments."""
    return [f"shard-{index:05d}" for index in range(count)]


def build_slot_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard for each slot. The mapping depends on the set of names, not on their order or on any data."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"the number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
        )
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError(f"between 1 and {slots} different shard names are needed")
    shard_by_slot: dict[int, str] = {}
    round_robin = cycle(
        [(shard, _iter_slot_permutation(shard, slots)) for shard in sorted(shards)]
    )
    for shard, permutation in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in permutation if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Only the ``key`` column is read. Rows with equal keys go to the same shard, as do all rows with a null key. Empty
    input produces empty output. The broadcast table has ``slots`` rows regardless of the input size.
    """
    slot_col = unique_column_name(df, "place")
    shard_col = unique_column_name(df, "owner")
    shard_array = F.from_json(
        F.lit(json.dumps(build_slot_table(shards, slots))), "array<string>"
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(shard_array).alias(slot_col, shard_col)
    )
    hashed_df = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    joined_df = hashed_df.join(F.broadcast(lookup_df), F.col("slot") == F.col(slot_col))
    return joined_df.withColumn("shard", F.col(shard_col)).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``. Large shards are split across multiple tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _iter_slot_permutation(shard: str, slots: int) -> Iterator[int]:
    """Return the shard's slot permutation. The table size is prime, so any stride visits every slot exactly once."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + step * stride) % slots for step in range(slots))
