"""Skew-aware partitioning of ordered groups into numbered blocks of roughly equal size, one task per block.

Group sizes are counted first. Small groups are bin-packed into blocks without being split. Hot groups are
range-partitioned into additional blocks, whose bounds can fall anywhere within a group.

The input is scanned more than once and must be deterministic. Materialize it if it is expensive to compute.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.scaling.cuts import (
    PASSED,
    POSITION,
    sample_range_bounds,
    with_range_index,
    sort_key,
    build_search_tree,
    deduplicate_bounds,
)
from tickloom.session import task_slots
from tickloom.storage.scratch import materialize_and_measure

BLOCK, FIRST, LAST = "_block", "_first", "_last"

BLOCK_ROWS_SETTING = "spark.tickloom.blockRows"
DEFAULT_BLOCK_ROWS = 1_000_000

# To maintain parallelism, blocks may be smaller than the configured size by up to this factor.
_MAX_SHRINKAGE = 50
_BLOCKS_PER_SLOT = 4
_MAX_CUT_BLOCKS = 2**17

# Rows are counted per hash bucket to limit what the driver collects. Every group in an oversized bucket counts as hot.
_BUCKETS = 1024


class _GroupPacking:
    """Block assignment for small groups. A group is hot if it exceeds the block size or the average rows per core.

    Attributes:
        block: The row's block ID, or null if its group is hot.
        count: Number of blocks allocated to small groups.
        needs_cuts: Whether the hot groups need more than one block.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        bucket = F.pmod(F.hash(F.lit(0), *keys), F.lit(_BUCKETS))
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        total_rows = sum(bucket_sizes.values())
        slots = task_slots(rows.sparkSession)
        max_block_rows = int(
            rows.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )
        skew_threshold, block_rows = (
            max(
                max_block_rows / _MAX_SHRINKAGE, min(max_block_rows, total_rows / tasks)
            )
            for tasks in (slots, _BLOCKS_PER_SLOT * slots)
        )

        block_by_bucket = [None] * _BUCKETS
        packed_rows = 0
        # Assign the largest buckets first so that their tasks start first.
        for bucket_id in sorted(bucket_sizes, key=bucket_sizes.get, reverse=True):
            if bucket_sizes[bucket_id] <= skew_threshold:
                block_by_bucket[bucket_id] = int(packed_rows / block_rows)
                packed_rows += bucket_sizes[bucket_id]
        self.block = F.get(
            F.from_json(F.lit(json.dumps(block_by_bucket)), "array<int>"), bucket
        )
        self.count = int(packed_rows / block_rows) + 1
        self._hot = rows.filter(self.block.isNull())
        self._hot_rows = total_rows - packed_rows
        self._hot_blocks = min(math.ceil(self._hot_rows / block_rows), _MAX_CUT_BLOCKS)
        self.needs_cuts = self._hot_blocks > 1

    def cut_the_rest(
        self, columns: Sequence[str], distinct: bool, shifts: Sequence[int] = (0,)
    ) -> DataFrame:
        """Sample range partition bounds from the rows of the hot groups."""
        return sample_range_bounds(
            self._hot, columns, self._hot_rows, self._hot_blocks, distinct, shifts
        )


class Blocks:
    """Skew-aware partitioner for ``rows`` grouped by ``keys``. Each group's blocks are ordered by ``order_by``.

    Rows whose sort key equals a range bound get dedicated blocks, one or more depending on their count.
    Each sort key therefore maps to a single block, or to consecutive blocks that contain only that key.

    Attributes:
        splits_groups: Whether any group is hot and may therefore span multiple blocks.
        in_hot_group: Whether a row belongs to a hot group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        packing = _GroupPacking(rows, keys)
        self.splits_groups = False
        self.in_hot_group = packing.block.isNull()
        self._order = order_by
        self._packed = packing.block
        self._first_hot = packing.count
        self._count = packing.count + 1
        self._has_crowded_ties = False
        if packing.needs_cuts:
            bounds = deduplicate_bounds(packing.cut_the_rest(order_by, distinct=False))
            self._cuts, counts = materialize_and_measure(
                bounds,
                different=F.max(F.size("cuts")),
                drawn=F.max(F.element_at("earlier", -1)),
            )
            self._tree = build_search_tree(self._cuts, counts["different"])
            self._count += counts["drawn"] + counts["different"]
            self.splits_groups = bool(self._tree)
            self._has_crowded_ties = counts["drawn"] > counts["different"]

    def span(
        self, rows: DataFrame, order_by: Sequence[str], first: str, last: str
    ) -> DataFrame:
        """Add ``first`` and ``last`` columns with the block ID range for each row's ``order_by`` key in its group."""
        if not self.splits_groups:
            return rows.withColumns(
                dict.fromkeys(
                    (first, last), F.coalesce(self._packed, F.lit(self._first_hot))
                )
            )
        indexed = with_range_index(
            rows, F.when(self.in_hot_group, sort_key(order_by)), self._tree
        )

        def get_block_after(num_bounds: Column) -> Column:
            """Return the block after ``num_bounds`` bounds. Each adds one per sample, plus one for the next range."""
            return (
                self._first_hot
                + F.get(self._cuts.select("earlier").scalar(), num_bounds)
                + num_bounds
            )

        bound_index = F.col(PASSED) - 1
        next_block = get_block_after(F.col(PASSED))
        is_on_bound = F.col(POSITION) == F.get(
            self._cuts.select("cuts").scalar(), bound_index
        )
        default_block = F.coalesce(self._packed, next_block)
        range_columns = {
            first: F.when(is_on_bound, get_block_after(bound_index) + 1).otherwise(
                default_block
            ),
            last: F.when(is_on_bound, next_block - 1).otherwise(default_block),
        }
        return indexed.withColumns(range_columns).drop(POSITION, PASSED)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``BLOCK``, and add the ``FIRST`` and ``LAST`` block IDs for its sort key."""
        block_id = F.col(FIRST)
        # Salt only when needed: hashing every column prevents column pruning in branches of the query.
        if self._has_crowded_ties:
            block_id += F.pmod(F.hash(*rows.columns), F.col(LAST) - F.col(FIRST) + 1)
        return self.span(rows, self._order, FIRST, LAST).withColumn(BLOCK, block_id)

    def gather(self, rows: DataFrame) -> DataFrame:
        """Repartition rows into one partition per ``BLOCK``."""
        return rows.repartitionById(self._count, BLOCK)


def partition_with_overlap(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: int,
    after: int,
    own: str,
) -> DataFrame:
    """Partition by ``BLOCK``, colocating each row with ``before`` preceding and ``after`` following rows of its group.

    Rows near a bound are replicated across it, with the ``own`` column false in the replicas. Each bound has two extra
    bounds, offset by ``before`` and ``after`` samples. Every sample is an actual row, so the overlap is large enough.
    """
    packing = _GroupPacking(rows, keys)
    sort_columns = [*keys, *order_by]
    num_bounds, search_tree = 0, []
    if packing.needs_cuts:
        bounds = packing.cut_the_rest(
            sort_columns, distinct=True, shifts=(-before, 0, after)
        )
        bounds, metrics = materialize_and_measure(bounds, cuts=F.max(F.size("cuts")))
        num_bounds = metrics["cuts"]
        search_tree = build_search_tree(bounds, metrics["cuts"])
    first_block, primary_block, last_block = (
        F.coalesce(
            "_packed", packing.count + ((F.col(PASSED) + offset) / 3).cast("int")
        )
        for offset in range(3)
    )
    range_key = F.when(F.isnull("_packed"), sort_key(sort_columns))
    indexed = with_range_index(
        rows.withColumn("_packed", packing.block), range_key, search_tree
    )
    replicated = indexed.withColumn(
        BLOCK,
        F.explode(F.sequence(first_block, last_block)) if num_bounds else primary_block,
    )
    assigned = replicated.select(
        *rows.columns, BLOCK, (F.col(BLOCK) == primary_block).alias(own)
    )
    return assigned.repartitionById(packing.count + num_bounds // 3 + 1, BLOCK)
