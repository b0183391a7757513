"""Window functions for groups that are too large for one task.

``Window.partitionBy("symbol")`` sends a symbol's whole history to a single task, and fixed time buckets
only move the skew to the busiest minute. Here windows are partitioned by key and by blocks of roughly equal size
(see ``blocks``). Each block receives the context it needs from other blocks: a few overlapping rows for
``with_lag_lead``, or carry-over totals for ``with_running_aggregates``. In both cases the rows are shuffled once,
and the result matches that of a regular window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.scaling.blocks import BLOCK, FIRST, LAST, Blocks, partition_with_overlap


@dataclass(frozen=True)
class RunningAggregate:
    """A running ``F.sum``, ``F.min`` or ``F.max`` from the group's start, or to its end if ``onward``."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    onward: bool = False

    def over(self, column: str, window: WindowSpec, order_by: Sequence[str]) -> Column:
        """Aggregate ``column`` over ``window`` sorted by ``order_by``, descending if ``onward``."""
        return self.aggregate(column).over(
            window.orderBy(*map(F.desc if self.onward else F.asc, order_by))
        )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Add lag and lead columns, e.g. ``{"previous": ("price", -1)}`` for the price one row earlier in the group.

    Rows that tie on ``order_by`` stay in one block, so it should end with a unique tiebreaker column.
    """
    offsets = [0, *(offset for _, offset in specs.values())]
    partitioned = partition_with_overlap(
        df, keys, order_by, before=-min(offsets), after=max(offsets), own="_own"
    )
    window = Window.partitionBy(*keys, BLOCK).orderBy(*order_by)
    shifted_columns = {
        name: F.lead(column, offset).over(window)
        for name, (column, offset) in specs.items()
    }
    return (
        partitioned.withColumns(shifted_columns)
        .filter("_own")
        .select(*df.columns, *specs)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates over each group. A row's aggregate includes all rows that tie with it on ``order_by``."""
    blocks = Blocks(df, keys, order_by)
    assigned = blocks.deal(df)
    # Tied rows that span several blocks share one result, which comes entirely from the carry-over totals.
    in_one_block = F.col(FIRST) == F.col(LAST)
    values = (
        F.when(in_one_block, spec.value).alias(name) for name, spec in specs.items()
    )
    window_input = assigned.select(*df.columns, BLOCK, F.lit(0).alias("_side"), *values)
    if blocks.splits_groups:
        carry_totals = _compute_carry_totals(
            assigned.filter(blocks.in_hot_group), keys, specs
        )
        window_input = window_input.unionByName(carry_totals, allowMissingColumns=True)

    window = Window.partitionBy(*keys, BLOCK)
    totals = {
        name: spec.over(name, window, ["_side", *order_by])
        for name, spec in specs.items()
    }
    return (
        blocks.gather(window_input)
        .withColumns(totals)
        .filter(F.col("_side") == 0)
        .select(*df.columns, *specs)
    )


def _compute_carry_totals(
    assigned: DataFrame, keys: Sequence[str], specs: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Return a leading and a trailing row per group and block, with the totals the block cannot compute locally."""
    block_totals = assigned.groupBy(*keys, FIRST, LAST).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in specs.items())
    )
    inclusive_window = Window.partitionBy(*keys)
    exclusive_window = inclusive_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_totals = block_totals.withColumns(
        {
            name: F.when(
                F.col(FIRST) == F.col(LAST), spec.over(name, exclusive_window, [FIRST])
            ).otherwise(spec.over(name, inclusive_window, [FIRST]))
            for name, spec in specs.items()
        }
    )
    # The carry row that sorts last is outside every data row's window frame, so both rows can hold all totals.
    return (
        carry_totals.dropna("all", subset=list(specs))
        .select(*keys, *specs, F.explode(F.sequence(FIRST, LAST)).alias(BLOCK))
        .withColumn("_side", F.explode(F.lit([-1, 1])))
    )
