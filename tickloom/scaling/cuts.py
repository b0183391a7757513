"""Sample range partition bounds and assign rows to ranges.

``repartitionByRange`` resamples its bounds on every run and does not expose a row's target partition. These bounds
are sampled once and the range index is a regular column, so it is consistent across branches of a query. Sampling
affects only how balanced the ranges are, never the results.

Bounds are stored as a single-row DataFrame with the array column ``cuts``. Queries read them through scalar
subqueries, so the plan stays small regardless of the number of bounds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.storage.scratch import materialize

POSITION, PASSED = "_position", "_passed"

# Bounds are chosen from a random sample of sort keys. These limits cap the sample, which is sorted in a single task.
_SAMPLES_PER_PARTITION = 256
_MAX_SAMPLES = 2**21


def sort_key(columns: Sequence[str]) -> Column:
    """Return a struct with the same sort order as ``columns``."""
    return F.struct(
        *(F.col(name).alias(f"p{index}") for index, name in enumerate(columns))
    )


def sample_range_bounds(
    df: DataFrame,
    columns: Sequence[str],
    row_count: int,
    num_ranges: int,
    distinct: bool,
    offsets: Sequence[int] = (0,),
) -> DataFrame:
    """Sample ascending bounds that split ``df`` into ``num_ranges`` ranges of roughly equal size.

    Each bound is replaced by the keys at ``offsets`` from it in the sorted sample. Unless ``distinct`` is set,
    a key that spans several ranges appears once per range.
    """
    fraction = min(
        1.0, min(_SAMPLES_PER_PARTITION * num_ranges, _MAX_SAMPLES) / row_count
    )
    collect_fn = F.collect_set if distinct else F.collect_list
    sample = df.sample(fraction, seed=1).agg(
        F.sort_array(collect_fn(sort_key(columns))).alias("marks")
    )
    stride = F.greatest(
        F.size("marks") / num_ranges, F.lit(max(1, offsets[-1] - offsets[0]))
    )
    indices = F.transform(
        F.sequence(F.lit(1), F.lit(num_ranges - 1)), lambda i: (i * stride).cast("int")
    )
    valid_indices = F.filter(
        indices, lambda index: index + offsets[-1] < F.size("marks")
    )
    bounds = F.transform(
        valid_indices,
        lambda index: F.array(*(F.get("marks", index + offset) for offset in offsets)),
    )
    return sample.select(F.flatten(bounds).alias("cuts"))


def deduplicate_bounds(bounds: DataFrame) -> DataFrame:
    """Deduplicate ``cuts`` and add ``earlier``: each bound's first original index, followed by the original count."""
    size = F.size("cuts")

    def is_run_boundary(index: Column) -> Column:
        return (index == size) | ~F.get("cuts", index).eqNullSafe(
            F.get("cuts", index - 1)
        )

    indexed = bounds.withColumn(
        "earlier", F.filter(F.sequence(F.lit(0), size), is_run_boundary)
    )
    return indexed.withColumn(
        "cuts",
        F.array_compact(F.transform("earlier", lambda index: F.get("cuts", index))),
    )


def build_search_tree(bounds: DataFrame, num_bounds: int) -> list[Column]:
    """Return one array of pivots per level of a binary search over ``num_bounds`` bounds."""

    def pivots_at_level(level: int) -> Column:
        return F.filter(
            "cuts", lambda _, index: index % 2 ** (level + 1) == 2**level - 1
        )

    if not (
        levels := list(map(pivots_at_level, reversed(range(num_bounds.bit_length()))))
    ):
        return []
    tree = materialize(
        bounds.select(F.posexplode(F.array(*levels)).alias("step", "pivots"))
    )
    return [
        tree.filter(F.col("step") == step).select("pivots").scalar()
        for step in range(len(levels))
    ]


def with_range_index(df: DataFrame, key: Column, tree: list[Column]) -> DataFrame:
    """Add ``key`` as ``POSITION`` and the number of bounds at or below it as ``PASSED`` (0 for a null key).

    The binary search uses one projection per level, which keeps it within whole-stage codegen.
    """
    df = df.withColumns({POSITION: key, PASSED: F.lit(0)})
    for pivots in tree:
        at_or_above_pivot = F.col(POSITION) >= F.get(pivots, PASSED)
        df = df.withColumn(
            PASSED, 2 * F.col(PASSED) + F.when(at_or_above_pivot, 1).otherwise(0)
        )
    return df
