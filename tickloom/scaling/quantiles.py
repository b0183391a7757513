"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. Here a mergeable sketch
first bounds the result using its guaranteed rank error, and a second pass computes exact counts. Only the
distinct values within the bounds, less than 0.1% of the group, are sorted, in blocks if necessary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import RunningAggregate, with_running_aggregates
from tickloom.storage.scratch import materialize

_ACCURACY = 10_000


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, tuple[str, int]],
    accuracy: int = _ACCURACY,
) -> DataFrame:
    """Compute exact nearest-rank percentiles, returning one row per group.

    For example, ``{"p95": ("lag", 95)}`` is the smallest lag that at least 95% of lags do not exceed, and 50
    gives the median (the lower middle value for an even count). Nulls are ignored, and groups with only nulls
    are omitted. Keys must not be null. ``accuracy`` affects cost, not results.
    """
    columns = list(dict.fromkeys(column for column, _ in specs.values()))
    with_bounds = Lookup(_estimate_percentile_bounds(df, keys, specs, accuracy)).join(
        df, keys
    )

    # Values below the lower bound are counted in a single null bucket; values above the upper bound are dropped.
    candidates = [
        F.struct(
            F.lit(index).alias("_wanted"),
            F.col(f"_{name}_rank").alias("_rank"),
            (F.col(column) <= F.col(f"_{name}_high")).alias("_counts"),
            *(
                F.when(
                    F.lit(field == column) & (F.col(field) >= F.col(f"_{name}_low")),
                    F.col(field),
                ).alias(field)
                for field in columns
            ),
        )
        for index, (name, (column, _)) in enumerate(specs.items())
    ]
    counts = (
        with_bounds.select(*keys, F.inline(F.array(*candidates)))
        .filter("_counts")
        .groupBy(*keys, "_wanted", "_rank", *columns)
        .agg(F.count("*").alias("_rows"))
    )
    cumsum = {"_so_far": RunningAggregate(F.sum, F.col("_rows"))}
    upper_tail = with_running_aggregates(
        materialize(counts), [*keys, "_wanted"], columns, cumsum
    ).filter("_so_far >= _rank")
    return upper_tail.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("_wanted") == index, F.col(column))).alias(name)
            for index, (name, (column, _)) in enumerate(specs.items())
        )
    )


def _estimate_percentile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    specs: Mapping[str, tuple[str, int]],
    accuracy: int,
) -> DataFrame:
    """Return the target rank and the lower and upper bounds on its value, per group and percentile."""
    margin = 2 / accuracy
    quantiles: dict[str, list[float]] = {}
    for column, percent in specs.values():
        quantiles.setdefault(column, []).extend(
            [max(0.0, percent / 100 - margin), min(1.0, percent / 100 + margin)]
        )

    aggregates = []
    for name, (column, percent) in specs.items():
        # Spark deduplicates identical aggregates, so this builds one sketch per column.
        sketch = F.percentile_approx(
            F.col(column).cast("double"), quantiles[column], accuracy
        )
        lower_index = quantiles[column].index(max(0.0, percent / 100 - margin))
        aggregates += [
            F.call_function("div", F.count(column) * percent + 99, F.lit(100)).alias(
                f"_{name}_rank"
            ),
            sketch[lower_index].alias(f"_{name}_low"),
            sketch[lower_index + 1].alias(f"_{name}_high"),
        ]
    return df.groupBy(*keys).agg(*aggregates)
