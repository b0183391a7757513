"""Features shared across models. None of them uses the producer's anomaly hint or the event ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.scaling.lookup import Lookup
from tickloom.scaling.ordered import with_lag_lead
from tickloom.storage.scratch import materialize

_OFFSETS = (-3, -2, -1, 1, 2, 3)

_ORDER = ("event_time", "sequence_number", "price")


def with_price_context(ticks: DataFrame) -> DataFrame:
    """Add two log distances between each price and its neighbors. Both are 0 for a tick with no neighbors.

    ``from_median`` is the distance from the median of up to three ticks on either side. ``from_nearest`` is
    the distance from the closer adjacent price: large for a one-tick spike, small for a sustained move.
    A symbol's ticks are deduplicated on time, sequence number and price, so duplicates get the same distances.
    """
    neighbors = {f"_price{i}": ("price", offset) for i, offset in enumerate(_OFFSETS)}
    adjacent_cols = [
        name for name, (_, offset) in neighbors.items() if abs(offset) == 1
    ]
    neighbor_count = sum(F.isnotnull(name).cast("int") for name in neighbors)
    distinct_ticks = materialize(ticks.select("symbol", *_ORDER).distinct())
    with_neighbors = with_lag_lead(
        distinct_ticks, ["symbol"], _ORDER, neighbors
    ).withColumns(
        {
            "_sorted": F.sort_array(F.array(*neighbors), asc=False),
            "_present": neighbor_count,
        }
    )
    median_prices = [
        F.get("_sorted", F.floor((F.col("_present") - shift) / 2).cast("int"))
        for shift in (0, 1)
    ]
    reference_prices = {
        "from_median": median_prices,
        "from_nearest": list(map(F.col, adjacent_cols)),
    }
    # A struct key makes the join null-safe for ticks without a sequence number.
    join_key = F.struct("symbol", *_ORDER).alias("_print")
    context = with_neighbors.select(
        join_key,
        *(
            F.coalesce(
                F.least(*(F.abs(F.log("price") - F.log(price)) for price in prices)),
                F.lit(0.0),
            ).alias(name)
            for name, prices in reference_prices.items()
        ),
    )
    return Lookup(context).join(ticks.select("*", join_key), ["_print"]).drop("_print")
