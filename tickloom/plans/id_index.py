"""Event ID index for finding stored duplicates of incoming events without a full scan of silver.

A duplicate can have any event time, so it can be in any partition. The index stores 12 bytes per event: an ID hash
and an hour. It is append-only and bucketed by the hash, so it is never shuffled. A stale entry or a hash collision
only causes an unnecessary partition read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, window_index
from tickloom.scaling.lookup import Lookup
from tickloom.storage import updates
from tickloom.storage.tables import ID_INDEX, SILVER
from tickloom.storage.warehouse import Warehouse


def find_duplicate_candidates(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Return the silver rows that share an ID hash with ``ticks``. Only hashes found in the index may be broadcast."""
    index_matches = Lookup(
        lookup_index_entries(warehouse, ticks), hours=F.collect_set("hour")
    )
    existing_ticks = updates.recovered(
        warehouse, SILVER, index_matches.measures["hours"]
    )
    return index_matches.matching(
        existing_ticks.withColumn("id_hash", _id_hash()), ["id_hash"]
    ).drop("id_hash")


def lookup_index_entries(warehouse: Warehouse, ticks: DataFrame) -> DataFrame:
    """Return the index entries for ``ticks``. The index is built on first use and after silver is overwritten."""
    if warehouse.is_streamed(SILVER):
        raise ValueError(
            f"a stream appends to {warehouse.name_of(SILVER)}, so nothing can be merged into it"
        )
    if not warehouse.is_current(ID_INDEX):
        warehouse.replace(
            ID_INDEX, _to_index_entries(updates.recovered(warehouse, SILVER))
        )
    return Lookup(_to_index_entries(ticks)).matching_by_shuffle(
        warehouse.read(ID_INDEX), ["id_hash"]
    )


def add_to_index(warehouse: Warehouse, ticks: DataFrame) -> None:
    """Append index entries for ``ticks``. Must be called before the ticks are written to silver."""
    updates.append(warehouse, ID_INDEX, _to_index_entries(ticks))


def _to_index_entries(ticks: DataFrame) -> DataFrame:
    return ticks.select(_id_hash(), window_index("event_time", HOUR).cast("int")).toDF(
        "id_hash", "hour"
    )


def _id_hash() -> Column:
    return F.xxhash64("event_id")
