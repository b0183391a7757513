"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.scaling.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected edges ``(node, other)``. A component's ID is its minimum node."""
    labels = Lookup(component_labels(edges)).rows
    component_ids = Lookup(
        labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return component_ids.join(labels, ["label"]).select("node", "component")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for undirected edges ``(node, other)``. Each component is labeled by one of its nodes.

    Each iteration merges every node into its leader, the neighbor (itself included) with the lowest hash, and keeps
    only the edges between different leaders. The graph shrinks by a constant factor each time, so even a chain
    converges in about log(n) iterations (local contraction: Lacki, Mirrokni and Wlodarczyk, 2018).
    """
    leader_maps: list[Lookup] = []
    remaining = _distinct_edges(edges)
    while not leader_maps or remaining.count:
        leader_maps.append(_select_leaders(remaining.rows, seed=len(leader_maps)))
        contracted = _relabel(
            _relabel(remaining.rows, "node", leader_maps[-1]), "other", leader_maps[-1]
        )
        remaining = _distinct_edges(contracted.filter(F.col("node") != F.col("other")))
    labels = leader_maps.pop().rows
    while leader_maps:
        resolved = Lookup(labels.toDF("end", "leader"))
        labels = _relabel(
            leader_maps.pop().rows.toDF("node", "label"), "label", resolved
        ).select("node", "label")
    return labels.toDF("node", "label")


def _distinct_edges(edges: DataFrame) -> Lookup:
    return Lookup(
        edges.select(F.least("node", "other"), F.greatest("node", "other"))
        .toDF("node", "other")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> Lookup:
    endpoint = F.explode(F.array("node", "other"))
    candidates = edges.withColumn("end", endpoint).withColumn("offer", endpoint)
    return Lookup(
        candidates.groupBy("end").agg(
            F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("leader")
        )
    )


def _relabel(df: DataFrame, column: str, leaders: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one."""
    joined = leaders.join(df.withColumnRenamed(column, "end"), ["end"], "left")
    return joined.withColumn(column, F.coalesce("leader", "end")).drop("end", "leader")
