"""Check that the skew-handling utilities match their naive equivalents and distribute rows across partitions."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import (
    make_edge_case_ticks,
    make_df,
    get_query_plan,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.functions.ticks import TRADE_ORDER
from tickloom.operators.best_quotes import best_quotes
from tickloom.operators.detectors import price_jumps
from tickloom.operators.prices import vwap_so_far
from tickloom.scaling.blocks import BLOCK_ROWS_SETTING, Blocks, partition_with_overlap
from tickloom.scaling.components import connected_components
from tickloom.scaling.lookup import BROADCAST_BYTES_SETTING, Lookup
from tickloom.scaling.ordered import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from tickloom.scaling.quantiles import exact_percentiles
from tickloom.scaling.spread import repartition_if_underutilized
from tickloom.session import task_slots

SIZES = pytest.mark.parametrize(
    "size, block_rows",
    [(0, 1), (3, 1), (40, 1), (2_000, 50), (20_000, 999), (500, 10**6)],
)


@SIZES
def test_lag_lead_matches_native_window(spark, setting, size, block_rows):
    setting(BLOCK_ROWS_SETTING, str(block_rows))
    ticks_df = make_df(spark, make_edge_case_ticks(size)).select("symbol", *TRADE_ORDER)
    offset_specs = {
        "far_back": ("event_id", -5),
        "back": ("event_id", -1),
        "ahead": ("event_id", 2),
    }
    window_spec = Window.partitionBy("symbol").orderBy(*TRADE_ORDER)
    expected_df = ticks_df.withColumns(
        {name: F.lead(*spec).over(window_spec) for name, spec in offset_specs.items()}
    )
    assert_same_rows(
        with_lag_lead(ticks_df, ["symbol"], TRADE_ORDER, offset_specs), expected_df
    )


@SIZES
def test_running_aggregates_match_native_window(spark, setting, size, block_rows):
    setting(BLOCK_ROWS_SETTING, str(block_rows))
    ticks_df = make_df(spark, make_edge_case_ticks(size)).select(
        "event_id", "symbol", "event_time", "volume", "bid"
    )
    aggregates = {
        "so_far": RunningAggregate(F.sum, F.col("volume")),
        "best_left": RunningAggregate(F.max, F.col("bid"), onward=True),
    }
    window_spec = Window.partitionBy("symbol")
    expected_df = ticks_df.withColumns(
        {
            "so_far": F.sum("volume").over(window_spec.orderBy("event_time")),
            "best_left": F.max("bid").over(window_spec.orderBy(F.desc("event_time"))),
        }
    )
    assert_same_rows(
        with_running_aggregates(ticks_df, ["symbol"], ["event_time"], aggregates),
        expected_df,
    )


def test_skewed_symbols_and_timestamps_are_split_across_partitions(spark):
    skewed_ticks = [tick(0, symbol="HOT") for _ in range(4_000)] + [
        tick(second, symbol="HOT") for second in range(4_000)
    ]
    ticks_df = make_df(spark, skewed_ticks + make_edge_case_ticks(4_000))
    blocks = Blocks(ticks_df, ["symbol"], ["event_time"])
    overlapping_df = partition_with_overlap(
        ticks_df, ["symbol"], TRADE_ORDER, before=5, after=1, own="own"
    )
    for shuffled_df in (blocks.gather(blocks.deal(ticks_df)), overlapping_df):
        partition_sizes = collect_sorted_values(
            shuffled_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert max(partition_sizes) < 3 * int(spark.conf.get(BLOCK_ROWS_SETTING))
        assert 12_000 <= sum(partition_sizes) < 13_000


@pytest.mark.parametrize("operator", [price_jumps, vwap_so_far, best_quotes])
def test_small_groups_stay_unsplit_and_match_split_results(spark, setting, operator):
    num_symbols = 4 * task_slots(spark)
    ticks_df = make_df(
        spark,
        [
            row | {"symbol": f"S{n % num_symbols}"}
            for n, row in enumerate(make_edge_case_ticks(num_symbols * 50))
        ],
    )
    assert not Blocks(ticks_df, ["symbol"], ["event_time"]).splits_groups
    unsplit_df = operator(ticks_df)
    setting(BLOCK_ROWS_SETTING, "25")
    assert_same_rows(unsplit_df, operator(ticks_df))


def test_repartitions_only_when_task_slots_are_underutilized(spark):
    num_slots = task_slots(spark)
    parallel_df = spark.range(1_000, numPartitions=num_slots)
    assert repartition_if_underutilized(parallel_df) is parallel_df
    assert (
        2 * repartition_if_underutilized(parallel_df.coalesce(1)).rdd.getNumPartitions()
        >= num_slots
    )


@pytest.mark.parametrize("accuracy, broadcast_bytes", [(10_000, "1000000"), (20, "0")])
def test_percentiles_are_exact_regardless_of_sketch_accuracy(
    spark, setting, accuracy, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    rows = make_edge_case_ticks(3_000) + [
        tick(symbol="HUGE", volume=2**62 + i, bid=None) for i in range(4)
    ]
    percentile_specs = {
        "low": ("volume", 1),
        "median": ("volume", 50),
        "top": ("volume", 100),
        "tail": ("bid", 95),
    }

    def compute_expected_percentile(symbol, column, percent):
        values = sorted(
            row[column]
            for row in rows
            if row["symbol"] == symbol and row[column] is not None
        )
        return values[math.ceil(len(values) * percent / 100) - 1] if values else None

    actual_rows = collect_rows(
        exact_percentiles(make_df(spark, rows), ["symbol"], percentile_specs, accuracy)
    )
    assert {row.pop("symbol"): row for row in actual_rows} == {
        symbol: {
            name: compute_expected_percentile(symbol, *spec)
            for name, spec in percentile_specs.items()
        }
        for symbol in {row["symbol"] for row in rows}
    }


@pytest.mark.parametrize("limit, is_broadcast", [("100000", True), ("10", False)])
def test_lookup_broadcasts_only_below_threshold_with_same_join_results(
    spark, setting, limit, is_broadcast
):
    setting(BROADCAST_BYTES_SETTING, limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    ticks_df = make_df(spark, make_edge_case_ticks(300))
    counts_df = (
        ticks_df.filter(~F.col("exchange").eqNullSafe("X")).groupBy("exchange").count()
    )
    lookup = Lookup(counts_df)
    joined_df = lookup.join(ticks_df, ["exchange"], "left")
    matched_df = lookup.matching(ticks_df, ["exchange"])

    assert lookup.count == counts_df.count()
    assert (
        ("Broadcast" in get_query_plan(joined_df))
        == ("Broadcast" in get_query_plan(matched_df))
        == is_broadcast
    )
    assert_same_rows(joined_df, ticks_df.join(counts_df, "exchange", "left"))
    assert_same_rows(matched_df, ticks_df.filter(F.col("exchange") != "X"))


@pytest.mark.parametrize(
    "limit, method", [("100000", "ShuffledHashJoin"), ("10", "SortMergeJoin")]
)
def test_shuffle_semi_join_never_broadcasts_and_uses_hash_join_only_below_threshold(
    spark, setting, limit, method
):
    setting(BROADCAST_BYTES_SETTING, limit)
    lookup = Lookup(spark.createDataFrame([(1,), (1,), (3,), (None,)], "id long"))
    large_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, id long"
    )
    matched_df = lookup.matching_by_shuffle(large_df, ["id"])
    assert list(map(tuple, matched_df.collect())) == [("a", 1), ("a", 1)]
    assert method in get_query_plan(matched_df) and "Broadcast" not in get_query_plan(
        matched_df
    )


def test_lookup_with_nested_column_is_not_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup = Lookup(spark.range(3).withColumn("list", F.array("id")))
    assert "Broadcast" not in get_query_plan(lookup.join(spark.range(9), ["id"]))


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(1).sample(range(70), 70)
    chain, star = nodes[:60], nodes[60:]
    edges = [
        *zip(chain[:-1], chain[1:], strict=True),
        *((star[0], leaf) for leaf in star[1:]),
    ]
    symmetric_edges_df = spark.createDataFrame(
        edges + [edge[::-1] for edge in edges], "node int, other int"
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_values(
        connected_components(symmetric_edges_df), "node", "component"
    ):
        nodes_by_component[component].add(node)
    assert nodes_by_component == {min(chain): set(chain), min(star): set(star)}
