"""Check the physical plans of the core operators for scalability regressions."""

import re

import pytest

from tests.building import BASE_TIME, make_df, get_query_plan, tick
from tickloom.jobs.common import read_raw_messages, read_tick_history
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.best_quotes import best_quotes
from tickloom.operators.dashboards import newest_anomalies
from tickloom.operators.detectors import price_jumps
from tickloom.operators.health import compute_health, aggregate_symbol_states
from tickloom.operators.kpis import rolled_up_kpis, sliding_vwap, symbol_kpis
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.prices import vwap_so_far
from tickloom.operators.silver import clean_ticks, silver_rows
from tickloom.scaling.blocks import Blocks
from tickloom.storage.partitions import hours_of_day
from tickloom.storage.tables import SILVER


@pytest.fixture
def ticks(spark, archive):
    return read_tick_history(spark, archive)


def count_plan_nodes(df, node_name):
    return len(
        re.findall(rf"^\(\d+\) \w*{node_name}", get_query_plan(df), re.MULTILINE)
    )


def test_silver_parses_once_and_deduplicates_before_its_only_shuffle(spark, archive):
    silver_df = silver_rows(clean_ticks(parse_ticks(read_raw_messages(spark, archive))))
    assert get_query_plan(silver_df).count("from_json") == 1
    assert (
        count_plan_nodes(silver_df, "Exchange"),
        count_plan_nodes(silver_df, "WindowGroupLimit"),
        count_plan_nodes(silver_df, "Python"),
    ) == (1, 2, 0)
    assert "message_key" not in get_query_plan(silver_df)


def test_symbol_kpis_use_column_pruning_and_partial_aggregation(ticks):
    plan = get_query_plan(symbol_kpis(ticks))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "symbol",
        "event_time",
        "price",
        "volume",
        "bid",
        "ask",
        "ingestion_time",
    }
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "operator, shuffles",
    [
        (detect_anomalies, 0),
        (lambda df: newest_anomalies(detect_anomalies(df)), 0),
        (symbol_kpis, 1),
        (price_jumps, 1),
        (rolled_up_kpis, 2),
        (sliding_vwap, 2),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    ticks, operator, shuffles
):
    result_df = operator(ticks)
    assert (
        count_plan_nodes(result_df, "Scan parquet"),
        count_plan_nodes(result_df, "Exchange"),
        count_plan_nodes(result_df, "Python"),
    ) == (1, shuffles, 0)


def test_health_sorts_only_trades_at_latest_timestamp_per_symbol(ticks):
    plan_tree = get_query_plan(compute_health(aggregate_symbol_states(ticks))).split(
        "\n\n"
    )[0]
    above_join, below_join = plan_tree.split("BroadcastHashJoin")
    assert (
        "Sort" in above_join
        and "Sort" not in below_join
        and "Scan parquet" in below_join
    )


@pytest.mark.parametrize("operator", [vwap_so_far, best_quotes])
def test_per_trade_operators_avoid_joins_and_shuffle_trades_once_by_block(
    ticks, operator
):
    result_df = operator(ticks)
    assert get_query_plan(result_df).count("shufflepartitionidpassthrough") == 1
    # The other two exchanges shuffle only per-block summaries.
    assert (
        count_plan_nodes(result_df, "Exchange"),
        count_plan_nodes(result_df, "Join"),
    ) == (3, 0)


def test_hot_key_block_boundaries_are_not_inlined_in_plan(spark):
    skewed_df = make_df(
        spark, [tick(second, symbol="CROWDED") for second in range(2_000)]
    )
    assert Blocks(
        skewed_df, ["symbol"], ["event_time"]
    ).splits_groups and "CROWDED" not in get_query_plan(price_jumps(skewed_df))


def test_single_day_read_uses_partition_pruning(warehouse, ticks):
    warehouse.replace(SILVER, ticks)
    assert re.search(
        r"PartitionFilters: .*2025-03-04",
        get_query_plan(warehouse.read(SILVER, hours_of_day(BASE_TIME.date()))),
    )
