"""Tests for per-minute KPIs, anomalies, market health and the jobs that maintain their gold tables."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import (
    DAY_SECONDS,
    at,
    make_edge_case_delivery,
    make_edge_case_ticks,
    list_data_files,
    make_df,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.functions.times import MINUTE
from tickloom.operators import dashboards
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.health import compute_health, aggregate_symbol_states
from tickloom.operators.kpis import rolled_up_kpis, symbol_kpis
from tickloom.operators.silver import clean_ticks, silver_rows
from tickloom.plans.gold import (
    rebuild_anomalies,
    rebuild_gold,
    rebuild_kpis,
    with_computed_time,
)
from tickloom.plans.history import get_archive_warehouse, correct_symbols, expire_ticks
from tickloom.plans.incremental import apply_incremental_load, add_to_kpis
from tickloom.plans.maintenance import backfill_anomalies
from tickloom.schemas import LISTING_SCHEMA
from tickloom.settings import Thresholds
from tickloom.storage.tables import (
    ANOMALIES,
    CORRECTIONS,
    EXPIRED,
    HEALTH,
    KPIS,
    SILVER,
)

CLOCK = at(600)


def assert_matches_full_rebuild(warehouse, clean_df):
    assert_same_rows(warehouse.read(SILVER), silver_rows(clean_df, CLOCK))
    assert_same_rows(
        dashboards.drop_kpi_metadata(warehouse.read(KPIS)), symbol_kpis(clean_df)
    )
    assert_same_rows(
        warehouse.read(ANOMALIES), with_computed_time(detect_anomalies(clean_df), CLOCK)
    )
    assert_same_rows(
        warehouse.read(HEALTH), compute_health(aggregate_symbol_states(clean_df), CLOCK)
    )


def test_minute_window_includes_start_and_excludes_end(spark):
    ticks = [
        tick(0, price=10.0, volume=1, bid=9.0, ask=11.0),
        tick(59.999999, price=20.0, volume=3, bid=None, ingestion_time=at(100)),
        tick(60, ask=None),
    ]
    first, second = collect_rows(
        symbol_kpis(make_df(spark, ticks)).orderBy("window_start")
    )
    assert first == {
        "window_start": at(0),
        "window_end": at(60),
        "symbol": "AAA",
        "trade_count": 2,
        "total_volume": 4,
        "avg_price": 15.0,
        "min_price": 10.0,
        "max_price": 20.0,
        "vwap": 17.5,
        "avg_spread": 2.0,
        "max_event_delay_seconds": 41,
    }
    assert (second["window_start"], second["avg_spread"]) == (at(60), None)


def test_rollup_grains_must_be_multiples_of_finer_grains(spark):
    with pytest.raises(ValueError, match="multiple"):
        rolled_up_kpis(make_df(spark, []), {"2m": 2 * MINUTE, "3m": 3 * MINUTE})


def test_thresholds_are_inclusive_and_one_tick_can_trigger_every_rule(spark):
    at_threshold = tick(
        event_id="on",
        volume=10_000,
        bid=99.0,
        ask=101.0,
        ingestion_time=at(60),
        anomaly_hint="price_jump",
    )
    below_threshold = tick(
        volume=9_999,
        bid=99.01,
        ask=101.0,
        ingestion_time=at(59.999),
        anomaly_hint="Price_Jump",
    )
    ticks_df = make_df(
        spark, [at_threshold, below_threshold, tick(bid=None, anomaly_hint=None)]
    )
    anomalies_df = detect_anomalies(ticks_df)
    assert collect_sorted_values(
        anomalies_df,
        "event_id",
        "anomaly_type",
        "observed_value",
        "threshold",
        "severity",
    ) == [
        ("on", "delayed_event", 60.0, 60.0, "medium"),
        ("on", "price_jump", 100.0, None, "high"),
        ("on", "volume_spike", 10_000.0, 10_000.0, "high"),
        ("on", "wide_spread", 0.02, 0.02, "medium"),
    ]
    assert collect_sorted_values(
        detect_anomalies(ticks_df, Thresholds(10_001, 0.03, 61)), "anomaly_type"
    ) == ["price_jump"]


def test_freshness_limit_is_inclusive_and_highest_sequence_number_breaks_ties(spark):
    ticks = [
        tick(300, symbol="A", event_id="z", sequence_number=None, price=1.0),
        tick(300, symbol="A", event_id="b", sequence_number=2, price=2.0),
        tick(300, symbol="A", event_id="a", sequence_number=2, price=3.0),
        tick(299.999999, symbol="B"),
    ]
    health_df = compute_health(aggregate_symbol_states(make_df(spark, ticks)), CLOCK)
    assert collect_sorted_values(
        health_df, "symbol", "last_price", "freshness_status"
    ) == [("A", 2.0, "FRESH"), ("B", 100.0, "STALE")]


TICKS_STRATEGY = st.lists(
    st.builds(
        tick,
        st.floats(-90, 90),
        symbol=st.sampled_from(["A", "a", ""]),
        price=st.floats(0.0001, 1e6),
        volume=st.integers(1, 10**12),
        bid=st.none() | st.floats(0, 200),
        anomaly_hint=st.sampled_from([None, "normal", "price_jump"]),
    ),
    max_size=30,
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(TICKS_STRATEGY)
def test_gold_tables_are_mutually_consistent(spark, rows):
    ticks_df = make_df(spark, rows)
    kpis = collect_rows(symbol_kpis(ticks_df))
    health = collect_rows(compute_health(aggregate_symbol_states(ticks_df)))
    assert (
        sum(row["trade_count"] for row in kpis)
        == sum(row["total_events"] for row in health)
        == len(rows)
    )
    assert (
        sum(row["total_anomalies"] for row in health)
        == detect_anomalies(ticks_df).count()
    )
    assert all(
        row["min_price"] * (1 - 1e-12) <= row["vwap"] <= row["max_price"] * (1 + 1e-12)
        for row in kpis
    )


def test_dashboards_are_sorted_and_health_counts_stored_anomalies(spark, warehouse):
    rebuild_gold(
        warehouse,
        make_df(spark, make_edge_case_ticks(500)),
        Thresholds(volume=20),
        CLOCK,
    )
    anomalies_df = warehouse.read(ANOMALIES)
    health = collect_rows(dashboards.health_board(warehouse.read(HEALTH)))
    trend = collect_rows(dashboards.kpi_trend(warehouse.read(KPIS)))
    event_times = [
        row["event_time"] for row in collect_rows(dashboards.anomaly_list(anomalies_df))
    ]
    counts = [
        row["anomaly_count"]
        for row in collect_rows(dashboards.anomaly_counts(anomalies_df))
    ]

    assert health == sorted(health, key=lambda row: row["symbol"])
    assert trend == sorted(
        trend, key=lambda row: (-row["window_start"].timestamp(), row["symbol"])
    )
    assert event_times == sorted(event_times, reverse=True)
    assert counts == sorted(counts, reverse=True)
    assert [
        row["event_time"]
        for row in collect_rows(dashboards.newest_anomalies(anomalies_df))
    ] == event_times[:25]
    assert (
        sum(row["total_anomalies"] for row in health) == sum(counts) == len(event_times)
    )


def test_backfill_can_empty_target_partition_without_rewriting_others(spark, warehouse):
    ticks_df = make_df(
        spark, [tick(day * DAY_SECONDS, volume=20_000) for day in (-1, 0, 1)]
    )
    rebuild_anomalies(warehouse, ticks_df)
    other_day_files = {
        path
        for path in list_data_files(warehouse, ANOMALIES)
        if "2025-03-04" not in path
    }

    for volume, expected in [
        (50_000, [1e4, 1e4]),
        (5, [5, 1e4, 1e4]),
        (5, [5, 1e4, 1e4]),
    ]:
        backfill_anomalies(
            warehouse, ticks_df, date(2025, 3, 4), Thresholds(volume=volume)
        )
        assert collect_sorted_values(warehouse.read(ANOMALIES), "threshold") == expected
    assert len(other_day_files) == 2 and other_day_files <= list_data_files(
        warehouse, ANOMALIES
    )


def test_redelivered_late_ticks_are_counted_once(spark, warehouse, crashing):
    existing = [tick(0), tick(70)]
    first_batch = [tick(1, price=50.0), tick(DAY_SECONDS)]
    second_batch = [tick(2, price=20.0)]
    history_df = make_df(spark, existing)
    rebuild_kpis(warehouse, history_df)
    with crashing("append_unseen"):
        add_to_kpis(warehouse, history_df, make_df(spark, first_batch))
    add_to_kpis(warehouse, history_df, make_df(spark, first_batch))
    updated_df = add_to_kpis(
        warehouse, history_df, make_df(spark, existing + first_batch + second_batch)
    )
    assert_same_rows(
        dashboards.drop_kpi_metadata(updated_df),
        symbol_kpis(make_df(spark, existing + first_batch + second_batch)),
    )


def test_incremental_load_matches_full_rebuild_after_crash(spark, warehouse, crashing):
    rows = make_edge_case_delivery(make_edge_case_ticks(100))
    silver_df = warehouse.replace(
        SILVER, silver_rows(clean_ticks(make_df(spark, rows[:150])), CLOCK)
    )
    rebuild_gold(warehouse, silver_df, clock=CLOCK)
    with crashing("change", call=3):
        apply_incremental_load(warehouse, make_df(spark, rows[150:]), clock=CLOCK)
    apply_incremental_load(warehouse, make_df(spark, rows[150:]), clock=CLOCK)
    assert_matches_full_rebuild(warehouse, clean_ticks(make_df(spark, rows)))


def test_incremental_load_does_not_broadcast_new_ids_or_windows(
    spark, warehouse, broadcast_sizes
):
    first_batch = [
        tick(0),
        tick(1, event_id="copy", producer_time=at(900), volume=20_000),
    ]
    second_batch = [
        tick(2, event_id="copy"),
        *(tick(second, volume=20_000) for second in range(0, 3_600, 30)),
    ]
    for batch in (first_batch, second_batch):
        apply_incremental_load(warehouse, make_df(spark, batch), clock=CLOCK)
    assert max(broadcast_sizes) == 1
    assert_matches_full_rebuild(
        warehouse, clean_ticks(make_df(spark, first_batch + second_batch))
    )


def test_new_windows_are_appended_and_late_tick_rewrites_only_its_hour_partition(
    spark, warehouse
):
    def list_files():
        return {
            path
            for table in (SILVER, KPIS, ANOMALIES)
            for path in list_data_files(warehouse, table)
        }

    apply_incremental_load(
        warehouse,
        make_df(spark, [tick(hour * 3_600, volume=20_000) for hour in range(3)]),
        clock=CLOCK,
    )
    initial_files = list_files()
    apply_incremental_load(
        warehouse,
        make_df(spark, [tick(symbol="NEW", volume=20_000), tick(60)]),
        clock=CLOCK,
    )
    assert initial_files < list_files()
    apply_incremental_load(warehouse, make_df(spark, [tick(3_601)]), clock=CLOCK)
    (rewritten_file,) = initial_files - list_files()
    assert KPIS.name in rewritten_file and "hour_of_day=13" in rewritten_file


def test_health_counts_stored_anomalies_after_backfill_and_incremental_load(
    spark, warehouse
):
    apply_incremental_load(
        warehouse,
        make_df(spark, [tick(0), tick(3_600), tick(DAY_SECONDS)]),
        clock=CLOCK,
    )
    backfill_anomalies(
        warehouse, warehouse.read(SILVER), date(2025, 3, 4), Thresholds(volume=5)
    )
    assert collect_sorted_values(warehouse.read(HEALTH), "total_anomalies") == [2]
    apply_incremental_load(
        warehouse, make_df(spark, [tick(1, volume=20_000)]), clock=CLOCK
    )
    assert (
        collect_sorted_values(warehouse.read(HEALTH), "total_anomalies")
        == [warehouse.read(ANOMALIES).count()]
        == [3]
    )


def test_volume_overflow_yields_null_totals_without_failing(spark, warehouse):
    rebuild_gold(
        warehouse,
        make_df(spark, [tick(volume=2**63 - 1, price=2.0), tick(1), tick(60)]),
    )
    assert collect_sorted_values(warehouse.read(KPIS), "vwap", "total_volume") == [
        (2.0, None),
        (100.0, 10),
    ]
    assert collect_sorted_values(
        warehouse.read(HEALTH), "total_events", "total_volume"
    ) == [(3, None)]
    daily_kpis_df = rolled_up_kpis(
        make_df(spark, [tick(volume=2**63 - 1), tick(1), tick(600)])
    ).filter("grain = '1d'")
    assert collect_sorted_values(daily_kpis_df, "total_volume") == [None]


def test_interrupted_or_repeated_symbol_correction_matches_full_rebuild(
    spark, warehouse, crashing
):
    rows = make_edge_case_ticks(200)
    listings_df = make_df(
        spark,
        [{"symbol": symbol, "asset_class": "equity"} for symbol in ("AAA", "AAA ")],
        LISTING_SCHEMA,
    )
    rebuild_gold(
        warehouse,
        warehouse.replace(SILVER, silver_rows(make_df(spark, rows), CLOCK)),
        clock=CLOCK,
    )
    with crashing("change", call=3):
        correct_symbols(warehouse, listings_df, clock=CLOCK)
    for _ in range(2):
        correct_symbols(warehouse, listings_df, clock=CLOCK)

    rows_to_correct = [row for row in rows if row["symbol"] in ("aaa", " AAA")]
    corrections = collect_sorted_values(
        warehouse.read(CORRECTIONS), "event_id", "old_symbol", "new_symbol"
    )
    assert rows_to_correct and corrections == sorted(
        (row["event_id"], row["symbol"], "AAA") for row in rows_to_correct
    )
    assert_matches_full_rebuild(
        warehouse,
        make_df(
            spark,
            [
                row | {"symbol": "AAA"} if row in rows_to_correct else row
                for row in rows
            ],
        ),
    )


def test_expired_ticks_are_archived_once_without_rewriting_later_partitions(
    spark, warehouse, crashing, tmp_path
):
    expired = [tick(-DAY_SECONDS, symbol="GONE"), tick(29.999999, volume=20_000)]
    retained = [tick(30, volume=20_000), tick(7_200), tick(DAY_SECONDS)]
    archive = get_archive_warehouse(warehouse, str(tmp_path))
    rebuild_gold(
        warehouse,
        warehouse.replace(
            SILVER, silver_rows(make_df(spark, expired + retained), CLOCK)
        ),
        clock=CLOCK,
    )
    (next_day_file,) = (
        path for path in list_data_files(warehouse, SILVER) if "2025-03-05" in path
    )
    with crashing("_publish", call=4):
        expire_ticks(warehouse, at(30), archive, CLOCK)
    for _ in range(2):
        expire_ticks(warehouse, at(30), archive, CLOCK)

    assert next_day_file in list_data_files(warehouse, SILVER)
    assert_same_rows(archive.read(EXPIRED), silver_rows(make_df(spark, expired), CLOCK))
    assert_matches_full_rebuild(warehouse, make_df(spark, retained))
