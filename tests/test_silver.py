"""Tests for rebuilding and merging into the silver table. The malformed messages are synthetic."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.building import (
    DAY_SECONDS,
    as_json,
    at,
    make_bronze_df,
    list_data_files,
    make_df,
    get_query_plan,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tickloom.operators.silver import clean_ticks, with_derived_metrics
from tickloom.plans.id_index import lookup_index_entries
from tickloom.plans.incremental import merge_into_silver, with_merge_action
from tickloom.plans.silver import ACCEPTED, QUARANTINE, rebuild_silver, split_rejects
from tickloom.scaling.lookup import BROADCAST_BYTES_SETTING
from tickloom.storage.tables import SILVER


def test_deduplication_keeps_valid_record_with_earliest_producer_time(spark):
    ticks = [
        tick(
            event_id="a",
            producer_time=at(9),
            anomaly_hint="duplicate_event",
            ingestion_time=at(10),
        ),
        tick(
            event_id="a",
            producer_time=at(2),
            anomaly_hint="price_jump",
            ingestion_time=at(500),
        ),
        tick(event_id="a", producer_time=at(1), anomaly_hint="faulty", price=0.0),
        tick(event_id="a", producer_time=None, anomaly_hint="untimed"),
        tick(event_id="A"),
    ]
    deduplicated_df = clean_ticks(make_df(spark, ticks))
    assert collect_sorted_values(deduplicated_df, "event_id", "anomaly_hint") == [
        ("A", "normal"),
        ("a", "price_jump"),
    ]


def test_derived_metrics_floor_timestamps_and_require_bid_and_ask(spark):
    ticks = [
        tick(0.9, bid=99.0, ask=102.0, ingestion_time=at(1.1)),
        tick(10, bid=None, volume=2**40, ingestion_time=at(7.9)),
    ]
    metrics_df = with_derived_metrics(make_df(spark, ticks)).orderBy("event_time")
    rows = metrics_df.select(
        "spread", "mid_price", "notional_value", "event_delay_seconds"
    ).collect()
    assert list(map(tuple, rows)) == [
        (3.0, 100.5, 1_000.0, 1),
        (None, None, 100.0 * 2**40, -3),
    ]


def test_rebuild_reports_parsed_and_written_row_counts(spark, warehouse):
    duplicate_json = as_json(tick(0))
    report = rebuild_silver(
        warehouse,
        make_bronze_df(
            spark,
            duplicate_json,
            duplicate_json,
            as_json(tick(60)),
            as_json(tick(price="?")),
            "{",
        ),
    )
    assert (
        report["parsed_rows_before_filter"],
        report["non_null_event_id"],
        report["non_null_price"],
    ) == (5, 4, 3)
    assert (report["silver_rows"], report["distinct_event_ids"]) == (2, 2)
    assert datetime.fromisoformat(report["latest_event_time"]) == at(60)


def test_rebuild_reports_counts_when_all_messages_are_invalid(spark, warehouse):
    report = rebuild_silver(
        warehouse, make_bronze_df(spark, "{", as_json(tick(price=0)))
    )
    assert (
        report["parsed_rows_before_filter"],
        report["non_null_price"],
        report["silver_rows"],
    ) == (2, 1, 0)


def test_extreme_valid_dates_round_trip_unchanged(spark, warehouse):
    dates = [(1, 1, 2), (1582, 10, 10), (1969, 12, 31), (9999, 12, 30)]
    timestamps = [
        datetime(*date_parts, 23, 59, 59, tzinfo=timezone.utc) for date_parts in dates
    ]
    rebuild_silver(
        warehouse,
        make_bronze_df(
            spark, *(as_json(tick(event_time=timestamp)) for timestamp in timestamps)
        ),
    )
    assert collect_sorted_values(warehouse.read(SILVER), "event_time") == timestamps


def test_split_rejects_is_idempotent(spark, warehouse):
    bronze_df = make_bronze_df(spark, as_json(tick()), "{", "{")
    split_rejects(warehouse, bronze_df)
    assert collect_sorted_values(split_rejects(warehouse, bronze_df), "raw_json") == [
        "{",
        "{",
    ]
    accepted_df, rejected_df = (
        spark.table(f"{warehouse.database}.{name}") for name in (ACCEPTED, QUARANTINE)
    )
    assert (accepted_df.columns, accepted_df.count(), rejected_df.count()) == (
        bronze_df.columns,
        1,
        2,
    )


def test_split_rejects_runs_one_spark_job(spark, warehouse):
    bronze_df = make_bronze_df(spark, as_json(tick()), "{")
    spark.sparkContext.setJobGroup(warehouse.database, "split")
    split_rejects(warehouse, bronze_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(warehouse.database))
        == 1
    )


HISTORY = [
    tick(0, event_id="copy", producer_time=at(9)),
    tick(0, event_id="untimed", producer_time=None),
    tick(-DAY_SECONDS, event_id="tie", producer_time=at(1)),
]
DELIVERY = [
    tick(DAY_SECONDS, event_id="copy", producer_time=at(1), price=1.0),
    tick(0, event_id="untimed", price=2.0),
    tick(-DAY_SECONDS, event_id="tie", producer_time=at(1), price=3.0),
    tick(2 * DAY_SECONDS, event_id="new", price=4.0),
    tick(0, event_id="faulty", volume=0),
]
EXPECTED_MERGED = [("copy", 1.0), ("new", 4.0), ("tie", 100.0), ("untimed", 2.0)]


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_merge_replaces_only_later_duplicates_and_is_idempotent(
    spark, warehouse, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    warehouse.replace(SILVER, with_merge_action(make_df(spark, HISTORY)))
    unchanged_day_files = {
        uri for uri in list_data_files(warehouse, SILVER) if "2025-03-03" in uri
    }

    merged_df = merge_into_silver(warehouse, make_df(spark, DELIVERY))
    assert collect_sorted_values(merged_df, "event_id", "price") == EXPECTED_MERGED
    actions = {row["event_id"]: row["merge_action"] for row in collect_rows(merged_df)}
    assert actions == {
        "copy": "replaced",
        "new": "inserted",
        "tie": "kept",
        "untimed": "replaced",
    }
    files_after_merge = list_data_files(warehouse, SILVER)
    assert unchanged_day_files and unchanged_day_files <= files_after_merge

    merge_into_silver(warehouse, make_df(spark, DELIVERY))
    assert list_data_files(warehouse, SILVER) == files_after_merge


@pytest.mark.parametrize("step", ["_overwrite", "_publish", "append", "change"])
def test_merge_retry_after_crash_has_no_data_loss_or_duplicates(
    spark, warehouse, crashing, step
):
    warehouse.replace(SILVER, make_df(spark, HISTORY))
    with crashing(step):
        merge_into_silver(warehouse, make_df(spark, DELIVERY))
    assert (
        collect_sorted_values(
            merge_into_silver(warehouse, make_df(spark, DELIVERY)), "event_id", "price"
        )
        == EXPECTED_MERGED
    )


def test_merge_prunes_unrelated_partitions_and_does_not_shuffle_index(
    spark, warehouse, setting
):
    setting(BROADCAST_BYTES_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse.replace(
        SILVER,
        make_df(spark, [*HISTORY, tick(3_600), tick(-9 * DAY_SECONDS)]),
        hourly=True,
    )
    plan = get_query_plan(lookup_index_entries(warehouse, make_df(spark, DELIVERY)))
    assert "Bucketed: true" in plan and plan.split("\n\n")[0].count("Exchange") == 1

    unrelated_files = [
        uri
        for uri in list_data_files(warehouse, SILVER)
        if "hour_of_day=13" in uri or "2025-02" in uri
    ]
    original_contents = {
        path: path.read_bytes() for path in map(Path.from_uri, unrelated_files)
    }
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    merged_df = merge_into_silver(warehouse, make_df(spark, DELIVERY))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert len(original_contents) == 2 and merged_df.count() == len(EXPECTED_MERGED) + 2


def test_merge_does_not_broadcast_new_event_ids(spark, warehouse, broadcast_sizes):
    warehouse.replace(SILVER, make_df(spark, HISTORY))
    new_ticks = [tick(second) for second in range(100)]
    merged_df = merge_into_silver(warehouse, make_df(spark, DELIVERY + new_ticks))
    assert max(broadcast_sizes) == len(HISTORY)
    assert collect_sorted_values(merged_df, "event_id", "price") == sorted(
        EXPECTED_MERGED + [(row["event_id"], 100.0) for row in new_ticks]
    )


def test_index_is_updated_on_merge_and_rebuilt_with_silver(spark, warehouse):
    warehouse.replace(SILVER, make_df(spark, []))
    for day in (2, 1):
        merged_df = merge_into_silver(
            warehouse, make_df(spark, [tick(day * DAY_SECONDS, event_id="moving")])
        )
    assert collect_sorted_values(merged_df, "event_time") == [at(DAY_SECONDS)]
    warehouse.replace(SILVER, make_df(spark, HISTORY))
    assert (
        collect_sorted_values(
            merge_into_silver(warehouse, make_df(spark, DELIVERY)), "event_id", "price"
        )
        == EXPECTED_MERGED
    )
