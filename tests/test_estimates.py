"""Check that approximate aggregates stay within their stated error bounds. Malformed messages are synthetic."""

import random
from collections import Counter

import pytest

from tests.building import (
    DAY_SECONDS,
    at,
    make_edge_case_ticks,
    make_raw_message,
    record,
    collect_rows,
    tick,
    write_archive,
)
from tickloom.jobs import alerts, audits


@pytest.fixture(scope="module")
def ticks():
    rng = random.Random(3)
    return make_edge_case_ticks(2_000) + [
        tick(
            volume=rng.randint(1, 10**12),
            bid=rng.uniform(90, 101),
            ingestion_time=at(rng.randint(-50, 10**5)),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def tick_archive(ticks, tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("estimates"), silver_ticks=ticks)


def assert_is_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )


def test_delay_quantiles(spark, ticks, tick_archive):
    rows = collect_rows(audits.approx_delay_quantiles(spark, tick_archive))
    assert sum(row["tick_count"] for row in rows) == len(ticks)
    for row in rows:
        group_ticks = [
            t
            for t in ticks
            if (t["symbol"], t["source_type"]) == (row["symbol"], row["source_type"])
        ]
        delays = [
            int(t["ingestion_time"].timestamp()) - int(t["event_time"].timestamp())
            for t in group_ticks
        ]
        assert (row["tick_count"], row["max_delay"]) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"delay_p{percentile}"], delays, percentile / 100, 0.005
            )


def test_threshold_calibration(spark, ticks, tick_archive):
    rows = collect_rows(alerts.approx_threshold_calibration(spark, tick_archive))
    assert sum(row["tick_count"] for row in rows) == len(ticks)
    for row in rows:
        symbol_ticks = [t for t in ticks if t["symbol"] == row["symbol"]]
        spreads = [
            (t["ask"] - t["bid"]) / t["price"]
            for t in symbol_ticks
            if None not in (t["bid"], t["ask"])
        ]
        assert row["quote_count"] == len(spreads)
        assert_is_quantile(
            row["volume_threshold"], [t["volume"] for t in symbol_ticks], 0.99, 0.002
        )
        assert_is_quantile(row["spread_threshold"], spreads, 0.99, 0.002)


def test_counts_distinct_events_per_day_and_overall(spark, tmp_path):
    daily_ids = [range(60_000), range(40_000, 90_000), ["", "", "a"]]
    messages = [
        make_raw_message(f'{{"event_id":"{event_id}"}}', day * DAY_SECONDS)
        for day, ids in enumerate(daily_ids)
        for event_id in ids
    ]
    archive = write_archive(
        tmp_path,
        bronze_ticks=[
            *messages,
            make_raw_message(None),
            make_raw_message('{"event_id":"cut'),
        ],
    )
    rows = {
        row["period"]: row
        for row in collect_rows(audits.approx_distinct_events(spark, archive))
    }
    expected = {
        "2025-03-04": 60_000,
        "2025-03-05": 50_000,
        "2025-03-06": 2,
        "all": 90_002,
    }
    assert {
        period: row["approx_events"] for period, row in rows.items()
    } == pytest.approx(expected, rel=0.03)
    assert rows["all"]["messages"] == len(messages)


def test_detects_hot_keys_among_many_rare_keys(spark, tmp_path):
    counts = Counter({b"HOT": 15_000, b"": 1_000, b"cool": 749, None: 5_000})
    counts.update(str(i).encode() for i in range(50_000 - counts.total()))
    keys = random.Random(1).sample(list(counts.elements()), 50_000)
    base_record = record(0, tick())
    archive = write_archive(
        tmp_path, kafka_ticks=[base_record | {"kafka_key": key} for key in keys]
    )
    rows = collect_rows(audits.approx_hot_keys(spark, archive))
    estimates = {row["message_key"]: row["approx_records"] for row in rows}
    assert estimates == pytest.approx({"HOT": 15_000, "": 1_000}, abs=250)
    assert {row["total_records"] for row in rows} == {50_000}
