"""Tests for streaming jobs with late and out-of-order ticks, restarts and replayed micro-batches."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY_SECONDS,
    as_json,
    at,
    make_edge_case_ticks,
    list_data_files,
    get_warehouse_path,
    make_df,
    make_raw_message,
    record,
    make_arrow_table,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.functions.times import HOUR
from tickloom.jobs.common import read_raw_messages, read_tick_history
from tickloom.jobs.streams import stream_final_kpis, stream_silver
from tickloom.operators.anomalies import detect_anomalies
from tickloom.operators.health import compute_health, aggregate_symbol_states
from tickloom.operators.kpis import sliding_vwap, symbol_kpis
from tickloom.operators.parsing import parse_ticks
from tickloom.operators.silver import filter_valid_ticks, with_derived_metrics
from tickloom.plans.incremental import merge_into_silver
from tickloom.schemas import (
    BROKER_RECORD_SCHEMA,
    LOADED_TICK_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    TICK_FILE_SCHEMA,
)
from tickloom.settings import Site
from tickloom.storage import tables
from tickloom.streaming.bronze import build_record_ingestion_stream
from tickloom.streaming.final_minutes import final_kpis
from tickloom.streaming.gold import (
    live_anomalies,
    live_health,
    live_kpis,
    live_sliding_vwap,
)
from tickloom.streaming.monitors import live_silences, build_source_match_stream
from tickloom.streaming.runner import run_available_now, run_continuously
from tickloom.streaming.silver import (
    append_only_silver,
    build_silver_and_gold_stream,
    deduplicate_within_arrow_batches,
)


class StreamSource:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema=LOADED_TICK_SCHEMA):
        folder.mkdir(exist_ok=True)
        self._files = (folder / f"{index}.parquet" for index in count())
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, rows, *jobs):
        pq.write_table(make_arrow_table(rows, self._schema), next(self._files))
        run_available_now(self.stream.sparkSession, *jobs)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamSource(spark, tmp_path)


def replay_last_batch(warehouse, *jobs):
    """Restart the jobs as if each had crashed between writing its last batch and committing its checkpoint."""
    for commits_dir in get_warehouse_path(warehouse).glob("_progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    run_available_now(warehouse.spark, *jobs)


def test_gold_streams_match_batch_results_with_out_of_order_ticks_and_replay(
    spark, warehouse, feed
):
    rows = make_edge_case_ticks(400)
    as_of = at(DAY_SECONDS)
    jobs = [
        build_job(warehouse, feed.stream)
        for build_job in (live_kpis, live_sliding_vwap, live_anomalies)
    ]
    jobs.append(live_health(warehouse, feed.stream, clock=as_of))
    feed.deliver(rows[:250], *jobs)
    feed.deliver(rows[250:], *jobs)
    replay_last_batch(warehouse, *jobs)

    ticks_df = make_df(spark, rows)
    assert_same_rows(warehouse.read(tables.KPIS), symbol_kpis(ticks_df))
    assert_same_rows(warehouse.read(tables.SLIDING_VWAP), sliding_vwap(ticks_df))
    assert_same_rows(warehouse.read(tables.ANOMALIES), detect_anomalies(ticks_df))
    assert_same_rows(
        warehouse.read(tables.HEALTH),
        compute_health(aggregate_symbol_states(ticks_df), as_of),
    )


def test_late_ticks_do_not_update_windows_beyond_the_horizon(warehouse, feed):
    job = live_kpis(warehouse, feed.stream, horizon=HOUR)
    feed.deliver([tick(0), tick(1), tick(7_000), tick(7_200)], job)
    feed.deliver([tick(2), tick(7_001)], job)
    counts = collect_sorted_values(
        warehouse.read(tables.KPIS), "window_start", "trade_count"
    )
    assert counts == [(at(0), 2), (at(6_960), 2), (at(7_200), 1)]


def test_streaming_silver_keeps_one_intact_valid_row_per_event(spark, archive):
    silver_df = stream_silver(spark, archive)
    valid_df = with_derived_metrics(
        filter_valid_ticks(parse_ticks(read_raw_messages(spark, archive)))
    )
    assert silver_df.columns == valid_df.columns
    assert collect_sorted_values(silver_df, "event_id") == sorted(
        set(collect_sorted_values(valid_df, "event_id"))
    )
    assert silver_df.exceptAll(valid_df).isEmpty()


@pytest.mark.parametrize(
    "memory, prices", [(None, [1.0, 3.0]), (HOUR, [1.0, 3.0, 4.0])]
)
def test_deduplicates_across_restarts_within_retention_period(
    spark, warehouse, tmp_path, memory, prices
):
    def make_message(seconds, **fields):
        return make_raw_message(as_json(tick(**fields)), seconds)

    feed = StreamSource(spark, tmp_path, RAW_MESSAGE_SCHEMA)
    job = append_only_silver(warehouse, feed.stream, memory)
    feed.deliver(
        [
            make_message(0, event_id="a", price=0),
            make_message(0, event_id="a", price=1),
            make_raw_message(None),
        ],
        job,
    )
    feed.deliver(
        [
            make_message(60, event_id="a", price=2),
            make_message(DAY_SECONDS, event_id="", price=3),
        ],
        job,
    )
    feed.deliver([make_message(DAY_SECONDS, event_id="a", price=4)], job)
    replay_last_batch(warehouse, job)
    assert collect_sorted_values(warehouse.read(tables.SILVER), "price") == prices


def test_hot_key_is_deduplicated_before_the_shuffle(spark):
    skewed_df = make_df(
        spark, [tick(event_id="flood")] * 5_000 + [tick(event_id="single")]
    ).coalesce(1)
    assert collect_sorted_values(
        deduplicate_within_arrow_batches(skewed_df), "event_id"
    ) == ["flood", "single"]


def test_late_original_retracts_its_duplicate_from_all_gold_tables(
    spark, warehouse, tmp_path
):
    duplicate = tick(
        -DAY_SECONDS, event_id="a", symbol="WRONG", volume=50_000, producer_time=at(9)
    )
    original = tick(0, event_id="a", anomaly_hint="price_jump")
    feed = StreamSource(spark, tmp_path, BROKER_RECORD_SCHEMA)
    jobs = [
        build_record_ingestion_stream(warehouse, feed.stream, use_broker_time=True),
        build_silver_and_gold_stream(warehouse),
    ]
    feed.deliver([record(0, duplicate), record(1, tick(1))], *jobs)
    assert collect_sorted_values(
        warehouse.read(tables.HEALTH), "symbol", "total_anomalies"
    ) == [("AAA", 0), ("WRONG", 1)]

    feed.deliver([record(2, original)], *jobs)
    replay_last_batch(warehouse, *jobs)
    assert collect_sorted_values(warehouse.read(tables.BRONZE), "kafka_offset") == [
        0,
        1,
        2,
    ]
    assert collect_sorted_values(warehouse.read(tables.SILVER), "symbol") == [
        "AAA",
        "AAA",
    ]
    assert collect_sorted_values(
        warehouse.read(tables.KPIS), "window_start", "total_volume"
    ) == [(at(0), 20)]
    assert collect_sorted_values(warehouse.read(tables.ANOMALIES), "anomaly_type") == [
        "price_jump"
    ]
    assert collect_sorted_values(
        warehouse.read(tables.HEALTH), "symbol", "total_anomalies"
    ) == [("AAA", 1)]


def test_late_ticks_split_and_retract_activity_gaps(warehouse, feed):
    def collect_gaps():
        return collect_sorted_values(
            warehouse.read(tables.ACTIVITY_GAPS), "last_event_time", "resumed_time"
        )

    job = live_silences(warehouse, feed.stream, clock=at(3_000))
    feed.deliver([tick(0), tick(600), tick(2_000)], job)
    assert collect_gaps() == [(at(0), at(600)), (at(600), at(2_000)), (at(2_000), None)]
    feed.deliver([tick(300), tick(1_000), tick(2_700)], job)
    assert collect_gaps() == [
        (at(600), at(1_000)),
        (at(1_000), at(2_000)),
        (at(2_000), at(2_700)),
    ]


def test_late_tick_splits_multi_day_gap_without_rewriting_other_partitions(
    warehouse, feed
):
    job = live_silences(warehouse, feed.stream, clock=at(9 * DAY_SECONDS))
    feed.deliver([tick(day * DAY_SECONDS) for day in (0, 1, 5, 9)], job)
    unaffected_files = {
        name
        for name in list_data_files(warehouse, tables.ACTIVITY_GAPS)
        if "2025-03-05" not in name
    }
    feed.deliver([tick(3 * DAY_SECONDS)], job)
    replay_last_batch(warehouse, job)
    expected = [
        (at(start * DAY_SECONDS), at(end * DAY_SECONDS))
        for start, end in [(0, 1), (1, 3), (3, 5), (5, 9)]
    ]
    assert (
        collect_sorted_values(
            warehouse.read(tables.ACTIVITY_GAPS), "last_event_time", "resumed_time"
        )
        == expected
    )
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        warehouse, tables.ACTIVITY_GAPS
    )


def test_quarantined_ticks_merge_into_silver_unchanged(spark, warehouse, archive):
    stream_final_kpis(spark, archive, site=Site(database=warehouse.database))
    history_df = read_tick_history(spark, archive)
    quarantined_df = warehouse.read(tables.QUARANTINE)
    warehouse.replace(
        tables.SILVER, history_df.join(quarantined_df, "event_id", "left_anti")
    )
    assert not quarantined_df.isEmpty()
    assert_same_rows(merge_into_silver(warehouse, quarantined_df), history_df)


def test_earlier_duplicate_moves_source_match_to_its_date_partition(
    spark, warehouse, tmp_path
):
    broker_source = StreamSource(spark, tmp_path / "records", BROKER_RECORD_SCHEMA)
    file_source = StreamSource(spark, tmp_path / "files", TICK_FILE_SCHEMA)
    job = build_source_match_stream(warehouse, broker_source.stream, file_source.stream)
    moved = tick(event_id="moved")
    unchanged = tick(event_id="steady")
    file_source.deliver(
        [
            {
                "file_name": "a",
                "modified_time": at(6),
                "body": f"{as_json(moved)}\n{as_json(unchanged)}",
            }
        ]
    )
    broker_source.deliver(
        [record(0, moved), record(1, unchanged), record(2, tick())], job
    )
    broker_source.deliver(
        [
            record(3, moved | {"ingestion_time": at(6 - DAY_SECONDS)}),
            record(4, unchanged),
        ],
        job,
    )
    replay_last_batch(warehouse, job)
    lags = collect_sorted_values(
        warehouse.read(tables.SOURCE_MATCHES), "event_id", "file_lag_microseconds"
    )
    assert lags == [("moved", DAY_SECONDS * 10**6), ("steady", 10**6)]


def test_finalized_window_is_immutable_and_no_ticks_are_lost(
    spark, warehouse, feed, crashing
):
    on_time_ticks = [tick(0), tick(59, price=50.0, bid=None)]
    late_tick = tick(30)
    future_tick = tick(DAY_SECONDS, ingestion_time=at(10))
    job = final_kpis(warehouse, feed.stream)
    feed.deliver([on_time_ticks[0], tick(179.999999), future_tick], job)
    assert warehouse.read(tables.FINAL_KPIS).isEmpty()

    with crashing("replace"):
        feed.deliver([on_time_ticks[1], tick(180)], job)
    feed.deliver([late_tick, tick(60)], job)
    replay_last_batch(warehouse, job)
    assert_same_rows(
        warehouse.read(tables.FINAL_KPIS), symbol_kpis(make_df(spark, on_time_ticks))
    )
    assert_same_rows(warehouse.read(tables.QUARANTINE), make_df(spark, [late_tick]))
    assert collect_sorted_values(
        warehouse.read(tables.OPEN_MINUTES), "trade_count"
    ) == [1, 1, 1, 1]


def test_run_continuously_stops_on_condition_and_preserves_session_config(
    spark, warehouse, feed
):
    original_conf = dict(spark.conf.getAll)
    feed.deliver([tick(volume=10**6)])
    job = live_anomalies(warehouse, feed.stream)
    run_continuously(
        spark,
        job,
        every="100 milliseconds",
        until=lambda: not warehouse.read(tables.ANOMALIES).isEmpty(),
    )
    assert not spark.streams.active
    assert dict(spark.conf.getAll) == original_conf


def test_run_continuously_stops_all_jobs_when_one_fails(
    spark, warehouse, feed, crashing
):
    feed.deliver([tick()])
    with crashing("replace"):
        run_continuously(
            spark,
            live_anomalies(warehouse, feed.stream),
            live_health(warehouse, feed.stream),
        )
    assert not spark.streams.active
