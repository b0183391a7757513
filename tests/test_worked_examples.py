"""Tests for audits and statistics against hand-calculated results. Malformed messages are synthetic."""

import math

import pytest

from tests.building import (
    DAY_SECONDS,
    as_json,
    at,
    make_df,
    make_raw_message,
    record,
    tick,
    collect_sorted_values,
)
from tickloom.operators import (
    comovement,
    detectors,
    feed_audits,
    prices,
    tick_audits,
    timeliness,
    tuning,
)
from tickloom.operators.health import compute_health_history
from tickloom.schemas import (
    BROKER_RECORD_SCHEMA,
    LISTING_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    TICK_FILE_SCHEMA,
)

MICROS_PER_SECOND = 10**6


def collect_all_values(df):
    return collect_sorted_values(df, *df.columns)


def make_tick_files_df(spark, *files):
    rows = [
        {"file_name": name, "modified_time": at(seconds), "body": body}
        for name, seconds, body in files
    ]
    return make_df(spark, rows, TICK_FILE_SCHEMA)


def test_duplicate_is_counted_in_its_ingestion_hour_when_original_arrives_later(spark):
    duplicate, original = (
        as_json(tick(event_id="a", producer_time=at(seconds))) for seconds in (9, 1)
    )
    messages = [
        make_raw_message(duplicate),
        make_raw_message(duplicate),
        make_raw_message("{"),
    ]
    messages += [
        make_raw_message(original, 3_600),
        make_raw_message(as_json(tick(price=0)), 3_600),
    ]
    assert collect_all_values(
        feed_audits.reconcile_layers(make_df(spark, messages, RAW_MESSAGE_SCHEMA))
    ) == [
        (at(0), 3, 1, 2, 0),
        (at(3_600), 2, 1, 0, 1),
    ]


def test_duplicate_audit_counts_valid_copies_and_versions(spark):
    original = tick(event_id="a", anomaly_hint="price_jump", bid=None)
    flagged_duplicate = original | {
        "anomaly_hint": "duplicate_event",
        "ingestion_time": at(50),
    }
    ticks = [
        original,
        flagged_duplicate,
        original | {"price": 7.0},
        tick(event_id="b"),
        tick(event_id="b", volume=0),
    ]
    assert collect_all_values(
        feed_audits.find_duplicate_events(make_df(spark, ticks))
    ) == [("a", 3, 2, at(5), at(50), 1, True)]


def test_json_profile_lists_top_level_field_types_of_valid_objects(spark):
    payloads = [
        '{"price":1,"extra":{"bid":2}}',
        '{"price":"1"}',
        '{"price":1e400}',
        '{"ask":',
    ]
    bronze_df = make_df(
        spark,
        [make_raw_message(payload, second) for second, payload in enumerate(payloads)],
        RAW_MESSAGE_SCHEMA,
    )
    assert collect_all_values(feed_audits.profile_json_fields(bronze_df)) == [
        ("extra", "object", 1, at(0), at(0), False),
        ("price", "number", 2, at(0), at(2), True),
        ("price", "string", 1, at(1), at(1), True),
    ]


def test_source_reconciliation_compares_parsed_trade_values(spark):
    same, amended, kafka_only, files_only = (
        tick(event_id=event_id) for event_id in "abcd"
    )
    records_df = make_df(
        spark,
        [
            record(offset, row)
            for offset, row in enumerate([same, same, amended, kafka_only])
        ],
        BROKER_RECORD_SCHEMA,
    )
    file_ticks = [
        same | {"price": "1e2"},
        amended,
        amended | {"volume": 11},
        kafka_only | {"price": 0},
        files_only,
    ]
    files_df = make_tick_files_df(spark, ("f", 0, "\n".join(map(as_json, file_ticks))))
    assert collect_all_values(feed_audits.reconcile_sources(records_df, files_df)) == [
        ("a", 2, 1, "same"),
        ("b", 1, 2, "differs"),
        ("c", 1, 0, "kafka_only"),
        ("d", 0, 1, "files_only"),
    ]


def test_file_audit_flags_later_uploads_as_duplicates_unless_empty(spark):
    body = f'{as_json(tick())}\r\n \n{{"heartbeat":1}}\n{{"event'
    files_df = make_tick_files_df(
        spark, ("a", 9, body), ("b", 1, body), ("c", 0, ""), ("d", 1, "")
    )
    assert collect_all_values(feed_audits.audit_files(files_df)) == [
        ("a", 3, 1, 1, True, "b"),
        ("b", 3, 1, 1, True, None),
        ("c", 0, 0, 0, False, None),
        ("d", 0, 0, 0, False, None),
    ]


def test_listing_suggestions_normalize_only_ascii_case_and_padding(spark):
    listings_df = make_df(
        spark,
        [{"symbol": symbol, "asset_class": "equity"} for symbol in ("AAA", "Æ")],
        LISTING_SCHEMA,
    )
    ticks_df = make_df(
        spark, [tick(0), tick(7), tick(1, symbol=" aaa"), tick(2, symbol="æ")]
    )
    assert collect_all_values(
        tick_audits.audit_listing_coverage(ticks_df, listings_df)
    ) == [
        (" aaa", "unlisted", None, 1, at(1), "AAA"),
        ("AAA", "active", "equity", 2, at(7), None),
        ("Æ", "silent", "equity", 0, None, None),
        ("æ", "unlisted", None, 1, at(2), None),
    ]


def test_quote_is_counted_in_first_matching_category(spark):
    quotes = [
        (None, -1.0),
        (5.0, 0.0),
        (2.0, 1.0),
        (1.0, 1.0),
        (1.0, 2.0),
        (97.0, 100.0),
    ]
    ticks_df = make_df(spark, [tick(bid=bid, ask=ask) for bid, ask in quotes])
    assert collect_all_values(tick_audits.audit_quote_quality(ticks_df)) == [
        ("AAA", "X", 6, 1, 1, 1, 1, 1, 1, pytest.approx(0.02))
    ]


def test_latency_is_split_into_producer_and_ingestion_lag(spark):
    timestamps = [(at(-1), at(9)), (at(60), at(61)), (None, at(70))]
    ticks_df = make_df(
        spark,
        [
            tick(producer_time=produced_at, ingestion_time=ingested_at)
            for produced_at, ingested_at in timestamps
        ],
    )
    assert collect_all_values(timeliness.compute_lag_by_stage(ticks_df)) == [
        (
            "files",
            at(0),
            3,
            2,
            -MICROS_PER_SECOND,
            60 * MICROS_PER_SECOND,
            MICROS_PER_SECOND,
            10 * MICROS_PER_SECOND,
            2,
            1,
        )
    ]


def test_health_history_uses_only_ticks_ingested_by_check_time(spark):
    ticks = [
        tick(600, price=1.0, ingestion_time=at(900)),
        tick(700, price=2.0, ingestion_time=at(1_801)),
    ]
    assert collect_all_values(
        compute_health_history(make_df(spark, ticks), at(0), at(2_700))
    ) == [
        (at(900), "AAA", 1, at(600), 1.0, "FRESH"),
        (at(1_800), "AAA", 1, at(600), 1.0, "STALE"),
        (at(2_700), "AAA", 2, at(700), 2.0, "STALE"),
    ]


def test_candlestick_open_breaks_ties_with_null_sequence_number_first(spark):
    trades = [(0, 1, 5.0), (0, None, 3.0), (30, 0, 1.0), (59.9, 0, 2.0)]
    ticks_df = make_df(
        spark,
        [
            tick(seconds, sequence_number=sequence, price=price)
            for seconds, sequence, price in trades
        ],
    )
    assert collect_all_values(prices.build_candlesticks(ticks_df)) == [
        ("AAA", at(0), 3.0, 5.0, 1.0, 2.0, 4, 40, 110.0)
    ]


def test_volatility_spans_empty_minutes_and_excludes_jumps_and_overnight_returns(spark):
    ticks = [
        tick(0, price=1.0),
        tick(600, price=math.exp(3)),
        tick(660, price=math.exp(-1)),
    ]
    ticks += [tick(661, anomaly_hint="price_jump"), tick(DAY_SECONDS)]
    daily_stats = collect_all_values(
        prices.compute_daily_volatility(make_df(spark, ticks)).drop(
            "symbol", "trade_date"
        )
    )
    assert daily_stats == [(0, None, None), (2, pytest.approx(5), pytest.approx(4))]


def test_movers_break_ties_by_symbol_and_exclude_unchanged_prices(spark):
    closes = {"B": 150.0, "A": 150.0, "C": 125.0, "D": 50.0, "FLAT": 100.0}
    ticks = [tick(symbol=symbol) for symbol in closes] + [
        tick(9, symbol=symbol, price=closes[symbol]) for symbol in closes
    ]
    movers = collect_sorted_values(
        prices.rank_hourly_movers(make_df(spark, ticks), 2),
        "direction",
        "place",
        "symbol",
        "price_change",
    )
    assert movers == [("down", 1, "D", -0.5), ("up", 1, "A", 0.5), ("up", 2, "B", 0.5)]


def test_null_exchange_has_its_own_volume_share(spark):
    ticks = [
        tick(exchange="", price=1.0),
        tick(exchange="", price=4.0, volume=20),
        tick(exchange=None),
    ]
    shares = collect_sorted_values(
        prices.compute_venue_shares(make_df(spark, ticks)),
        "volume_share",
        "exchange",
        "trade_count",
        "vwap",
    )
    assert shares == [(0.25, None, 1, 100.0), (0.75, "", 2, 3.0)]


def test_volume_outlier_threshold_is_eight_times_daily_lower_median(spark):
    ticks = [
        *(tick(volume=volume) for volume in (1, 2, 2, 9, 15, 16)),
        tick(DAY_SECONDS, volume=10**6),
    ]
    outliers_df = detectors.detect_volume_outliers(make_df(spark, ticks))
    assert collect_sorted_values(
        outliers_df, "volume", "median_volume", "volume_ratio", "over_fixed_threshold"
    ) == [(16, 2, 8.0, False)]


def test_rules_are_matched_to_hints_by_exact_name(spark):
    cases = [
        (10_000, "volume_spike"),
        (10_000, None),
        (10_000, "Volume_Spike"),
        (10_000, ""),
        (1, "volume_spike"),
    ]
    agreement_df = tuning.compare_rules_to_hints(
        make_df(
            spark, [tick(volume=volume, anomaly_hint=hint) for volume, hint in cases]
        )
    )
    assert collect_all_values(agreement_df.drop("symbol")) == [
        ("delayed_event", 0, 0, 0, 5, None, None),
        ("volume_spike", 1, 3, 1, 0, 0.5, 0.25),
        ("wide_spread", 0, 0, 0, 5, None, None),
    ]


def test_sweep_counts_ticks_and_symbols_at_or_above_each_threshold(spark):
    ticks = [
        tick(volume=5_000),
        tick(volume=20_000),
        tick(volume=2_500, symbol="B"),
        tick(bid=None),
    ]
    sweep_df = tuning.count_alerts_by_threshold(make_df(spark, ticks))
    assert sweep_df.count() == 15
    assert collect_all_values(
        sweep_df.filter("flagged_ticks > 0").drop("anomaly_type")
    ) == [
        (2_500.0, 3, 2, 0.75),
        (5_000.0, 2, 1, 0.5),
        (10_000.0, 1, 1, 0.25),
        (20_000.0, 1, 1, 0.25),
    ]


def test_beta_is_measured_against_the_other_symbols_only(spark):
    base_returns = [1.0, -2.0, 4.0, 0.0, 3.0]
    rows = [
        (symbol, bar, 2 * log_return + 1 if symbol == "A" else log_return)
        for symbol in "AB"
        for bar, log_return in enumerate(base_returns)
    ]
    returns_df = spark.createDataFrame(
        [*rows, ("A", 9, 50.0)], "symbol string, bar long, log_return double"
    )
    fits = collect_sorted_values(
        comovement.compute_market_betas(returns_df),
        "symbol",
        "observations",
        "beta",
        "alpha",
        "r_squared",
    )
    assert fits == [
        pytest.approx(("A", 5, 2, 1, 1)),
        pytest.approx(("B", 5, 0.5, -0.5, 1)),
    ]
