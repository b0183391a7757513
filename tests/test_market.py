"""Example-based tests for market statistics and audits, focused on time range boundaries."""

import pytest

from tests.building import (
    DAY_SECONDS,
    at,
    make_df,
    record,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tickloom.operators import detectors, prices, trade_flow
from tickloom.operators.anomalies import sessionize_anomalies
from tickloom.operators.best_quotes import best_quotes
from tickloom.operators.feed_audits import audit_partitions
from tickloom.operators.quotes import (
    compute_hourly_weighted_spread,
    compute_trading_costs,
)
from tickloom.operators.tick_audits import find_sequence_gaps
from tickloom.operators.timeliness import compute_late_data_losses
from tickloom.operators.tuning import estimate_baseline_spreads
from tickloom.scaling.blocks import BLOCK_ROWS_SETTING
from tickloom.schemas import BROKER_RECORD_SCHEMA, LISTING_SCHEMA


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_quote_expires_on_next_exchange_quote_or_after_one_minute(
    spark, setting, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    ticks = [
        tick(0, exchange="X", bid=99.0, ask=101.0),
        tick(10, exchange="Y", bid=99.5, ask=99.9),
        tick(20, exchange="Y", bid=98.0, ask=102.0),
        tick(60, exchange=None),
        tick(60.000001, bid=None),
        tick(81, bid=101.0, ask=99.0),
    ]
    best_quotes_df = best_quotes(make_df(spark, ticks))
    assert collect_sorted_values(
        best_quotes_df,
        "event_time",
        "exchange_count",
        "best_bid",
        "best_ask",
        "outside_quote",
    ) == [
        (at(0), 1, 99.0, 101.0, False),
        (at(10), 2, 99.5, 99.9, True),
        (at(20), 2, 99.0, 101.0, False),
        (at(60), 2, 99.0, 101.0, False),
        (at(60.000001), 1, 98.0, 102.0, False),
        (at(81), 0, None, None, None),
    ]


def test_best_quotes_handles_many_exchanges_at_same_timestamp(spark):
    ticks = [
        tick(0, exchange=f"E{i}", bid=1.0 + i, ask=5_000.0 + i) for i in range(1_500)
    ]
    best_quotes_df = best_quotes(make_df(spark, [*ticks, tick(30, exchange=None)]))
    assert (
        collect_sorted_values(best_quotes_df, "exchange_count", "best_bid", "best_ask")
        == [(1_500, 1_500.0, 5_000.0)] * 1_501
    )


def test_spike_summary_is_unaffected_by_large_trades_outside_window(spark):
    ticks = [
        tick(-30.000001, volume=10**17),
        tick(-30, price=1.0, volume=1),
        tick(29, price=2.0, volume=3),
        tick(30, event_id="spike", volume=10_000),
        tick(30),
        tick(90, price=5.0, volume=2),
        tick(90.000001, volume=10**17),
    ]
    (row,) = collect_rows(
        detectors.summarize_spike_windows(make_df(spark, ticks)).filter(
            "event_id = 'spike'"
        )
    )
    assert (row["trades_before"], row["volume_before"], row["vwap_before"]) == (
        2,
        4,
        1.75,
    )
    assert (row["trades_after"], row["volume_after"], row["vwap_after"]) == (1, 2, 5.0)


def test_price_reversion_is_not_flagged_as_second_jump(spark):
    price_series = [150.0, 100.0, 101.0, 99.0, 100.0, 110.0, 100.0]
    ticks_df = make_df(
        spark, [tick(second, price=price) for second, price in enumerate(price_series)]
    )
    assert collect_sorted_values(
        detectors.price_jumps(ticks_df), "price", "reference_price"
    ) == [(110.0, 100.0)]


def test_thresholds_use_only_previous_trading_day(spark):
    baseline_ticks = [tick(volume=volume) for volume in range(1, 101)]
    later_ticks = [
        tick(3 * DAY_SECONDS, volume=99),
        tick(3 * DAY_SECONDS, volume=100),
        tick(4 * DAY_SECONDS, volume=10**6),
    ]
    breaches_df = detectors.detect_previous_day_breaches(
        make_df(spark, baseline_ticks + later_ticks)
    )
    assert collect_sorted_values(
        breaches_df, "anomaly_type", "observed_value", "threshold", "previous_day_ticks"
    ) == [
        ("volume_spike", 100.0, 99.0, 100),
        ("volume_spike", 1e6, 100.0, 2),
    ]


def test_gap_of_exactly_one_minute_extends_anomaly_session(spark):
    ticks_df = make_df(
        spark, [tick(second, volume=10_000) for second in (59, 119, 179.000001)]
    )
    assert collect_sorted_values(
        sessionize_anomalies(ticks_df), "episode_start", "tick_count"
    ) == [(at(59), 2), (at(179.000001), 1)]


def test_quote_duration_is_capped_and_split_at_hour_boundary(spark):
    ticks_df = make_df(
        spark, [tick(-120, bid=99.0, ask=100.0), tick(-60, bid=97.0, ask=100.0)]
    )
    hourly_spreads = collect_sorted_values(
        compute_hourly_weighted_spread(ticks_df),
        "hour_start",
        "quoted_microseconds",
        "weighted_spread",
    )
    assert hourly_spreads == [(at(-3_600), 120 * 10**6, 2.0), (at(0), 240 * 10**6, 3.0)]


def test_resampling_forward_fills_empty_windows_but_not_overnight(spark):
    ticks_df = make_df(
        spark, [tick(0, price=1.0), tick(600, price=2.0), tick(DAY_SECONDS, price=3.0)]
    )
    assert collect_sorted_values(
        prices.resample_prices(ticks_df), "window_start", "last_price", "filled"
    ) == [
        (at(0), 1.0, False),
        (at(300), 1.0, True),
        (at(600), 2.0, False),
        (at(DAY_SECONDS), 3.0, False),
    ]


def test_trade_side_uses_quote_rule_with_tick_rule_fallback(spark):
    price_by_volume = {1: 100.0, 2: 101.0, 4: 100.9, 8: 100.0, 16: 100.0}
    ticks = [
        tick(volume, price=price, volume=volume, bid=99.0, ask=101.0)
        for volume, price in price_by_volume.items()
    ]
    signed_volumes_df = trade_flow.compute_signed_volumes(make_df(spark, ticks))
    assert collect_sorted_values(
        signed_volumes_df, "buy_volume", "sell_volume", "unsigned_volume", "imbalance"
    ) == [(6, 8, 17, -1 / 7)]


def test_large_trade_is_split_across_volume_bars(spark):
    ticks_df = make_df(
        spark,
        [
            tick(n, price=n + 1.0, volume=volume)
            for n, volume in enumerate([10, 65, 20, 6])
        ],
    )
    bars = collect_sorted_values(
        trade_flow.build_volume_bars(ticks_df, 4),
        "bar_number",
        "total_volume",
        "open_price",
        "close_price",
    )
    assert bars == [
        (0, 25, 1.0, 2.0),
        (1, 25, 2.0, 2.0),
        (2, 25, 2.0, 2.0),
        (3, 26, 3.0, 4.0),
    ]


def test_drawdown_is_measured_from_prior_peak(spark):
    price_series = [10.0, 100.0, 75.0, 200.0, 160.0]
    ticks_df = make_df(
        spark, [tick(second, price=price) for second, price in enumerate(price_series)]
    )
    drawdowns_df = trade_flow.compute_max_drawdowns(ticks_df)
    assert collect_sorted_values(
        drawdowns_df, "max_drawdown", "peak_price", "trough_time"
    ) == [(0.25, 100.0, at(2))]


def test_iterative_clipping_removes_masked_outlier(spark):
    ticks_df = make_df(
        spark,
        [tick(bid=100.0, ask=100.0 + spread) for spread in [1.0] * 30 + [3.0, 90.0]],
    )
    assert collect_sorted_values(
        estimate_baseline_spreads(ticks_df), "kept_count", "rounds", "max_kept_spread"
    ) == [(30, 2, 0.01)]


def test_gap_of_any_length_is_reported_once(spark):
    sequence_numbers = [None, 1, 2, 2, 2**62]
    gaps_df = find_sequence_gaps(
        make_df(spark, [tick(sequence_number=number) for number in sequence_numbers])
    )
    assert collect_sorted_values(gaps_df, "gap_start", "gap_end") == [(3, 2**62 - 1)]
    records_df = make_df(
        spark,
        [record(offset, tick()) for offset in (5, 6, 8, 2**40)],
        BROKER_RECORD_SCHEMA,
    )
    assert collect_sorted_values(
        audit_partitions(records_df), "gap_count", "longest_gap"
    ) == [(2, 2**40 - 9)]


def test_lateness_depends_only_on_earlier_batches(spark):
    first_batch = [tick(0, ingestion_time=at(100)), tick(90, ingestion_time=at(100))]
    losses_df = compute_late_data_losses(
        make_df(spark, [*first_batch, tick(1, ingestion_time=at(110))]),
        allowances=(30, 31),
    )
    assert collect_sorted_values(losses_df, "allowed_seconds", "late_ticks") == [
        (30, 1),
        (31, 0),
    ]


def test_index_forward_fills_across_days_and_ignores_jumps_and_unlisted_symbols(spark):
    base_prices = {"A": 10.0, "B": 200.0, "UNPRICED": None}
    listings = [
        {"symbol": symbol, "asset_class": "equity", "base_price": base_price}
        for symbol, base_price in base_prices.items()
    ]
    ticks = [
        tick(0, symbol="A", price=99.0),
        tick(59, symbol="A", price=15.0),
        tick(DAY_SECONDS, symbol="B"),
    ]
    ticks += [
        tick(60, symbol="A", anomaly_hint="price_jump"),
        tick(120, symbol="UNPRICED"),
        tick(180, symbol="a"),
    ]
    index_df = prices.compute_asset_class_indices(
        make_df(spark, ticks), make_df(spark, listings, LISTING_SCHEMA)
    )
    assert collect_sorted_values(index_df, *index_df.columns[1:]) == [
        (at(0), 1, 1, 150.0, 1, 0),
        (at(DAY_SECONDS), 2, 1, 100.0, 1, 1),
    ]


def test_price_impact_uses_latest_quote_within_five_minutes_on_any_exchange(spark):
    def make_quote(seconds, mid_price, **overrides):
        return (
            tick(
                seconds,
                bid=mid_price - 2,
                ask=mid_price + 2,
                price=mid_price,
                exchange="Y",
            )
            | overrides
        )

    buy_tick = make_quote(0, 100.0, price=102.0, exchange="X", volume=3)
    sell_tick = make_quote(900, 50.0, price=49.0, exchange="X", volume=1)
    (row,) = collect_rows(
        compute_trading_costs(
            make_df(
                spark,
                [
                    buy_tick,
                    make_quote(300, 101.0),
                    make_quote(300.000001, 500.0),
                    sell_tick,
                ],
            )
        )
    )
    assert list(row.values())[2:] == [
        "X",
        2,
        4,
        pytest.approx(0.04),
        pytest.approx(0.015),
        pytest.approx(0.025),
    ]


@pytest.fixture
def absurd_day(spark):
    """Return three trades in one minute whose cumulative volume overflows int64 from the second trade on."""
    common_fields = {"bid": 1.0, "ask": 3.0, "volume": 2**63 - 1}
    trades = [(0, 3.0, "X"), (1, 3.0, "X"), (2, 1.0, "Y")]
    return make_df(
        spark,
        [
            tick(second, price=price, exchange=venue, **common_fields)
            for second, price, venue in trades
        ],
    )


@pytest.mark.parametrize("block_rows", ["1", "200"])
def test_running_volume_overflow_is_null_and_does_not_affect_vwap(
    absurd_day, setting, block_rows
):
    setting(BLOCK_ROWS_SETTING, block_rows)
    assert collect_sorted_values(
        prices.vwap_so_far(absurd_day),
        "running_trades",
        "running_volume",
        "running_vwap",
    ) == [
        (1, 2**63 - 1, 3.0),
        (2, None, 3.0),
        (3, None, pytest.approx(7 / 3)),
    ]
    spike_windows_df = detectors.summarize_spike_windows(absurd_day)
    assert collect_sorted_values(
        spike_windows_df,
        "trades_before",
        "volume_before",
        "vwap_before",
        "volume_after",
        "vwap_after",
    ) == [
        (0, 0, None, None, 2.0),
        (1, 2**63 - 1, 3.0, 2**63 - 1, 1.0),
        (2, None, 3.0, 0, None),
    ]


def test_bars_venue_shares_and_imbalance_handle_volume_overflow(absurd_day):
    bars_df = trade_flow.build_volume_bars(absurd_day, bars_per_day=3)
    assert collect_sorted_values(bars_df, "bar_number", "total_volume") == [
        (bar_number, 2**63 - 1) for bar_number in range(3)
    ]
    venue_shares = collect_sorted_values(
        prices.compute_venue_shares(absurd_day),
        "exchange",
        "total_volume",
        "volume_share",
    )
    assert venue_shares == [
        ("X", None, pytest.approx(2 / 3)),
        ("Y", 2**63 - 1, pytest.approx(1 / 3)),
    ]
    signed_volumes = collect_sorted_values(
        trade_flow.compute_signed_volumes(absurd_day),
        "buy_volume",
        "sell_volume",
        "imbalance",
    )
    assert signed_volumes == [(None, 2**63 - 1, pytest.approx(1 / 3))]


def test_late_volume_overflow_is_null(spark):
    late_ticks = [
        tick(second, volume=2**63 - 1, ingestion_time=at(110)) for second in (1, 2)
    ]
    losses_df = compute_late_data_losses(
        make_df(spark, [tick(90, ingestion_time=at(100)), *late_ticks]),
        allowances=(30, 31),
    )
    assert collect_sorted_values(
        losses_df, "allowed_seconds", "late_ticks", "late_volume"
    ) == [(30, 2, None), (31, 0, 0)]
