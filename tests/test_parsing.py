"""Tests for parsing raw messages. All messages, including the malformed ones, are synthetic."""

import pytest

from tests.building import (
    as_json,
    at,
    make_bronze_df,
    make_df,
    make_raw_message,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tickloom.operators import parsing, rejects
from tickloom.operators.feed_audits import profile_json_fields
from tickloom.schemas import RAW_MESSAGE_SCHEMA, TICK_FIELDS

FIELD_PARSE_CASES = {
    "price": {
        "1.5": 1.5,
        '"1.5"': 1.5,
        "7": 7.0,
        "-2.5E+2": -250.0,
        '"1e-3"': 0.001,
        "1e999": None,
        "9" * 400 + ".5": None,
        '"NaN"': None,
        '"Infinity"': None,
        '"1.5d"': None,
        '"1,5"': None,
        '""': None,
        "true": None,
        "[1]": None,
        "null": None,
    },
    "volume": {
        "12": 12,
        '"12"': 12,
        "-3": -3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "12.7": None,
        "12.0": None,
        "1e3": None,
        '"many"': None,
    },
    "event_time": {
        '"2025-03-04T12:00:00.000001Z"': at(0.000001),
        '"2025-03-04T12:00:00.5Z"': at(0.5),
        '"2025-03-04T12:00:00Z"': at(0),
        '"2025-03-04T14:00:00+02:00"': at(0),
        '"2025-03-04 06:30:00-05:30"': at(0),
        '"2025-03-04 12:00:00"': at(0),
        '"2025-03-04T12:00Z"': at(0),
        '"2025-03-04T14:01+02:00"': at(60),
        '"2025-03-04 12:02"': at(120),
        '"2025-02-30T12:00:00Z"': None,
        '"2025-03-04T25:00:00Z"': None,
        '"2025-03-04"': None,
        '"2025"': None,
        '"now"': None,
        "1741089600": None,
    },
    "symbol": {
        '" brk.b "': " brk.b ",
        '""': "",
        '"\\u00c6r\\u00f8"': "Ærø",
        "42": "42",
        "null": None,
    },
    "exchange": {
        literal: literal
        for literal in (
            "1.50",
            "12e3",
            "-0",
            "0",
            "1e999",
            "1.00000000000000000001",
            "1" * 30,
        )
    }
    | {'"1.50"': "1.50", ' 2.50, "note": {"exchange": 7.0}': "2.50"},
}

NON_OBJECT_MESSAGES = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    '[{"event_id":"a"}]',
    "link lost",
    '{"event_id":"a","symbol":"AA',
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", FIELD_PARSE_CASES)
def test_field_is_parsed_or_null_without_affecting_other_fields(
    spark, setting, field, ansi
):
    setting("spark.sql.ansi.enabled", ansi)
    raw_values = list(FIELD_PARSE_CASES[field])
    bronze_df = make_bronze_df(
        spark,
        *(
            f'{{"{field}":{value},"event_id":"{i}"}}'
            for i, value in enumerate(raw_values)
        ),
    )
    parsed_values = {
        raw_values[int(row["event_id"])]: row[field]
        for row in collect_rows(parsing.parse_ticks(bronze_df))
    }
    assert parsed_values == FIELD_PARSE_CASES[field]


def test_non_object_messages_are_retained_with_null_fields(spark):
    rows = collect_rows(
        parsing.parse_ticks(make_bronze_df(spark, *NON_OBJECT_MESSAGES))
    )
    assert [row["ingestion_time"] for row in rows] == [at(5)] * len(NON_OBJECT_MESSAGES)
    assert {row[name] for row in rows for name in TICK_FIELDS} == {None}


def test_parsing_is_case_sensitive_and_ignores_nested_fields(spark):
    (row,) = collect_rows(
        parsing.parse_ticks(
            make_bronze_df(spark, '{"Symbol":"A","route":{"price":1},"event_id":"a"}')
        )
    )
    assert (row["event_id"], row["symbol"], row["price"]) == ("a", None, None)


def test_malformed_or_pathological_json_does_not_fail_jobs(spark):
    deeply_nested_json = '{"a":' + "[" * 5_000 + "]" * 5_000 + "}"
    payloads = [
        "{'event_id':'a'}",
        '{"price":1,"price":2}',
        '{"event_id":"a"} tail',
        '{"price":NaN}',
        deeply_nested_json,
    ]
    bronze_df = make_bronze_df(
        spark, *payloads, '{"volume":' + "9" * 5_000 + "}", '{"symbol":"\\ud800"}'
    )
    assert (
        len(collect_rows(parsing.parse_ticks(bronze_df)))
        == len(collect_rows(parsing.parse_strict(bronze_df)))
        == 7
    )
    assert "symbol" in collect_sorted_values(
        profile_json_fields(bronze_df), "field_name"
    )


def test_strict_parsing_requires_unquoted_numbers_and_producer_timestamp_format(spark):
    standard_json = as_json(tick(0.25))
    lenient_json = as_json(tick(0, price="100.0", volume="10"))
    bronze_df = make_bronze_df(spark, standard_json, lenient_json, standard_json[:-20])
    assert tuple(parsing.profile_parsing(bronze_df).first()) == (3, 2, 2, 2, 2, 2)
    assert tuple(parsing.profile_strict_parsing(bronze_df).first()) == (
        3,
        2,
        2,
        2,
        1,
        1,
        1,
    )


def test_samples_contain_each_message_at_most_once(spark):
    ticks = [tick(i + 0.5, price=i + 1.0) for i in range(50)]
    bronze_df = make_bronze_df(spark, *map(as_json, ticks))
    source_rows = {(row["event_id"], row["event_time"], row["price"]) for row in ticks}
    lenient_sample = set(
        collect_sorted_values(
            parsing.parse_sample(bronze_df), "event_id", "event_time", "price"
        )
    )
    strict_sample = set(
        collect_sorted_values(
            parsing.parse_strict_sample(bronze_df),
            "event_id",
            "parsed_event_time",
            "price",
        )
    )
    assert len(lenient_sample) == len(strict_sample) == 20
    assert lenient_sample | strict_sample <= source_rows


def test_reject_reason_is_first_failed_validation(spark):
    expected_reasons = {
        "{": "not_json_object",
        as_json(tick(event_id=None, symbol=None)): "missing_event_id",
        as_json(tick(symbol=None, price=0)): "missing_symbol",
        as_json(tick(event_time="soon", volume=0)): "bad_event_time",
        as_json(tick(price=-1, volume=0)): "bad_price",
        as_json(tick(volume=12.7)): "bad_volume",
        as_json(tick(event_id="", symbol="", bid="?", producer_time="?")): None,
    }
    validated_rows = collect_rows(
        rejects.with_reject_reason(make_bronze_df(spark, *expected_reasons))
    )
    assert {
        row["raw_json"]: row["reject_reason"] for row in validated_rows
    } == expected_reasons


def test_repairs_use_only_values_derivable_from_message(spark):
    epoch_seconds = int(at(0).timestamp())
    ticks = [
        tick(event_id="keyed", symbol=None),
        tick(event_id="seconds", event_time=epoch_seconds + 0.5),
        tick(event_id="millis", event_time=epoch_seconds * 1000, volume=12.0),
        tick(event_id="implausible", event_time=12345),
        tick(event_id="fraction", volume=12.7),
        tick(event_id="huge", volume=1e30),
        tick(event_id="no price", symbol=None, price=None),
        tick(event_id="sound"),
    ]
    bronze_df = make_df(
        spark,
        [make_raw_message(as_json(row)) | {"message_key": "KEY"} for row in ticks],
        RAW_MESSAGE_SCHEMA,
    )
    repaired_df = rejects.repair_ticks(bronze_df)
    assert collect_sorted_values(
        repaired_df, "event_id", "symbol", "event_time", "volume", "repaired_fields"
    ) == [
        ("keyed", "KEY", at(0), 10, "symbol"),
        ("millis", "AAA", at(0), 12, "event_time,volume"),
        ("seconds", "AAA", at(0.5), 10, "event_time"),
    ]


def test_event_is_unrecovered_only_if_all_duplicates_are_invalid(spark):
    unrecovered_ticks = [
        tick(event_id="lost", price=0),
        tick(event_id="lost", symbol=None),
    ]
    recovered_ticks = [tick(event_id="saved", price=0), tick(event_id="saved")]
    unrecovered_df = rejects.find_unrecovered_events(
        make_bronze_df(spark, *map(as_json, unrecovered_ticks + recovered_ticks))
    )
    assert collect_sorted_values(
        unrecovered_df, "event_id", "rejected_copies", "faults"
    ) == [("lost", 2, "missing_symbol,bad_price")]


def test_strict_sample_contains_only_tick_columns(spark):
    expected_columns = [
        "event_id",
        "symbol",
        "event_time",
        "parsed_event_time",
        "price",
        "volume",
        "anomaly_hint",
    ]
    assert (
        parsing.parse_strict_sample(make_bronze_df(spark, "{")).columns
        == expected_columns
    )
