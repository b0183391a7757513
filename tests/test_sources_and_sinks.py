"""Tests for tick sources and sinks. Broker addresses, credentials and malformed lines are synthetic."""

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.building import (
    as_json,
    at,
    make_edge_case_delivery,
    make_edge_case_ticks,
    make_df,
    collect_rows,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.functions.times import timestamp_or_now
from tickloom.operators.bronze import bronze_from_records
from tickloom.operators.parsing import with_tick_fields
from tickloom.plans.flow import Flow
from tickloom.schemas import TICK_FIELDS
from tickloom.settings import Broker
from tickloom.sinks.files import write_tick_files
from tickloom.sinks.kafka import publish_ticks, to_records
from tickloom.sources.files import read_lines
from tickloom.sources.kafka import to_broker_records, subscription_options
from tickloom.storage.tables import BRONZE
from tickloom.streaming.bronze import build_file_ingestion_stream
from tickloom.streaming.runner import run_available_now


def test_each_file_is_ingested_once_regardless_of_age(spark, warehouse, tmp_path):
    line = as_json(tick())
    (tmp_path / "first.jsonl").write_bytes(
        f"{line}\r\n \r\n\n{line}\n{line[:30]}".encode()
    )
    (tmp_path / "empty.jsonl").touch()
    run_available_now(
        spark,
        build_file_ingestion_stream(warehouse, str(tmp_path), at(1), files_per_batch=1),
    )

    (tmp_path / "late upload [2].jsonl").write_text(line)
    os.utime(tmp_path / "late upload [2].jsonl", (0, at(-(10**8)).timestamp()))
    for ingestion_time in (at(2), at(3)):
        run_available_now(
            spark, build_file_ingestion_stream(warehouse, str(tmp_path), ingestion_time)
        )

    bronze_df = warehouse.read(BRONZE)
    assert collect_sorted_values(
        bronze_df, "ingestion_time", "raw_json", "message_key"
    ) == [
        (at(1), line[:30], None),
        (at(1), line, "AAA"),
        (at(1), line, "AAA"),
        (at(2), line, "AAA"),
    ]
    assert collect_sorted_values(bronze_df, "source_timestamp")[0] == at(-(10**8))


def test_kafka_records_keep_payload_and_offset_in_bronze(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(" Ærø".encode(), b"", "ticks", 3, 2**40, at(0))], schema
    )
    assert collect_rows(
        bronze_from_records(to_broker_records(kafka_df), timestamp_or_now(at(9)))
    ) == [
        {
            "topic": "ticks",
            "kafka_partition": 3,
            "kafka_offset": 2**40,
            "source_timestamp": at(0),
            "message_key": " Ærø",
            "raw_json": "",
            "ingestion_time": at(9),
            "source_type": "kafka",
        }
    ]


@pytest.mark.parametrize(
    "sign_in", [{}, {"username": "reader"}, {"password": "made-up"}]
)
def test_incomplete_credentials_are_ignored(sign_in):
    assert subscription_options(
        Broker("broker.invalid:9092", "ticks", **sign_in), records_per_batch=500
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_password_is_escaped_and_hidden_from_repr():
    broker = Broker("broker.invalid:9092", username="reader", password='made"up\\')
    options = broker.options()
    assert (options["kafka.security.protocol"], options["kafka.sasl.mechanism"]) == (
        "SASL_SSL",
        "PLAIN",
    )
    assert options["kafka.sasl.jaas.config"] == (
        'org.apache.kafka.common.security.plain.PlainLoginModule required username="reader" password="made\\"up\\\\";'
    )
    assert "made" not in repr(broker)


@pytest.mark.parametrize("servers", ["", "  ", "<host>:9092"])
def test_publish_rejects_empty_or_placeholder_broker_address(spark, servers):
    with pytest.raises(ValueError, match="not a broker address"):
        publish_ticks(make_df(spark, [tick()]), Broker(servers))


@pytest.mark.parametrize("mode", ["kafka", "mail"])
def test_flow_rejects_unconfigured_or_unknown_source_mode(mode):
    with pytest.raises(ValueError, match="mode"):
        Flow("anywhere", source_mode=mode)


def test_record_is_keyed_by_symbol_and_contains_only_tick_fields(spark):
    (record,) = collect_rows(to_records(make_df(spark, [tick(0.000001, symbol="Ærø")])))
    payload = json.loads(record["value"])
    assert record["key"] == "Ærø".encode() and b" " not in record["value"]
    assert tuple(payload) == TICK_FIELDS
    assert (payload["event_time"], payload["price"], payload["volume"]) == (
        "2025-03-04T12:00:00.000001Z",
        100.0,
        10,
    )


def test_exported_files_respect_chunk_size_and_round_trip(spark, tmp_path):
    extra_edge_cases = [
        {},
        tick(symbol='line\nbreak\r  "quoted"', price=1e-7, bid=1e21),
    ]
    ticks_df = make_df(
        spark, make_edge_case_delivery(make_edge_case_ticks(40)) + extra_edge_cases
    )
    output_dir = tmp_path / "new/folder"
    write_tick_files(ticks_df, str(output_dir), events_per_chunk=7)
    write_tick_files(ticks_df, str(output_dir), events_per_chunk=3)

    assert (
        max(path.read_bytes().count(b"\n") for path in output_dir.glob("[!._]*")) <= 7
    )
    actual_df = with_tick_fields(read_lines(spark, str(output_dir)), "line").select(
        *TICK_FIELDS
    )
    assert_same_rows(actual_df, ticks_df.union(ticks_df).select(*TICK_FIELDS))


def test_failed_export_commits_nothing_and_retry_adds_no_duplicates(spark, tmp_path):
    ticks_df = make_df(spark, make_edge_case_ticks(64)).repartition(16)
    failing_df = ticks_df.filter(
        F.isnull(F.assert_true(F.spark_partition_id() < 15, "task died"))
    )
    with pytest.raises(Exception, match="task died"):
        write_tick_files(failing_df, str(tmp_path), events_per_chunk=2)
    assert read_lines(spark, str(tmp_path)).isEmpty()
    write_tick_files(ticks_df, str(tmp_path), events_per_chunk=2)
    assert read_lines(spark, str(tmp_path)).count() == 64


def test_nested_gzipped_and_bom_prefixed_files_are_ingested(spark, warehouse, tmp_path):
    (tmp_path / "day=1/deeper").mkdir(parents=True)
    (tmp_path / "day=1/deeper/nested.jsonl").write_text(as_json(tick(symbol="NESTED")))
    (tmp_path / "packed.jsonl.gz").write_bytes(
        gzip.compress(as_json(tick(symbol="PACKED")).encode())
    )
    (tmp_path / "marked.jsonl").write_text(
        as_json(tick(symbol="MARKED")), encoding="utf-8-sig"
    )
    run_available_now(spark, build_file_ingestion_stream(warehouse, str(tmp_path)))
    assert collect_sorted_values(warehouse.read(BRONZE), "message_key") == [
        "MARKED",
        "NESTED",
        "PACKED",
    ]
