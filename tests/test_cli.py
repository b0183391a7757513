"""Tests for the warehouse CLI. The malformed line and the broker address are synthetic."""

import gzip

import pytest

from tests.building import (
    DAY_SECONDS,
    as_json,
    at,
    make_df,
    tick,
    collect_sorted_values,
)
from tickloom.cli import main
from tickloom.jobs.catalog import JOBS
from tickloom.schemas import LISTING_SCHEMA


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tickloom.cli.get_session", lambda: spark)
    yield
    spark.catalog.setCurrentDatabase("default")


def test_warehouse_commands_end_to_end(spark, tmp_path, capsys):
    warehouse_args = ["--location", str(tmp_path), "--database", "desk"]
    clock_args = ["--clock", at(10).isoformat()]
    assert main(["validate", *warehouse_args]) == 1
    assert "missing table: gold_anomalies" in capsys.readouterr().out

    (tmp_path / "raw_ticks").mkdir()
    (tmp_path / "raw_ticks/first.jsonl").write_text(
        f"{as_json(tick(volume=20_000))}\nlink lost\n"
    )
    assert main(["run", *warehouse_args, *clock_args]) == 0
    (tmp_path / "raw_ticks/second.jsonl").write_text(
        as_json(tick(symbol="BBB", volume=500))
    )
    assert main(["follow", *warehouse_args, *clock_args]) == 0
    assert main(["validate", *warehouse_args]) == 0
    assert "bronze_rows: 3" in capsys.readouterr().out
    health_df = spark.sql(
        "SELECT * FROM desk.gold_market_health WHERE freshness_status = 'FRESH'"
    )
    assert collect_sorted_values(health_df, "symbol", "total_anomalies") == [
        ("AAA", 1),
        ("BBB", 0),
    ]

    assert (
        main(["backfill", *warehouse_args, "--volume-threshold", "100", "2025-03-04"])
        == 0
    )
    assert main(["dashboard", *warehouse_args, "anomalies"]) == 0
    assert capsys.readouterr().out.count("volume_spike") == 2
    assert main(["tables", *warehouse_args]) == 0
    assert "false" not in capsys.readouterr().out

    assert main(["export", *warehouse_args, str(tmp_path / "lines")]) == 0
    assert (
        main(["publish", *warehouse_args, "--folder", str(tmp_path / "records")]) == 0
    )
    assert spark.read.json(str(tmp_path / "lines")).count() == 2
    assert spark.read.parquet(str(tmp_path / "records")).count() == 2
    with pytest.raises(SystemExit):
        main(["publish", *warehouse_args, "--servers", "<host:port>"])
    assert "not a broker address" in capsys.readouterr().err


def test_commands_use_existing_warehouse_with_empty_catalog(spark, tmp_path, capsys):
    (tmp_path / "raw_ticks").mkdir()
    for day, command in enumerate(["run", "run", "follow", "follow"]):
        line = as_json(tick(day * DAY_SECONDS))
        (tmp_path / f"raw_ticks/{day}.jsonl.gz").write_bytes(
            gzip.compress(line.encode())
        )
        clock = at(day * DAY_SECONDS + 10).isoformat()
        assert (
            main(
                [
                    command,
                    "--location",
                    str(tmp_path),
                    "--database",
                    f"process_{day}",
                    "--clock",
                    clock,
                ]
            )
            == 0
        )
        health_df = spark.table(f"process_{day}.gold_market_health")
        assert collect_sorted_values(
            health_df, "total_events", "max_event_delay_seconds"
        ) == [(day + 1, 10)]
    for command in ("validate", "tables", "compact"):
        assert (
            main(
                [
                    command,
                    "--location",
                    str(tmp_path),
                    "--database",
                    f"process_{command}",
                ]
            )
            == 0
        )

    query = "SELECT concat(count(*), ' messages') FROM bronze_ticks_raw"
    assert (
        main(["sql", "--location", str(tmp_path), "--database", "process_sql", query])
        == 0
    )
    assert "4 messages" in capsys.readouterr().out


def test_reruns_single_layer_on_named_database(spark, tmp_path, capsys):
    (tmp_path / "raw_ticks").mkdir()
    (tmp_path / "raw_ticks/ticks.jsonl").write_text(
        f"{as_json(tick(symbol='aaa'))}\n{as_json(tick(-DAY_SECONDS))}"
    )
    db_args = ["--database", "layers"]
    assert (
        main(["run", *db_args, "--location", str(tmp_path), "--stop-after", "bronze"])
        == 0
    )
    with pytest.raises(SystemExit):
        main(["run", *db_args, "--start-at", "gold"])
    assert "has not been built" in capsys.readouterr().err and not list(
        tmp_path.glob("gold_*")
    )

    assert (
        main(["run", *db_args, "--start-at", "silver", "--stop-after", "silver"]) == 0
    )
    assert not list(tmp_path.glob("gold_*"))
    silver_files = set(tmp_path.glob("silver_*/**/*.parquet"))
    assert (
        main(
            [
                "run",
                *db_args,
                "--start-at",
                "gold",
                "--volume-threshold",
                "5",
                "--delay-threshold",
                "1e12",
            ]
        )
        == 0
    )
    assert set(tmp_path.glob("silver_*/**/*.parquet")) == silver_files
    assert collect_sorted_values(spark.table("layers.gold_anomalies"), "threshold") == [
        5.0,
        5.0,
    ]

    make_df(
        spark, [{"symbol": "AAA", "asset_class": "equity"}], LISTING_SCHEMA
    ).write.parquet(str(tmp_path / "listed"))
    assert main(["restate", *db_args, str(tmp_path / "listed")]) == 0
    assert main(["expire", *db_args, "2025-03-04"]) == 0
    assert collect_sorted_values(
        spark.table("layers.gold_market_health"), "symbol", "total_events"
    ) == [("AAA", 1)]


def test_jobs_are_listed_and_run_by_name(spark, archive, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert (
        main(["job", "bronze_summary", archive, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().bronze_rows > 0
    assert (
        main(
            [
                "job",
                "gold_anomalies",
                archive,
                "--location",
                str(tmp_path / "kept"),
                "--database",
                "kept",
            ]
        )
        == 0
    )
    assert all(
        "/kept/" in path for path in spark.table("kept.gold_anomalies").inputFiles()
    )
    with pytest.raises(SystemExit):
        main(["job", "bronze_summary", archive, "--database", "kept"])
