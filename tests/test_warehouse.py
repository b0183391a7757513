"""Tests that warehouse tables stay consistent after failed and retried writes. Malformed messages are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.building import (
    DAY_SECONDS,
    as_json,
    at,
    list_data_files,
    get_warehouse_path,
    make_df,
    make_raw_message,
    record,
    collect_rows,
    make_arrow_table,
    tick,
    collect_sorted_values,
)
from tests.comparing import assert_same_rows
from tickloom.plans.maintenance import compact_bronze
from tickloom.plans.validation import build_table_inventory, validate
from tickloom.schemas import (
    BROKER_RECORD_SCHEMA,
    LOADED_TICK_SCHEMA,
    RAW_MESSAGE_SCHEMA,
    TICK_FIELDS,
)
from tickloom.settings import Site
from tickloom.storage import updates
from tickloom.storage.partitions import hours_of_day
from tickloom.storage.scratch import (
    materialize,
    create_scratch_folder,
    get_checkpoint_root,
)
from tickloom.storage.tables import BRONZE, CORE_TABLES, HEALTH, SILVER
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.bronze import (
    build_file_ingestion_stream,
    build_record_ingestion_stream,
)
from tickloom.streaming.runner import run_available_now
from tickloom.streaming.silver import build_silver_and_gold_stream


def test_replace_supports_self_overwrite_and_schema_changes(spark, warehouse):
    stored_df = warehouse.replace(HEALTH, spark.range(3))
    for column_name in ("first", "second"):
        stored_df = warehouse.replace(
            HEALTH,
            stored_df.select(
                F.concat(F.lit("n"), *stored_df.columns).alias(column_name)
            ),
        )
    assert collect_sorted_values(
        spark.sql(f"SELECT * FROM {warehouse.name_of(HEALTH)}"), "second"
    ) == ["nn0", "nn1", "nn2"]


@pytest.mark.parametrize("partitions", ["8", "200"])
def test_one_hour_is_written_to_one_file_regardless_of_shuffle_partitions(
    spark, warehouse, setting, partitions
):
    setting("spark.sql.shuffle.partitions", partitions)
    warehouse.replace(
        SILVER, make_df(spark, [tick(second) for second in range(500)]).repartition(40)
    )
    assert len(list_data_files(warehouse, SILVER)) == 1


def test_timestamps_have_parquet_statistics_in_unconfigured_session(spark):
    session = spark.newSession()
    conf_key = "spark.sql.parquet.outputTimestampType"
    session.conf.unset(conf_key)
    warehouse = Warehouse.at(session)
    warehouse.replace(SILVER, make_df(session, [tick()]))
    (file,) = get_warehouse_path(warehouse).rglob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(
        TICK_FIELDS.index("event_time")
    ).statistics.max == at(0)
    assert session.conf.get(conf_key, None) is None


def test_failed_replace_preserves_existing_table(spark, warehouse):
    def fail_validation(_):
        raise RuntimeError("refused")

    warehouse.replace(HEALTH, spark.range(1))
    warehouse.replace(HEALTH, spark.range(2))
    with pytest.raises(Exception, match="task died"):
        warehouse.replace(
            HEALTH,
            spark.range(3).select(F.raise_error("task died").cast("int").alias("id")),
        )
    with pytest.raises(RuntimeError, match="refused"):
        warehouse.replace(HEALTH, spark.range(4), check=fail_validation)
    assert collect_sorted_values(warehouse.read(HEALTH), "id") == [0, 1]


def test_read_finds_current_table_when_catalog_entry_is_missing_or_stale(
    spark, tmp_path
):
    location = str(tmp_path / "a trader's folder")
    writer = Warehouse(spark, location, "writer")
    reader = Warehouse(spark, location, "reader")
    for num_days in (1, 2, 4):
        writer.replace(
            SILVER, make_df(spark, [tick(day * DAY_SECONDS) for day in range(num_days)])
        )
        assert reader.read(SILVER).count() == num_days
    for num_days in (5, 6):
        writer.replace(
            SILVER, make_df(spark, [tick(day * DAY_SECONDS) for day in range(num_days)])
        )
    assert reader.read(SILVER).count() == 6


def test_next_writer_completes_interrupted_partition_overwrite(
    spark, warehouse, crashing
):
    warehouse.replace(
        SILVER, make_df(spark, [tick(event_id="kept"), tick(event_id="changed")])
    )
    with crashing("_publish"):
        updates.upsert(
            warehouse, SILVER, make_df(spark, [tick(event_id="changed", price=1.0)])
        )
    for name in list_data_files(warehouse, SILVER):
        get_warehouse_path(warehouse).joinpath(
            name.split(f"{warehouse.database}/")[1]
        ).unlink()

    updates.upsert(warehouse, SILVER, make_df(spark, [tick(event_id="new", price=2.0)]))
    assert collect_sorted_values(warehouse.read(SILVER), "event_id", "price") == [
        ("changed", 1.0),
        ("kept", 100.0),
        ("new", 2.0),
    ]


def test_append_does_not_commit_orphaned_task_output(spark, warehouse):
    new_ticks = [tick(event_id="new")]
    warehouse.replace(SILVER, make_df(spark, [tick(event_id="old")]))
    (partition_dir,) = get_warehouse_path(warehouse).rglob("event_date=*")
    orphaned_dir = (
        partition_dir.parent
        / "_temporary/0/task_202503041200_0001_m_000000"
        / partition_dir.name
    )
    orphaned_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(new_ticks, LOADED_TICK_SCHEMA),
        orphaned_dir / "part-00000.parquet",
    )

    updates.append_unseen(
        warehouse, SILVER, make_df(spark, new_ticks), hours_of_day(at(0).date())
    )
    assert collect_sorted_values(
        spark.table(warehouse.name_of(SILVER)), "event_id"
    ) == ["new", "old"]


def test_unregistered_partitions_are_recovered_when_table_is_reopened(spark, warehouse):
    warehouse.replace(SILVER, make_df(spark, [tick()]))
    spark.sql(
        f"ALTER TABLE {warehouse.name_of(SILVER)}__0 DROP PARTITION (event_date = '2025-03-04')"
    )
    assert (
        Warehouse(spark, str(warehouse.location), warehouse.database)
        .read(SILVER)
        .count()
        == 1
    )


def test_replace_never_drops_managed_table_it_does_not_own(spark, warehouse):
    spark.range(5).write.saveAsTable(warehouse.name_of(HEALTH))
    with pytest.raises(ValueError, match="not made by a warehouse"):
        warehouse.replace(HEALTH, spark.range(1))
    spark.catalog.refreshTable(warehouse.name_of(HEALTH))
    assert spark.table(warehouse.name_of(HEALTH)).count() == 5


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, str(tmp_path), "a; DROP DATABASE b")


def test_validation_reports_missing_tables_and_counts_them_as_empty(spark, warehouse):
    warehouse.replace(SILVER, make_df(spark, [tick(event_id="twice")] * 2))
    validation = validate(warehouse)
    summary = validation.summary.first()
    assert validation.missing_tables == [
        table.name for table in CORE_TABLES if table != SILVER
    ]
    assert (
        summary.missing_tables,
        summary.bronze_rows,
        summary.latest_ingestion_time,
    ) == (4, 0, None)
    assert (summary.silver_rows, summary.distinct_event_ids) == (2, 1)
    assert collect_sorted_values(
        build_table_inventory(warehouse), "is_present", "row_count"
    ) == [(False, 0)] * 4 + [(True, 2)]


def test_compaction_respects_target_file_size_and_preserves_rows(spark, warehouse):
    rows = [make_raw_message("same")] * 300 + [make_raw_message(None, DAY_SECONDS)] * 2
    bronze_df = make_df(spark, rows, RAW_MESSAGE_SCHEMA)
    warehouse.replace(BRONZE, bronze_df.repartition(12), arranged=True)

    large_partition, _ = collect_rows(
        compact_bronze(warehouse, target_file_bytes=8_000).orderBy("ingestion_date")
    )
    assert 1 < large_partition["files_after"] < large_partition["files_before"] == 12
    report_df = compact_bronze(warehouse)
    assert collect_sorted_values(
        report_df, "bronze_rows", "distinct_rows", "files_after"
    ) == [(2, 1, 1), (300, 1, 1)]
    assert_same_rows(warehouse.read(BRONZE), bronze_df)


def test_compaction_aborts_on_row_count_mismatch(spark, warehouse, monkeypatch):
    warehouse.replace(
        BRONZE,
        make_df(
            spark, [make_raw_message("a"), make_raw_message("b")], RAW_MESSAGE_SCHEMA
        ),
    )
    original_replace = warehouse.replace
    monkeypatch.setattr(
        warehouse,
        "replace",
        lambda table, df, check, **_: original_replace(table, df.limit(1), check),
    )
    with pytest.raises(RuntimeError, match="changed the row counts"):
        compact_bronze(warehouse)
    assert collect_sorted_values(warehouse.read(BRONZE), "raw_json") == ["a", "b"]


def test_ingestion_from_both_sources_survives_failed_and_concurrent_compactions(
    spark, warehouse, tmp_path, monkeypatch
):
    files_dir = tmp_path / "files"
    records_dir = tmp_path / "records"
    records_dir.mkdir()
    broker_stream = spark.readStream.schema(BROKER_RECORD_SCHEMA).parquet(
        str(records_dir)
    )
    jobs = [
        build_file_ingestion_stream(warehouse, str(files_dir), at(9)),
        build_record_ingestion_stream(warehouse, broker_stream, at(9)),
    ]

    def ingest(index):
        shared_tick = tick(event_id=f"shared-{index}")
        (files_dir / f"{index}.jsonl").write_text(as_json(shared_tick))
        pq.write_table(
            make_arrow_table([record(index, shared_tick)], BROKER_RECORD_SCHEMA),
            records_dir / f"{index}.parquet",
        )
        run_available_now(spark, *jobs)

    def ingest_then_replace(*args, **kwargs):
        ingest(2)
        return Warehouse.replace(warehouse, *args, **kwargs)

    ingest(0)
    ingest(1)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            "tickloom.storage.folders.SharedPath.create_text", lambda *_: 1 / 0
        )
        compact_bronze(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "replace", ingest_then_replace)
        assert collect_sorted_values(
            compact_bronze(warehouse), "bronze_rows", "files_before", "files_after"
        ) == [(4, 4, 1)]
    ingest(3)

    expected = ["files"] * 4 + ["kafka"] * 4
    assert collect_sorted_values(warehouse.read(BRONZE), "source_type") == expected
    assert collect_sorted_values(
        build_table_inventory(warehouse, [BRONZE]), "file_count"
    ) == [5]
    assert (
        collect_sorted_values(
            spark.newSession().table(warehouse.name_of(BRONZE)), "source_type"
        )
        == expected
    )
    run_available_now(spark, build_silver_and_gold_stream(warehouse))
    assert collect_sorted_values(warehouse.read(SILVER), "event_id") == [
        f"shared-{index}" for index in range(4)
    ]


def test_replace_is_atomic_for_concurrent_readers(spark, warehouse):
    def make_daily_ticks_df(num_days):
        return make_df(spark, [tick(day * DAY_SECONDS) for day in range(num_days)])

    reader = spark.newSession()
    warehouse.replace(SILVER, make_daily_ticks_df(2))
    for num_days in (3, 4, 5):
        snapshot_df = reader.table(warehouse.name_of(SILVER))
        observed_counts = set()
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(
                warehouse.replace, SILVER, make_daily_ticks_df(num_days)
            )
            while not future.done():
                observed_counts.add(reader.table(warehouse.name_of(SILVER)).count())
        assert (
            observed_counts <= {num_days - 1, num_days}
            and snapshot_df.count() == num_days - 1
        )
        assert (
            reader.table(warehouse.name_of(SILVER)).count()
            == future.result().count()
            == num_days
        )


def test_warehouse_can_be_reopened_by_database_name(spark, tmp_path):
    Warehouse.at(spark, Site(str(tmp_path / "two words"), "named")).replace(
        HEALTH, spark.range(2)
    )
    assert Warehouse.at(spark, Site(database="named")).read(HEALTH).count() == 2
    with pytest.raises(LookupError, match="no database"):
        Warehouse(spark, None, "never_made")


def test_checkpoint_root_comes_from_session_config(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)}, sparkContext=spark.sparkContext
    )
    assert materialize(spark.range(3)).count() == 3
    assert get_checkpoint_root(session) == str(tmp_path)


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_folder_removes_nothing_outside_itself(spark):
    folder = create_scratch_folder(spark, "one")
    sibling = create_scratch_folder(spark, "other")
    with pytest.raises(ValueError, match="outside"):
        folder.remove(f"../{sibling.name}")
    folder.remove()
    assert sibling.path.exists() and not folder.path.exists()
