"""The command line: run, check and look after a tick warehouse."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from tickloom.jobs.catalog import JOBS
from tickloom.operators import dashboards
from tickloom.plans.flow import LAYERS, Flow, build_ingestion_writer, run_flow
from tickloom.plans.history import get_archive_warehouse, correct_symbols, expire_ticks
from tickloom.plans.maintenance import (
    TARGET_FILE_BYTES,
    backfill_anomalies,
    compact_bronze,
)
from tickloom.plans.validation import build_table_inventory, validate
from tickloom.session import get_session
from tickloom.settings import DEFAULT_THRESHOLDS, Broker, Site, Thresholds
from tickloom.sinks.files import EVENTS_PER_CHUNK, write_tick_files
from tickloom.sinks.kafka import publish_ticks
from tickloom.storage.partitions import hours_of_day
from tickloom.storage.tables import ANOMALIES, HEALTH, KPIS, SILVER, SOURCE_MODES
from tickloom.storage.warehouse import Warehouse
from tickloom.streaming.runner import run_available_now, run_continuously
from tickloom.streaming.silver import build_silver_and_gold_stream

_DASHBOARDS = {
    "health": (HEALTH, dashboards.health_board),
    "trend": (KPIS, dashboards.kpi_trend),
    "anomalies": (ANOMALIES, dashboards.anomaly_list),
    "anomaly-counts": (ANOMALIES, dashboards.anomaly_counts),
    "symbol-anomalies": (ANOMALIES, dashboards.symbol_anomalies),
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (ValueError, LookupError) as refusal:
        parser.error(str(refusal))


def _run(options: argparse.Namespace) -> None:
    """Load what is new, then rebuild silver and gold; or run only some of these layers."""
    run_flow(get_session(), _build_flow(options), options.start_at, options.stop_after)


def _follow(options: argparse.Namespace) -> None:
    """Load what is new and update silver and gold in place, once or continuously."""
    flow = _build_flow(options)
    warehouse = _get_warehouse(options)
    jobs = [
        build_ingestion_writer(warehouse, flow),
        build_silver_and_gold_stream(warehouse, flow.thresholds, flow.clock),
    ]
    if options.every:
        run_continuously(warehouse.spark, *jobs, every=options.every)
    else:
        run_available_now(warehouse.spark, *jobs)


def _validate(options: argparse.Namespace) -> int:
    """Check all layers; fail if a table is missing or an event id repeats."""
    validation = validate(_get_warehouse(options))
    summary = validation.summary.first()
    for name in validation.missing_tables:
        print(f"missing table: {name}")
    for name, value in summary.asDict().items():
        print(f"{name}: {value}")
    _show(validation.symbol_counts, options)
    _show(validation.newest_anomalies, options)
    return int(
        bool(validation.missing_tables)
        or summary.silver_rows != summary.distinct_event_ids
    )


def _tables(options: argparse.Namespace) -> None:
    """List the tables with their rows, files and bytes."""
    _show(build_table_inventory(_get_warehouse(options)), options)


def _dashboard(options: argparse.Namespace) -> None:
    """Show one of the dashboard's data sets."""
    table, view = _DASHBOARDS[options.board]
    _show(view(_get_warehouse(options).read(table)), options)


def _sql(options: argparse.Namespace) -> None:
    """Show the result of a SQL query over the tables."""
    warehouse = _get_warehouse(options)
    warehouse.use()
    _show(warehouse.spark.sql(options.query), options)


def _backfill(options: argparse.Namespace) -> None:
    """Redo one day of the anomaly table with other thresholds."""
    warehouse = _get_warehouse(options)
    ticks = warehouse.read(SILVER, hours_of_day(options.day))
    backfill_anomalies(warehouse, ticks, options.day, _build_thresholds(options))


def _compact(options: argparse.Namespace) -> None:
    """Rewrite the landing table as few files per day."""
    _show(compact_bronze(_get_warehouse(options), options.target_file_bytes), options)


def _restate(options: argparse.Namespace) -> None:
    """Correct misspelt symbols in silver, and restate gold."""
    warehouse = _get_warehouse(options)
    correct_symbols(
        warehouse,
        warehouse.spark.read.parquet(options.listings),
        _build_thresholds(options),
    )


def _expire(options: argparse.Namespace) -> None:
    """Move the ticks from before a time to an archive, and take them out of gold."""
    warehouse = _get_warehouse(options)
    expire_ticks(
        warehouse,
        options.cutoff,
        get_archive_warehouse(warehouse, options.archive_location),
    )


def _export(options: argparse.Namespace) -> None:
    """Write the clean ticks as JSON-lines files."""
    write_tick_files(
        _get_warehouse(options).read(SILVER), options.folder, options.events_per_chunk
    )


def _publish(options: argparse.Namespace) -> None:
    """Send the clean ticks to a broker, or as records to a folder."""
    publish_ticks(
        _get_warehouse(options).read(SILVER), _build_broker(options), options.folder
    )


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _job(options: argparse.Namespace) -> None:
    """Run a ready-made job over an archive."""
    job = JOBS[options.name]
    site = Site(options.location, options.database)
    given = {
        "site": site if site != Site() else None,
        "broker": _build_broker(options),
        "folder": options.folder,
    }
    settings = {name: value for name, value in given.items() if value}
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.name} takes no {' and no '.join(sorted(unknown))}")
    result = job(get_session(), options.archive, **settings)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result, options)


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=40)


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(get_session(), options.location, options.database)


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        options.volume_threshold, options.spread_threshold, options.delay_threshold
    )


def _build_broker(options: argparse.Namespace) -> Broker | None:
    """The sign-in comes from the environment, where process lists and shell histories do not show it."""
    if options.servers is None:
        return None
    sign_in = (
        os.environ.get(name, "") for name in ("KAFKA_USERNAME", "KAFKA_PASSWORD")
    )
    return Broker(
        options.servers,
        options.topic,
        *sign_in,
        options.security_protocol,
        options.sasl_mechanism,
    )


def _build_flow(options: argparse.Namespace) -> Flow:
    return Flow(
        location=options.location,
        database=options.database,
        source_mode=options.source,
        landing_folder=options.landing_folder,
        file_memory=timedelta(days=options.file_memory_days),
        broker=_build_broker(options),
        record_archive=options.record_archive,
        use_broker_time=options.use_broker_time,
        batch_size=options.batch_size,
        thresholds=_build_thresholds(options),
        clock=options.clock,
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, broker, source, rules, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--location",
        help="shared folder of the tables; by default that of the database",
    )
    warehouse.add_argument("--database", default=Flow.database)
    broker.add_argument(
        "--servers",
        help="broker address; sign in with KAFKA_USERNAME and KAFKA_PASSWORD",
    )
    broker.add_argument("--topic", default=Broker.topic)
    broker.add_argument("--security-protocol", default=Broker.security_protocol)
    broker.add_argument("--sasl-mechanism", default=Broker.sasl_mechanism)
    source.add_argument("--source", choices=SOURCE_MODES, default=Flow.source_mode)
    source.add_argument(
        "--landing-folder",
        help="where tick files appear; by default LOCATION/raw_ticks",
    )
    source.add_argument(
        "--file-memory-days",
        type=float,
        default=0,
        help="skip files this much older than the newest",
    )
    source.add_argument(
        "--record-archive", help="Parquet records that stand in for a broker"
    )
    source.add_argument(
        "--use-broker-time",
        action="store_true",
        help="take records as loaded when they were sent",
    )
    source.add_argument(
        "--batch-size", type=int, help="most files or records per batch"
    )
    source.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="time of the run, UTC unless it has a zone",
    )
    rules.add_argument(
        "--volume-threshold", type=float, default=DEFAULT_THRESHOLDS.volume
    )
    rules.add_argument(
        "--spread-threshold", type=float, default=DEFAULT_THRESHOLDS.relative_spread
    )
    rules.add_argument(
        "--delay-threshold",
        type=float,
        default=DEFAULT_THRESHOLDS.delay_seconds,
        help="in seconds",
    )
    output.add_argument("--rows", type=int, default=25, help="how many rows to show")

    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=parents
        )
        added.set_defaults(command=action)
        return added

    run = command(_run, warehouse, source, broker, rules)
    run.add_argument("--start-at", choices=LAYERS, default=LAYERS[0])
    run.add_argument("--stop-after", choices=LAYERS, default=LAYERS[-1])
    command(_follow, warehouse, source, broker, rules).add_argument(
        "--every", help="keep running, e.g. '30 seconds'"
    )
    command(_validate, warehouse, output)
    command(_tables, warehouse, output)
    command(_dashboard, warehouse, output).add_argument("board", choices=_DASHBOARDS)
    command(_sql, warehouse, output).add_argument("query")
    command(_backfill, warehouse, rules).add_argument("day", type=date.fromisoformat)
    command(_compact, warehouse, output).add_argument(
        "--target-file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    command(_restate, warehouse, rules).add_argument(
        "listings", help="Parquet table of the listed symbols"
    )
    expire = command(_expire, warehouse)
    expire.add_argument(
        "cutoff", type=datetime.fromisoformat, help="UTC unless it has a zone"
    )
    expire.add_argument(
        "--archive-location",
        help="shared folder for expired ticks; by default that of the tables",
    )
    export = command(_export, warehouse)
    export.add_argument("folder")
    export.add_argument("--events-per-chunk", type=int, default=EVENTS_PER_CHUNK)
    command(_publish, warehouse, broker).add_argument(
        "--folder", help="where records go when there is no broker"
    )
    command(_jobs)
    job = command(_job, output, broker)
    job.add_argument("name", choices=JOBS, metavar="NAME")
    job.add_argument("archive", help="folder with the archive's Parquet tables")
    job.add_argument("--output", help="new folder for the whole result as Parquet")
    job.add_argument(
        "--location",
        help="shared folder for the job's tables; by default a scratch folder",
    )
    job.add_argument("--database", help="database for the job's tables")
    job.add_argument("--folder", help="where an export goes")
    return parser
