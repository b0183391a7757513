"""Builders for small test datasets. All ticks and messages, including the malformed ones, are synthetic."""

import io
import json
import math
import random
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import LOADED_TICK_SCHEMA, RAW_MESSAGE_SCHEMA, TICK_FIELDS
from tickloom.sources.archive import SCHEMAS
from tickloom.storage.tables import Table
from tickloom.storage.warehouse import Warehouse

BASE_TIME = datetime(2025, 3, 4, 12, tzinfo=timezone.utc)
DAY_SECONDS = 86_400

_id_counter = count()


def at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def tick(seconds: float = 0, **fields) -> dict:
    """Build a valid tick with an event time ``seconds`` after ``BASE_TIME``. ``fields`` override the defaults."""
    return {
        "event_id": f"tick-{next(_id_counter)}",
        "symbol": "AAA",
        "event_time": at(seconds),
        "price": 100.0,
        "volume": 10,
        "bid": 99.9,
        "ask": 100.1,
        "exchange": "X",
        "sequence_number": 1,
        "producer_time": at(seconds + 1),
        "anomaly_hint": "normal",
        "ingestion_time": at(seconds + 5),
        "source_type": "files",
        "topic": None,
        "kafka_partition": None,
        "kafka_offset": None,
    } | fields


def as_json(fields: dict) -> str:
    def format_timestamp(timestamp: datetime) -> str:
        return timestamp.isoformat().replace("+00:00", "Z")

    return json.dumps(
        {name: fields[name] for name in TICK_FIELDS},
        default=format_timestamp,
        ensure_ascii=False,
    )


def make_raw_message(raw_json: str | None, seconds: float = 5) -> dict:
    load_time = at(seconds)
    return {
        "raw_json": raw_json,
        "source_timestamp": load_time,
        "ingestion_time": load_time,
        "source_type": "files",
    }


def record(offset: int, fields: dict) -> dict:
    return {
        "topic": "ticks",
        "kafka_partition": 0,
        "kafka_offset": offset,
        "kafka_timestamp": fields["ingestion_time"],
        "kafka_key": fields["symbol"].encode(),
        "kafka_value": as_json(fields).encode(),
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType = LOADED_TICK_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_df(spark: SparkSession, *payloads: str | None) -> DataFrame:
    return make_df(
        spark, [make_raw_message(payload) for payload in payloads], RAW_MESSAGE_SCHEMA
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [tuple(row.values()) for row in collect_rows(df.select(*columns))]
    return sorted((row if len(columns) > 1 else row[0] for row in rows))


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(warehouse: Warehouse, table: Table) -> set[str]:
    return set(warehouse.table(table).inputFiles())


def get_warehouse_path(warehouse: Warehouse) -> Path:
    return Path(str(warehouse.location).removeprefix("file:"))


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive with a directory of two Parquet files per table. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        for part in range(2):
            pq.write_table(
                make_arrow_table(tables.get(name, [])[part::2], schema),
                folder / f"{name}.parquet/{part}.parquet",
            )
    return str(folder)


def make_edge_case_ticks(num_ticks: int, seed: int = 1) -> list[dict]:
    """Generate valid ticks covering symbol and timestamp skew, ties, day boundaries, thresholds and unusual strings."""
    rng = random.Random(seed)
    symbols = ["HOT"] * 6 + [
        "AAA",
        "BBB",
        "CCC",
        "aaa",
        " AAA",
        "",
        "Ærø",
        "\U0001f4c8",
        "￮",
        "FLAT",
    ]
    midnight, close = DAY_SECONDS / 2, 33 * 3600

    def make_random_tick(index: int) -> dict:
        symbol = rng.choice(symbols)
        near_boundary = (
            midnight
            + 30 * rng.randint(-200, 200)
            + rng.choice([0, 0, 0, 1e-6, -1e-6, 0.5])
        )
        seconds = rng.choices(
            [near_boundary, midnight, close - rng.choice([300, 300.000001])],
            [75, 24, 1],
        )[0]
        trend = 0.02 * math.sin(seconds // 300 * (1 if symbol < "C" else 2))
        jump_factor = rng.choices([1, 1.1, 0.9], [18, 1, 1])[0]
        price = (
            100.0
            if symbol == "FLAT"
            else round(100 * jump_factor * math.exp(trend + rng.gauss(0, 0.002)), 2)
        )
        bid, ask = rng.choices(
            [
                (price - rng.random(), price + 0.1),
                (price - 1, price + 1),
                (price, price),
                (price + 1, price - 1),
            ]
            + [(0.0, price), (None, price), (price, None), (price + 1, price + 2)],
            [20, 2, 1, 1, 1, 1, 1, 1],
        )[0]
        return tick(
            seconds,
            event_id=f"{rng.choice('aAzé')}{seed}-{index}",
            symbol=symbol,
            price=price,
            volume=rng.choices(
                [rng.randint(1, 50), 9_999, 10_000, 5_000, 3 * 10**14], [80, 5, 9, 5, 1]
            )[0],
            bid=bid,
            ask=ask,
            exchange=rng.choice(["X", "X", "Y", "Z", "x", "", None]),
            sequence_number=rng.choice(
                [None, 7, rng.randint(-5, 900), rng.randint(1, 10**15)]
            ),
            producer_time=rng.choice(
                [
                    None,
                    at(seconds + 1),
                    at(seconds + 60),
                    at(seconds + rng.random() - 0.2),
                ]
            ),
            anomaly_hint=rng.choice(
                ["normal"] * 9 + ["price_jump", "price_jump ", "volume_spike", "", None]
            ),
            ingestion_time=at(
                (seconds + rng.choice([-20, 10, 10, 10, 59, 60, 150, 4_000, 90_000]))
                // 10
                * 10
            ),
            source_type=rng.choice(["kafka", "files"]),
            kafka_offset=rng.choice([None, rng.randint(0, 3)]),
        )

    return [make_random_tick(index) for index in range(num_ticks)]


def make_edge_case_delivery(originals: list[dict], seed: int = 1) -> list[dict]:
    """Mix the ticks with exact, amended and invalid duplicates. One event accounts for a third of all rows."""
    rng = random.Random(seed)

    def make_duplicate(original: dict) -> dict:
        producer_time = original["event_time"] + timedelta(seconds=rng.randint(-3, 3))
        return original | rng.choice(
            [
                {},
                {"producer_time": producer_time, "anomaly_hint": "duplicate_event"},
                {
                    "producer_time": producer_time,
                    "price": 77.0,
                    "ingestion_time": at(rng.randint(0, 120_000)),
                },
                {
                    "producer_time": producer_time,
                    "symbol": "MOVED",
                    "event_time": at(-DAY_SECONDS),
                },
                {"producer_time": None, "bid": None},
                {
                    "producer_time": at(-(10**6)),
                    rng.choice(["price", "volume"]): rng.choice([0, -1, None]),
                },
                {rng.choice(["event_id", "symbol", "event_time"]): None},
            ]
        )

    copies = [make_duplicate(rng.choice(originals)) for _ in originals] + [
        make_duplicate(originals[0]) for _ in originals
    ]
    return rng.sample(originals + copies, 3 * len(originals))


def write_edge_case_archive(folder: Path) -> str:
    rng = random.Random(7)
    history = make_edge_case_ticks(3_000)
    feed = make_edge_case_ticks(300, seed=2)
    invalid = [
        "",
        "  ",
        "null",
        "[1]",
        "{}",
        "link lost",
        '{"heartbeat":true,"route":{"event_id":"inner"},"hops":[1]}',
    ]

    def fuzz_payload(fields: dict) -> str:
        payload = as_json(fields)
        quoted = as_json(
            fields | {name: str(fields[name]) for name in ("price", "volume", "bid")}
        )
        return rng.choices(
            [
                payload,
                quoted,
                payload[: rng.randrange(len(payload))],
                rng.choice(invalid),
            ],
            [20, 3, 1, 1],
        )[0]

    bronze_rows = [
        make_raw_message(rng.choices([fuzz_payload(fields), None], [40, 1])[0])
        | {
            name: fields[name]
            for name in ("ingestion_time", "source_type", "kafka_offset")
        }
        for fields in make_edge_case_delivery(feed, seed=3)
    ]
    null_key_and_value = {"kafka_key": None, "kafka_value": None}
    kafka_records = [
        record(
            index * 2 + index // 100 * 2**33,
            fields | {"symbol": fields["symbol"] or ""},
        )
        | {
            "topic": rng.choice(["ticks", "Ticks"]),
            "kafka_partition": rng.choice([0, 0, 1]),
        }
        | rng.choices(
            [{"kafka_value": fuzz_payload(fields).encode()}, null_key_and_value],
            [30, 1],
        )[0]
        for index, fields in enumerate(make_edge_case_delivery(feed[:200], seed=4))
    ]
    lines = [
        fuzz_payload(fields) for fields in make_edge_case_delivery(feed[100:], seed=5)
    ]
    bodies = [
        rng.choice(["\n", "\r\n"]).join(lines[start : start + 20])
        for start in range(0, len(lines), 20)
    ]
    bodies = [body + rng.choice(["\n", "\n", ""]) for body in bodies] + [
        "",
        "",
        "\n \n",
        "a\rb\n",
    ]
    files = [
        {
            "file_name": f"../_{index}*.gz",
            "modified_time": at(rng.randint(-3, 4) * 32_400),
            "body": body,
        }
        for index, body in enumerate(bodies + bodies[:1] * 15)
    ]
    listings = [
        {"symbol": symbol, "asset_class": "equity"}
        for symbol in ("HOT", "AAA", "AAA ", "ÆRØ", "QUIET")
    ]
    return write_archive(
        folder,
        silver_ticks=history,
        parsed_ticks=make_edge_case_delivery(
            history[:150] + make_edge_case_ticks(150, seed=6)
        ),
        bronze_ticks=bronze_rows + bronze_rows[:30],
        kafka_ticks=kafka_records,
        tick_files=files,
        listed_symbols=listings,
    )
