"""Test helpers for building small synthetic text DataFrames and running reference SQL against a corpus."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

from tickloom.llm.jobs import load_reference_sql

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def make_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def table(spark, rows, **column_types):
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    return spark.createDataFrame(pa.table(columns))


def make_docs_df(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as ``doc_id``."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def collect_by_id(df, id_col="doc_id"):
    return {row[id_col]: row for row in df.collect()}


def run_expected_sql(corpus: str, job_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark"):
            connection.read_parquet(
                str(Path(corpus, f"{table_name}.parquet"))
            ).create_view(table_name)
        return connection.sql(load_reference_sql(job_name)).to_arrow_table()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
