"""Reference DuckDB queries that define each job's expected output. They are not optimized for scale.

``sql/<job>.sql`` runs against an archive's tables, registered as views, in a UTC session. It omits the
``RUN_DEPENDENT_COLUMNS``. ``$name`` is a placeholder for the shared query in ``sql/parts/<name>.sql``.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"

# Columns whose values depend on the run, so the reference SQL cannot reproduce them.
RUN_DEPENDENT_COLUMNS = {
    "full_run_kafka": ["gold_processed_time"],
    "bronze_ingest_files": ["source_timestamp", "ingestion_time"],
    "bronze_ingest_kafka": ["ingestion_time"],
    "bronze_compaction": ["files_before", "files_after"],
    "table_inventory": ["file_count", "total_bytes"],
    "silver_build": ["silver_processed_time"],
    "gold_symbol_kpis": ["gold_processed_time"],
    "gold_anomalies": ["gold_processed_time"],
    "publish_kafka_records": ["message_value"],
}


def has_expected_sql(job_name: str) -> bool:
    """Check whether a job has reference SQL. Approximate and model-fitting jobs do not."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def load_expected_sql(job_name: str) -> str:
    """Load a job's reference SQL as a single statement, with shared queries inlined."""
    template = Template(
        (_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8").strip()
    )
    return template.substitute(
        {
            part: f"(\n{load_expected_sql(f'parts/{part}')}\n)"
            for part in template.get_identifiers()
        }
    )
