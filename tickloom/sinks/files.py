"""Write ticks as chunked JSON Lines files that the file source can re-ingest."""

from pyspark.sql import Column, DataFrame

from tickloom.functions.messages import tick_to_json
from tickloom.session import use_append_settings

EVENTS_PER_CHUNK = 25


def write_tick_files(
    ticks: DataFrame, path: str, events_per_chunk: int = EVENTS_PER_CHUNK
) -> None:
    """Append ticks to a directory, one per line. The directory is created if missing; existing files are unchanged."""
    if events_per_chunk < 1:
        raise ValueError("a file must hold at least one event")
    append_text_files(ticks, tick_to_json(), path, events_per_chunk)


def append_text_files(
    df: DataFrame, text: Column, path: str, rows_per_file: int
) -> None:
    """Write each row's ``text`` plus a newline to new files under ``path``. Files appear only if the job succeeds."""
    with use_append_settings(df.sparkSession):
        df.select(text).write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).text(path, lineSep="\n")
