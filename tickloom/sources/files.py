"""Read JSON Lines tick files as text, preserving malformed lines and fields outside the schema.

Directories are read recursively, compressed files are decompressed, large files are split, and a BOM is skipped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tickloom.functions.messages import is_message_line, remove_suffix
from tickloom.functions.times import SECOND

# By default Spark skips files a week older than the newest one, which would lose late uploads.
KEEP_OLD_FILES = {"maxFileAge": "36500d"}

FILES_PER_BATCH = 100_000


def stream_lines(
    spark: SparkSession,
    path: str,
    files_per_batch: int | None = None,
    max_file_age: timedelta | None = None,
) -> DataFrame:
    """Stream the non-blank lines of files arriving under ``path`` as ``(modified_time, line)``.

    Spark tracks the name of every file it has processed. ``max_file_age`` bounds that state, at the cost of
    skipping files that arrive more than that much older than the newest file.
    """
    age_options = (
        {"maxFileAge": f"{max_file_age // SECOND}s"} if max_file_age else KEEP_OLD_FILES
    )
    return _load_lines(
        spark.readStream.options(
            **age_options, maxFilesPerTrigger=files_per_batch or FILES_PER_BATCH
        ),
        path,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank lines of the files currently under ``path`` as ``(modified_time, line)``."""
    return _load_lines(spark.read, path)


def explode_body_lines(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode each file's ``body`` into one row per non-blank ``line``. Empty files, if kept, yield one null line."""
    lines = F.filter(F.split("body", "\n"), is_message_line)
    explode = F.explode_outer if keep_empty_files else F.explode
    return _strip_carriage_returns(
        files.withColumn("line", explode(lines)).drop("body")
    )


def _load_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    modified = F.col("_metadata.file_modification_time").alias("modified_time")
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        modified, F.col("value").alias("line")
    )
    return _strip_carriage_returns(lines.filter(is_message_line(F.col("line"))))


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", remove_suffix(F.col("line"), "\r"))
