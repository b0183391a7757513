"""Replay archived data through the streaming jobs, for backfills or for testing without a live feed."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.messages import remove_suffix
from tickloom.functions.times import to_epoch_micros
from tickloom.session import WRITE_SETTINGS, default_settings
from tickloom.sinks.files import append_text_files
from tickloom.sources.files import KEEP_OLD_FILES
from tickloom.storage.scratch import create_scratch_folder

DELIVERIES = 3


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write one file per archived ``body`` to a landing directory.

    Executors generate new file names, so names in the data are never used as paths. A trailing newline
    is added if missing.
    """
    append_text_files(
        files, remove_suffix(F.col("body"), "\n"), landing_dir, rows_per_file=1
    )


class Replay:
    """Replays archived rows as a stream, one batch at a time in arrival order.

    Rows are split into batches at the ``cuts`` timestamps, or otherwise into ``num_batches`` of roughly equal size.
    Each iteration releases one batch; after each, run a job to completion on ``stream`` or on the directories that
    match ``pattern``. Exiting the ``with`` block deletes the staged copy of the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_column: str,
        num_batches: int = DELIVERIES,
        cuts: Sequence[datetime] | None = None,
    ):
        spark = rows.sparkSession
        arrival_micros = F.unix_micros(arrival_column)
        if cuts is not None:
            bounds = [to_epoch_micros(cutoff) for cutoff in cuts]
        else:
            quantiles = [batch_id / num_batches for batch_id in range(num_batches)]
            bounds = (
                rows.agg(F.percentile_approx(arrival_micros, quantiles, 100)).first()[0]
                or []
            )[1:]
        self._count = len(bounds) + 1
        self._nothing = rows.limit(0)
        self._folder = create_scratch_folder(spark, "replay")
        self._waiting, self._released = (
            self._folder.path / "waiting",
            (self._folder.path / "released").make_folder(),
        )
        batch_id = sum(
            ((arrival_micros >= bound).cast("int") for bound in bounds), F.lit(0)
        )
        with default_settings(spark, WRITE_SETTINGS):
            rows.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
                str(self._waiting)
            )
        self.pattern = f"{self._released}/*"
        self.stream = (
            spark.readStream.schema(rows.schema)
            .options(**KEEP_OLD_FILES)
            .parquet(self.pattern)
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def __iter__(self) -> Iterator[int]:
        for batch_id in range(self._count):
            self.release(batch_id)
            yield batch_id

    def release(self, batch_id: int) -> None:
        """Make a batch (zero-indexed) visible to the stream. An empty batch still triggers a micro-batch."""
        staged_path = self._waiting / f"delivery={batch_id}"
        released_path = self._released / str(batch_id)
        if staged_path.exists():
            staged_path.rename(released_path)
        else:
            self._nothing.write.parquet(str(released_path))
