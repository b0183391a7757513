"""Registry of built-in jobs: every public function in the job modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import (
    alerts,
    audits,
    bronze,
    exports,
    flows,
    gold,
    market,
    models,
    silver,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        flows,
        bronze,
        silver,
        gold,
        upkeep,
        exports,
        audits,
        market,
        alerts,
        streams,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
