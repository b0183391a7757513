import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tickloom.scaling.blocks import BLOCK_ROWS_SETTING
from tickloom.session import LOCAL_DISK_SETTINGS, get_session
from tickloom.storage import updates
from tickloom.storage.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        **LOCAL_DISK_SETTINGS,
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Split small test inputs into many blocks to mimic large production inputs.
        BLOCK_ROWS_SETTING: "200",
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.at(spark)


@pytest.fixture(scope="session")
def archive():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    previous_values = []

    def set_conf(name, value):
        previous_values.append((name, spark.conf.get(name, None)))
        spark.conf.set(name, value)

    yield set_conf
    for name, previous_value in reversed(previous_values):
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@pytest.fixture
def broadcast_sizes(monkeypatch):
    """Record the row count of each DataFrame passed to ``F.broadcast`` during a test."""
    original_broadcast, row_counts = F.broadcast, []

    def record_broadcast(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return row_counts


@pytest.fixture
def crashing(monkeypatch):
    """Return a context manager that simulates node loss on the nth call to a storage method and expects the error."""

    @contextmanager
    def inject_failure(method, call=1):
        target = updates if hasattr(updates, method) else Warehouse
        original_method = getattr(target, method)
        call_counter = count(1)

        def fail_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise ConnectionError("machine lost")
            return original_method(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="machine lost"
        ):
            patch.setattr(target, method, fail_on_nth_call)
            yield

    return inject_failure
