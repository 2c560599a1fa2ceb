import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from pagetide import build_session, prepare_session
from pagetide.operators.keyed import MIN_SALTED_BYTES_SETTING
from pagetide.operators.ordered import MIN_SPAN_ROWS_SETTING
from pagetide.sources.files import Folder
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("pagetide tests", "local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def splitting_spark(spark):
    """Return a session that forces large-input code paths: group splitting, salting and no automatic broadcasts."""
    session = prepare_session(spark.newSession())
    session.conf.set(MIN_SPAN_ROWS_SETTING, "2")
    session.conf.set(MIN_SALTED_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def source(tmp_path):
    """Return a function that writes source tables and returns their folder. Later calls append a file per table."""
    return lambda **tables: write_tables(tmp_path / "source", **tables)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def reads(spark, monkeypatch):
    """Record the input files of every action that returns rows or a count to the driver. Writes are excluded."""
    dataframe_cls = type(spark.range(0))
    input_files = []

    def spy_on(action):
        def wrapper(df):
            input_files.append(df.inputFiles())
            return action(df)

        return wrapper

    for name in ("collect", "count", "toArrow"):
        monkeypatch.setattr(dataframe_cls, name, spy_on(getattr(dataframe_cls, name)))
    return input_files


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def stopping_at(monkeypatch):
    """``with stopping_at(n):`` injects a crash just before the n-th commit and expects the block to raise it."""

    @contextmanager
    def crash_before_commit(commit_no):
        commit_counter = itertools.count(1)
        original_publish = Folder.publish_text

        def publish_or_crash(*args):
            if next(commit_counter) == commit_no:
                raise SimulatedCrash("stopped for the test")
            original_publish(*args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Folder, "publish_text", publish_or_crash)
            yield

    return crash_before_commit
