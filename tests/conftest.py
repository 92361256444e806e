"""Shared fixtures for the Spark session, sample data directories and query plans."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from runledger import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Prevent workers from importing the package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # An unusual offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Workers also inherit the JVM's PYTHONPATH, so remove the package from it before startup.
    python_paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    worker_paths = [
        path for path in python_paths if not Path(path, "runledger").is_dir()
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv("PYTHONPATH", os.pathsep.join(worker_paths))
        session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_dir(os.environ.get("TEST_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch):
    """Record the target and physical plan of every ``parquet`` or ``insertInto`` write in a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, target):
            plans.append(
                (target, writer._df._jdf.queryExecution().executedPlan().toString())
            )
            write(writer, target)

        return wrapper

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session with automatic broadcast joins disabled, to plan as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session
