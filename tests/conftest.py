import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from linkready import FoldTable, Standardizer
from linkready.session import session_builder
from tests import awkward_tables
from tests.support import make_nickname_lookup, get_physical_plan

LOW_OVERHEAD_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("linkready-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=LOW_OVERHEAD_SETTINGS)
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def folds() -> FoldTable:
    return FoldTable.latin()


@pytest.fixture(scope="session")
def standardizer(spark, folds) -> Standardizer:
    lookup = make_nickname_lookup(
        spark, ("bob", "robert"), ("rob", "robert"), ("liz", "elizabeth")
    )
    return Standardizer(folds, lookup)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def executed_plans(monkeypatch):
    """Capture the physical plan of every Parquet and text write during a test."""
    plans = []
    for sink in ("parquet", "text"):

        def capture_plan_and_write(
            writer, *args, original_write=getattr(DataFrameWriter, sink), **kwargs
        ):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, sink, capture_plan_and_write)
    return plans
