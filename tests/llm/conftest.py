import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def native_only(monkeypatch):
    """Fail any Parquet write whose plan runs Python code or a cross or nested loop join.

    Returns the assertion helper so that tests can check other DataFrames too.
    """

    def assert_native_plan(df):
        assert not re.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return df

    def check_plan_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_native_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
    return assert_native_plan
