import pytest
from pyspark.errors import SparkRuntimeException

from linkready.llm.stages import resume_stages
from linkready.schema import InputError
from linkready.sources.tables import store


@pytest.fixture
def run(spark, tmp_path):
    input_df = store(spark.range(6), tmp_path / "input")

    def run_stages(**stages):
        return resume_stages(
            input_df, stages, tmp_path / "output", [tmp_path / "input"]
        )

    return run_stages


def odd(rows):
    return rows.filter("id % 2 = 1")


def squared(rows):
    return rows.selectExpr("id * id AS id")


def breaking(rows):
    return rows.selectExpr("IF(id = 5, raise_error('stopped'), id) AS id")


def not_again(rows):
    pytest.fail("a finished stage was run again")


def test_failed_run_resumes_after_last_completed_stage(spark, run):
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run(odd=odd, squared=breaking)
    paths = run(odd=not_again, squared=squared)
    assert {
        name: sorted(spark.read.parquet(path).collect()) for name, path in paths.items()
    } == {
        "odd": [(1,), (3,), (5,)],
        "squared": [(1,), (9,), (25,)],
    }
    assert run(odd=not_again, squared=not_again) == paths


def test_resume_raises_when_stages_or_input_change(spark, run, tmp_path):
    run(odd=odd)
    with pytest.raises(InputError, match="left alone"):
        run(squared=squared)
    spark.range(7, 8).write.parquet(str(tmp_path / "input"), mode="append")
    with pytest.raises(InputError, match="left alone"):
        run(odd=odd)
