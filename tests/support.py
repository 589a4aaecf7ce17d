"""Helpers for building small inputs and comparing results. All names in the tests are synthetic."""

import csv
import io
import math
import random
import string
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from linkready import NicknameLookup
from linkready.plans import sql
from linkready.session import default_settings
from linkready.sources.tables import create_small_table

RAW_SCHEMA = "name_first_middle STRING, name_last STRING, mob STRING, yob STRING"


def make_people_df(spark, rows, id_column="record_id"):
    """Build a DataFrame of the four raw fields with sequential IDs starting at 1."""
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows, start=1)]
    return create_small_table(spark, rows_with_ids, f"{id_column} BIGINT, {RAW_SCHEMA}")


def make_nickname_lookup(spark, *entries, **options):
    rows = [(line_no, *entry) for line_no, entry in enumerate(entries)]
    schema = "line_no BIGINT, raw_name STRING, name_group STRING"
    return NicknameLookup(create_small_table(spark, rows, schema), **options)


def apply_column_function(spark, function, values, data_type="STRING"):
    """Evaluate a column function on the executors and return the results in input order."""
    df = create_small_table(
        spark, enumerate(values), f"n INT, value {data_type}"
    ).repartition(2)
    results = dict(df.select("n", function(df["value"])).collect())
    return [results[n] for n in range(len(values))]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def rows_read(spark):
    """Yield a list that is filled on exit with the input row count of each stage in the block."""
    sc, counts = spark.sparkContext, []
    tracker = sc.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    yield counts
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    for stage in {stage for job in jobs for stage in job.stageIds}:
        counts.append(sc._jsc.sc().statusStore().lastStageAttempt(stage).inputRecords())


@contextmanager
def shuffled(spark):
    """Measure the block's shuffle write `rows` and `bytes` with auto-broadcast joins disabled."""
    sc = spark.sparkContext
    metrics = {"rows": 0, "bytes": 0}
    tracker = sc.statusTracker()
    prior_job_ids = set(tracker.getJobIdsForGroup())
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield metrics
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - prior_job_ids)
    # Spark evicts skipped stages from the status store first, and they write no shuffle data.
    for stage in filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    ):
        attempt = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        metrics["rows"] += attempt.shuffleWriteRecords()
        metrics["bytes"] += attempt.shuffleWriteBytes()


def generate_people(n_rows: int, name_length: int) -> list[tuple]:
    """Generate raw rows with random fixed-length names and the same birth month and year."""
    rng = random.Random(name_length)
    names = (
        "".join(rng.choices(string.ascii_lowercase, k=name_length))
        for _ in range(2 * n_rows)
    )
    return [(given, family, "4", "1961") for given, family in zip(names, names)]


def parse_csv(body: bytes) -> list[list[str]]:
    """Parse CSV bytes into a header and records using the standard library."""
    rows = list(csv.reader(io.TextIOWrapper(io.BytesIO(body), encoding="utf-8-sig")))
    header = rows[0] if rows and rows[0] else [""]
    return [header, *(row for row in rows[1:] if row)]


def read_part_files(folder) -> list[bytes]:
    """Return the contents of the non-empty Spark part files in a folder."""
    return [
        body
        for file in sorted(Path(folder).glob("part-*"))
        if (body := file.read_bytes())
    ]


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query on a folder's Parquet tables, expanding `$name` to a stored query."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql.expand_includes(query)).to_arrow_table()


def collect_sql_rows(folder: str, query: str) -> list[tuple]:
    return sorted(
        (tuple(row.values()) for row in run_sql(folder, query).to_pylist()), key=repr
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point errors."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _normalize_type(arrow_type: pa.DataType) -> str:
    return (
        str(arrow_type).removeprefix("large_").removesuffix("_view").partition("[")[0]
    )


def _sort_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [
            str(value.timestamp()) if isinstance(value, datetime) else value
            for value in column
        ]
        for column in table.to_pydict().values()
    )
    return sorted(
        zip(*columns),
        key=lambda row: repr([v for v in row if not isinstance(v, float)]),
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
