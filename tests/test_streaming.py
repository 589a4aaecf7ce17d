"""Test the streaming jobs, including restart and replay of the last micro-batch after a simulated crash."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linkready import CLEAN_FIELDS, InputError, streaming
from linkready.operators.match_keys import KEY_FIELDS, explode_match_keys
from linkready.plans.dataset import Dataset
from linkready.scaling.scratch import materialize
from linkready.schema import PERSON_REF
from tests.support import (
    assert_same_table,
    make_people_df,
    collect_sorted_rows,
    rows_read,
    run_sql,
    collect_sql_rows,
)


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture
def feed(spark, data, awkward_folder, tmp_path):
    """Return a helper that streams a table's rows to a job in random order, split across three files.

    A crash is simulated after the second file by deleting its checkpoint commit, forcing a replay.
    """

    def run_with_replay(job, table_name):
        source_table = pq.read_table(f"{awkward_folder}/{table_name}.parquet")
        row_indices = random.Random(10).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream_df = streaming.read_arrivals(
            spark, input_dir, data[table_name].schema, files_per_batch=1
        )

        for file_index in (0, 1):
            pq.write_table(
                source_table.take(row_indices[file_index::3]),
                input_dir / f"{file_index}.parquet",
            )
        counts_before = job.catch_up(stream_df)
        for filename in ("1", ".1.crc"):
            Path(job.folder, "progress", "commits", filename).unlink(missing_ok=True)
        pq.write_table(source_table.take(row_indices[2::3]), input_dir / "2.parquet")
        counts_after = job.catch_up(stream_df)

        assert (list(counts_before), list(counts_after)) == ([0, 1], [1, 2])
        assert (
            counts_before[0] + counts_before[1] + counts_after[2]
            == source_table.num_rows
        )
        return job.read()

    return run_with_replay


def test_standardized_stream_matches_batch_job(
    spark, data, feed, awkward_folder, tmp_path
):
    job = streaming.StandardizePeople(spark, tmp_path, data.standardizer())
    actual = feed(job, "person_records").toArrow()
    assert_same_table(actual, run_sql(awkward_folder, "FROM $standardize_people"))


def test_stream_fails_to_start_without_required_column(spark, data, tmp_path):
    stream_df = streaming.read_arrivals(
        spark, tmp_path, data["person_records"].drop("yob").schema
    )
    with pytest.raises(InputError, match="yob"):
        streaming.StandardizePeople(spark, tmp_path / "job", data.standardizer()).start(
            stream_df
        )
    assert not spark.streams.active


def test_rejects_files_missing_declared_raw_field(spark, data, tmp_path):
    data["person_records"].drop("mob").write.parquet(str(tmp_path / "inbox"))
    with pytest.raises(InputError, match="mob"):
        streaming.read_arrivals(spark, tmp_path / "inbox", streaming.RECORDS_SCHEMA)


def test_stream_deduplicates_by_identity(spark, data, feed, awkward_folder, tmp_path):
    deduplicated_df = feed(
        streaming.DistinctPeople(spark, tmp_path, data.standardizer()), "person_records"
    )
    usable_records = (
        "SELECT complete, month, year, record_id FROM $clean_records WHERE usable"
    )
    usable_records = set(collect_sql_rows(awkward_folder, usable_records))
    assert set(collect_sorted_rows(deduplicated_df)) < usable_records
    assert sorted(row[:3] for row in deduplicated_df.collect()) == sorted(
        {row[:3] for row in usable_records}
    )


def test_out_of_order_changes_match_batch_merge(
    spark, data, feed, awkward_folder, tmp_path
):
    job = streaming.ApplyChanges(spark, tmp_path, data.standardizer())
    job.table.create(data.clean_records(CLEAN_FIELDS, PERSON_REF))
    actual = feed(job, "person_changes").toArrow()
    assert_same_table(actual, run_sql(awkward_folder, "FROM $merge_person_changes"))


def test_each_record_is_linked_or_queued_exactly_once(
    spark, data, feed, awkward_folder, tmp_path
):
    job = streaming.LinkToRegistry(
        spark, tmp_path, data.standardizer(), data["registry_records"]
    )
    actual = feed(job, "person_records").drop("status").toArrow()
    assert_same_table(actual, run_sql(awkward_folder, "FROM $link_hashed_cascade"))
    assert {row.status for row in job.crosswalk().collect()} == {"linked"}
    queued_outcomes = {
        (row.status, row.registry_id) for row in job.review_queue().collect()
    }
    assert queued_outcomes == {
        ("ambiguous", None),
        ("unmatched", None),
        ("incomplete", None),
    }


def test_restarted_job_assigns_statuses_from_persisted_index(
    spark, standardizer, tmp_path
):
    ann = ("Ann", "Lee", "1", "1970")
    bo = ("Bo", "Ng", "2", "1980")
    registry_df = make_people_df(spark, [ann, bo, bo], "registry_id")
    streaming.LinkToRegistry(spark, tmp_path, standardizer, registry_df).index_registry(
        1
    )
    job = streaming.LinkToRegistry(spark, tmp_path, standardizer, registry_df.limit(0))

    records_df = make_people_df(
        spark, [ann, bo, ("Cy", "Ng", "2", "1980"), ("Bo", "Ng", "2", "")]
    )
    records_df.write.parquet(str(tmp_path / "inbox"))
    job.catch_up(streaming.read_arrivals(spark, tmp_path / "inbox", records_df.schema))
    assert collect_sorted_rows(job.read()) == [
        (1, "linked", 1, 1),
        (2, "ambiguous", None, None),
        (3, "unmatched", None, None),
        (4, "incomplete", None, None),
    ]
    entries_df = job.index_entries(spark.sql("SELECT 'full|annlee|1|1970' AS token"))
    assert entries_df.count() == len(entries_df.inputFiles()) == 1
    assert len(list(tmp_path.glob("index/*/*/*.parquet"))) > 1


def test_small_batch_reads_at_most_two_index_pages_per_key(
    spark, standardizer, tmp_path
):
    last_name_expr = "translate(string(id), '0123456789', 'bcdfghjklm') AS name_last"
    registry_df = spark.range(40_000).selectExpr(
        "id AS registry_id",
        "'Ann Jo' AS name_first_middle",
        last_name_expr,
        "'1' AS mob",
        "'1970' AS yob",
    )
    job = streaming.LinkToRegistry(spark, tmp_path, standardizer, registry_df)
    job.index_registry(15_000)
    batch_df = standardizer.standardize(
        registry_df.filter("registry_id % 800 = 0"), KEY_FIELDS
    )
    keys_df = materialize(explode_match_keys(batch_df, ["registry_id"]), "keys")

    entries_df = job.index_entries(keys_df)
    with rows_read(spark) as read_counts:
        matched_rows = collect_sorted_rows(entries_df, "token", "registry_id")
    assert matched_rows == collect_sorted_rows(keys_df, "token", "registry_id")
    assert 250 <= sum(read_counts) <= 250 * 2 * streaming.jobs.ENTRIES_PER_PAGE
