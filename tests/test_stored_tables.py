import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from linkready import CLEAN_FIELDS, InputError
from linkready.jobs.clean_table import CleanTable
from linkready.jobs.delivery_intake import DeliveryIntake
from linkready.jobs.person_index import PersonIndex
from linkready.operators.history import build_identity_history
from linkready.plans.catalog import get_batch_plans
from linkready.plans.dataset import Dataset
from linkready.schema import BASE_FIELDS, PERSON_REF
from linkready.sources.tables import create_small_table
from tests.support import (
    assert_same_table,
    collect_sorted_rows,
    run_sql,
    collect_sql_rows,
)


@pytest.fixture(scope="module")
def data(spark, awkward_folder):
    return Dataset(spark, awkward_folder)


@pytest.fixture(scope="module")
def changes(data):
    return data.standardizer().standardize(data["person_changes"])


@pytest.fixture
def table(spark, data, tmp_path):
    clean_table = CleanTable(spark, tmp_path, max_patches=2)
    return clean_table.create(data.clean_records(CLEAN_FIELDS, PERSON_REF))


def test_out_of_order_and_replayed_changes_match_single_merge(
    table, changes, awkward_folder
):
    expected = run_sql(awkward_folder, "FROM $merge_person_changes")
    half_day_expr = (
        "timestampdiff(HOUR, timestamp '2024-01-01 00:00:00Z', changed_at) DIV 12"
    )
    for start, end in ((9, 11), (6, 8), (3, 5), (0, 2)):
        table.patch(changes.filter(f"{half_day_expr} BETWEEN {start} AND {end}"))
    assert len(table.superseded_paths()) == 3
    assert_same_table(table.read().toArrow(), expected)
    table.merge(changes)
    assert_same_table(table.read().toArrow(), expected)


def test_failed_merge_leaves_table_unchanged(table, changes):
    rows_before = collect_sorted_rows(table.read())
    failing_df = changes.selectExpr(
        "* EXCEPT (given)", "string(raise_error(given)) AS given"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.merge(failing_df)
    assert collect_sorted_rows(table.read()) == rows_before


def test_create_fails_if_table_exists(table, data):
    with pytest.raises(InputError, match="already holds"):
        table.create(data.clean_records(CLEAN_FIELDS))


def test_regroup_updates_only_nickname_group_and_is_idempotent(table, data):
    rows_before = collect_sorted_rows(table.read().drop("given_nickname"))
    changed_df = table.regroup(data.draft_nicknames)
    assert not changed_df.isEmpty()
    assert collect_sorted_rows(table.read().drop("given_nickname")) == rows_before
    stored_rows = collect_sorted_rows(table.read(), "record_id", "given_nickname")
    assert set(collect_sorted_rows(changed_df, "record_id", "given_nickname")) < set(
        stored_rows
    )
    assert table.regroup(data.draft_nicknames).isEmpty()


@pytest.mark.parametrize("changes_per_task, n_slices", [(0, 150), (50, 12)])
def test_identity_history_is_independent_of_partitioning(
    data, changes, awkward_folder, configure, changes_per_task, n_slices
):
    configure({"spark.sql.shuffle.partitions": n_slices})
    records_df = data.clean_records(BASE_FIELDS)
    history_df = build_identity_history(
        records_df, changes.distinct(), changes_per_task
    )
    assert_same_table(
        history_df.toArrow(), run_sql(awkward_folder, "FROM $identity_history")
    )


def test_intake_ingests_each_file_exactly_once_across_restart(
    spark, data, awkward_folder, tmp_path
):
    files_df = data["csv_deliveries"]
    intake = DeliveryIntake(spark, tmp_path, data.standardizer())
    intake.run(files_df.filter("file_id < 3"))
    assert intake.records().isEmpty()
    intake.run(files_df.filter("file_id > 15"))
    committed_rows = collect_sorted_rows(intake.records())
    intake.stage(files_df)
    assert collect_sorted_rows(intake.records()) == committed_rows

    restarted_intake = DeliveryIntake(spark, tmp_path, data.standardizer())
    restarted_intake.run(files_df)
    assert restarted_intake.stage(files_df) is None
    records_sql = f"""
        SELECT file_id, record_no, sender, person_ref, {", ".join(CLEAN_FIELDS)}
        FROM $clean_delivered_records JOIN csv_deliveries USING (file_id)"""
    assert_same_table(
        restarted_intake.records().toArrow(), run_sql(awkward_folder, records_sql)
    )
    rejected_sql = "SELECT file_id, status, detail FROM $validate_delivered_files WHERE status <> 'ok'"
    assert collect_sorted_rows(
        restarted_intake.rejected().drop("sender")
    ) == collect_sql_rows(awkward_folder, rejected_sql)


def test_intake_reads_only_new_file_bodies_in_single_scan(
    spark, data, tmp_path, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    intake = DeliveryIntake(spark, tmp_path, data.standardizer())
    intake.run(data["csv_deliveries"].filter("file_id < 24"))
    executed_plans.clear()
    intake.run(data["csv_deliveries"])
    [scan] = [
        line for line in "".join(executed_plans).splitlines() if "body:binary" in line
    ]
    assert "GreaterThanOrEqual(file_id,24)" in scan and "(file_id,23)" not in scan


@pytest.mark.parametrize(
    "name",
    "link_hashed_cascade link_learned_model approx_distinct_people approx_registry_screen".split(),
)
def test_rerun_overwrites_previous_output(spark, awkward_folder, tmp_path, name):
    first_count, second_count = (
        get_batch_plans()[name](spark, awkward_folder, str(tmp_path)).count()
        for _ in "12"
    )
    assert first_count == second_count > 0


def test_person_ids_are_stable_across_merges_and_splits_and_never_reused(
    spark, tmp_path
):
    def make_clusters_df(*clusters):
        rows = [
            (record_id, min(cluster)) for cluster in clusters for record_id in cluster
        ]
        return create_small_table(spark, rows, "record_id BIGINT, cluster_id BIGINT")

    index = PersonIndex(spark, tmp_path)
    index.create(make_clusters_df([1, 2, 3], [4, 5], [6], [7], [99]))
    new_clusters_df = make_clusters_df([1], [2, 3, 10], [4], [5, 6, 7], [11])
    report = {row.record_id: row for row in index.update(new_clusters_df).collect()}
    new_person_ids = {report[1].person_id, report[11].person_id}
    assert len(new_person_ids) == 2 and min(new_person_ids) > 99
    assert {
        record_id: (row.person_id, row.outcome) for record_id, row in report.items()
    } == {
        **{record_id: (report[record_id].person_id, "fresh") for record_id in (1, 11)},
        **{2: (1, "kept"), 3: (1, "kept"), 10: (1, "added"), 4: (4, "kept")},
        **{5: (6, "moved"), 6: (6, "kept"), 7: (6, "moved"), 99: (None, "withdrawn")},
    }
    members = collect_sorted_rows(index.members())
    assert {row.outcome for row in index.update(new_clusters_df).collect()} == {"kept"}
    assert (
        collect_sorted_rows(index.members()),
        collect_sorted_rows(index.retired()),
    ) == (members, [(7, 6), (99, None)])
