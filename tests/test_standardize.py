import hashlib

import pytest
from pyspark.sql import Observation

from linkready import CLEAN_FIELDS, InputError, Standardizer
from linkready.operators.conform import union_conformed
from linkready.plans import cleaning
from tests.support import (
    get_executed_plan,
    make_nickname_lookup,
    make_people_df,
    collect_sorted_rows,
)


def test_derives_all_clean_fields_for_multi_word_name(spark, standardizer):
    people_df = make_people_df(
        spark, [('  Bob  María-Inés "Red" Q. ', "de la Peña", "07", " 1_984")]
    )
    assert standardizer.standardize(people_df).first().asDict() == {
        "record_id": 1,
        "given": "bobmariainesredq",
        "family": "delapena",
        "month": "7",
        "year": "1984",
        "complete": "bobmariainesredqdelapena",
        "given_nickname": "robert",
        "given_first_word": "bob",
        "given_middle_initial": "m",
        "given_all_but_first": "mariainesredq",
        "given_all_but_final": "bobmariainesred",
        "given_final_initial": "q",
        "given_final_word": "q",
    }


def test_missing_name_parts_and_values_become_empty_strings(spark, standardizer):
    people_df = make_people_df(
        spark, [(" Tove ", "Ng", "?", "86"), ("42", "Ng", "", ""), (None,) * 4]
    )
    assert collect_sorted_rows(standardizer.standardize(people_df)) == [
        (1, "tove", "ng", "", "", "toveng", "tove", "tove", *[""] * 5),
        (2, "", "ng", "", "", "ng", *[""] * 7),
        (3, *[""] * 12),
    ]


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_nickname_lookup_is_non_transitive_and_uses_last_entry(
    spark, folds, configure, max_broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries = [("a", "x"), ("a", "b"), ("b", "C c"), ("d", None), (None, "nobody")]
    lookup = make_nickname_lookup(
        spark, *entries, max_broadcast_rows=max_broadcast_rows
    )
    people_df = make_people_df(
        spark, [(name, "", "", "") for name in ("A", "B", "D", "", "E")]
    )
    clean_df = Standardizer(folds, lookup).standardize(people_df, ["given_nickname"])
    assert [group for _, group in collect_sorted_rows(clean_df)] == [
        "b",
        "Cc",
        "",
        "nobody",
        "e",
    ]
    assert ("BroadcastHashJoin" in get_executed_plan(clean_df)) == (
        max_broadcast_rows > 0
    )


def test_extra_columns_pass_through_regardless_of_name(spark, standardizer):
    people_df = make_people_df(spark, [("Liz", "Ng", "1", "1990")]).selectExpr(
        "*",
        "' 007 ' AS `a.b`",
        "array(1) AS `c``d e`",
        "'x' AS raw_name",
        "NULL AS name_group",
    )
    clean_df = standardizer.standardize(people_df)
    assert clean_df.columns == [
        "record_id",
        "a.b",
        "c`d e",
        "raw_name",
        "name_group",
        *CLEAN_FIELDS,
    ]
    assert clean_df.first()[:5] == (1, " 007 ", [1], "x", None)


def test_accepts_numeric_birth_fields(spark, standardizer):
    people_df = spark.sql(
        "SELECT 'A' name_first_middle, 'B' name_last, 3 mob, 1850L yob"
    )
    assert collect_sorted_rows(
        standardizer.standardize(people_df), "month", "year"
    ) == [("3", "")]


def test_error_lists_missing_columns(spark, standardizer):
    people_df = (
        make_people_df(spark, [])
        .drop("mob")
        .withColumnRenamed("name_last", "Name_Last")
    )
    with pytest.raises(InputError, match="name_last, mob"):
        standardizer.standardize(people_df)


def test_rejects_input_column_colliding_with_output_column(spark, standardizer):
    with pytest.raises(InputError, match="Year"):
        standardizer.standardize(make_people_df(spark, []).selectExpr("*", "1 AS Year"))


def test_observation_reports_processed_row_count(spark, sample_folder):
    observation = Observation()
    clean_table = cleaning.standardize_people(
        spark, sample_folder, observation
    ).toArrow()
    assert observation.get == {"rows_processed": clean_table.num_rows}


def test_standardize_avoids_shuffle_and_python_udfs(spark, sample_folder, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(cleaning.standardize_people(spark, sample_folder))
    assert "ShuffleQueryStage" not in plan and "Python" not in plan


def test_columns_are_pruned_and_filters_do_not_duplicate_expressions(
    spark, sample_folder
):
    split_df = cleaning.split_after_first_word(spark, sample_folder)
    plan = get_executed_plan(
        split_df.filter("given_first_word <> '' AND given_middle_initial <> ''")
    )
    assert "ReadSchema: struct<record_id:bigint,name_first_middle:string>" in plan
    assert plan.count("translate(") == 1


def test_union_conformed_aligns_different_schemas(spark, standardizer):
    clean_df = standardizer.standardize(
        make_people_df(spark, [("A", "B", "", "")])
    ).drop("record_id")
    union_df = union_conformed(
        clean_df.selectExpr("*", "'x' AS note"), clean_df.selectExpr("*", "'y' AS Unit")
    )
    assert union_df.columns == sorted([*CLEAN_FIELDS, "note", "Unit"])
    assert collect_sorted_rows(union_df, "note", "Unit") == [("", "y"), ("x", "")]
    with pytest.raises(InputError, match="family"):
        union_conformed(clean_df.drop("family"))
