"""Tests for shuffle and storage volume in the person-record jobs. All names are synthetic."""

import shutil

import pyarrow.parquet as pq

from linkready.operators import people
from linkready.operators.linkage import index_registry, link_cascade
from linkready.operators.match_keys import explode_match_keys
from linkready.operators.one_to_one import link_one_to_one
from linkready.operators.similar_names import find_similar_names
from linkready.scaling.scratch import materialize
from linkready.sources.tables import create_small_table
from tests.support import make_people_df, generate_people, shuffled


def make_two_records_per_person(spark, n_people):
    columns = ("person_ref", "given", "family", "complete")
    return spark.range(2 * n_people).selectExpr(
        "id AS record_id",
        *(f"string(id % {n_people}) AS {column}" for column in columns),
        *(
            "'a' AS sender",
            "'4' AS month",
            "'1961' AS year",
            "timestamp(id) AS received_at",
        ),
    )


def test_clustering_shuffles_each_record_once_per_key(spark):
    with shuffled(spark) as metrics:
        clusters = people.assign_clusters(
            make_two_records_per_person(spark, 1000)
        ).collect()
    assert sorted(clusters) == [(n, n % 1000) for n in range(2000)]
    assert 0 < metrics["rows"] < 3.5 * 2000


def test_one_to_one_linkage_does_not_shuffle_names(spark, standardizer):
    def measure_shuffle_bytes(name_length):
        registry_df = make_people_df(
            spark, generate_people(500, name_length), "registry_id"
        )
        registry_df = standardizer.standardize(registry_df)
        records_df = registry_df.selectExpr(
            "*", "'a' AS sender", "string(registry_id) AS person_ref"
        )
        with shuffled(spark) as metrics:
            pairs = link_one_to_one(
                records_df.drop("registry_id"), registry_df
            ).collect()
        assert sorted(pairs) == sorted(("a", str(n), n, 1) for n in range(1, 501))
        return metrics["bytes"]

    assert measure_shuffle_bytes(100) < 1.2 * measure_shuffle_bytes(8)


def test_cascade_linkage_does_not_shuffle_names(spark, standardizer):
    def measure_shuffle_bytes(name_length):
        clean_df = standardizer.standardize(
            make_people_df(spark, generate_people(500, name_length))
        )
        keys_df = explode_match_keys(clean_df, ["record_id"])
        index_df = index_registry(
            keys_df.withColumnRenamed("record_id", "registry_id"), ["token"]
        )
        index_df = materialize(index_df, "index")
        with shuffled(spark) as metrics:
            links = link_cascade(keys_df, index_df).collect()
        assert sorted(links) == [(n, "linked", n, 1) for n in range(1, 501)]
        return metrics["bytes"]

    assert measure_shuffle_bytes(100) < 1.2 * measure_shuffle_bytes(8)


def test_signatures_are_not_duplicated_per_candidate_length(spark):
    names = [row[:1] for row in generate_people(2000, 13)]
    known_names = [
        row[1:2] for length in range(9, 20) for row in generate_people(3, length)
    ]
    known_names.append((names[0][0] + "a",))
    with shuffled(spark) as metrics:
        dfs = (
            create_small_table(spark, rows, "name STRING")
            for rows in (names, known_names)
        )
        assert [row[:2] for row in find_similar_names(*dfs).collect()] == [
            names[0] + known_names[-1]
        ]
    assert 0 < metrics["rows"] < 60 * len(names)


def test_master_records_shuffle_small_clusters_once_despite_skew(spark):
    regular_df = make_two_records_per_person(spark, 1000).selectExpr(
        "*", "bigint(person_ref) AS cluster_id"
    )
    skewed_df = make_two_records_per_person(spark, 1).selectExpr(
        "*", "explode(array_repeat(-1L, 20000))"
    )
    with shuffled(spark) as metrics:
        master_records = people.build_master_records(
            regular_df.union(skewed_df)
        ).collect()
    expected = [(n, str(n), str(n), "4", "1961", f"{n}{n}", 2) for n in range(1000)]
    assert sorted(master_records) == [
        (-1, "0", "0", "4", "1961", "00", 40_000),
        *expected,
    ]
    assert 0 < metrics["rows"] < 1.5 * 2000
