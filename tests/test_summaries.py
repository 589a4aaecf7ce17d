import math
import random
from collections import Counter
from itertools import islice

import pytest

from linkready.operators import sketches
from linkready.operators.similar_names import find_candidate_names, find_similar_names
from linkready.plans import summaries
from linkready.sources.tables import create_small_table
from tests.support import collect_sql_rows


def test_approx_distinct_people_is_within_tolerance(spark, sample_folder, tmp_path):
    estimates_df = summaries.approx_distinct_people(
        spark, sample_folder, str(tmp_path / "sketches")
    )
    exact_counts = collect_sql_rows(
        sample_folder,
        """SELECT if(grouping(sender) = 1, 'total', 'sender'), sender,
                  count(DISTINCT (complete, month, year))
           FROM $clean_rows WHERE usable GROUP BY ROLLUP (sender)""",
    )
    assert {row[:2]: row.n_people for row in estimates_df.collect()} == {
        (level, sender): pytest.approx(n, rel=0.03, abs=1)
        for level, sender, n in exact_counts
    }
    assert (
        spark.read.parquet(str(tmp_path / "sketches")).count() == len(exact_counts) - 1
    )


def test_sketches_from_separate_runs_are_mergeable_and_compact(spark):
    def build_sketch(start, end):
        name_exprs = ("'x' AS given", "'y' AS family", "string(id) AS complete")
        people_df = spark.range(start, end).selectExpr(
            "'s' AS sender", *name_exprs, "'1' month", "'2' year"
        )
        return sketches.build_identity_sketches(people_df)

    sketches_df = build_sketch(0, 300_000).union(build_sketch(200_000, 500_000))
    estimates = [
        row.n_people for row in sketches.estimate_distinct_people(sketches_df).collect()
    ]
    assert estimates == [pytest.approx(500_000, rel=0.03)] * 2
    assert max(len(row.sketch) for row in sketches_df.collect()) < 40_000


def assert_frequent_names_within_bounds(estimated_counts, exact_counts):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n >= 0.002 * total} <= set(
        estimated_counts
    )
    for name, estimate in estimated_counts.items():
        assert exact_counts[name] >= 0.001 * total
        assert abs(estimate - exact_counts[name]) <= math.ceil(0.001 * total)


def test_frequent_names_are_within_bounds_on_sample_data(spark, sample_folder):
    frequent_names = summaries.approx_frequent_names(spark, sample_folder).collect()
    for field in ("given_first_word", "family", "complete"):
        exact_counts_sql = (
            f"SELECT {field}, count(*) FROM $clean_rows WHERE {field} <> '' GROUP BY 1"
        )
        assert_frequent_names_within_bounds(
            {row.name: row.n_rows for row in frequent_names if row.field == field},
            Counter(dict(collect_sql_rows(sample_folder, exact_counts_sql))),
        )


def test_frequent_names_are_within_bounds_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    name_expr = "IF(id % 5 = 0, id % 500, IF(id % 5 = 1, id % 1005, id))"
    names_df = spark.range(500_000).selectExpr(f"string({name_expr}) AS family")
    frequent_df = sketches.find_frequent_names(names_df, ["family"]).select(
        "name", "n_rows"
    )
    assert_frequent_names_within_bounds(
        dict(frequent_df.collect()), Counter(names_df.toArrow()[0].to_pylist())
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_registry_screen_has_no_false_negatives_and_is_compact(
    spark, data_dir, tmp_path, scale
):
    folder = str(data_dir / scale)
    summary_dir = tmp_path / "summary"
    screen_results = dict(
        summaries.approx_registry_screen(spark, folder, str(summary_dir)).collect()
    )
    match_counts = dict(
        collect_sql_rows(
            folder,
            "SELECT record_id, n_candidates FROM $link_exact WHERE status <> 'incomplete'",
        )
    )
    assert screen_results.keys() == match_counts.keys()
    assert all(screen_results[record_id] for record_id, n in match_counts.items() if n)
    false_positive_flags = [
        screen_results[record_id] for record_id, n in match_counts.items() if not n
    ]
    assert sum(false_positive_flags) < 0.01 * len(false_positive_flags)

    [(n_registry,)] = collect_sql_rows(folder, "SELECT count(*) FROM registry_records")
    assert (
        sum(file.stat().st_size for file in summary_dir.iterdir())
        <= 4 * n_registry + 1024
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_similar_names_match_brute_force_comparison(spark, threshold):
    rng = random.Random(9)
    long_name = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=130))

    def generate_names():
        short_names = {
            "".join(rng.choices("abz", k=rng.randint(1, 7))) for _ in range(120)
        }
        return short_names | {long_name[: rng.randrange(20, 130)] for _ in range(15)}

    def jaccard_similarity(*name_pair):
        a, b = (
            {f" {name} "[i : i + 2] for i in range(len(name) + 1)} for name in name_pair
        )
        return len(a & b) / len(a | b)

    query_names = generate_names()
    known_names = generate_names()
    name_dfs = (
        create_small_table(spark, zip([*names, "", *names]), "name STRING")
        for names in (query_names, known_names)
    )
    all_pairs = sorted(
        (a, b, jaccard_similarity(a, b))
        for a in query_names - known_names
        for b in known_names
    )
    expected = [row for row in all_pairs if row[2] >= threshold]
    assert sorted(find_similar_names(*name_dfs, threshold).collect()) == expected


def test_candidate_count_grows_subquadratically(spark):
    rng = random.Random(6)
    syllables = [consonant + vowel for consonant in "bdgklmnrst" for vowel in "aeiou"]

    def count_candidates(n_names):
        names = (["".join(rng.choices(syllables, k=5))] for _ in range(2 * n_names))
        name_dfs = (
            create_small_table(spark, islice(names, n_names), "name STRING")
            for _ in "12"
        )
        return find_candidate_names(*name_dfs, 0.7).count()

    small_count = count_candidates(2_000)
    large_count = count_candidates(20_000)
    assert 0 < large_count < 30 * small_count and large_count < 0.0002 * 20_000**2
