import itertools
import random
import string

import pytest

from linkready.operators import linkage
from linkready.operators.match_keys import KEY_FIELDS
from linkready.operators.one_to_one import link_one_to_one
from linkready.operators.scored_linkage import link_by_rarity, generate_candidate_pairs
from linkready.operators.typo_linkage import link_one_typo
from linkready.sources.tables import create_small_table
from tests.support import RAW_SCHEMA, make_people_df


@pytest.fixture
def clean_sides(spark, standardizer):
    def build(records, registry):
        return (
            standardizer.standardize(make_people_df(spark, records)),
            standardizer.standardize(make_people_df(spark, registry, "registry_id")),
        )

    return build


def generate_single_edits(name, alphabet):
    splits = [(name[:n], name[n:]) for n in range(len(name) + 1)]
    edits = {head + tail[1:] for head, tail in splits}
    edits |= {head + tail[1::-1] + tail[2:] for head, tail in splits}
    edits |= {
        head + c + tail[skip:]
        for head, tail in splits
        for c in alphabet
        for skip in (0, 1)
    }
    return edits - {name}


def test_typo_linkage_matches_names_exactly_one_edit_away(clean_sides):
    rng = random.Random(6)
    names = [
        "".join(name)
        for n in range(2, 7)
        for name in itertools.product("abc", repeat=n)
    ]
    registry_names = rng.choices(names, k=250)
    for length in (20, 63, 64, 65, 400):
        registry_names.append("".join(rng.choices("abc", k=length)))
        variants = rng.sample(
            sorted(generate_single_edits(registry_names[-1], "abc")), 40
        )
        names += variants + [
            rng.choice(sorted(generate_single_edits(name, "abc"))) for name in variants
        ]

    expected = []
    for record_id, name in enumerate(names, start=1):
        edits = generate_single_edits(name, "abc")
        ids = [
            i
            for i, candidate in enumerate(registry_names, start=1)
            if candidate in edits
        ]
        if ids and name not in registry_names:
            expected.append((record_id, min(ids), len(ids)))
    inputs = (
        [(name[0], name[1:], "1", "1970") for name in side]
        for side in (names, registry_names)
    )
    assert sorted(link_one_typo(*clean_sides(*inputs)).collect()) == expected


def test_typo_linkage_matches_edit_at_end_of_long_name(clean_sides):
    given = string.ascii_lowercase * 800
    dfs = clean_sides([(given, "Ng", "1", "1970")], [(given, "Gn", "1", "1970")])
    assert link_one_typo(*dfs).collect() == [(1, 1, 1)]


def test_match_on_stronger_key_resolves_tie_on_weaker_key(spark, standardizer):
    records = [
        ("s", "exact", "Bob Al", "Ng", "1", "1970"),
        ("s", "initial", "Bob A", "Ng", "1", "1970"),
        ("s", "first", "Bob", "Ng", "1", "1970"),
        ("s", "nickname", "Robert", "Ng", "1", "1970"),
        ("s", "no month", "Bob Al", "Ng", "", "1970"),
        ("other", "tied", "Bob", "Ng", "1", "1970"),
    ]
    registry = [
        (given, "Ng", "1", "1970") for given in ("Bob Al", "Bob Abe", "Bob Cy", "Rob")
    ]
    registry.append(("Bob Al", "Ng", "2", "1970"))
    links_df = link_one_to_one(
        standardizer.standardize(
            create_small_table(
                spark, records, f"sender STRING, person_ref STRING, {RAW_SCHEMA}"
            )
        ),
        standardizer.standardize(make_people_df(spark, registry, "registry_id")),
    )
    assert sorted(links_df.collect(), key=lambda link: link.key_no) == [
        ("s", ref, i, i) for i, (_, ref, *_) in enumerate(records[:5], start=1)
    ]


def test_skewed_name_does_not_cause_cartesian_product(spark, standardizer):
    n = 30_000
    middle_expr = f"translate(string(id), '{string.digits}', 'abcdefghij')"
    raw_exprs = (
        f"'Bob ' || {middle_expr} name_first_middle",
        "'Ng' name_last",
        "1 mob",
        "1970 yob",
    )
    records_df, registry_df = (
        standardizer.standardize(
            spark.range(n).selectExpr(f"id AS {id_column}", *raw_exprs)
        )
        for id_column in ("record_id", "registry_id")
    )
    assert (
        generate_candidate_pairs(
            records_df.select("record_id", *KEY_FIELDS), registry_df
        ).count()
        <= 11 * n
    )
    for link_fn in (link_by_rarity, linkage.link_name_splits):
        matched_df = link_fn(records_df, registry_df).filter(
            f"registry_id = record_id AND n_candidates = {n}"
        )
        assert matched_df.count() == n
    sender_records_df = records_df.selectExpr(
        "*", "'s' AS sender", "string(record_id) AS person_ref"
    )
    assert link_one_to_one(sender_records_df, registry_df).count() == n
