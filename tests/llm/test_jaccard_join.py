import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from linkready.llm import jaccard_join, queries, sql
from linkready.llm.jaccard_join import JaccardJoin
from linkready.llm.shingles import (
    SKETCH_CELLS,
    TokenOrders,
    count_shared_tokens,
    build_shingle_sets,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    WHITESPACE_TOKEN_PATTERN,
    ascii_lower,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql


def shingles(text, width):
    words = re.findall(WHITESPACE_TOKEN_PATTERN, ascii_lower(text))
    return {
        tuple(words[pos : pos + width]) for pos in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_jaccard_join(rows, width, threshold):
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    edges = {
        (a, b)
        for (a, x), (b, y) in itertools.permutations(shingle_sets.items(), 2)
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    while updates := {
        a: component_ids[b] for a, b in edges if component_ids[b] < component_ids[a]
    }:
        component_ids |= updates
    return sort_rows(
        (
            doc_id,
            len(shingles(text, width)),
            component_ids.get(doc_id),
            sum(a == doc_id for a, _ in edges),
        )
        for doc_id, text in rows
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = generate_prose(
            rng, rng.randrange(3)
        ).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    frequent_text = generate_prose(rng, 90)
    shared_prefix = generate_prose(rng, 40)
    long_text = generate_prose(rng, 30_000)
    edit_chain = itertools.accumulate(
        range(12),
        lambda text, _: apply_random_edits(rng, text, 1),
        initial=generate_prose(rng, 80),
    )
    texts = [
        apply_random_edits(rng, frequent_text, rng.randrange(5)) for _ in range(70)
    ] + list(edit_chain)
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randrange(12))}" for _ in range(30)
    ]
    texts += [generate_prose(rng, rng.randint(1, 7), "a b") for _ in range(40)]
    texts += ["One  TWO", "one\ntwo ", "one\xa0two", "É", "é", "ha " * 9, "ha " * 500]
    rng.shuffle(texts)
    return with_edge_case_rows(
        [*texts, long_text, apply_random_edits(rng, long_text, 99), frequent_text]
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9, sets_per_block=8),
        JaccardJoin(),
        JaccardJoin(1, 0.4, n_orders=1),
    ],
)
def test_components_match_all_pairs_reference(spark, corpus, join):
    actual = collect_sorted_rows(join.components(make_docs_df(spark, corpus)))
    assert actual == reference_jaccard_join(corpus, join.width, join.threshold)


def test_groups_with_skew_handling_match_all_pairs_reference(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_SALT", 5)
    groups_df = JaccardJoin(3, 0.9, sets_per_block=3, min_crowd=6).groups(
        make_docs_df(spark, corpus)
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        row[:3] for row in reference_jaccard_join(corpus, 3, 0.9)
    )


def test_large_near_duplicate_cluster_is_replicated_to_few_tiles(spark, monkeypatch):
    def spy_on_forest(join, tiles_df, orders, original_forest=JaccardJoin._forest):
        tile_row_counts.append(tiles_df.count())
        return original_forest(join, tiles_df, orders)

    monkeypatch.setattr(JaccardJoin, "_forest", spy_on_forest)
    rng, tile_row_counts = random.Random(3), []
    base_text = generate_prose(rng, 200)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(2000)]
    groups_df = JaccardJoin(sets_per_block=20, min_crowd=60).groups(
        make_docs_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(groups_df, "component_id") == [(0,)] * len(texts)
    # One tile per pair of blocks would replicate each text about 100 times.
    assert sum(tile_row_counts) < 3 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [" ".join(map(str, range(n))) for n in (10, 9, 8, 10)]
    links_df, members_df = JaccardJoin(1, 0.9).links(
        make_docs_df(spark, enumerate(texts))
    )
    assert collect_sorted_rows(links_df) == [(0, 1, 0.9)]
    assert collect_sorted_rows(members_df) == [(0, 0), (1, 1), (2, 2), (3, 0)]


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (2, "A b"),
        (2, "A b"),
        (7, "c"),
        (8, None),
        (9, None),
        (None, "a b"),
    ]
    docs_df = make_docs_df(
        spark, rows, clashing=(*CONFLICTING_COLUMNS, "DOC_ID", "text")
    ).selectExpr("1 AS c1", "*")
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[1] for row in collect_sorted_rows(deduplicated_df)] == [
        2,
        7,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).collect() == []


def test_additional_token_orders_prune_more_candidate_pairs():
    rng = random.Random(2)
    shingle_sets = build_shingle_sets(
        pa.array([generate_prose(rng, 300) for _ in range(60)]), 1
    )
    orders = TokenOrders(np.zeros(SKETCH_CELLS, np.uint8), 3, Fraction(9, 10))
    prefixes_by_order = (
        [orders.prefix(tokens, order) for tokens in shingle_sets] for order in range(3)
    )
    candidate_masks = [
        np.triu(count_shared_tokens(prefixes, prefixes), 1) > 0
        for prefixes in prefixes_by_order
    ]
    assert np.logical_and.reduce(candidate_masks).sum() < candidate_masks[0].sum() / 2
    assert candidate_masks[0].sum() > 100


def test_report_matches_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = run_sql(folder, sql.load_sql("similar_documents"))
    assert_same_table(queries.similar_documents(spark, folder).toArrow(), expected)
