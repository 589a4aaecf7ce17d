import random

import pytest

from linkready.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from linkready.llm.positional_index import PositionalIndex
from linkready.scaling import joins
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    tokenize_words,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows, rows_read

ITEMS_SCHEMA = "item_id long, text string"


def reference_search(text, items, width, slop):
    words = tokenize_words(text)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item in ((item_id, tokenize_words(item)) for item_id, item in items):
        for ngram in (
            item[n : n + width] for n in range(max(len(item) - width + 1, bool(item)))
        ):
            for pos in (pos for pos, word in enumerate(words) if word == ngram[0]):
                window = iter(words[pos : pos + len(ngram) + slop])
                if all(word in window for word in ngram):
                    near_ids.add(item_id)
                if words[pos : pos + len(ngram)] == ngram:
                    exact_ids.add(item_id)
                    matched_positions.update(range(pos, pos + len(ngram)))
    id_lists = (
        sorted(map(str, ids - {None})) for ids in (exact_ids, near_ids - exact_ids)
    )
    return len(words), len(matched_positions), *id_lists, bool(matched_positions)


def test_report_matches_reference_search(spark, native_only):
    rng = random.Random(1)

    def generate_text(max_words):
        fragments = ["a ", "A,", "b-", "c\n", "d ", "É ", "é "]
        return "".join(rng.choices(fragments, k=rng.randint(3, max_words)))

    items = [(n, generate_text(9)) for n in range(5, 17)]
    items += [
        items[0],
        (5, "lone"),
        (1, None),
        (2, "?!"),
        (None, "no id"),
        (3, "never seen here"),
    ]
    texts = [generate_text(40) for _ in range(120)] + [
        "No id",
        generate_prose(rng, 50_000) + " LONE",
        "a " * 300,
    ]
    rows = with_edge_case_rows([items[1][1], *texts])
    report_df = contamination_report(
        make_docs_df(spark, rows), make_docs_df(spark, items, ITEMS_SCHEMA), 4, slop=2
    )
    assert collect_sorted_rows(native_only(report_df)) == sort_rows(
        (doc_id, *reference_search(text, items, 4, 2)) for doc_id, text in rows
    )


def test_persisted_index_returns_spans_and_gaps_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", -1)
    texts = [
        "so one two three",
        "one x two y three",
        "one x y z two three",
        "three two one",
    ]
    PositionalIndex.build(
        make_docs_df(spark, enumerate(texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.load(spark, str(tmp_path / "index"))
    leaks_df = find_leaks(
        index, make_docs_df(spark, [(7, "One, two, three!")], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        leaks_df, "doc.doc_id", "item_id", "start", "end", "n_gaps"
    ) == [
        (0, 7, 1, 4, 0),
        (1, 7, 0, 5, 2),
    ]


def test_single_phrase_search_reads_small_fraction_of_index(spark, tmp_path):
    word_expr = "IF(n % 5 = 0, 'the', 'w' || pmod(hash(id, n), 5000))"
    text_expr = (
        f"array_join(transform(sequence(1, 400), n -> {word_expr}), ' ') AS text"
    )
    docs_df = spark.range(2000, numPartitions=2).selectExpr("id AS doc_id", text_expr)
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"))
    phrase = docs_df.filter("doc_id = 7").first().text.split()[100:110]
    phrases_df = make_docs_df(
        spark, [(1, phrase)], "phrase_id long, words array<string>", ()
    )
    with rows_read(spark) as counts:
        assert collect_sorted_rows(index.search(phrases_df), "doc.doc_id", "start") == [
            (7, 100)
        ]
    assert 0 < sum(counts) < index.postings.count() / 10


def test_report_scans_postings_twice(spark, configure, executed_plans):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    rows = [(1, "a b c")]
    report_df = contamination_report(
        make_docs_df(spark, rows), make_docs_df(spark, rows, ITEMS_SCHEMA)
    )
    executed_plans.append(get_physical_plan(report_df))
    assert "".join(executed_plans).count("/postings-") == 2


def test_drops_ten_word_overlap_but_keeps_nine(spark):
    rows = enumerate(["x 2 3 4 5 6 7 8 9 10 11 x", "1 2 3 4 5 6 7 8 9 x 10", None])
    docs_df = make_docs_df(
        spark, rows, clashing=(*CONFLICTING_COLUMNS, "DOC_ID", "text")
    ).selectExpr("1 AS c1", "*")
    clean_df = drop_contaminated(
        docs_df, make_docs_df(spark, [(1, "1 2 3 4 5 6 7 8 9 10 11 12")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(docs_df)[1:]


@pytest.mark.parametrize("max_broadcast", [joins.MAX_BROADCAST_IDS, -1])
def test_drops_rows_by_text_regardless_of_id(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", max_broadcast)
    clean_rows = [
        (1, "nothing here"),
        (None, "nor here"),
        (None, None),
        (2, None),
        (3, "b"),
        (3, "b"),
    ]
    contaminated_rows = [(1, "so a b"), (None, "A, b!"), (4, "a b"), (4, "a b")]
    clean_df = drop_contaminated(
        make_docs_df(spark, clean_rows + contaminated_rows),
        make_docs_df(spark, [(1, "a b")], ITEMS_SCHEMA),
    )
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(clean_rows)


def test_handles_empty_inputs(spark):
    rows = [(1, "a b")]
    assert (
        contamination_report(
            make_docs_df(spark, []), make_docs_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    report_df = contamination_report(
        make_docs_df(spark, rows), make_docs_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(report_df) == [(1, 2, 0, [], [], False)]
