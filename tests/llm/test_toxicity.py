"""Test toxicity scoring. All insults and threats here are synthetic test data."""

import random
import re

import pytest
from pyspark.errors import AnalysisException

from linkready.llm import queries
from linkready.llm.toxic_grammar import CUE_WORDS
from linkready.llm.toxicity import ToxicityModel
from linkready.sources.tables import read_table, create_small_table
from tests.llm.support import (
    make_docs_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
ROLE_WORDS = (
    "insult",
    "boost",
    "harm",
    "intent",
    "target",
    "negation",
    "report",
    "quote",
)


@pytest.fixture(scope="module")
def built_in(spark):
    return ToxicityModel.train(
        make_docs_df(spark, []), make_docs_df(spark, [], LABELS_SCHEMA)
    )


def weigh_by_hand(clause):
    """Compute the reference weight of a clause of role names, using a lookback window at each word."""
    words = clause.replace(",", " pause" * 4 + " ").split()
    total = 0

    def preceding_words(pos):
        return words[max(pos - 4, 0) : pos]

    def intent_multiplier(pos):
        return 1.5 if "intent" in preceding_words(pos) else 1

    for pos, word in enumerate(words):
        untargeted_harm_positions = [
            harm_pos
            for harm_pos in range(max(pos - 4, 0), pos)
            if words[harm_pos] == "harm"
            and "target" not in preceding_words(harm_pos) + words[harm_pos:pos]
        ]
        if word == "insult":
            weight = (1.5 if preceding_words(pos)[-1:] == ["boost"] else 1) * (
                1 + ("target" in preceding_words(pos))
            )
        elif word == "harm" and "target" in preceding_words(pos):
            weight = 2 * intent_multiplier(pos)
        elif word == "target" and untargeted_harm_positions:
            weight = 2 * intent_multiplier(untargeted_harm_positions[-1])
        else:
            continue
        segments = " ".join(words[:pos]).split("quote")
        is_reported = len(segments) % 2 == 0 or "report" in segments[-1]
        total += (
            weight
            * (0.05 if "negation" in preceding_words(pos) else 1)
            * (0.15 if is_reported else 1)
        )
    return total


def test_composed_transducer_matches_reference_implementation(spark, native_only):
    rng = random.Random(1)
    tokens = [*ROLE_WORDS, "insult", "harm", "target", ",", ".", *["other"] * 9]
    texts = [" ".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(400)]
    rows = with_edge_case_rows(
        ["target insult", *texts, generate_prose(rng, 50_000) + " harm target" * 500]
    )
    lexicon = [(role, role, 1.0) for role in ROLE_WORDS]
    model = ToxicityModel(
        create_small_table(spark, lexicon, "word string, role string, strength double")
    )

    scored_rows = native_only(model.score(make_docs_df(spark, rows))).collect()
    assert sort_rows(
        (doc_id, count, round(weight, 6)) for doc_id, _, count, weight in scored_rows
    ) == sort_rows(
        (doc_id, sum(map(bool, weights)), round(float(sum(weights)), 6))
        for doc_id, text in rows
        for weights in [list(map(weigh_by_hand, re.split("[.\n]", text or "")))]
    )
    assert all(0 < row.score <= 1 for row in scored_rows)


def test_score_depends_on_clause_context(spark, built_in):
    toxic_texts = [
        "You are a total IDIOT!",
        "I'll kill you.",
        "No, you moron",
        "Je vais te tuer",
    ]
    toxic_texts += ['She said "stop." You idiot.']
    benign_texts = [
        "You aren't an idiot.",
        "I will never hurt you",
        "Kill the process.",
        "",
        None,
    ]
    benign_texts += [
        "He called her an idiot.",
        "“You moron” is an insult",
        "Du bist kein Trottel",
    ]
    scored_rows = built_in.score(
        make_docs_df(spark, enumerate(toxic_texts + benign_texts))
    ).collect()
    assert {row.doc_id for row in scored_rows if row.score >= 0.3} == set(
        range(len(toxic_texts))
    )


def test_matched_clauses_are_listed_for_review(spark, built_in):
    docs_df = make_docs_df(spark, [(7, "Fine day. You Idiot! Thank you.")])
    assert collect_sorted_rows(built_in.clauses(docs_df)) == [(7, 1, "You Idiot", 1.5)]
    assert built_in.score(make_docs_df(spark, [])).collect() == []


def test_saved_model_reproduces_scores_and_is_not_overwritten(
    spark, built_in, tmp_path
):
    model = ToxicityModel(built_in.lexicon, (-1 / 3, 2.5, 0.1))
    model.save(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        built_in.save(tmp_path)
    docs_df = make_docs_df(spark, enumerate(["You idiot", "Fine day", None]))
    assert collect_sorted_rows(
        ToxicityModel.load(spark, tmp_path).score(docs_df)
    ) == collect_sorted_rows(model.score(docs_df))


def test_every_built_in_word_has_one_role():
    words = " ".join(CUE_WORDS.values()).split()
    assert len(words) == len(set(words))


def test_training_learns_new_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(2)
    texts = [
        f"{generate_prose(rng, 60)} {'zorblat' if n % 10 == 0 else 'jerk'}"
        for n in range(200)
    ]
    duplicate_text = f"{generate_prose(rng, 300)} zorblat teapot"
    docs_df = make_docs_df(
        spark, enumerate(texts + [f"{duplicate_text} {n % 3}" for n in range(100)])
    )
    labels = [(n, int(n % 10 == 0 or n >= 200)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (10, 1)]
    model = ToxicityModel.train(docs_df, make_docs_df(spark, labels, LABELS_SCHEMA))

    strengths = dict(collect_sorted_rows(model.lexicon, "word", "strength"))
    assert (
        strengths["zorblat"] > 0.8
        and strengths["jerk"] < 0.05
        and "teapot" not in strengths
    )
    unseen_df = make_docs_df(spark, enumerate(["you zorblat", "you are not a zorblat"]))
    assert [
        score >= 0.3 for _, score, *_ in collect_sorted_rows(model.score(unseen_df))
    ] == [True, False]


def test_report_meets_precision_and_recall_targets_on_holdout(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    report_df = queries.document_toxicity(spark, dataset_dir).filter("held_out")
    labelled_df = report_df.join(read_table(spark, dataset_dir, "labels"), "doc_id")
    outcomes = collect_sorted_rows(labelled_df, "predicted", "toxic")
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) > 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) > 0.9
