import random
import re

import pytest

from linkready.operators.rewriting import Rewriter
from linkready.scaling import joins
from linkready.sources.tables import create_small_table
from tests.spelling_by_hand import reference_rewrite
from tests.support import get_physical_plan, collect_sorted_rows

RULES_SCHEMA = (
    "letters STRING, word_end BOOLEAN, ascii_text STRING, tier INT, rule_no BIGINT"
)
TEXTS_SCHEMA = "word INT, `a.b` STRING, text STRING, letters STRING"


def make_rewriter(spark, rules):
    rows = [(*rule, replacement, 0, 0) for rule, replacement in rules.items()]
    return Rewriter.of(create_small_table(spark, rows, RULES_SCHEMA))


@pytest.mark.parametrize("max_bytes", [joins.MAX_BROADCAST_BYTES, -1])
def test_overlapping_rules_match_reference_implementation(
    spark, configure, monkeypatch, max_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(1)
    letters = "αβ\U00020010\u0301"
    rules = {
        (
            "".join(rng.choices(letters, k=rng.randint(1, 4))),
            rng.random() < 0.4,
        ): f"<{n}>"
        * (n % 3)
        for n in range(40)
    }
    # Generate deliberately malformed input strings.
    alphabet = letters * 4 + "γx -\n🙂\u200d"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(400)]
    texts += [None, "plain", "αβ" * 3000, "αβ α-" * 2000] + ["βαα β"] * 200
    rows = [(n % 7, text, rng.choice(texts), text) for n, text in enumerate(texts)]

    input_df = create_small_table(spark, rows, TEXTS_SCHEMA)
    rewritten_df = make_rewriter(spark, rules).rewrite_columns(
        input_df, ["a.b", "text"]
    )
    assert rewritten_df.columns == input_df.columns
    assert ("Broadcast" in get_physical_plan(rewritten_df)) == (max_bytes > 0)
    expected = [
        (n, a and reference_rewrite(a, rules), b and reference_rewrite(b, rules), c)
        for n, a, b, c in rows
    ]
    assert collect_sorted_rows(rewritten_df) == sorted(expected, key=repr)


def test_skips_match_starting_inside_earlier_match(spark):
    rules = {
        ("αβ", False): "1",
        ("βγδ", False): "2",
        ("γ", False): "3",
        ("δ", True): "4",
    }
    words_df = create_small_table(
        spark, enumerate(["αβγδ", "βγδ", "δδ", "δx"]), "n INT, word STRING"
    )
    rewritten_df = make_rewriter(spark, rules).rewrite_words(words_df, "n")
    assert collect_sorted_rows(rewritten_df) == list(
        enumerate(["134", "2", "δ4", "δx"])
    )


def test_tier_outranks_match_length_and_passes_are_chained(spark):
    rules = [
        ("αβ", False, "long", 1, 9),
        ("α", False, "old", 0, None),
        ("α", False, "γ", 0, -5),
    ]
    rules += [("γ", False, "c", 1, 0), ("δ", False, "", 0, 0)]
    words_df = create_small_table(
        spark, enumerate(["αβ", "δ", ""]), "n INT, word STRING"
    )
    rewritten_df = Rewriter.of(
        create_small_table(spark, rules, RULES_SCHEMA), passes=2
    ).rewrite_words(words_df, "n")
    assert collect_sorted_rows(rewritten_df) == list(enumerate(["cβ", "", ""]))


def test_rewrite_avoids_input_shuffle_and_python_udfs(spark, executed_plans):
    names_df = spark.range(99).selectExpr("'α' || id AS name")
    plan = get_physical_plan(
        make_rewriter(spark, {("α", False): "a"}).rewrite_columns(names_df, ["name"])
    )
    assert "hashpartitioning" not in plan
    assert not re.search("Python|Arrow|NestedLoop", "".join([plan, *executed_plans]))


def test_handles_empty_rules_and_empty_input(spark):
    input_df = create_small_table(spark, [(1, "α", None, "")], TEXTS_SCHEMA)
    assert (
        make_rewriter(spark, {}).rewrite_columns(input_df, ["a.b"]).collect()
        == input_df.collect()
    )
    rewriter = make_rewriter(spark, {("α", False): "a"})
    assert rewriter.rewrite_columns(input_df.limit(0), ["a.b"]).collect() == []
