import math
import random
import re
import statistics
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from linkready.llm import queries
from linkready.llm.quality import QualityRules, binomial_tail, compute_quality_metrics
from linkready.sources.tables import read_table, create_small_table
from tests.llm.support import (
    WHITESPACE_TOKEN_PATTERN,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_edge_case_rows,
)
from tests.support import collect_sorted_rows

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text):
    words = re.findall(WHITESPACE_TOKEN_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(WHITESPACE_TOKEN_PATTERN, line)
    ]
    ngrams = list(zip(*(words[offset:] for offset in range(5))))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, native_only):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\t", "\n", " \n", "#🙂 ", "<|>", "\xa0", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += ["a " * 5, "a " * 6, generate_prose(rng, 100_000, "a b")]
    texts += [f"p q r s t {generate_prose(rng, 40)} p q r s t"]
    rows = [(*row, None) for row in with_edge_case_rows(texts)]
    metrics_df = native_only(compute_quality_metrics(make_docs_df(spark, rows, DOCS)))
    expected = sort_rows(
        (doc_id, *reference_metrics(text or "")) for doc_id, text, _ in rows
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == expected


def test_binomial_tail_is_exact(spark):
    cases = [
        (0, 1),
        (0, 90),
        (1, 21),
        (3, 200),
        (22, 500),
        (80, 2000),
        (5, 100),
        (0, 0),
    ]
    cases += [(190, 4000)]
    tails_df = create_small_table(spark, cases, "k long, n long").withColumn(
        "tail", binomial_tail(F.col("k"), F.col("n"), 0.05)
    )
    p = Fraction(1, 20)
    for k, n, tail in tails_df.collect():
        exact = sum(math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1))
        assert tail == pytest.approx(float(exact) if k < n * p else 1, rel=1e-9)


def test_each_stratum_meets_recall_target_when_classes_overlap(spark, native_only):
    """Low-quality documents are so common that the minimum-error cutoff would violate the recall guarantee."""
    metrics_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 7 < 3 THEN 'prose' WHEN id % 7 < 6 THEN 'code' ELSE string(id) END stratum",
        "id % 3 = 0 AS is_good",
        "false AS base_failed",
        "IF(stratum = 'code', 8, 1) * (pmod(hash(id), 1000) / 1000 + IF(is_good, 0, 0.6)) AS mess",
    )
    labels_df = metrics_df.filter("doc_id < 20000").selectExpr(
        "doc_id", "int(is_good) AS quality"
    )
    rules = QualityRules(rules={"mess": "mess"})
    calibration_df = rules.calibrate(metrics_df, labels_df)
    assert {row.stratum for row in calibration_df.collect()} == {"prose", "code"}
    assert all(
        row.p_value <= row.level < 0.05 / 1.99 for row in calibration_df.collect()
    )

    verdicts_df = native_only(
        rules.judge(metrics_df.filter("doc_id >= 20000"), calibration_df)
    )
    grouped = verdicts_df.groupBy(F.expr("doc_id % 7 div 3"), "certified", "is_good")
    for group, certified, is_good, keep_rate in grouped.agg(
        F.expr("avg(int(kept))")
    ).collect():
        assert certified == (group < 2)
        assert (
            keep_rate == 1
            if not certified
            else keep_rate >= 0.95 if is_good else keep_rate < 0.5
        )


def test_cutoffs_match_grid_search_with_median_tie_break(spark):
    rng = random.Random(3)
    # The classes in the "apart" stratum are well separated, so many tolerances tie.
    strata = {
        "apart": (300, 9),
        "overlapping": (900, 0.7),
        None: (400, 0.9),
        "small": (60, 9),
    }
    samples = [
        (name, n % 4 > 0, gap)
        for name, (size, gap) in strata.items()
        for n in range(size)
    ]
    rows = [
        (n, stratum, False, rng.random() + (0 if is_good else gap), int(is_good))
        for n, (stratum, is_good, gap) in enumerate(samples)
    ]
    schema = (
        "doc_id long, stratum string, base_failed boolean, mess double, quality int"
    )
    metrics_df = create_small_table(spark, rows, schema)
    rows = metrics_df.selectExpr(
        "*", "pmod(xxhash64(doc_id), 4) > 0 AS held_out"
    ).collect()
    good_train_values = [row.mess for row in rows if row.quality and not row.held_out]
    base_cutoff = round(
        statistics.mean(good_train_values) + 3 * statistics.pstdev(good_train_values), 4
    )

    def reference_cutoff(stratum):
        holdout = [row for row in rows if row.held_out and row.stratum == stratum]
        n = sum(row.quality for row in holdout)
        error_counts = {}
        for cutoff in (base_cutoff * 2 ** (step / 8) for step in range(64, -49, -1)):
            false_rejections = sum(row.quality and row.mess > cutoff for row in holdout)
            if (
                sum(
                    math.comb(n, k) * 0.05**k * 0.95 ** (n - k)
                    for k in range(false_rejections + 1)
                )
                > 0.05 / 3
            ):
                break
            error_counts[cutoff] = sum(
                (row.mess <= cutoff) != row.quality for row in holdout
            )
        best_cutoffs = sorted(
            cutoff
            for cutoff in error_counts
            if error_counts[cutoff] == min(error_counts.values())
        )
        assert len(best_cutoffs) > 10 or stratum != "apart"
        return pytest.approx(best_cutoffs[len(best_cutoffs) // 2])

    calibration_df = QualityRules(rules={"mess": "mess"}).calibrate(
        metrics_df, metrics_df
    )
    expected = {
        stratum: reference_cutoff(stratum) for stratum in strata if stratum != "small"
    }
    assert (
        dict(collect_sorted_rows(calibration_df, "stratum", "cutoffs.mess")) == expected
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_unlabelled_stratum_verdicts_are_independent_of_corpus(spark, data_dir, size):
    rng = random.Random(4)
    cjk_text, low_quality_text = generate_prose(
        rng, 12, "天地玄黄宇宙洪荒 日月盈昃辰宿列张"
    ), generate_prose(rng, 30, "#$ |< a")
    docs_df = read_table(spark, data_dir / size, "documents").select(
        "doc_id", "text", "lang"
    )
    docs_df = docs_df.union(
        create_small_table(
            spark, [(-1, cjk_text, "zh"), (-2, low_quality_text, "it")], DOCS
        )
    )
    labels_df = read_table(spark, data_dir / size, "labels")
    verdicts_df = QualityRules().apply(docs_df, labels_df).filter("doc_id < 0")
    assert collect_sorted_rows(verdicts_df, "kept", "certified") == [(True, False)] * 2


def test_insufficient_labels_fall_back_to_base_rules(spark):
    rng = random.Random(2)
    texts = [
        generate_prose(rng, 30),
        generate_prose(rng, 30).upper().replace(" ", "!! "),
        "short",
    ]
    docs_df = make_docs_df(
        spark, [(*row, "en") for row in with_edge_case_rows(texts)], DOCS
    )
    labels_df = create_small_table(
        spark, [(0, 1)] * 500 + [(0, 0), (1, 0), (2, None), (None, 1)], LABELS
    )
    verdicts = QualityRules().apply(docs_df, labels_df).collect()
    assert len(verdicts) == docs_df.count() and all(
        row.kept != row.base_failed for row in verdicts
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        QualityRules()
        .apply(make_docs_df(spark, [], DOCS), make_docs_df(spark, [], LABELS))
        .isEmpty()
    )


def test_report_keeps_good_documents_and_rejects_most_low_quality_ones(spark, data_dir):
    """Use sf0.1 because the smaller datasets have too few labels to certify every language."""
    dataset_dir = str(data_dir / "sf0.1")
    verdicts_df = queries.document_quality(spark, dataset_dir).filter("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, dataset_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] >= 0.95 and keep_rates[0] < 0.2
