import pandas as pd
import pytest

from linkready.operators.link_reports import threshold_report
from linkready.operators.reviews import COMPARISONS, join_pair_records
from linkready.plans import evaluation
from linkready.sources.tables import create_small_table
from tests.support import collect_sorted_rows, run_sql


def roc_auc(scores: pd.Series, is_match: pd.Series) -> float:
    n_pos = is_match.sum()
    return (scores.rank()[is_match].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(scores) - n_pos)
    )


def test_out_of_fold_predictions_outperform_agreement_baseline(spark, sample_folder):
    predictions = (
        evaluation.learn_match_classifier(spark, sample_folder).toArrow().to_pandas()
    )
    comparisons = run_sql(
        sample_folder, "FROM $compare_reviewed_pairs WHERE is_match IS NOT NULL"
    )
    merged = predictions.merge(comparisons.to_pandas(), validate="1:1")
    baseline_scores = sum(
        merged[name].map({True: 1, False: -1, None: 0}) for name in COMPARISONS
    )

    assert len(merged) == len(predictions) == comparisons.num_rows
    assert roc_auc(merged.probability, merged.is_match) > roc_auc(
        baseline_scores, merged.is_match
    )
    assert merged.probability.mean() == pytest.approx(merged.is_match.mean(), abs=0.01)
    assert set(merged.fold) == set(range(5))
    assert merged.groupby("registry_id").fold.nunique().max() == 1


def test_link_probability_threshold_is_inclusive(spark):
    pairs = [(1.0, True), (0.5, True), (0.49, False), (0.0, True)]
    report_df = threshold_report(
        create_small_table(spark, pairs, "probability DOUBLE, is_match BOOLEAN"), 4
    )
    assert collect_sorted_rows(report_df) == [
        (0.25, 2, 1, 1, 2 / 3, 2 / 3),
        (0.5, 2, 0, 1, 1.0, 2 / 3),
        (0.75, 1, 0, 2, 1.0, 1 / 3),
    ]
