"""Fellegi-Sunter match weights for field agreement and disagreement.

`m` is the probability that a field agrees in a true match, and `u` that it agrees in a non-match.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.name_statistics import field_values
from linkready.operators.reviews import agreement
from linkready.schema import CLEAN_FIELDS
from linkready.sources.tables import create_small_table

_RATE_LIMITS = (0.000001, 0.999999)


def learn_weights(
    pairs: DataFrame,
    records: DataFrame,
    registry: DataFrame,
    fields: Sequence[str] = CLEAN_FIELDS,
) -> DataFrame:
    """Compute smoothed `m` and `u` and the log2 agreement and disagreement weights per field.

    `m` is estimated from the joined `pairs` labelled as matches. `u` is exact over the Cartesian
    product of records and registry rows, but needs no cross join: the number of pairs that agree
    on a value is the product of its counts on the two sides.
    """
    rate_entries_sql = ", ".join(
        f"'{field}', (count_if({agreement(field)}) + 1) / (count({agreement(field)}) + 2)"
        for field in fields
    )
    m_probabilities = (
        pairs.filter("is_match")
        .selectExpr(f"map({rate_entries_sql}) AS rates")
        .selectExpr("explode_outer(rates) AS (field, m)")
    )
    both_sides = records.selectExpr("1 AS side", *fields).union(
        registry.selectExpr("0 AS side", *fields)
    )
    u_probabilities = (
        field_values(both_sides, fields, keep=["side"])
        .groupBy("field", "value")
        .agg(
            F.expr("double(sum(side)) AS ours"),
            F.expr("double(sum(1 - side)) AS theirs"),
        )
        .groupBy("field")
        .agg(F.expr("(sum(ours * theirs) + 1) / (sum(ours) * sum(theirs) + 2) AS u"))
    )
    return (
        m_probabilities.join(u_probabilities, "field", "left")
        .selectExpr("field", "m", "coalesce(u, 0.5D) AS u")
        .selectExpr(
            "*",
            "log2(m / u) AS agree_weight",
            "log2((1 - m) / (1 - u)) AS disagree_weight",
        )
    )


def estimate_weights_without_verdicts(
    pairs: DataFrame, comparisons: Sequence[str], iterations: int = 20
) -> DataFrame:
    """Estimate `m`, `u` and `match_share` from unlabelled pairs by expectation maximization (EM).

    `comparisons` names boolean columns of `pairs`; nulls are ignored. Spark counts the pairs per
    agreement pattern in a single pass, and EM runs on the driver using only those counts. There
    are at most `3 ** len(comparisons)` patterns, regardless of the number of pairs.
    """
    patterns = pairs.groupBy(*comparisons).count().collect()
    matrix = np.array(patterns, dtype=float).reshape(
        len(patterns), len(comparisons) + 1
    )
    agrees = matrix[:, :-1] == 1
    disagrees = matrix[:, :-1] == 0
    counts = matrix[:, -1]

    def compute_likelihood(rates: np.ndarray) -> np.ndarray:
        return np.select([agrees, disagrees], [rates, 1 - rates], 1.0).prod(axis=1)

    def update_rates(rates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        n_observed = weights @ (agrees | disagrees)
        rates = np.divide(
            weights @ agrees, n_observed, out=rates.copy(), where=n_observed > 0
        )
        return rates.clip(*_RATE_LIMITS)

    prior, m, u = 0.5, np.full(len(comparisons), 0.9), np.full(len(comparisons), 0.1)
    for _ in range(iterations if patterns else 0):
        p_match, p_non_match = prior * compute_likelihood(m), (
            1 - prior
        ) * compute_likelihood(u)
        matches, non_matches = (
            counts * p / (p_match + p_non_match) for p in (p_match, p_non_match)
        )
        prior = float(np.clip(matches.sum() / counts.sum(), *_RATE_LIMITS))
        m, u = update_rates(m, matches), update_rates(u, non_matches)

    return create_small_table(
        pairs.sparkSession,
        [(*row, prior) for row in zip(comparisons, m.tolist(), u.tolist())],
        "comparison STRING, m DOUBLE, u DOUBLE, match_share DOUBLE",
    )
