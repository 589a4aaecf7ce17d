"""Scored linkage: select the best registry row among those sharing a match key with a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.linkage import index_registry
from linkready.operators.match_keys import (
    FIRST_KEY,
    KEY_FIELDS,
    NICKNAME_KEY,
    NO_MONTH_KEY,
)
from linkready.operators.match_model import MatchModel
from linkready.operators.name_statistics import with_rarity_weights
from linkready.scaling.joins import lookup_join, disable_broadcast

WEIGHTED_FIELDS = (
    "given",
    "given_nickname",
    "given_middle_initial",
    "family",
    "month",
    "year",
)
SCORE_TOLERANCE = 1e-9

# Two rows share a match key if and only if they share one of these blocking keys, because a
# match on any other key implies a match on one of them.
_NAME_BLOCKING_KEY = NO_MONTH_KEY.text
_FIRST_NAME_BLOCKING_KEY = f"coalesce({NICKNAME_KEY.text}, {FIRST_KEY.text})"


def generate_candidate_pairs(
    records: DataFrame, registry: DataFrame, weighted_fields: Sequence[str] = ()
) -> DataFrame:
    """Join each record to one representative per equivalence class of its candidates.

    Registry rows are equivalent when no field comparison can distinguish them. The row with the
    lowest `registry_id` represents the class. As long as agreement on a field never lowers the
    score, the best candidate with the lowest id is always a representative. The number of classes
    per key is bounded by the alphabet, the months and the nickname lookup, regardless of key skew.

    Returns the record's columns, the representative's key fields prefixed with `registry_`, its
    weights for `weighted_fields`, and `n_rows`, which sums to the record's candidate count.
    """
    key_exprs = (
        f"{_FIRST_NAME_BLOCKING_KEY} AS first_name_key",
        f"stack(2, true, {_NAME_BLOCKING_KEY}, false, {_FIRST_NAME_BLOCKING_KEY}) AS (by_name, token)",
    )
    # The name key already finds rows that agree on the full given name. Middle names can therefore
    # be masked under the first-name key, so that they do not split the equivalence classes.
    masked_name = "given_first_word || '*'"
    field_exprs = {name: name for name in (*KEY_FIELDS, "first_name_key")} | {
        name: f"IF(by_name, {name}, {masked_name})" for name in ("given", "complete")
    }
    weight_exprs = {name: f"weight_{name}" for name in weighted_fields}
    if "given" in weight_exprs:
        weight_exprs["given"] = "IF(by_name, weight_given, 0)"
    keyed_registry = (
        registry.selectExpr("*", *key_exprs)
        .filter("token IS NOT NULL")
        .selectExpr(
            "registry_id",
            "token",
            *(f"{expr} AS weight_{name}" for name, expr in weight_exprs.items()),
            *(f"{expr} AS registry_{name}" for name, expr in field_exprs.items()),
        )
    )
    representatives = disable_broadcast(
        index_registry(keyed_registry, keyed_registry.columns[1:])
    )
    pairs = lookup_join(
        records.selectExpr("*", *key_exprs), representatives, ["token"], "inner"
    )
    is_duplicate_pair = "by_name AND first_name_key = registry_first_name_key"
    return pairs.withColumn("n_rows", F.expr(f"IF({is_duplicate_pair}, 0, n_rows)"))


def link_by_rarity(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each record's best candidate by a `score` that gives rare values more weight.

    Each agreeing field adds log2(N / c), where N registry rows have the field populated and c have
    this value. Candidates within `SCORE_TOLERANCE` of the best score tie, and the lowest id wins.
    """
    score_expr = " + ".join(
        f"IF({field} = registry_{field} AND {field} <> '', weight_{field}, 0)"
        for field in WEIGHTED_FIELDS
    )
    top_candidates = (
        f"filter(classes, class -> class.score >= score - {SCORE_TOLERANCE})"
    )
    return (
        generate_candidate_pairs(
            records, with_rarity_weights(registry, WEIGHTED_FIELDS), WEIGHTED_FIELDS
        )
        .selectExpr("record_id", "registry_id", "n_rows", f"{score_expr} AS score")
        .groupBy("record_id")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("collect_list(struct(score, registry_id)) AS classes"),
            F.expr("sum(n_rows) AS n_candidates"),
        )
        .selectExpr(
            "record_id",
            f"array_min({top_candidates}.registry_id) AS registry_id",
            "score",
            "n_candidates",
        )
    )


def link_by_model(
    records: DataFrame, registry: DataFrame, model: MatchModel, threshold: float = 0.5
) -> DataFrame:
    """Return each record's most probable candidate, flagged `linked` if it meets `threshold`."""
    return (
        generate_candidate_pairs(records, registry)
        .selectExpr(
            "record_id", "registry_id", "n_rows", f"{model.probability} AS probability"
        )
        .groupBy("record_id")
        .agg(
            F.expr("sum(n_rows) AS n_candidates"),
            F.expr(
                "min_by(registry_id, struct(-probability, registry_id)) AS registry_id"
            ),
            F.expr("max(probability) AS probability"),
        )
        .selectExpr("*", f"probability >= {threshold} AS linked")
    )
