"""Evaluation reports for match keys, blocking rules and linkage results."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.match_keys import MATCH_KEYS
from linkready.operators.reviews import agreement, join_pair_records
from linkready.schema import all_non_empty_sql
from linkready.sources.tables import create_small_table

BLOCKING_RULES = {
    "family": ("family",),
    "family_year": ("family", "year"),
    "nickname_birth": ("given_nickname", "month", "year"),
    "complete": ("complete",),
    "birth": ("month", "year"),
}

_PRECISION_AND_RECALL = (
    "try_divide(true_pos, true_pos + false_pos) AS match_precision",
    "try_divide(true_pos, true_pos + false_neg) AS match_recall",
)


def key_uniqueness(clean: DataFrame) -> DataFrame:
    """Report each match key's row coverage and the sizes of the groups that share a key value."""
    stack_args = ", ".join(f"'{key.name}', {key.text}" for key in MATCH_KEYS)
    groups = (
        clean.selectExpr(f"stack({len(MATCH_KEYS)}, {stack_args}) AS (key_name, token)")
        .groupBy("key_name", "token")
        .count()
        .selectExpr("key_name", "IF(token IS NULL, 0, count) AS size", "count")
    )
    zero_counts = create_small_table(
        clean.sparkSession,
        [(key.name, 0, 0) for key in MATCH_KEYS],
        "key_name STRING, size BIGINT, count BIGINT",
    )
    return (
        groups.union(zero_counts)
        .groupBy("key_name")
        .agg(
            F.expr("sum(size) AS n_rows"),
            F.expr("sum(count - size) AS n_without"),
            F.expr("count_if(size > 0) AS n_groups"),
            F.expr("count_if(size = 1) AS n_unique"),
            F.expr("max(size) AS largest_group"),
            F.expr("sum(size * (size - 1) DIV 2) AS n_pairs"),
        )
    )


def key_accuracy(
    labels: DataFrame, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute precision and recall on labelled pairs for each match key and for `any` key."""
    token_exprs = [f"{key.text} AS {key.name}_key" for key in MATCH_KEYS]
    pairs = join_pair_records(
        labels.filter("is_match IS NOT NULL"),
        records.selectExpr("record_id", *token_exprs),
        registry.selectExpr("registry_id", *token_exprs),
    )
    conditions = {
        key.name: f"{key.name}_key = registry_{key.name}_key" for key in MATCH_KEYS
    }
    conditions["any"] = " OR ".join(conditions.values())
    count_exprs = ", ".join(
        f"""struct(
            '{name}' AS key_name,
            count_if(is_match AND ({condition})) AS true_pos,
            count_if(NOT is_match AND ({condition})) AS false_pos)"""
        for name, condition in conditions.items()
    )
    return (
        pairs.selectExpr(
            "count_if(is_match) AS n_matches",
            "count_if(NOT is_match) AS n_others",
            f"array({count_exprs}) AS tallies",
        )
        .selectExpr("n_matches", "n_others", "inline_outer(tallies)")
        .selectExpr(
            "key_name",
            "true_pos",
            "false_pos",
            "n_matches - true_pos AS false_neg",
            "n_others - false_pos AS true_neg",
        )
        .selectExpr("*", *_PRECISION_AND_RECALL)
    )


def blocking_report(
    records: DataFrame,
    registry: DataFrame,
    pairs: DataFrame,
    rules: Mapping[str, Sequence[str]] = BLOCKING_RULES,
) -> DataFrame:
    """Report each blocking rule's candidate pair count and its recall on known matches.

    Candidate pairs are counted from block sizes without being generated. `pairs` holds reviewed
    pairs joined to the fields of both sides.
    """
    block_fields = list(
        dict.fromkeys(field for fields in rules.values() for field in fields)
    )
    stack_args = ", ".join(
        f"'{rule}', IF({all_non_empty_sql(fields)}, concat_ws(' ', {', '.join(fields)}), NULL)"
        for rule, fields in rules.items()
    )
    block_stats = (
        records.selectExpr("1 AS side", *block_fields)
        .union(registry.selectExpr("0 AS side", *block_fields))
        .selectExpr("side", f"stack({len(rules)}, {stack_args}) AS (rule, block)")
        .filter("block IS NOT NULL")
        .groupBy("rule", "block")
        .agg(F.expr("sum(side) * sum(1 - side) AS size"))
        .groupBy("rule")
        .agg(
            F.expr("count_if(size > 0) AS n_blocks"),
            F.expr("sum(size) AS n_pairs"),
            F.expr("max(size) AS largest_block"),
        )
    )
    recall_exprs = ", ".join(
        f"'{rule}', try_divide(count_if({' AND '.join(map(agreement, fields))}), count(*))"
        for rule, fields in rules.items()
    )
    return (
        pairs.filter("is_match")
        .selectExpr(f"map({recall_exprs}) AS recalls")
        .selectExpr("explode_outer(recalls) AS (rule, match_recall)")
        .join(block_stats, "rule", "left")
        .select("rule", "n_blocks", "n_pairs", "largest_block", "match_recall")
        .fillna(0, ["n_blocks", "n_pairs", "largest_block"])
    )


def threshold_report(scored_pairs: DataFrame, n_steps: int = 20) -> DataFrame:
    """Report precision and recall per `threshold` for pairs with `probability` and `is_match`."""
    steps = f"sequence(1, {n_steps - 1})"
    return (
        scored_pairs.groupBy(
            "is_match", F.expr(f"floor(probability * {n_steps}) AS reached")
        )
        .count()
        .selectExpr("*", f"explode({steps}) AS step")
        .groupBy(F.expr(f"step / {n_steps} AS threshold"))
        .agg(
            F.expr("sum(IF(reached >= step AND is_match, count, 0)) AS true_pos"),
            F.expr("sum(IF(reached >= step AND NOT is_match, count, 0)) AS false_pos"),
            F.expr("sum(IF(reached < step AND is_match, count, 0)) AS false_neg"),
        )
        .selectExpr("*", *_PRECISION_AND_RECALL)
    )


def link_rates(links: DataFrame) -> DataFrame:
    """Report the fraction of linked records by sender and birth decade, with subtotals."""
    decade = F.expr("IF(year = '', NULL, int(year) - int(year) % 10) AS decade")
    return (
        links.groupBy("sender", decade)
        .agg(F.expr("count(*) AS n_records"), F.expr("count(registry_id) AS n_linked"))
        .cube("sender", "decade")
        .agg(
            F.expr("int(grouping_id()) AS rolled_up"),
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_linked) AS n_linked"),
        )
        .selectExpr(
            "elt(rolled_up + 1, 'sender_decade', 'sender', 'decade', 'total') AS level",
            "sender",
            "decade",
            "n_records",
            "n_linked",
            "n_linked / n_records AS link_rate",
        )
    )
