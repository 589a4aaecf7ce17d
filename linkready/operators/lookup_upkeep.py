"""Utilities to profile, repair and extend nickname lookups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable
from linkready.operators.nicknames import NicknameLookup
from linkready.operators.standardize import Standardizer
from linkready.scaling.components import connected_components
from linkready.scaling.cooccurrence import count_cooccurrences
from linkready.scaling.joins import lookup_join
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.schema import PERSON_REF, all_non_empty_sql

_JUMPS_PER_PASS = 3


def nickname_usage(clean_records: DataFrame, lookup: NicknameLookup) -> DataFrame:
    """Count each group's total and used aliases, and the records using an alias or the group name."""
    entries = lookup.entries
    names = entries.selectExpr(
        "raw_name AS word", "name_group", "true AS is_alias"
    ).union(
        entries.selectExpr("name_group AS raw_name")
        .distinct()
        .join(entries, "raw_name", "anti")
        .selectExpr("raw_name AS word", "raw_name AS name_group", "false AS is_alias")
    )
    return (
        names.join(_count_by_first_name(clean_records, "n"), "word", "left")
        .groupBy("name_group")
        .agg(
            F.expr("count_if(is_alias) AS n_aliases"),
            F.expr("count_if(is_alias AND n > 0) AS n_aliases_used"),
            F.expr("coalesce(sum(n) FILTER (WHERE is_alias), 0) AS n_via_alias"),
            F.expr("coalesce(sum(n) FILTER (WHERE NOT is_alias), 0) AS n_direct"),
        )
    )


def revision_impact(
    old: NicknameLookup, new: NicknameLookup, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return the aliases that a new lookup adds, removes or regroups, with affected row counts."""
    before = old.entries.toDF("word", "old_group")
    after = new.entries.toDF("word", "new_group")
    return (
        before.join(after, "word", "full")
        .filter("old_group IS DISTINCT FROM new_group")
        .join(_count_by_first_name(records, "n_records"), "word", "left")
        .join(_count_by_first_name(registry, "n_registry"), "word", "left")
        .selectExpr(
            "word AS raw_name",
            """CASE WHEN old_group IS NULL THEN 'added'
                    WHEN new_group IS NULL THEN 'removed'
                    ELSE 'regrouped' END AS change_kind""",
            "old_group",
            "new_group",
            "coalesce(n_records, 0) AS n_records",
            "coalesce(n_registry, 0) AS n_registry",
        )
    )


def _count_by_first_name(clean_records: DataFrame, count_column: str) -> DataFrame:
    return clean_records.groupBy("given_first_word").count().toDF("word", count_column)


def flatten_chains(lookup: NicknameLookup) -> DataFrame:
    """Resolve each alias to the `final_group` at the end of its chain, with the distance in `hops`.

    Aliases in a cycle, or leading into one, are flagged as `endless`. Self-mappings are dropped.

    Uses pointer jumping: each pass follows the paths from the previous pass, so the distance
    covered grows geometrically. Once a pass resolves no new aliases, the rest can never resolve.
    """
    edges = lookup.entries.filter("raw_name <> name_group").selectExpr(
        "raw_name", "name_group AS reached", "1L AS hops", "false AS arrived"
    )
    paths = materialize(edges, "chains")
    n_resolved = 0
    prev_n_resolved = None
    while n_resolved != prev_n_resolved:
        jump_table = paths.toDF("reached", "next", "next_hops", "next_arrived")
        for _ in range(_JUMPS_PER_PASS):
            paths = lookup_join(paths, jump_table, ["reached"]).selectExpr(
                "raw_name",
                "coalesce(next, reached) AS reached",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        prev_n_resolved = n_resolved
        paths, n_resolved = materialize_counted(paths, "chains", where="arrived")
    return paths.selectExpr(
        "raw_name",
        "IF(arrived, reached, NULL) AS final_group",
        "int(IF(arrived, hops, NULL)) AS hops",
        "NOT arrived AS endless",
    )


def merge_lookups(folds: FoldTable, *lookups: NicknameLookup) -> DataFrame:
    """Merge lookups into one valid lookup, with a group per connected component of names.

    Names are standardized first. Each group takes the alphabetically first of its original group
    labels. `group_size` is the number of names in the group, including the label.
    """
    all_entries = reduce(DataFrame.union, (lookup.entries for lookup in lookups))
    cleaned = Standardizer(folds).standardize(
        all_entries.toDF("name_first_middle", "name_last"), ["given", "family"]
    )
    edges = materialize(
        cleaned.toDF("a", "b").filter(all_non_empty_sql(["a", "b"])), "nickname-links"
    )
    original_groups = edges.selectExpr("b AS node", "b AS label").distinct()
    names = connected_components(edges).join(original_groups, "node", "left")
    groups = names.groupBy("component").agg(
        F.expr("min(label) AS name_group"), F.expr("count(*) AS group_size")
    )
    return (
        lookup_join(names, groups, ["component"])
        .filter("node <> name_group")
        .selectExpr("node AS raw_name", "name_group", "group_size")
    )


def mine_candidates(clean_records: DataFrame, lookup: NicknameLookup) -> DataFrame:
    """Find pairs of first names that co-occur for the same people but do not yet share a group.

    A person is keyed by sender, sender-assigned id and family name. Initials are ignored.
    `confidence` is the fraction of people with the rarer name who also appear under the other.
    """
    person_key = (*PERSON_REF, "family")
    eligible = clean_records.filter(
        f"{all_non_empty_sql(person_key)} AND length(given_first_word) > 1"
    )
    pairs = count_cooccurrences(eligible, person_key, "given_first_word")
    for side in ("a", "b"):
        pairs = lookup.assign(
            pairs.withColumnRenamed(f"item_{side}", "given_first_word")
        )
        pairs = pairs.withColumnsRenamed(
            {"given_first_word": f"word_{side}", "given_nickname": f"group_{side}"}
        )
    return pairs.filter("group_a <> group_b").selectExpr(
        "word_a",
        "word_b",
        "n_both AS n_people",
        "n_a AS n_people_a",
        "n_b AS n_people_b",
        "n_both / least(n_a, n_b) AS confidence",
    )
