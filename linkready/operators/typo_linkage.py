"""Fuzzy linkage for records that exact matching misses because of a single typo in the name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join, disable_broadcast
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize
from linkready.schema import HAS_IDENTITY, IDENTITY_KEY

_FIRST_DIFFERENCE = """int(array_position(
    zip_with(split(complete, ''), split(registry_complete, ''), (a, b) -> a <=> b), false))"""

_ONE_EDIT_APART = f"""
    levenshtein(complete, registry_complete, 1) = 1
    OR registry_complete = overlay(
        complete, reverse(substr(complete, {_FIRST_DIFFERENCE}, 2)), {_FIRST_DIFFERENCE})"""


def link_one_typo(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Link records with no exact match to registry rows whose name is at edit distance 1.

    Birth month and year must match. An edit is an insertion, deletion, substitution or adjacent
    transposition. `registry_id` is the lowest id among the `n_candidates`. No candidate is missed.

    Uses symmetric deletion: names one edit apart are equal after deleting at most one letter from
    each, so distinct names are joined on these deletion keys and then compared. The number of names
    per key is bounded by the alphabet and the name length, so skew from a common family name or a
    default birth date adds no pairs.
    """
    valid_records = records.filter(HAS_IDENTITY).select("record_id", *IDENTITY_KEY)
    valid_registry = registry.filter(HAS_IDENTITY).select("registry_id", *IDENTITY_KEY)
    identities = materialize(
        valid_records.unionByName(valid_registry, allowMissingColumns=True)
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.expr("min(record_id) AS first_record"),
            F.expr("min(registry_id) AS registry_id"),
            F.expr("count(registry_id) AS n_rows"),
        ),
        "identities",
    )
    unmatched = identities.filter("n_rows = 0")
    registered = identities.filter("n_rows > 0")

    candidates = (
        _build_deletion_keys(unmatched, "first_record")
        .join(
            disable_broadcast(_build_deletion_keys(registered, "registry_id")),
            "remainder",
        )
        .select("first_record", "registry_id")
        .distinct()
    )
    registry_names = registered.selectExpr(
        "registry_id", "n_rows", "complete AS registry_complete"
    )
    matches = (
        candidates.join(registry_names, "registry_id")
        .join(unmatched.select("first_record", *IDENTITY_KEY), "first_record")
        .filter(_ONE_EDIT_APART)
        .groupBy(*IDENTITY_KEY)
        .agg(
            F.expr("min(registry_id) AS registry_id"),
            F.expr("sum(n_rows) AS n_candidates"),
        )
    )
    linked = lookup_join(valid_records, matches, IDENTITY_KEY, "inner")
    return linked.select("record_id", "registry_id", "n_candidates")


def _build_deletion_keys(identities: DataFrame, id_column: str) -> DataFrame:
    """Hash the birth month and year with the full name and with each single-letter deletion."""
    # Clean names are ASCII, and bytes can be sliced without scanning from the start.
    names = identities.selectExpr(
        id_column, "xxhash64(month, year) AS birth", "binary(' ' || complete) AS name"
    )
    prefix = "substr(name, 2, place - 2)"
    suffix = "substr(name, place + 1)"
    return (
        repartition_small_scan(names)
        .selectExpr("*", "explode(sequence(2, length(name) + 1)) AS place")
        .filter("substr(name, place, 1) <> substr(name, place - 1, 1)")
        .selectExpr(
            id_column, f"xxhash64(birth, concat({prefix}, {suffix})) AS remainder"
        )
    )
