"""Clerical review verdicts and clean field comparisons for record-registry pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join

# Maps each comparison column to the field it compares.
COMPARISONS = {
    "same_given": "given",
    "same_nickname": "given_nickname",
    "same_initial": "given_middle_initial",
    "same_family": "family",
    "same_month": "month",
    "same_year": "year",
}


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_match` for each pair, or null if there is none."""
    return reviews.groupBy("record_id", "registry_id").agg(
        F.expr("max_by(is_match, IF(is_match IS NULL, NULL, review_id)) AS is_match")
    )


def join_pair_records(
    pairs: DataFrame, records: DataFrame, registry: DataFrame
) -> DataFrame:
    """Join each pair to its record and registry row, prefixing registry columns with `registry_`.

    Pairs that reference a missing record or registry row are dropped.
    """
    fields = (
        f"{name} AS registry_{name}"
        for name in registry.columns
        if name != "registry_id"
    )
    pairs = lookup_join(pairs, records, ["record_id"], "inner")
    return lookup_join(
        pairs, registry.selectExpr("registry_id", *fields), ["registry_id"], "inner"
    )


def null_if_missing(field: str, comparison: str) -> str:
    """Return SQL that evaluates to `comparison`, or null if `field` is missing on either side."""
    return f"IF({field} <> '' AND registry_{field} <> '', {comparison}, NULL)"


def agreement(field: str) -> str:
    """Return SQL that tests whether a pair agrees on `field`; null if either value is missing."""
    return null_if_missing(field, f"{field} = registry_{field}")


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return the verdict, six agreement flags and two edit distances for each joined pair."""
    return pairs.selectExpr(
        "record_id",
        "registry_id",
        "is_match",
        *(f"{agreement(field)} AS {name}" for name, field in COMPARISONS.items()),
        *(
            null_if_missing(name, f"levenshtein({name}, registry_{name})")
            + f" AS {name}_distance"
            for name in ("given", "family")
        ),
    )
