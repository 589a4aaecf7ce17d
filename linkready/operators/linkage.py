"""Deterministic linkage of cleaned records to a cleaned registry.

Besides the clean fields, `records` has a unique `record_id` and `registry` a unique `registry_id`.
Rows that share a name are never joined pairwise. The registry is first aggregated to a count and a
minimum id per key, so a placeholder name shared by millions on both sides costs one lookup per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.match_keys import (
    FINGERPRINT_COLUMNS,
    NO_MONTH_KEY,
    fingerprint_tokens,
)
from linkready.scaling.joins import lookup_join, disable_broadcast
from linkready.schema import HAS_IDENTITY, IDENTITY_KEY, all_non_empty_sql

# Columns holding the variant forms of a person's given names.
GIVEN_FORMS = (
    "given",
    "given_first_word",
    "given_all_but_first",
    "given_all_but_final",
    "given_final_word",
)


def index_registry(registry: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the registry by `keys` to a row count `n_rows` and the minimum `registry_id`."""
    return registry.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"), F.expr("min(registry_id) AS registry_id")
    )


def link_exact(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Link each record on complete name, birth month and year.

    `status` is `linked` with one candidate, `ambiguous` with more, `unmatched` with none, and
    `incomplete` if the record lacks a name or birth field.
    """
    index = index_registry(registry.filter(HAS_IDENTITY), IDENTITY_KEY)
    record_keys = records.selectExpr(
        "record_id", f"IF({HAS_IDENTITY}, complete, NULL) AS complete", "month", "year"
    )
    return lookup_join(
        record_keys, index, IDENTITY_KEY, salt_nulls_by="record_id"
    ).selectExpr(
        "record_id",
        """CASE WHEN complete IS NULL THEN 'incomplete'
                WHEN n_rows IS NULL THEN 'unmatched'
                WHEN n_rows = 1 THEN 'linked'
                ELSE 'ambiguous' END AS status""",
        "coalesce(n_rows, 0) AS n_candidates",
        "IF(n_rows = 1, registry_id, NULL) AS registry_id",
    )


def link_cascade(record_keys: DataFrame, token_index: DataFrame) -> DataFrame:
    """Link each record by the strictest key that it shares with exactly one registry row.

    `record_keys` comes from `explode_match_keys` and has `record_id`; other record columns are
    preserved. `token_index` holds the registry's keys indexed by token. Tokens may be hashed or
    plain text. For unlinked records, `status` is `ambiguous` if any key matches, `unmatched` if the
    record has a key, and `incomplete` otherwise.
    """
    record_columns = [
        name for name in record_keys.columns if name not in ("key_no", "token")
    ]
    index = token_index.select("token", "n_rows", "registry_id").filter(
        "token IS NOT NULL"
    )
    # To avoid skew, salt records that have no key with a fingerprint that matches nothing.
    salted_key = F.expr(
        f"IF(key_no IS NULL, xxhash64(record_id), {FINGERPRINT_COLUMNS[0]})"
    )
    return (
        fingerprint_tokens(record_keys)
        .withColumn(FINGERPRINT_COLUMNS[0], salted_key)
        .join(fingerprint_tokens(index), list(FINGERPRINT_COLUMNS), "left")
        # One unmatched key row is enough to keep a record in the result.
        .filter(
            f"n_rows IS NOT NULL OR key_no IS NULL OR key_no = {NO_MONTH_KEY.number}"
        )
        .selectExpr("*", "IF(n_rows = 1, key_no, NULL) AS unique_key")
        .groupBy(*record_columns)
        .agg(
            F.expr("""CASE WHEN min(unique_key) IS NOT NULL THEN 'linked'
                        WHEN count(n_rows) > 0 THEN 'ambiguous'
                        WHEN count(key_no) > 0 THEN 'unmatched'
                        ELSE 'incomplete' END AS status"""),
            F.expr("min_by(registry_id, unique_key) AS registry_id"),
            F.expr("min(unique_key) AS key_no"),
        )
    )


def link_name_splits(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Link on family name, birth month and year, plus any shared form of the given name.

    This finds people who dropped, added or go by a middle name. The best candidate shares the most
    forms. Every non-empty subset of a row's forms (at most five) is looked up: the largest matching
    subset gives the best candidate, and inclusion-exclusion counts each candidate once.
    """
    record_forms = _with_given_forms(records, "record_id")
    registry_forms = _with_given_forms(registry, "registry_id")
    # Filter before exploding: most records match no registry row on family name and birth.
    record_forms = lookup_join(
        record_forms, registry_forms.select("block").distinct(), ["block"], "semi"
    )
    index = disable_broadcast(
        index_registry(_explode_form_subsets(registry_forms), ["form_set"])
    )
    return (
        lookup_join(_explode_form_subsets(record_forms), index, ["form_set"], "inner")
        .groupBy("record_id")
        .agg(
            F.expr("min_by(registry_id, struct(-n_forms, registry_id)) AS registry_id"),
            F.expr("max(n_forms) AS n_shared_forms"),
            F.expr("sum(IF(n_forms % 2 = 1, n_rows, -n_rows)) AS n_candidates"),
        )
    )


def _with_given_forms(clean: DataFrame, id_column: str) -> DataFrame:
    """Build a `block` key of family name and birth, and the distinct `forms` excluding initials."""
    block_fields = ("family", "month", "year")
    form_exprs = ", ".join(
        f"IF(length({form}) > 1, {form}, '')" for form in GIVEN_FORMS
    )
    return clean.filter(
        f"{all_non_empty_sql(block_fields)} AND length(given) > 1"
    ).selectExpr(
        id_column,
        f"concat_ws(' ', {', '.join(block_fields)}) AS block",
        f"sort_array(array_distinct(array_remove(array({form_exprs}), ''))) AS forms",
    )


def _explode_form_subsets(df: DataFrame) -> DataFrame:
    """Emit a row per non-empty subset of `forms`, combining block and subset into `form_set`."""
    subset_exprs = ", ".join(
        f"IF(bit_get(choice, {index}) = 1, get(forms, {index}), NULL)"
        for index in range(len(GIVEN_FORMS))
    )
    subsets = df.selectExpr(
        "*", "explode(sequence(1, shiftleft(1, size(forms)) - 1)) AS choice"
    )
    return subsets.selectExpr(
        "* EXCEPT (block, forms, choice)",
        "bit_count(choice) AS n_forms",
        f"concat_ws(' ', block, {subset_exprs}) AS form_set",
    )


def link_near_birth(
    records: DataFrame, registry: DataFrame, max_year_gap: int = 2
) -> DataFrame:
    """Link on the complete name, allowing a birth year within `max_year_gap` and a missing month.

    Candidates are ranked by smallest `year_gap`, then matching month, then lowest id. A record
    joins to at most thirteen index rows per year: one per month and one for a missing month.
    """
    has_name_and_year = all_non_empty_sql(["given", "family", "year"])
    columns = ("complete", "month", "try_cast(year AS INT) AS born")
    record_keys = records.filter(has_name_and_year).selectExpr("record_id", *columns)
    registry_keys = registry.filter(has_name_and_year).selectExpr(
        "registry_id", *columns
    )
    index = (
        index_registry(registry_keys, ["complete", "month", "born"])
        .withColumnsRenamed({"month": "registry_month", "born": "registry_year"})
        .selectExpr(
            "*", f"explode(sequence({-max_year_gap}, {max_year_gap})) AS offset"
        )
        .selectExpr("*", "registry_year + offset AS born")
    )
    return (
        lookup_join(
            record_keys, disable_broadcast(index), ["complete", "born"], "inner"
        )
        .filter("month = registry_month OR '' IN (month, registry_month)")
        .groupBy("record_id")
        .agg(
            F.expr("""min(struct(
                    abs(offset) AS year_gap,
                    '' IN (month, registry_month) AS month_missing,
                    registry_id)) AS best"""),
            F.expr("sum(n_rows) AS n_candidates"),
        )
        .selectExpr(
            "record_id",
            "best.registry_id",
            "best.year_gap",
            "NOT best.month_missing AS month_agrees",
            "n_candidates",
        )
    )
