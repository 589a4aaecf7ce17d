"""Standardization of raw person records into the twelve ready-to-hash fields."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.functions import names
from linkready.functions.folding import FoldTable
from linkready.functions.integers import format_int_in_range, parse_integer
from linkready.operators.nicknames import NicknameLookup
from linkready.scaling.evaluation import evaluate_once
from linkready.schema import (
    BASE_FIELDS,
    CLEAN_FIELDS,
    MONTH_RANGE,
    BASE_TO_RAW_FIELD,
    RAW_FIELDS,
    YEAR_RANGE,
    check_person_columns,
    quoted,
)


@dataclass(frozen=True)
class Standardizer:
    """Cleans person records using settings that both linkage parties must share.

    Each input row produces exactly one output row, and person rows are not shuffled. The methods
    support both batch and streaming DataFrames. Without `nicknames`, each name is its own group.
    """

    folds: FoldTable
    nicknames: NicknameLookup | None = None
    years: tuple[int, int] = YEAR_RANGE

    def normalize(
        self,
        people: DataFrame,
        fields: Sequence[str] = BASE_FIELDS,
        keep_raw: bool = False,
    ) -> DataFrame:
        """Replace the raw fields with `given`, `family`, `month` and `year`; names keep spaces."""
        check_person_columns(
            people.columns, [BASE_TO_RAW_FIELD[field] for field in fields]
        )
        for projection in _build_cleaning_projections(self.folds, tuple(self.years)):
            people = people.withColumns({field: projection[field] for field in fields})
        return evaluate_once(people if keep_raw else people.drop(*RAW_FIELDS), fields)

    def standardize(
        self,
        people: DataFrame,
        fields: Sequence[str] = CLEAN_FIELDS,
        keep_raw: bool = False,
    ) -> DataFrame:
        """Replace the raw fields with clean `fields`. All other columns pass through unchanged.

        Only the raw columns that `fields` derive from are required, and only those are cleaned.
        Raises `InputError` if one is missing or another column's name collides with a clean field.
        """
        passthrough = [
            quoted(col) for col in people.columns if keep_raw or col not in RAW_FIELDS
        ]
        required = {
            "given_first_word" if field == "given_nickname" else field
            for field in fields
        }
        clean_df = self.normalize(
            people, get_base_fields(fields), keep_raw
        ).withColumns(
            {
                field: expr
                for field, expr in _build_derived_fields().items()
                if field in required
            }
        )
        if "given_nickname" in fields and self.nicknames:
            clean_df = self.nicknames.assign(clean_df)
        elif "given_nickname" in fields:
            clean_df = clean_df.withColumn("given_nickname", F.col("given_first_word"))
        return clean_df.selectExpr(*passthrough, *fields)


def get_base_fields(fields: Sequence[str]) -> list[str]:
    """Return the base fields (`given`, `family`, `month`, `year`) that `fields` derive from."""
    unknown = sorted(set(fields) - set(CLEAN_FIELDS))
    if unknown:
        raise ValueError(f"not clean fields: {', '.join(unknown)}")
    required = {field.partition("_")[0] for field in fields}
    if "complete" in required:
        required |= {"given", "family"}
    return [field for field in BASE_FIELDS if field in required]


def get_raw_fields(fields: Sequence[str]) -> list[str]:
    """Return the raw columns that the clean `fields` derive from."""
    return [BASE_TO_RAW_FIELD[field] for field in get_base_fields(fields)]


# Cached because expressions are immutable and building these takes hundreds of JVM calls.
@lru_cache(maxsize=8)
def _build_cleaning_projections(
    folds: FoldTable, years: tuple[int, int]
) -> list[dict[str, Column]]:
    """Build two successive projections, so the plan embeds each large mapping once per field."""
    substitution = names.build_name_substitution(folds)
    return [
        {
            "given": substitution.mark(names.as_text(F.col("name_first_middle"))),
            "family": substitution.mark(names.as_text(F.col("name_last"))),
            "month": parse_integer(F.col("mob")),
            "year": parse_integer(F.col("yob")),
        },
        {
            "given": substitution.spell_out(F.col("given")),
            "family": substitution.spell_out(F.col("family")),
            "month": format_int_in_range(F.col("month"), *MONTH_RANGE),
            "year": format_int_in_range(F.col("year"), *years),
        },
    ]


@cache
def _build_derived_fields() -> dict[str, Column]:
    given, family = F.col("given"), F.col("family")
    return {
        "given": names.without_spaces(given),
        "family": names.without_spaces(family),
        "complete": names.concat_full_name(given, family),
        **names.split_after_first_word(given),
        **names.split_before_final_word(given),
    }
