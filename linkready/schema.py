"""Input and output column definitions for cleaning, and schema validation helpers."""

from collections.abc import Iterable, Sequence

# Input fields supplied by a sender: all given names, family name, birth month and birth year.
RAW_FIELDS = ("name_first_middle", "name_last", "mob", "yob")

# The cleaned counterpart of each raw field.
BASE_FIELDS = ("given", "family", "month", "year")

# The twelve ready-to-hash fields. They are never null: a missing value is the empty string.
CLEAN_FIELDS = (
    *BASE_FIELDS,
    "complete",
    "given_nickname",
    "given_first_word",
    "given_middle_initial",
    "given_all_but_first",
    "given_all_but_final",
    "given_final_initial",
    "given_final_word",
)

BASE_TO_RAW_FIELD = dict(zip(BASE_FIELDS, RAW_FIELDS))

# Inclusive bounds for valid birth months and years. The year range is a configurable default.
MONTH_RANGE = (1, 12)
YEAR_RANGE = (1902, 2010)

# Two rows share an identity when they match on IDENTITY_KEY and both satisfy HAS_IDENTITY.
IDENTITY_KEY = ("complete", "month", "year")
IDENTITY_FIELDS = (*BASE_FIELDS, "complete")


class InputError(ValueError):
    """Raised for invalid input. The message explains what to fix."""


def all_non_empty_sql(fields: Iterable[str]) -> str:
    """Return a SQL predicate that checks that all cleaned `fields` are non-empty."""
    return " AND ".join(f"{field} <> ''" for field in dict.fromkeys(fields))


HAS_IDENTITY = all_non_empty_sql(BASE_FIELDS)

# Composite key for a sender-assigned person ID, valid only when both fields are present.
PERSON_REF = ("sender", "person_ref")
HAS_PERSON_REF = all_non_empty_sql(PERSON_REF)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(columns: Sequence[str], required: Iterable[str]) -> None:
    """Raise `InputError` listing any missing required columns. Matching is case-sensitive."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(f"required columns are absent: {', '.join(missing)}")


def check_person_columns(
    columns: Sequence[str], required: Iterable[str] = RAW_FIELDS
) -> None:
    """Validate that the required raw fields exist and no column collides with an output field."""
    require_columns(columns, required)
    reserved = [name for name in columns if name.lower() in CLEAN_FIELDS]
    if reserved:
        raise InputError(f"columns are named like output fields: {', '.join(reserved)}")
