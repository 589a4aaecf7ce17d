"""Integer parsing for unvalidated text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
_OPTIONAL_WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
_MAX_SAFE_INTEGER = 2**53 - 1


@cache
def _decimal_digits() -> str:
    """Return all Unicode decimal digits, ordered 0-9 within each script."""
    return "".join(filter(str.isdecimal, map(chr, range(0x20000))))


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or whitespace-only."""
    return text.isNull() | text.rlike(rf"\A{_OPTIONAL_WHITESPACE_PATTERN}\z")


def parse_integer(raw: Column) -> Column:
    """Parse text as an integer, returning null if it is invalid.

    Accepts surrounding whitespace, a sign, leading zeros, digits in any script and single
    underscores between digits. Spark's built-in cast rejects some of these and accepts control
    characters. Returns a double so that arbitrarily large values can still be range-checked.
    """
    digits = _decimal_digits()
    digit_ranges = "".join(
        f"{zero}-{nine}" for zero, nine in zip(digits[::10], digits[9::10])
    )
    integer_pattern = rf"\A{_OPTIONAL_WHITESPACE_PATTERN}[+-]?(?!_)(?:_?[{digit_ranges}])++{_OPTIONAL_WHITESPACE_PATTERN}\z"
    ascii_digits = "".join(str(unicodedata.decimal(digit)) for digit in digits)

    text = raw.cast("string")
    return (
        F.when(text.rlike(r"\A[0-9]+\z"), text)
        .when(
            text.rlike(integer_pattern),
            F.translate(text, f"{digits}_{_WHITE_SPACE}", ascii_digits),
        )
        .cast("double")
    )


def format_int_in_range(number: Column, low: int, high: int) -> Column:
    """Format a parsed integer as a string, or return an empty string if not in `[low, high]`."""
    if not -_MAX_SAFE_INTEGER <= low <= high <= _MAX_SAFE_INTEGER:
        raise ValueError(f"unusable bounds: {low} to {high}")
    return F.when(
        number.between(low, high), number.cast("long").cast("string")
    ).otherwise("")


def clean_integer(raw: Column, low: int, high: int) -> Column:
    """Normalize an integer in `[low, high]` to ASCII digits; otherwise return an empty string."""
    return format_int_in_range(parse_integer(raw), low, high)
