"""Name normalization and parsing.

The parsing functions expect cleaned names: non-null and containing only a-z and spaces.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable, Substitution


def clean_name(raw: Column, folds: FoldTable, keep_spaces: bool = True) -> Column:
    """Fold a name to lowercase ASCII, keeping only a-z and, optionally, spaces.

    Punctuation is removed rather than replaced with spaces, so "Anne-Sophie" is one word. Null
    becomes an empty string.
    """
    return build_name_substitution(folds, keep_spaces)(as_text(raw))


def build_name_substitution(folds: FoldTable, keep_spaces: bool = True) -> Substitution:
    """Build the name-cleaning substitution, normalized up front so each name needs one pass."""
    disallowed = re.compile("[^a-z ]" if keep_spaces else "[^a-z]")
    replacements = {
        chr(code_point): chr(code_point) for code_point in range(128)
    } | dict(folds.entries)
    return Substitution(
        {old: disallowed.sub("", new.lower()) for old, new in replacements.items()}
    )


def as_text(raw: Column) -> Column:
    """Cast to string, replacing null with an empty string."""
    return F.coalesce(raw.cast("string"), F.lit(""))


def without_spaces(name: Column) -> Column:
    """Remove all spaces from a name."""
    return F.replace(name, F.lit(" "))


def name_words(name: Column) -> Column:
    """Split a name into an array of words. A blank name yields an empty array."""
    return F.array_remove(F.split(name, " "), "")


def first_word(name: Column) -> Column:
    """Return the first word of a name, or an empty string if the name is blank."""
    return F.substring_index(F.trim(name), " ", 1)


def split_after_first_word(given_name: Column) -> dict[str, Column]:
    """Parse a given name as one first name followed by middle names."""
    first_name = first_word(given_name)
    middle_names = F.substr(without_spaces(given_name), F.octet_length(first_name) + 1)
    return {
        "given_first_word": first_name,
        "given_middle_initial": F.substring(middle_names, 1, 1),
        "given_all_but_first": middle_names,
    }


def split_before_final_word(given_name: Column) -> dict[str, Column]:
    """Parse a given name as first names followed by one middle name.

    All fields are empty if the name has fewer than two words.
    """
    trimmed = F.trim(given_name)
    joined = without_spaces(given_name)
    has_multiple_words = trimmed.contains(" ")
    middle_name = F.when(
        has_multiple_words, F.substring_index(trimmed, " ", -1)
    ).otherwise("")
    first_names = F.substr(
        joined, F.lit(1), F.octet_length(joined) - F.octet_length(middle_name)
    )
    return {
        "given_all_but_final": F.when(has_multiple_words, first_names).otherwise(""),
        "given_final_initial": F.substring(middle_name, 1, 1),
        "given_final_word": middle_name,
    }


def concat_full_name(given_name: Column, family_name: Column) -> Column:
    """Concatenate given and family names without spaces, so the split point does not matter."""
    return F.concat(without_spaces(given_name), without_spaces(family_name))
