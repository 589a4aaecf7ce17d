"""Column functions built from native Spark expressions, so they run entirely in the JVM."""

from linkready.functions.folding import FoldTable, fold_to_ascii, unlisted_characters
from linkready.functions.integers import clean_integer, is_blank, parse_integer
from linkready.functions.names import clean_name, name_words, without_spaces

__all__ = [
    "FoldTable",
    "clean_integer",
    "clean_name",
    "fold_to_ascii",
    "is_blank",
    "name_words",
    "parse_integer",
    "unlisted_characters",
    "without_spaces",
]
