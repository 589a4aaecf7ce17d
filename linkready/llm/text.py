"""Input selection and word tokenization helpers for the corpus operators."""

import string
from collections.abc import Callable, Iterable
from itertools import filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _build_negated_class_pattern(characters: Iterable[str]) -> str:
    """Build a regex that matches runs of anything except `characters`.

    Java tests listed characters with one table lookup, several times faster than ranges.
    """
    return "[^{}]+".format(
        "".join(f"\\x{ord(character):02X}" for character in characters)
    )


# Words are delimited by ASCII whitespace. Bare words are also delimited by ASCII control
# characters and punctuation.
WHITESPACE_WORD_PATTERN = _build_negated_class_pattern(string.whitespace)
BARE_WORD_PATTERN = _build_negated_class_pattern(
    filterfalse(str.isalnum, map(chr, range(128)))
)

# Identifies documents even when ids are null or repeated. Rows with the same key are duplicates.
DOCUMENT_KEY = "struct(doc_id, xxhash64(text) AS text_hash)"

_REPEAT_BATCH_SIZE = 65_536


def select_exact_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select the first column with each exact name, ignoring duplicate or similar names."""
    columns = df.columns
    if missing := [name for name in names if name not in columns]:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
    aliased = df.toDF(*(f"c{index}" for index in range(len(columns))))
    return aliased.select(*(f"c{columns.index(name)}" for name in names)).toDF(*names)


def filter_documents(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows selected by `filter_fn`, preserving the original column names and order.

    `filter_fn` receives the first `doc_id` and `text` unchanged, and the rest under unique aliases.
    """
    columns = docs.columns
    aliases = [
        (
            name
            if name in ("doc_id", "text") and columns.index(name) == index
            else f"c{index}"
        )
        for index, name in enumerate(columns)
    ]
    return filter_fn(docs.toDF(*aliases)).select(aliases).toDF(*columns)


def select_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `text` and `extra_columns`.

    Null text becomes an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    return select_exact_columns(docs, "doc_id", "text", *extra_columns).withColumn(
        "text", to_valid_utf8("text")
    )


def to_valid_utf8(name: str) -> Column:
    """Convert the named column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_normalized_words(text: Column) -> Column:
    """Extract the words of a text, dropping ASCII punctuation and lower-casing A-Z."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(BARE_WORD_PATTERN), 0)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is reused or nested in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    remaining = F.expr(f"explode(sequence({count_col}, 1, -{_REPEAT_BATCH_SIZE}))")
    copy_index = F.expr(
        f"explode(sequence(1, least({count_col}, {_REPEAT_BATCH_SIZE})))"
    )
    return (
        df.withColumn(count_col, remaining)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )
