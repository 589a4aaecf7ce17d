import csv
import io
import random
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkready import FoldTable, InputError
from linkready import functions as fn
from linkready.sources.tables import create_small_table
from tests.support import apply_column_function

VALID_MONTHS = {
    "7": "7",
    "007": "7",
    "+5": "5",
    "\t 11\n": "11",
    "1_0": "10",
    "１２": "12",
    "٣": "3",
    "\N{NO-BREAK SPACE}4\N{IDEOGRAPHIC SPACE}": "4",
    "\N{MATHEMATICAL BOLD DIGIT NINE}": "9",
    "0" * 5000 + "2": "2",
}
INVALID_MONTHS = [
    *(
        None,
        "",
        "  ",
        "0",
        "-7",
        "13",
        "9" * 5000,
        "7.0",
        "1e1",
        "0x0B",
        "May",
        "²",
        "1 2",
    ),
    *(
        "\b12",
        "12\x7f",
        "\N{ZERO WIDTH SPACE}3",
        "_1",
        "1_",
        "1__0",
        "+_1",
        "+ 1",
        "++1",
        "1d",
    ),
]


def test_months_are_normalized_to_ascii_digits_or_blank(spark):
    raw = [*VALID_MONTHS, *INVALID_MONTHS]
    clean = apply_column_function(
        spark, lambda value: fn.clean_integer(value, 1, 12), raw
    )
    assert clean == [VALID_MONTHS.get(value, "") for value in raw]


def test_year_bounds_are_inclusive(spark):
    raw = ["1901", "1902", "2010", "2011", "86"]
    clean = apply_column_function(
        spark, lambda value: fn.clean_integer(value, 1902, 2010), raw
    )
    assert clean == ["", "1902", "2010", "", ""]


def test_integer_parsing_matches_python_int(spark):
    def reference_clean_integer(text):
        try:
            return str(int(text)) if -50 <= int(text) <= 500 else ""
        except ValueError:
            return ""

    rng = random.Random(1)
    alphabet = "0012345+-_ \t\n\x85\xa0.e٢５"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(20_000)]
    characters = list(map(chr, range(sys.maxunicode)))
    texts += [character for character in characters if character.isdigit()]
    texts += [f"{character}8" for character in characters if character.isspace()]
    clean = apply_column_function(
        spark, lambda value: fn.clean_integer(value, -50, 500), texts
    )
    assert clean == list(map(reference_clean_integer, texts))


def test_reversed_bounds_are_rejected(spark):
    with pytest.raises(ValueError, match="bounds"):
        fn.clean_integer(F.lit("1"), 12, 1)


def test_latin_names_are_normalized_to_letters_and_spaces(spark, folds):
    cases = {
        " Zoë  O'Neil-Peña 3rd ": " zoe  oneilpena rd ",
        "Ann\tLee\n": "annlee",
        "Weiß Sæther Łukasik Þór Søren ĐINH": "weiss saether lukasik thor soren dinh",
        "Rene\N{COMBINING ACUTE ACCENT}e\N{NO-BREAK SPACE}Ｘ": "renee x",
        "李": "",
        None: "",
    }
    assert apply_column_function(
        spark, lambda raw: fn.clean_name(raw, folds), cases
    ) == list(cases.values())
    assert apply_column_function(
        spark, lambda raw: fn.clean_name(raw, folds, keep_spaces=False), cases
    ) == [clean.replace(" ", "") for clean in cases.values()]


PRIVATE_USE = "".join(map(chr, range(0xE000, 0xE003)))
NON_ASCII = "éßЩ李🙂\x80" + PRIVATE_USE


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    table=st.dictionaries(st.sampled_from(NON_ASCII), st.text("aB ,\0$\\", max_size=3)),
    texts=st.lists(
        st.text("aZ\0\n" + NON_ASCII, max_size=12), min_size=20, max_size=40
    ),
)
def test_ascii_folding_applies_arbitrary_mapping(spark, table, texts):
    folds = FoldTable.of({ord(character): text for character, text in table.items()})

    def fold_and_find_unmapped(text):
        return F.array(
            fn.fold_to_ascii(text, folds), fn.unlisted_characters(text, folds)
        )

    assert apply_column_function(spark, fold_and_find_unmapped, texts) == [
        [
            "".join(c if c.isascii() else table.get(c, "") for c in text),
            "".join(c for c in text if not c.isascii() and c not in table),
        ]
        for text in texts
    ]


def test_fold_table_ignores_ascii_and_invalid_code_points():
    assert FoldTable.of({65: "x", 0xD800: "x", 2**40: "x", 233: "e"}).entries == (
        ("é", "e"),
    )


def test_fold_table_rejects_duplicate_code_points(spark):
    duplicates_df = create_small_table(
        spark, [(233, "e"), (233, "a")], "code_point BIGINT, ascii_text STRING"
    )
    with pytest.raises(InputError, match="one row per code point"):
        FoldTable.from_frame(duplicates_df)
