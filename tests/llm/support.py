"""Small test inputs and helpers for the corpus operators. All texts are synthetic."""

import random
import re
import string
from itertools import groupby

from linkready.sources.tables import create_small_table

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that collide with operators' output or intermediate columns, or resemble their inputs.
CONFLICTING_COLUMNS = (
    "score",
    "words",
    "doc",
    "size",
    "count",
    "position",
    "component_id",
    "a.`b`",
    "kept",
)


def make_docs_df(
    spark,
    rows,
    schema="doc_id long, text string",
    clashing=(*CONFLICTING_COLUMNS, "TEXT", "URL"),
):
    """Create a DataFrame from the rows and append extra columns with conflicting names."""
    df = create_small_table(spark, rows, schema)
    return df.selectExpr("*", *["'x'"] * len(clashing)).toDF(*df.columns, *clashing)


def with_edge_case_rows(texts):
    """Return (id, text) rows plus null and blank texts, null ids and duplicates of the first two rows."""
    rows = list(enumerate([*texts, None, "", " \n\t "]))
    return [
        *rows,
        (None, texts[0]),
        (None, texts[-1]),
        (None, None),
        *rows[:2],
        rows[0],
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def tokenize_words(text):
    return re.findall(NORMALIZED_WORD_PATTERN, ascii_lower(text))


def generate_prose(
    rng: random.Random, n_words: int, syllables="ta ke mi no ru sa le pin dor est"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_texts(seed: int, n_texts: int) -> list[str]:
    """Generate fuzzed texts that exercise every branch of the split pattern at every offset."""
    rng = random.Random(seed)
    fragments = [
        *"''  \n\tsdmtrvelLx7٣é李🙂-!\x1c\x85\xa0\u3000\u0301\0",
        "\r\n",
        "'ll",
        "'re",
        " the",
    ]
    fragments += [
        "<|endoftext|>",
        "<|endof",
        "=" * 70,
        " " * 50,
        "a" * 90,
        "9" * 60,
        "tion",
    ]
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, 120))) for _ in range(n_texts)
    ]


def reference_find_runs(words, min_length=24, min_repeats=3):
    """Find every maximal periodic run by brute force, as (start, length, smallest period)."""
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            n = len(list(group))
            if is_match and n + period >= max(min_length, min_repeats * period):
                runs.setdefault((start, n + period), period)
            start += n
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def reference_collapse_runs(words, runs):
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
