"""Pure-Python, character-by-character reference implementation of the romanizer."""

import re
import unicodedata

import pyarrow.parquet as pq

from linkready.functions.scripts import built_in_rules


def reference_rewrite(text, rules, fallback=str):
    """Rewrite `text` using the longest matching rule at each position.

    `rules` maps (letters, word_end) to a replacement. `fallback` handles unmatched characters.
    """
    result = ""
    while text:
        for width in range(min(len(text), 6), 0, -1):
            letters = text[:width]
            next_char = text[width:].lstrip("\u200c\u200d")[:1]
            is_word_end = (
                not next_char or unicodedata.category(next_char)[0] not in "LM"
            )
            replacement = rules.get((letters, is_word_end), rules.get((letters, False)))
            if replacement is not None:
                break
        result = result + (fallback(letters) if replacement is None else replacement)
        text = text[width:]
    return result


def make_name_cleaner(dataset_dir):
    """Return a function that normalizes and tokenizes a raw name using the lookup tables in `dataset_dir`."""

    def read_rows(table_name):
        return pq.read_table(f"{dataset_dir}/{table_name}.parquet").to_pylist()

    override_rules = {
        (chr(row["code_point"]), False): row["ascii_text"]
        for row in read_rows("ascii_folds")
    }
    for row in sorted(read_rows("script_spellings"), key=lambda row: row["rule_no"]):
        override_rules[row["letters"], row["word_end"]] = row["ascii_text"]
    default_rules = built_in_rules().items()
    rules = {
        rule: text
        for rule, text in default_rules
        if (rule[0][0], False) not in override_rules
    } | override_rules

    def romanize_unmapped(character):
        category = unicodedata.category(character)
        if character.isascii() or category[0] not in "LM":
            return character
        for normalized in (unicodedata.normalize("NFKC", character), character.lower()):
            if normalized != character:
                return reference_rewrite(normalized, rules, romanize_unmapped)
        encoded_code_point = "".join(
            chr(ord("a") + int(digit, 16)) for digit in f"{ord(character):05x}"
        )
        return (
            "" if category[0] == "M" or category == "Lm" else f"u{encoded_code_point}"
        )

    def clean_name(name):
        return (
            re.sub(
                "[^A-Za-z ]",
                "",
                reference_rewrite(name or "", rules, romanize_unmapped),
            )
            .lower()
            .split()
        )

    return clean_name
