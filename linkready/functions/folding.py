"""ASCII folding using an explicit transliteration table.

Cleaned names are hashed, so a one-letter difference causes a missed match. The table is therefore
data shared by both parties and never depends on which packages are installed.
"""

import re
import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.schema import InputError

# Conventional ASCII forms of characters that Unicode does not define as a base plus a diacritic.
_ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "ð": "d",
    "þ": "th",
    "ı": "i",
    "ĸ": "k",
    "ŋ": "ng",
    "œ": "oe",
    "ɔ": "o",
    "ə": "e",
    "ɛ": "e",
    **dict.fromkeys("ʻʼ‘’", "'"),
    **dict.fromkeys("«»“”„", '"'),
}
_DIACRITIC_LETTER_PATTERN = re.compile(
    "LATIN (?:CAPITAL|SMALL) LETTER ([A-Z]) WITH (?!SMALL)"
)

_SURROGATES = range(0xD800, 0xE000)
_FIRST_PLACEHOLDER_CODE_POINT = 0xE000
_ASCII_RUN_OR_OTHER_CHARACTER = r"[\x00-\x7f]+|[^\x00-\x7f]"


@dataclass(frozen=True)
class FoldTable:
    """Mapping from non-ASCII characters to their ASCII replacements.

    Its size is bounded by the Unicode range, so the table is embedded in the query plan and folding
    needs neither a join nor a shuffle.
    """

    entries: tuple[tuple[str, str], ...]

    @classmethod
    def of(cls, replacements: Mapping[int, str]) -> "FoldTable":
        """Build a table from a code point mapping, ignoring ASCII and invalid code points."""
        return cls(
            tuple(
                (chr(code_point), text)
                for code_point, text in sorted(replacements.items())
                if 127 < code_point <= sys.maxunicode and code_point not in _SURROGATES
            )
        )

    @classmethod
    def from_frame(cls, folds_df: DataFrame) -> "FoldTable":
        """Load a table from a DataFrame with one `ascii_text` row per `code_point`."""
        rows = (
            folds_df.select("code_point", "ascii_text")
            .limit(sys.maxunicode + 1)
            .collect()
        )
        replacements = {
            code_point: text
            for code_point, text in rows
            if None not in (code_point, text)
        }
        if len(replacements) < len(rows) or len(rows) > sys.maxunicode:
            raise InputError("a fold table needs one row per code point, without nulls")
        return cls.of(replacements)

    @classmethod
    def latin(cls) -> "FoldTable":
        """Build the Latin-script table from Unicode character names and decompositions."""
        replacements = {
            code_point: latin_spelling(chr(code_point))
            for code_point in range(128, 0x20000)
        }
        return cls.of(
            {
                code_point: text
                for code_point, text in replacements.items()
                if text.isascii()
            }
        )

    def extended(self, replacements: Mapping[int, str]) -> "FoldTable":
        """Return a copy with `replacements` added. Existing entries take precedence."""
        return FoldTable.of(
            {**replacements, **{ord(char): text for char, text in self.entries}}
        )


def latin_spelling(character: str) -> str:
    """Strip diacritics from a character. The result is ASCII for nearly all Latin characters."""
    category = unicodedata.category(character)
    if unicodedata.combining(character) or category == "Cf":
        return ""
    if category == "Pd":
        return "-"
    match = category in ("Lu", "Ll") and _DIACRITIC_LETTER_PATTERN.match(
        unicodedata.name(character)
    )
    replacement = (
        match[1].lower() if match else _ASCII_REPLACEMENTS.get(character.lower())
    )
    if replacement:
        return replacement.upper() if character.isupper() else replacement
    decomposed = unicodedata.normalize("NFKD", character)
    return (
        character
        if decomposed == character
        else "".join(map(latin_spelling, decomposed))
    )


def is_ascii(text: Column) -> Column:
    """Return whether the text contains only ASCII characters."""
    return F.octet_length(text) == F.length(text)


class Substitution:
    """Replaces characters with strings of any length and drops unmapped non-ASCII characters.

    `translate` does nearly all the work in one pass, but only supports single-character
    replacements. `mark` therefore encodes longer replacements as private-use placeholders, and the
    second pass, `spell_out`, only runs on the few values that still contain non-ASCII characters.
    """

    def __init__(self, replacements: Mapping[str, str]):
        unique_replacements = set(replacements.values())
        self._long_texts = sorted(
            new for new in unique_replacements if not _is_translate_compatible(new)
        )
        placeholders = {
            new: chr(_FIRST_PLACEHOLDER_CODE_POINT + i)
            for i, new in enumerate(self._long_texts)
        }
        self._table = dict.fromkeys(placeholders.values(), "")
        self._table.update(
            {old: placeholders.get(new, new) for old, new in replacements.items()}
        )

    def __call__(self, text: Column) -> Column:
        return self.spell_out(self.mark(text))

    def mark(self, text: Column) -> Column:
        """Apply single-character replacements and insert placeholders for the rest (first pass)."""
        # Sort deletions last: `translate` drops trailing source characters with no replacement.
        source_chars = sorted(self._table, key=lambda char: not self._table[char])
        return F.translate(
            text,
            "".join(source_chars),
            "".join(self._table[char] for char in source_chars),
        )

    def spell_out(self, translated: Column) -> Column:
        """Expand placeholders and drop unmapped non-ASCII characters (second pass)."""
        separator = chr(_FIRST_PLACEHOLDER_CODE_POINT)
        expansions = F.split(F.lit(separator.join(self._long_texts)), separator)

        def expand_token(token: Column) -> Column:
            code_point = F.ascii(token)
            return F.when(code_point < 128, token).otherwise(
                F.get(expansions, code_point - _FIRST_PLACEHOLDER_CODE_POINT)
            )

        tokens = F.regexp_extract_all(
            translated, F.lit(_ASCII_RUN_OR_OTHER_CHARACTER), 0
        )
        return F.when(is_ascii(translated), translated).otherwise(
            F.array_join(F.transform(tokens, expand_token), "")
        )


def _is_translate_compatible(replacement: str) -> bool:
    # `translate` treats a NUL replacement as a deletion.
    return len(replacement) <= 1 and replacement.isascii() and replacement != "\0"


def fold_to_ascii(text: Column, folds: FoldTable) -> Column:
    """Fold text to ASCII, preserving case and punctuation. Unmapped characters are dropped."""
    return F.when(is_ascii(text), text).otherwise(
        Substitution(dict(folds.entries))(text)
    )


def unlisted_characters(text: Column, folds: FoldTable) -> Column:
    """Return the unmapped characters that folding would drop, in order and including duplicates."""
    non_ascii = F.regexp_replace(text, r"[\x00-\x7f]+", "")
    mapped_chars = "".join(character for character, _ in folds.entries)
    return F.when(is_ascii(text), "").otherwise(
        F.translate(non_ascii, mapped_chars, "")
    )
