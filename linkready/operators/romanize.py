"""Transliteration of names from any script to Latin letters.

A fold table maps one character at a time. That fails for scripts such as Devanagari and kana, where
a sign modifies its neighbour, so these rules can match multiple characters and word endings.
"""

from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable, is_ascii
from linkready.functions.scripts import built_in_rules, iter_letter_variants
from linkready.operators.rewriting import RULE_COLUMNS, Rewriter
from linkready.scaling.evaluation import applied, evaluate_once
from linkready.sources.tables import create_small_table

NAME_FIELDS = ("name_first_middle", "name_last")

# Rule tiers, in priority order. A variant is replaced with its base form, which the second pass
# transliterates. Between passes, a Unicode noncharacter delimits it as a separate word.
_AGREED, _BUILT_IN, _VARIANT = range(3)
_SENTINEL = "\uffff"

# List the Han planes explicitly, because the JVM's Unicode version may predate some characters.
_NON_ASCII_LETTER_PATTERN = r"[\p{L}\x{20000}-\x{3FFFF}&&[^\p{Lm}\x00-\x7F]]"
_MARKS_PATTERN = r"[\p{M}\p{Lm}]+"


@dataclass(frozen=True)
class Romanizer:
    """Transliterates names by longest match, preferring word-end rules over general ones.

    The agreed `spellings` take precedence over the fold table. Built-in rules apply only where
    neither matches, so names covered by those tables keep their hashes. A letter with no
    transliteration, such as a rare Han character, is encoded by code point. The encoding matches the
    same letter elsewhere but never a Latin spelling, so `unread_letters` reports these letters.
    """

    folds: FoldTable
    spellings: DataFrame | None
    use_built_in: bool

    @classmethod
    def of(
        cls,
        folds: FoldTable,
        spellings: DataFrame | None = None,
        use_built_in: bool = True,
    ) -> "Romanizer":
        """Create a romanizer from a fold table and optional agreed spellings.

        `spellings` has columns `rule_no`, `letters`, `word_end` and `ascii_text`. Later rules take
        precedence, and rules containing nulls are ignored. With built-in rules disabled, the output
        depends only on the two tables, so a party using other software can reproduce it.
        """
        if spellings is not None:
            spellings = (
                spellings.select("rule_no", *RULE_COLUMNS)
                .dropna()
                .filter("letters <> ''")
            )
        return cls(folds, spellings, use_built_in)

    def apply(self, people: DataFrame, unread_as: str | None = None) -> DataFrame:
        """Transliterate both raw names. `unread_as` names an optional column for unmapped letters."""
        people = self._rewriter(people.sparkSession).rewrite_columns(
            people, NAME_FIELDS
        )
        romanized = {
            field: applied(spell_by_code_point, field) for field in NAME_FIELDS
        }
        unmapped = {unread_as: applied(_unread, *NAME_FIELDS)} if unread_as else {}
        return people.withColumns(romanized | unmapped)

    def unread_letters(self, people: DataFrame) -> DataFrame:
        """Return each unmapped letter in the names, with its fallback encoding and row count."""
        unmapped = self.apply(people.select(*NAME_FIELDS), unread_as="unread").select(
            "unread"
        )
        return (
            evaluate_once(unmapped, ["unread"])
            .filter("unread <> ''")
            .selectExpr("explode(split(unread, '')) AS letter")
            .groupBy("letter")
            .count()
            .select(
                F.expr("bigint(ascii(letter)) AS code_point"),
                "letter",
                applied(spell_by_code_point, "letter").alias("spelled_as"),
                F.col("count").alias("n_rows"),
            )
        )

    def rules_for(self, people: DataFrame) -> DataFrame:
        """Return the agreed rules, plus others (flagged `is_new`) whose letters occur in the names.

        `code_point` is set for rules that a plain fold table can express. Once both parties adopt
        these rules, they get the same transliterations without the built-in rules.
        """
        names = F.make_valid_utf8(F.concat_ws("", *NAME_FIELDS))
        characters = F.explode(F.regexp_extract_all(names, F.lit(r"[^\x00-\x7F]"), 0))
        used_letters = (
            people.filter(~is_ascii(names))
            .select(characters.alias("letter"))
            .distinct()
        )
        rewriter = self._rewriter(people.sparkSession)
        # Safe to broadcast: Unicode bounds the number of distinct characters.
        built_in = (
            rewriter.rules.filter(f"tier = {_BUILT_IN}")
            .selectExpr("*", "explode(split(letters, '')) AS letter")
            .join(F.broadcast(used_letters), "letter")
            .groupBy(rewriter.rules.columns)
            .count()
            .filter("count = length(letters)")
        )
        single_letter_rules = (
            rewriter.rewrite_words(
                used_letters.selectExpr("letter", "letter AS word"), "letter"
            )
            .withColumn("word", applied(spell_by_code_point, "word"))
            .selectExpr("letter", "false", "word", str(_VARIANT), "NULL")
        )
        candidate_rules = rewriter.rules.filter(f"tier = {_AGREED}").union(
            built_in.drop("count")
        )
        covers_first_letter = F.expr(
            f"tier = {_AGREED} AND letters = first AND NOT word_end"
        )
        return (
            candidate_rules.union(single_letter_rules)
            .withColumn("first", F.expr("left(letters, 1)"))
            .withColumn(
                "is_covered",
                F.bool_or(covers_first_letter).over(Window.partitionBy("first")),
            )
            .filter(f"tier = {_AGREED} OR NOT is_covered")
            .groupBy("first", "letters", "word_end")
            .agg(
                F.expr("max_by(ascii_text, struct(-tier, rule_no)) AS ascii_text"),
                F.expr(f"min(tier) > {_AGREED} AS is_new"),
            )
            .filter(~F.col("is_new") | is_ascii(F.col("ascii_text")))
            .selectExpr(
                "IF(length(letters) > 1 OR word_end, NULL, bigint(ascii(letters))) AS code_point",
                *RULE_COLUMNS,
                "is_new",
            )
        )

    def _rewriter(self, spark: SparkSession) -> Rewriter:
        fold_rules = create_small_table(
            spark, self.folds.entries, "letters STRING, ascii_text STRING"
        )
        default_exprs = (
            "false AS word_end",
            f"{_AGREED} AS tier",
            "bigint(NULL) AS rule_no",
        )
        tables = [fold_rules.selectExpr("*", *default_exprs)]
        if self.spellings is not None:
            tables.append(self.spellings.withColumn("tier", F.lit(_AGREED)))
        if self.use_built_in:
            tables.append(
                spark.createDataFrame(_build_builtin_rules_table()).selectExpr(
                    "inline(rules)"
                )
            )
        rules = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        return Rewriter.of(rules, passes=2 if self.use_built_in else 1)


def spell_by_code_point(text: Column) -> Column:
    """Strip marks and encode each non-ASCII letter as `u` plus five hex digits mapped to `a`-`p`."""

    def encode_character(character: Column) -> Column:
        digits = F.lpad(F.hex(F.ascii(character)), 5, "0")
        encoded = F.concat(
            F.lit("u"), F.translate(digits, "0123456789ABCDEF", "abcdefghijklmnop")
        )
        return F.when(character.rlike(_NON_ASCII_LETTER_PATTERN), encoded).otherwise(
            character
        )

    characters = F.split(F.regexp_replace(text, _MARKS_PATTERN, ""), "")
    return F.when(is_ascii(text), text).otherwise(
        F.array_join(F.transform(characters, encode_character), "")
    )


def _unread(*respelled: Column) -> Column:
    """Return the distinct non-ASCII letters left after rewriting, in order of first occurrence."""
    text = F.concat_ws("", *respelled)
    letters = F.array_distinct(
        F.regexp_extract_all(text, F.lit(_NON_ASCII_LETTER_PATTERN), 0)
    )
    return F.when(is_ascii(text), "").otherwise(F.array_join(letters, ""))


@cache
def _build_builtin_rules_table() -> pa.Table:
    """Pack all rules into one row for tasks to explode, so the planner need not evaluate each one."""
    rules = [(*rule, text, _BUILT_IN) for rule, text in built_in_rules().items()]
    rules += [
        (letter, False, base_form + _SENTINEL, _VARIANT)
        for letter, base_form in iter_letter_variants()
    ]
    rules += [(_SENTINEL, False, "", _VARIANT)]
    fields = zip(
        (*RULE_COLUMNS, "tier"), (pa.string(), pa.bool_(), pa.string(), pa.int32())
    )
    return pa.table({"rules": pa.array([rules], pa.list_(pa.struct(list(fields))))})
