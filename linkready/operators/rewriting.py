"""Rule-based text rewriting that applies the longest match at each position.

Names repeat, and their words repeat even more often, so each distinct word is processed once:

1. Explode each word into short substrings and join them to the rules.
2. Apply each word's matches from left to right, skipping any that overlap an earlier match.
3. Join the words back to the distinct texts, and the texts back to the input rows.

Everything runs in the JVM, and the rules table can be of any size.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.functions.folding import is_ascii
from linkready.scaling.joins import lookup_join, row_size_sql, within_broadcast_limits
from linkready.scaling.scratch import materialize_measured
from linkready.schema import quoted

RULE_COLUMNS = ("letters", "word_end", "ascii_text")

# Words are split on non-letter ASCII characters.
_SEPARATORS = r"\x00-\x40\x5B-\x60\x7B-\x7F"
_ASCII_RUN = r"[\x00-\x7F]++"
_WORD = f"[^{_SEPARATORS}]++"
_GAP = f"[{_SEPARATORS}]*+"
# A word continues if a letter or mark follows, possibly after a few zero-width (non-)joiners.
_WORD_GOES_ON = r"\A[\x{200C}\x{200D}]*+[\p{L}\p{M}\x{20000}-\x{3FFFF}]"
_LOOKAHEAD = 8

# Matches with the same start position sort by priority, and only the first is applied.
_RULE_RANK_SQL = (
    "struct(NOT applies, tier, -width, NOT word_end, isnull(rule_no), ~rule_no)"
)
_APPLY_MATCHES_SQL = """
    aggregate(
        sort_array(collect_list(struct(start, rank, width, text))),
        struct(0 AS next, '' AS text),
        (done, match) -> IF(
            match.start = done.next,
            struct(done.next + match.width AS next, done.text || match.text AS text),
            done),
        done -> done.text)"""

_KEY = "_linkready_digest"
_TEXT = "_linkready_rewritten"


@dataclass(frozen=True)
class Rewriter:
    """Replaces non-ASCII `letters` with `ascii_text`, leaving unmatched characters unchanged.

    Rules with `word_end` match only at the end of a word. Rules matching at the same position are
    ranked by lowest `tier`, then longest match, then `word_end` first, then highest `rule_no`. With
    multiple `passes`, each pass rewrites the output of the previous one.
    """

    rules: DataFrame
    longest: int
    is_small: bool
    passes: int

    @classmethod
    def of(cls, rules: DataFrame, passes: int = 1) -> "Rewriter":
        """Create a rewriter, measuring the longest rule and whether the rules can be broadcast."""
        rules = rules.select(*RULE_COLUMNS, "tier", "rule_no")
        rules = rules.filter(~F.col("letters").rlike(_ASCII_RUN))
        agg_exprs = ("max(length(letters))", "count(*)", f"sum({row_size_sql(rules)})")
        max_length, n_rules, n_bytes = rules.selectExpr(*agg_exprs).first()
        return cls(
            rules,
            max_length or 1,
            within_broadcast_limits(n_rules, n_bytes or 0),
            passes,
        )

    def rewrite_words(self, words: DataFrame, key: str) -> DataFrame:
        """Return the `key` column, which must be unique, and the rewritten `word`."""
        return reduce(
            lambda acc, _: self._rewrite_once(acc, key), range(self.passes), words
        )

    def _rewrite_once(self, words: DataFrame, key: str) -> DataFrame:
        # An ASCII run is a single segment. Every other character starts one with bounded lookahead.
        lookahead = f"{_ASCII_RUN}|.{{1,{self.longest + _LOOKAHEAD}}}"
        segments = F.regexp_extract_all(
            "word", F.lit(f"(?s)(?=({lookahead}))(?:{_ASCII_RUN}|.)")
        )
        widths = f"sequence(1, IF(is_ascii, 1, least(length(ahead), {self.longest})))"
        substrings = (
            words.select(key, F.posexplode_outer(segments).alias("start", "ahead"))
            .selectExpr("*", "(ascii(ahead) > 127) IS NOT TRUE AS is_ascii")
            .selectExpr("*", f"explode({widths}) AS width")
            .selectExpr("*", "IF(is_ascii, ahead, left(ahead, width)) AS letters")
        )
        word_end_check = (
            f"NOT (word_end AND substr(ahead, width + 1) RLIKE r'{_WORD_GOES_ON}')"
        )
        return (
            _choose_left_join(self.is_small)(substrings, self.rules, ["letters"])
            .selectExpr("*", f"ascii_text IS NOT NULL AND {word_end_check} AS applies")
            .filter("applies OR width = 1")
            .selectExpr(
                "*",
                f"{_RULE_RANK_SQL} AS rank",
                "IF(applies, ascii_text, letters) AS text",
            )
            .groupBy(key)
            .agg(F.expr(f"{_APPLY_MATCHES_SQL} AS word"))
        )

    def rewrite_columns(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Rewrite the given text columns. The input is scanned more than once.

        The distinct rewritten texts are broadcast if their measured size allows it. Otherwise, rows
        with non-ASCII text use a shuffle join, while ASCII-only rows bypass the shuffle.
        """
        values = [F.col(quoted(name)) for name in columns]
        texts = df.select(F.explode(F.array(*values)).alias("text"))
        texts = self._rewrite_texts(texts.filter(~is_ascii(F.col("text"))).distinct())
        texts, can_broadcast = materialize_measured(texts, "rewritten-texts")

        def rewrite_column(acc: DataFrame, name: str) -> DataFrame:
            value = F.col(quoted(name))
            keyed = acc.withColumn(_KEY, F.when(~is_ascii(value), _digest(value)))
            joined = _choose_left_join(can_broadcast)(keyed, texts, [_KEY])
            return joined.withColumn(name, F.coalesce(_TEXT, value)).drop(_KEY, _TEXT)

        if can_broadcast:
            return reduce(rewrite_column, columns, df)
        all_ascii = is_ascii(F.concat_ws("", *values))
        return df.filter(all_ascii).union(
            reduce(rewrite_column, columns, df.filter(~all_ascii))
        )

    def _rewrite_texts(self, texts: DataFrame) -> DataFrame:
        tokens = F.regexp_extract_all(
            F.make_valid_utf8("text"), F.lit(_GAP + _WORD + _GAP), 0
        )
        tokenized = (
            texts.select(_digest(F.col("text")), F.posexplode(tokens))
            .toDF(_KEY, "place", "piece")
            .withColumn("word", F.regexp_extract("piece", _WORD, 0))
            .withColumn("word_key", _digest(F.col("word")))
        )
        words = tokenized.filter(~is_ascii(F.col("word"))).dropDuplicates(["word_key"])
        words = self.rewrite_words(words, "word_key").toDF("word_key", "rewritten")
        token_sql = "coalesce(replace(piece, word, rewritten), piece) AS piece"
        sorted_tokens_sql = (
            f"sort_array(collect_list(struct(place, {token_sql}))).piece"
        )
        return (
            lookup_join(tokenized, words, ["word_key"])
            .groupBy(_KEY)
            .agg(F.expr(f"array_join({sorted_tokens_sql}, '') AS {_TEXT}"))
        )


def _digest(text: Column) -> Column:
    """Hash text to a fixed-size join key to avoid repeating long strings on every exploded row."""
    return F.unhex(F.sha2(text, 224))


def _choose_left_join(
    can_broadcast: bool,
) -> Callable[[DataFrame, DataFrame, list[str]], DataFrame]:
    def broadcast_join(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
        return df.join(F.broadcast(lookup), keys, "left")

    return broadcast_join if can_broadcast else lookup_join
