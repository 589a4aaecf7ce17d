"""Quality rules with cutoffs calibrated to bound the false rejection rate of good documents.

A rule is a ratio that is high in low-quality text, such as symbols per character. A quarter of the
labelled documents set each rule's baseline: the upper end of the normal range for good documents.
Candidate cutoffs are the baselines times one tolerance from a fixed grid. The remaining labelled
documents are the holdout set. For each stratum and tolerance, an exact binomial test checks whether
the rules together reject more than `risk` of the good documents. The tolerances are nested, so
fixed-sequence testing from loose to strict adds no error, and a Bonferroni correction covers the
strata. Among the tolerances that pass, the one with the fewest holdout errors is selected.

This implements Learn then Test (Angelopoulos et al., 2021) using only DataFrame functions.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkready.llm.text import (
    WHITESPACE_WORD_PATTERN,
    bind,
    select_exact_columns,
    select_texts,
)
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.joins import size_aware_join
from linkready.scaling.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Each rule is a ratio of columns returned by `compute_quality_metrics`.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "exclamations": "n_exclamations / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "echoed_words": "n_echoed_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
MIN_UNIT = 0.02
# Grid step s corresponds to the tolerance 2 ** (s / STEPS_PER_DOUBLING), ranging from 1/64 to 256.
STEPS_PER_DOUBLING = 8
FIRST_STEP = -48
LAST_STEP = 64


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the per-row counts used by the rules, in a single pass without a shuffle.

    A null text has no words, and all its counts are 0. Texts are never truncated, and memory use is
    linear in text length. Null and duplicate ids are preserved. The column named by `stratum` is
    cast to string and returned as `stratum`; other columns are ignored.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = (
        select_texts(docs, stratum)
        .toDF("doc_id", "text", "stratum")
        .withColumns(
            {
                "words": F.regexp_extract_all(text, F.lit(WHITESPACE_WORD_PATTERN), 0),
                "lines": F.filter(
                    F.split(text, "\n"),
                    lambda line: line.rlike(WHITESPACE_WORD_PATTERN),
                ),
            }
        )
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": F.size(lines),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_exclamations": F.expr(
            "octet_length(text) - octet_length(replace(text, '!'))"
        ),
        "n_echoed_words": F.expr(
            "size(filter(words, (word, i) -> word = get(words, i - 1)))"
        ),
    }
    metrics = evaluate_once(tokenized, ["words", "lines"]).select(
        "doc_id",
        F.col("stratum").cast("string"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed))


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _count_repeat_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams. Hashing only skips the sort when there are none."""
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(ngrams, i - 1)["text"], F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def add_coverage(acc: Column, start: Column) -> Column:
        end = start + REPEAT_WINDOW
        n_words = acc["n"] + end - F.greatest(start, acc["end"])
        return F.struct(n_words.alias("n"), end.alias("end"))

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngram_structs = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", *get_ngram(i)).alias("text"), i.alias("start")
        ),
    )
    duplicate_starts = bind(F.sort_array(ngram_structs), find_duplicate_starts)
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            F.aggregate(
                duplicate_starts, F.expr("struct(0 AS n, 0 AS end)"), add_coverage
            )["n"]
        )
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return P(X <= k) for X ~ Binomial(n, p), or 1 if `k` is not below the mean.

    Terms are summed from `k` downwards. The mth is below exp(-m * (m - 1) / 2k) times the first,
    so the sum of all terms beyond 12 * sqrt(k) is negligible in double precision for any `n`.
    """

    def add_term(acc: Column, j: Column) -> Column:
        term = acc["term"] * j / (n - j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (acc["sum"] + term).alias("sum"))

    log_n_choose_k = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = F.exp(log_n_choose_k + k * math.log(p) + (n - k) * math.log1p(-p))
    lower_bound = F.greatest(k - F.ceil(12 * F.sqrt(k)), F.lit(0))
    relative_tail = F.aggregate(
        F.sequence(k, lower_bound, F.lit(-1)),
        F.expr("struct(1D AS term, 1D AS sum)"),
        add_term,
    )
    return F.when(k < n * p, pmf_at_k * relative_tail["sum"]).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter that limits the false rejection rate of every stratum to `risk`.

    The guarantee holds with probability `confidence`, for documents that pass the fixed base rules
    and follow the same distribution as the labelled ones. Null is a separate stratum. Cutoffs are
    never shared between strata: a stratum with too few labels for any test to pass is not
    `certified`, and only the base rules apply to it.
    """

    risk: float = 0.05
    confidence: float = 0.95
    rules: Mapping[str, str] = field(default_factory=RULES.copy)

    def __post_init__(self):
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie between 0 and 1")

    def apply(
        self, docs: DataFrame, labels: DataFrame, stratum: str = "lang"
    ) -> DataFrame:
        """Compute metrics, calibrate the cutoffs and evaluate each document against them.

        Texts are scanned once. An empty input returns no rows.
        """
        metrics = materialize(
            compute_quality_metrics(docs, stratum), "quality-measures"
        )
        return self.judge(metrics, self.calibrate(metrics, labels))

    def calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per certified stratum, with its per-rule `cutoffs` and test statistics.

        `labels` has `doc_id` and `quality` (1 for good). Null labels are ignored, duplicate rows
        count once, and a document is good if any of its labels is 1. Tolerance ties resolve to the
        median, or the looser of the middle two, which leaves a margin on both sides.
        """
        doc_labels = (
            select_exact_columns(labels, "doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(F.expr("max(int(quality)) = 1 AS good"))
        )
        eligible = metrics.filter("NOT base_failed AND doc_id IS NOT NULL").distinct()
        labelled = materialize(eligible.join(doc_labels, "doc_id"), "quality-labelled")
        is_training = F.expr("pmod(xxhash64(doc_id), 4) = 0")
        baselines = self._units(labelled.filter(is_training & F.col("good")))
        test_results = self._test_ladder(
            self._tally(labelled.filter(~is_training), baselines)
        )

        stratum_window = Window.partitionBy("stratum")
        n_errors = F.expr("IF(certified, n_good_rejected + n_bad_kept, NULL)")
        best_step = F.when(
            n_errors == F.min(n_errors).over(stratum_window), F.col("step")
        )
        selected = (
            test_results.withColumn("best_step", best_step)
            .filter("step = best_step")
            .groupBy("stratum", "n_good", "level")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(step, n_good_rejected, p_value))) AS best"
                )
            )
            .selectExpr(
                "* EXCEPT (best)", "inline(array(get(best, int(size(best) / 2))))"
            )
        )
        tolerance = F.pow(F.lit(2), F.col("step") / STEPS_PER_DOUBLING)
        cutoffs = F.struct(
            *(
                (tolerance * baseline).alias(rule)
                for rule, baseline in baselines.items()
            )
        )
        return materialize(
            selected.withColumn("cutoffs", cutoffs).drop("step"), "quality-cutoffs"
        )

    def judge(self, metrics: DataFrame, calibration: DataFrame) -> DataFrame:
        """Add `kept`, comma-separated `broken_rules` and `certified` to each row of `metrics`.

        A ratio equal to its cutoff does not violate the rule.
        """
        # Wrap the join key in a struct to make the join null-safe.
        join_key = "struct(stratum) AS stratum_key"
        rows = metrics.selectExpr("*", join_key)
        cutoffs = calibration.selectExpr("cutoffs", join_key)
        violations = (
            F.when(F.expr(ratio) > F.col("cutoffs")[rule], rule)
            for rule, ratio in self.rules.items()
        )
        broken_rules = F.concat_ws(",", *violations)
        return size_aware_join(rows, cutoffs, ["stratum_key"]).select(
            *metrics.columns,
            (~F.col("base_failed") & (broken_rules == "")).alias("kept"),
            broken_rules.alias("broken_rules"),
            F.isnotnull("cutoffs").alias("certified"),
        )

    def _units(self, good_docs: DataFrame) -> dict[str, float]:
        baseline_exprs = (
            f"greatest(round(avg({ratio}) + 3 * stddev_pop({ratio}), 4), {MIN_UNIT}D)"
            for ratio in self.rules.values()
        )
        return dict(zip(self.rules, good_docs.selectExpr(*baseline_exprs).first()))

    def _tally(self, holdout: DataFrame, baselines: Mapping[str, float]) -> DataFrame:
        """Count good and bad documents by stratum and by the strictest step that keeps them."""
        scaled = ", ".join(
            f"({self.rules[rule]}) / {baseline}D"
            for rule, baseline in baselines.items()
        )
        step = f"ceil({STEPS_PER_DOUBLING} * log2(array_max(array({scaled}))))"
        kept_from = F.expr(
            f"least(greatest({step}, {FIRST_STEP}), {LAST_STEP + 1}) AS kept_from"
        )
        counts = holdout.groupBy("stratum", kept_from).agg(
            F.expr("count_if(good) AS good"), F.expr("count_if(NOT good) AS bad")
        )
        n_good = F.sum("good").over(Window.partitionBy("stratum"))
        return materialize(counts.withColumn("n_good", n_good), "quality-tally")

    def _test_ladder(self, counts: DataFrame) -> DataFrame:
        """Run the binomial test for each stratum and step, with one row each regardless of skew.

        Strata too small to pass even uncorrected are skipped and left out of the Bonferroni count.
        """
        min_samples = math.ceil(math.log1p(-self.confidence) / math.log1p(-self.risk))
        counts = counts.filter(f"n_good >= {min_samples}")
        alpha = (1 - self.confidence) / max(
            counts.select("stratum").distinct().count(), 1
        )
        loosest_first = Window.partitionBy("stratum").orderBy(F.desc("step"))
        p_value = binomial_tail(F.col("n_good_rejected"), F.col("n_good"), self.risk)
        return (
            counts.withColumn(
                "step", F.expr(f"explode(sequence({FIRST_STEP}, {LAST_STEP}))")
            )
            .groupBy("stratum", "step")
            .agg(
                F.expr("sum(good) AS n_good"),
                F.expr("sum(IF(kept_from > step, good, 0)) AS n_good_rejected"),
                F.expr("sum(IF(kept_from > step, 0, bad)) AS n_bad_kept"),
            )
            .withColumns({"p_value": p_value, "level": F.lit(alpha)})
            .withColumn("certified", F.max("p_value").over(loosest_first) <= alpha)
        )
