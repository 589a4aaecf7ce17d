"""Score document toxicity by matching clauses against a weighted grammar.

Tokens are joined to a lexicon to look up their roles, and the composed transducer from
`toxic_grammar` runs over each clause's role sequence. Training learns additional insult words, in
any language, and a logistic model that maps total clause weight and text length to a probability.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.text import DOCUMENT_KEY, bind, select_exact_columns, select_texts
from linkready.llm.toxic_grammar import CUE_WORDS, GRAMMAR, INSULT, ROLES
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.joins import lookup_join, size_aware_join
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize, materialize_counted, workspace
from linkready.sources.tables import create_small_table, store

# A clause delimiter includes any closing quote. Tokens (lowercased) are words, 't, 'll and quotes.
CLAUSE_END_PATTERN = r'[.!?;\n]+["”»]?'
TOKEN_PATTERN = r"""[\p{L}\p{M}\p{N}]+|['’](?:t|ll)\b|["“”„«»]"""

# A word is learned as an insult if the lower confidence bound on the toxic rate of the texts that
# contain it exceeds base_rate + MIN_LIFT * (1 - base_rate), where base_rate covers all texts.
MIN_LIFT, STANDARD_ERRORS = 1 / 3, 2
BUILT_IN_STRENGTH = 0.75

# The log-odds are linear in these features. Lengths are smoothed by about a hundred words, so that
# a weak match does not get a high density just because its text is short.
_FEATURES = ("1D", "log1p(weight)", "log1p(weight * 600 / (n_chars + 600D))")
_PRIOR, _PRIOR_STRENGTH = (-4.0, 3.0, 4.0), 0.3
_BINS_PER_UNIT = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` of unique words with their `role` and `strength`, and logistic coefficients.

    Input requires `doc_id` and `text`; other columns are ignored regardless of name. Texts are never
    truncated. A null or empty text has no clauses, and an empty input returns no rows.
    """

    lexicon: DataFrame
    coefficients: tuple[float, ...] = _PRIOR

    @classmethod
    def train(cls, docs: DataFrame, labels: DataFrame) -> "ToxicityModel":
        """Train on all documents that appear in `labels` (`doc_id`, `toxic`: 1 or 0).

        Null labels are ignored, and a document is toxic if any of its labels is positive. Exact
        duplicates and most near-duplicates count once, so that a heavily duplicated text cannot
        bias the lexicon. Without labels, the model uses the built-in words and default coefficients.
        """
        with workspace(docs.sparkSession, "toxic-lexicon") as persist:
            examples, n_toxic = materialize_counted(
                _build_training_examples(docs, labels), "examples", "toxic"
            )
            base_rate = n_toxic / max(examples.count(), 1)
            examples = repartition_small_scan(examples)
            model = cls(persist(_learn_lexicon(examples, base_rate)))
            # The features are log-scaled, so there are few bins to collect at any data size.
            bin_exprs = ", ".join(
                f"round({feature} * {_BINS_PER_UNIT})" for feature in _FEATURES
            )
            bins = model._weighed(examples, "toxic").groupBy(
                F.expr(f"array({bin_exprs})"), "toxic"
            )
            return replace(
                model,
                coefficients=_fit_logistic_regression(sorted(bins.count().collect())),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`. Raise an error if the save was incomplete."""
        [(coefficients,)] = spark.read.parquet(f"{path}/coefficients").take(2)
        return cls(spark.read.parquet(f"{path}/lexicon"), tuple(coefficients))

    def save(self, path: str) -> None:
        """Save the model to a new directory, to score later crawls consistently without labels."""
        lexicon = store(self.lexicon, f"{path}/lexicon")
        coefficients_df = create_small_table(
            lexicon.sparkSession, [[self.coefficients]], "values array<double>"
        )
        store(coefficients_df, f"{path}/coefficients")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `score`, matched clause count `n_clauses` and total `weight`.

        The score is between 0 and 1, non-decreasing in the weight, and the same for identical
        texts. Duplicate rows and null ids are preserved.
        """
        log_odds = " + ".join(
            f"{c!r}D * {x}" for c, x in zip(self.coefficients, _FEATURES)
        )
        return self._weighed(docs).selectExpr(
            "doc.doc_id",
            f"1 / (1 + exp(-({log_odds}))) AS score",
            "n_clauses",
            "weight",
        )

    def clauses(self, docs: DataFrame) -> DataFrame:
        """Return matched clauses for review: `doc_id`, zero-based `clause_no`, `clause`, `weight`."""
        matched = lookup_join(
            _split_clauses(docs), self._matches(docs), ["doc", "clause_no"], "inner"
        )
        return matched.selectExpr(
            "doc.doc_id", "clause_no", "trim(clause) AS clause", "weight"
        )

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Return the weight of each clause that matches the grammar.

        Only words that have a role are shuffled. A cue's scope never crosses a comma.
        """
        tokens = (
            _split_clauses(docs, F.lower("text"))
            .selectExpr(
                "doc",
                "clause_no",
                "posexplode(split(clause, ',')) AS (phrase_no, phrase)",
            )
            .select(
                "*", F.posexplode(_tokenize(F.col("phrase"))).alias("position", "word")
            )
        )
        roles = self.lexicon.withColumn(
            "role", F.array_position(F.lit(list(ROLES)), F.col("role"))
        )
        position_expr = "shiftleft(bigint(phrase_no), 32) + position AS place"
        cues_expr = f"sort_array(collect_set(struct({position_expr}, int(role - 1) AS role, strength))) AS cues"
        return (
            size_aware_join(tokens, roles, ["word"], "inner")
            .groupBy("doc", "clause_no")
            .agg(F.expr(cues_expr))
            .select("doc", "clause_no", GRAMMAR.weigh(F.col("cues")).alias("weight"))
            .transform(evaluate_once, ["weight"])
            .filter("weight > 0")
        )

    def _weighed(self, docs: DataFrame, *extra_cols: str) -> DataFrame:
        # Sum as decimals so that the result does not depend on row order.
        total_weight = F.expr("double(sum(CAST(weight AS DECIMAL(20, 9)))) AS weight")
        totals = (
            self._matches(docs)
            .groupBy("doc")
            .agg(F.expr("count(*) AS n_clauses"), total_weight)
        )
        doc_lengths = select_texts(docs, *extra_cols).selectExpr(
            f"{DOCUMENT_KEY} AS doc", "length(text) AS n_chars", *extra_cols
        )
        return lookup_join(doc_lengths, totals, ["doc"]).fillna(
            0, ["n_clauses", "weight"]
        )


def _split_clauses(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    keyed_docs = select_texts(docs).selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    return keyed_docs.select(
        "doc",
        F.posexplode(F.split(text, CLAUSE_END_PATTERN)).alias("clause_no", "clause"),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join texts to their labels and remove near-duplicates by label and word-trigram MinHash."""

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, index: Column) -> Column:
            return F.xxhash64(word, F.get(words, index + 1), F.get(words, index + 2))

        first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1)))
        return F.array_min(F.transform(first_words, hash_trigram))

    doc_labels = (
        select_exact_columns(labels, "doc_id", "toxic").dropna().groupBy("doc_id")
    )
    doc_labels = materialize(
        doc_labels.agg(F.expr("max(int(toxic)) > 0 AS toxic")), "verdicts"
    )
    # Labels too large to broadcast force a shuffle of all texts; materializing releases its files.
    labelled = materialize(
        size_aware_join(select_texts(docs), doc_labels, ["doc_id"], "inner"), "labelled"
    )
    minhash_groups = labelled.groupBy(
        bind(F.split("text", " "), compute_minhash).alias("doc_id"), "toxic"
    )
    return minhash_groups.agg(F.min("text").alias("text"))


def _learn_lexicon(examples: DataFrame, base_rate: float) -> DataFrame:
    """Build the lexicon from the built-in cue words and the insults learned from `examples`.

    A learned insult's strength is the lower bound of its Wilson interval. A built-in insult's
    strength is clamped to that interval. Other cues are unchanged.
    """
    cues = [(word, role) for role, words in CUE_WORDS.items() for word in words.split()]
    z = f"{STANDARD_ERRORS}D"
    centre = f"k + {z} * {z} / 2"
    margin = f"{z} * sqrt(k / n * (n - k) + {z} * {z} / 4)"
    bounds = (
        examples.select(
            "toxic", F.explode(F.array_distinct(_tokenize(F.lower("text"))))
        )
        .groupBy(F.col("col").alias("word"))
        .agg(F.expr("count_if(toxic) AS k"), F.expr("count(*) AS n"))
        .selectExpr(
            "word",
            f"({centre} - {margin}) / (n + {z} * {z}) AS low",
            f"({centre} + {margin}) / (n + {z} * {z}) AS high",
        )
    )
    strength_expr = f"""
        CASE
            WHEN role IS NULL THEN low
            WHEN role = '{INSULT}' THEN least(greatest({BUILT_IN_STRENGTH}D, low), high)
            ELSE 1
        END AS strength"""
    return (
        create_small_table(examples.sparkSession, cues, "word string, role string")
        .join(bounds, "word", "full")
        .filter(f"role IS NOT NULL OR low > {base_rate + MIN_LIFT * (1 - base_rate)}D")
        .selectExpr("word", f"coalesce(role, '{INSULT}') AS role", strength_expr)
    )


def _fit_logistic_regression(
    bins: list[tuple[list[float], bool, int]],
) -> tuple[float, ...]:
    """Fit coefficients to binned counts, with non-negative slopes and an L2 penalty around the prior."""
    if not bins:
        return _PRIOR
    features, is_toxic, counts = (np.array(column, float) for column in zip(*bins))
    features, prior = features / _BINS_PER_UNIT, np.array(_PRIOR)

    def loss(candidate: np.ndarray) -> float:
        log_odds = features @ candidate
        log_loss = counts @ (np.logaddexp(0, log_odds) - is_toxic * log_odds)
        return log_loss + _PRIOR_STRENGTH * np.sum((candidate - prior) ** 2) / 2

    coefs, lower_bounds = prior, np.r_[-np.inf, np.zeros(len(prior) - 1)]
    for _ in range(40):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - is_toxic)) + _PRIOR_STRENGTH * (
            coefs - prior
        )
        is_free = (coefs > lower_bounds) | (gradient < 0)
        free_features = features * is_free
        hessian = free_features.T * (counts * probs * (1 - probs)) @ free_features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient * is_free
        )
        coefs = min(
            (np.maximum(coefs - step / 2**n, lower_bounds) for n in range(20)), key=loss
        )
    return tuple(coefs.round(6).tolist())
