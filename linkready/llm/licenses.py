"""Detect license names and notices in documents using n-gram diagonal voting.

Each word k-gram in a document is hashed and joined to the template positions with the same hash.
A hit votes for its diagonal: the document position minus the template position. An exact copy of a
template puts all its votes on one diagonal, and each inserted or deleted word shifts later votes to
an adjacent one. Nearby diagonals are therefore merged into bands, and bands with enough votes are
verified by word-level alignment.

An edit affects at most k k-grams, which gives a minimum vote count that causes no false negatives.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkready.llm.license_texts import BASE_PHRASES, LICENSE_NAMES, NOTICES
from linkready.llm.text import (
    BARE_WORD_PATTERN,
    DOCUMENT_KEY,
    extract_normalized_words,
    select_exact_columns,
    to_valid_utf8,
    select_texts,
)
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.joins import (
    lookup_join,
    size_aware_join,
    disable_broadcast,
    filter_by_ids,
)
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.scaling.workers import add_package_to_worker_path
from linkready.sources.tables import create_small_table

GRAM_WORDS = 3
MAX_EDIT_PERCENT = 20
BASE, NAME, NOTICE = "base", "name", "notice"


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates (`kind`, `label`, `text`). Only notices allow fuzzy matches."""
    by_kind = {BASE: BASE_PHRASES, NAME: LICENSE_NAMES, NOTICE: NOTICES}
    rows = [
        (kind, *template)
        for kind, templates in by_kind.items()
        for template in templates
    ]
    return create_small_table(spark, rows, "kind string, label string, text string")


def find_licenses(
    docs: DataFrame, templates: DataFrame, max_edit_percent: int = MAX_EDIT_PERCENT
) -> DataFrame:
    """Return one row per template match: `doc`, `kind`, `label`, `start`, `end`, `score`.

    Positions are 0-based word offsets with an exclusive end. Matching ignores ASCII case and
    punctuation. The score is 1 minus the word edit distance divided by the template length. Among
    overlapping notices, only the highest-scoring are kept, including ties. Among names with the
    same start, only the longest is kept. Texts are never truncated. Templates without words are
    ignored.
    """
    texts = select_texts(docs).selectExpr(f"{DOCUMENT_KEY} AS doc", "text")
    templates = materialize(
        _prepare_templates(templates, max_edit_percent), "license-templates"
    )
    bands, n_bands = materialize_counted(
        _find_candidate_bands(texts, templates), "license-bands"
    )
    keyed = texts.withColumn("text_hash", F.col("doc.text_hash"))
    candidates = filter_by_ids(
        keyed, bands.select("doc.text_hash"), n_bands
    ).dropDuplicates(["doc"])
    return _resolve_overlapping_notices(
        _verify(candidates, size_aware_join(bands, templates, ["template_id"]))
    )


def license_report(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Summarize license matches for each row of `docs`, including duplicate and null ids.

    `n_base` counts base phrase matches, and `first_word` and `last_word` are their minimum and
    maximum start, or null. `base_labels` lists their labels and `labels` those of all matches,
    sorted and comma-separated. `score` is the best match score, or 0. A null text has no words.
    Other input columns are ignored.
    """
    base_filter = f"FILTER (WHERE kind = '{BASE}')"
    match_summary = (
        find_licenses(docs, templates)
        .groupBy("doc")
        .agg(
            F.expr(f"count(*) {base_filter} AS n_base"),
            F.expr(f"min(start) {base_filter} AS first_word"),
            F.expr(f"max(start) {base_filter} AS last_word"),
            F.expr(f"sort_array(collect_set(label) {base_filter}) AS base_labels"),
            F.expr("sort_array(collect_set(label)) AS labels"),
            F.expr("max(score) AS score"),
        )
    )
    n_words = (
        F.regexp_count("text", F.lit(BARE_WORD_PATTERN)).cast("long").alias("n_words")
    )
    word_counts = select_texts(docs).select(F.expr(f"{DOCUMENT_KEY} AS doc"), n_words)
    return lookup_join(word_counts, match_summary, ["doc"]).selectExpr(
        "doc.doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "coalesce(score, 0) AS score",
    )


def _prepare_templates(templates: DataFrame, max_edit_percent: int) -> DataFrame:
    """Compute each template's `words`, n-gram size `k` and `max_edits`, capped to leave a vote."""
    tokenized = select_exact_columns(templates, "kind", "label", "text").select(
        "kind", "label", extract_normalized_words(to_valid_utf8("text")).alias("words")
    )
    max_edits = f"least(length * {max_edit_percent} div 100, length div k - 1)"
    return (
        tokenized.where("size(words) > 0")
        .distinct()
        .selectExpr(
            "monotonically_increasing_id() AS template_id",
            "*",
            "size(words) AS length",
            f"least(length, {GRAM_WORDS}) AS k",
            f"int(IF(kind = '{NOTICE}', {max_edits}, 0)) AS max_edits",
        )
    )


def _hash_ngrams(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode `words` into one `gram` hash per `position` and n-gram length (`variant`)."""
    shifted = (f"slice(words, {n + 1}, size(words))" for n in range(max(lengths)))
    ngrams = evaluate_once(df, ["words"]).selectExpr(
        "* EXCEPT (words)",
        f"posexplode(arrays_zip({', '.join(shifted)})) AS (position, run)",
    )
    hashes = (
        f"xxhash64({k}, {', '.join(f'run.`{n}`' for n in range(k))})" for k in lengths
    )
    return ngrams.selectExpr(
        "* EXCEPT (run)", f"posexplode(array({', '.join(hashes)})) AS (variant, gram)"
    ).withColumn("variant", F.lit(lengths)[F.col("variant")])


def _find_candidate_bands(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the diagonal bands (`low` to `high`) that reach a template's minimum vote count."""
    lengths = sorted(k for (k,) in templates.select("k").distinct().collect()) or [
        GRAM_WORDS
    ]
    template_ngrams = (
        _hash_ngrams(templates, lengths)
        .where("variant = k AND position + k <= length")
        .selectExpr(
            "gram",
            "template_id",
            "position AS offset",
            "max_edits",
            "length - k + 1 - k * max_edits AS min_votes",
        )
    )
    doc_ngrams = _hash_ngrams(
        texts.select("doc", extract_normalized_words(F.col("text")).alias("words")),
        lengths,
    )
    group_cols = ("doc", "template_id", "max_edits", "min_votes")
    diagonals = (
        size_aware_join(doc_ngrams.drop("variant"), template_ngrams, ["gram"], "inner")
        .groupBy(*group_cols, F.expr("position - offset AS diagonal"))
        .count()
    )
    window = Window.partitionBy("doc", "template_id").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col(
        "max_edits"
    )
    return (
        diagonals.withColumn("is_apart", is_new_band)
        .withColumn("band", F.count_if("is_apart").over(window))
        .groupBy(*group_cols, "band")
        .agg(
            F.expr("sum(count) votes"),
            F.expr("min(diagonal) low"),
            F.expr("max(diagonal) high"),
        )
        .where("votes >= min_votes")
        .select("doc", "template_id", "low", "high")
    )


def _verify(texts: DataFrame, bands: DataFrame) -> DataFrame:
    """Align each band's template to its document excerpt and keep matches within `max_edits`."""
    add_package_to_worker_path(texts.sparkSession)

    @F.pandas_udf("edits int, start int, end int")
    def align_udf(templates: pd.Series, excerpts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(align, templates, excerpts), columns=["edits", "start", "end"]
        )

    tokenized = texts.select(
        "doc", extract_normalized_words(F.col("text")).alias("doc_words")
    )
    excerpts = bands.join(disable_broadcast(tokenized), "doc").selectExpr(
        "* EXCEPT (doc_words)",
        "greatest(low - max_edits, 0) AS first",
        "slice(doc_words, first + 1, high + length + max_edits - first) AS excerpt",
    )
    return (
        excerpts.select("*", F.inline(F.array(align_udf("words", "excerpt"))))
        .where("edits <= max_edits")
        .selectExpr(
            "doc",
            "kind",
            "label",
            "bigint(first + start) AS start",
            "bigint(first + end) AS end",
            "1 - edits / length AS score",
        )
    )


def align(template: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return (edit distance, start, end) of the template's first best match in `words`."""
    if np.array_equal(template, words):
        return 0, 0, len(words)
    # Each DP cell encodes edits * edit_cost + start, so taking the minimum also tracks the start.
    edit_cost = len(words) + 1
    costs = np.arange(edit_cost)
    insertion_costs = costs * edit_cost
    for word in template:
        substitution_costs = costs[:-1] + edit_cost * (words != word)
        costs = np.r_[
            costs[0] + edit_cost, np.minimum(costs[1:] + edit_cost, substitution_costs)
        ]
        costs = np.minimum.accumulate(costs - insertion_costs) + insertion_costs
    end = int(costs.argmin())
    return *divmod(int(costs[end]), edit_cost), end


def _resolve_overlapping_notices(spans: DataFrame) -> DataFrame:
    """Keep the best-scoring overlapping matches, as related notices differ by a word or two."""
    window = Window.partitionBy("doc", "kind").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("stretch", F.count_if("is_apart").over(window))
        .withColumn(
            "best", F.max("score").over(Window.partitionBy("doc", "kind", "stretch"))
        )
        .withColumn(
            "longest", F.max("end").over(Window.partitionBy("doc", "kind", "start"))
        )
        .where(f"score = best AND (kind <> '{NAME}' OR end = longest)")
        .select(spans.columns)
    )
