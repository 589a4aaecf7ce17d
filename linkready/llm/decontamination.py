"""Detect benchmark contamination in training documents using a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.llm.positional_index import PositionalIndex
from linkready.llm.text import (
    extract_normalized_words,
    filter_documents,
    select_exact_columns,
    to_valid_utf8,
)
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.joins import lookup_join, size_aware_join, filter_by_ids
from linkready.scaling.scratch import materialize, workspace

WINDOW_WORDS = 10
SLOP = 2


def find_leaks(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item in the documents.

    `benchmark` has `item_id` and `text` columns. Items shorter than `window` form a single window,
    items with null text or no words are skipped, and duplicate rows count once. Returns `doc`,
    `item_id`, `start`, `end` and `n_gaps`, the number of extra words in the match (at most `slop`).
    """
    items = select_exact_columns(benchmark, "item_id", "text").withColumn(
        "words", extract_normalized_words(to_valid_utf8("text"))
    )
    starts_expr = f"sequence(1, greatest(size(words) - {window} + 1, 1))"
    windows = (
        evaluate_once(items, ["words"])
        .filter("size(words) > 0")
        .selectExpr(
            "item_id",
            f"explode(transform({starts_expr}, i -> slice(words, i, {window})))",
        )
        .toDF("item_id", "words")
        .distinct()
    )
    phrase_id = F.monotonically_increasing_id().alias("phrase_id")
    phrases = materialize(
        windows.select("words").distinct().select("words", phrase_id), "phrases"
    )
    phrase_items = lookup_join(windows, phrases, ["words"], "inner").select(
        "phrase_id", "item_id"
    )
    matches = index.search(phrases, slop)
    leaks = size_aware_join(
        matches, materialize(phrase_items, "phrase-items"), ["phrase_id"], "inner"
    )
    return leaks.select("doc", "item_id", "start", "end", "n_gaps")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = SLOP
) -> DataFrame:
    """Report benchmark overlap for each row of `docs`, including rows with duplicate or null ids.

    `n_hit` is how many of the row's `n_words` are covered by an exact window match, and
    `contaminated` is true if any are. `items` lists the ids of exactly matched items and
    `near_items` those matched only with gaps, both sorted as strings. Items with a null id count
    toward `n_hit` but are not listed. Null text has no words, and long texts are never truncated.
    Other columns are ignored regardless of name. An empty benchmark flags no rows.
    """
    index = PositionalIndex.build(docs)
    leaks = materialize(find_leaks(index, benchmark, window, slop), "leaks")
    hit_counts = (
        leaks.filter("n_gaps = 0")
        .selectExpr("doc", "explode(sequence(start, end - 1)) AS position")
        .groupBy("doc")
        .agg(F.expr("count(DISTINCT position) AS n_hit"))
    )
    matched_items = (
        leaks.groupBy("doc", F.expr("string(item_id) AS item"))
        .agg(F.expr("min(n_gaps) = 0 AS exact"))
        .groupBy("doc")
        .agg(
            F.expr("sort_array(collect_list(item) FILTER (WHERE exact)) AS items"),
            F.expr(
                "sort_array(collect_list(item) FILTER (WHERE NOT exact)) AS near_items"
            ),
        )
    )
    return lookup_join(
        lookup_join(index.documents, hit_counts, ["doc"]), matched_items, ["doc"]
    ).selectExpr(
        "doc.doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
        "coalesce(near_items, array()) AS near_items",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` matches, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or shared with a different text.
    """
    with workspace(docs.sparkSession, "contaminated") as persist_result:
        leaks = find_leaks(PositionalIndex.build(docs), benchmark, window, slop)
        # Include the id in the key so that duplicate texts do not skew the shuffle.
        contaminated_keys = persist_result(
            leaks.selectExpr("xxhash64(doc.doc_id, doc.text_hash) AS key").distinct()
        )

    def exclude_contaminated(df: DataFrame) -> DataFrame:
        keyed = df.withColumn(
            "key", F.xxhash64("doc_id", F.xxhash64(to_valid_utf8("text")))
        )
        return filter_by_ids(
            keyed, contaminated_keys, contaminated_keys.count(), "anti"
        )

    return filter_documents(docs, exclude_contaminated)
