"""Fuzzy name matching by the Jaccard similarity of character bigrams."""

import math
import string
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.buckets import bucket_join
from linkready.scaling.evaluation import evaluate_once
from linkready.scaling.joins import lookup_join, size_aware_join
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize
from linkready.sources.tables import create_small_table

_ALPHABET = " " + string.ascii_lowercase
BIGRAMS = [first + second for first in _ALPHABET for second in _ALPHABET]

# Maximum signatures per name for each candidate size. Long names use shorter signatures to fit.
_SIGNATURES_PER_SIZE = 130


def bigram_indices_sql(name: str) -> str:
    """Return SQL for the `BIGRAMS` indices of a space-padded clean name's distinct bigrams."""
    return f"""array_distinct(transform(
        regexp_extract_all(' ' || {name} || ' ', '(?=(..))'),
        pair -> ascii(pair) % 32 * {len(_ALPHABET)} + ascii(substr(pair, 2)) % 32))"""


def find_similar_names(
    names: DataFrame, known_names: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each `name` not in `known_names` to every `known_name` with `similarity >= threshold`.

    Both inputs have a single column of clean names. Similarity is the Jaccard index of the bigram
    sets, with each name padded by a space at both ends. Only pairs from `find_candidate_names` are
    compared, but no qualifying pair is missed.
    """
    return (
        find_candidate_names(names, known_names, threshold)
        .selectExpr("*", "size(array_intersect(pairs, known_pairs)) AS n_shared")
        .transform(evaluate_once, ["n_shared"])
        .selectExpr(
            "name",
            "known_name",
            "n_shared / (size(pairs || known_pairs) - n_shared) AS similarity",
        )
        .filter(f"similarity >= {threshold}")
    )


def find_candidate_names(
    names: DataFrame, known_names: DataFrame, threshold: float
) -> DataFrame:
    """Return the `name` and `known_name` pairs that share a prefix-filter signature.

    Their bigrams are returned in `pairs` and `known_pairs`.

    The sizes of two bigram sets bound how many bigrams each may have that the other lacks: its
    slack. With bigrams sorted by ascending frequency, the first k shared bigrams lie within the
    first k + slack of each name. A signature is a combination of k bigrams from that prefix. It is
    generated once for all candidate sizes, and the join checks that it skips no more bigrams than
    the two sizes allow. k grows with log10 of the name count to limit the candidates per name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    all_names = names.toDF("name").selectExpr("name", "false AS is_known")
    all_names = all_names.union(known_names.selectExpr("*", "true")).filter(
        "name <> ''"
    )
    distinct_names = all_names.groupBy("name").agg(
        F.expr("bool_or(is_known) AS is_known")
    )
    ranked = _with_ranked_bigrams(materialize(distinct_names, "distinct-names"))

    counts = ranked.groupBy("is_known", "size").count().collect()
    max_k = max(3, int(math.log10(sum(n for _, _, n in counts) + 1)))
    sizes = (
        [size for is_known, size, _ in counts if is_known == side]
        for side in (False, True)
    )
    plans = [
        plan
        for pair in product(*sizes)
        for plan in _plan_signatures(*pair, threshold, max_k)
    ]
    max_slack_plans = {plan[:-1]: plan for plan in sorted(plans)}
    signatures = _generate_signatures(ranked, list(max_slack_plans.values()))
    query_sigs = signatures.filter("NOT is_known").drop("is_known")
    known_sigs = signatures.filter("is_known").drop("is_known")
    known_sigs = known_sigs.toDF("known_id", "known_size", "known_skipped", "signature")
    max_overlap = "least(size - skipped, known_size - known_skipped)"
    candidates = (
        bucket_join(query_sigs, known_sigs, "signature")
        .filter(
            f"{max_overlap} + 1e-6 > {threshold / (1 + threshold)}D * (size + known_size)"
        )
        .select("id", "known_id")
        .distinct()
    )
    ranked = ranked.select("id", "name", "pairs")
    known_ranked = ranked.toDF("known_id", "known_name", "known_pairs")
    return lookup_join(
        lookup_join(candidates, ranked, ["id"]), known_ranked, ["known_id"]
    )


def _with_ranked_bigrams(names: DataFrame) -> DataFrame:
    """Add an `id`, the bigram count (`size`) and bigram frequency ranks (`pairs`), rarest first."""
    indices = bigram_indices_sql("name")
    counts = dict(
        names.selectExpr(f"explode({indices}) pair").groupBy("pair").count().collect()
    )
    rarest_first = sorted(range(len(BIGRAMS)), key=lambda bigram: counts.get(bigram, 0))
    ranks = sorted(range(len(BIGRAMS)), key=rarest_first.__getitem__)
    ranked = (
        repartition_small_scan(names)
        .withColumn("ranks", F.from_json(F.lit(str(ranks)), "array<int>"))
        .selectExpr(
            *names.columns, f"sort_array(transform({indices}, p -> ranks[p])) AS pairs"
        )
        .selectExpr("*", "size(pairs) AS size", "monotonically_increasing_id() AS id")
    )
    return materialize(ranked, "ranked-names")


def _plan_signatures(
    size: int, known_size: int, threshold: float, max_k: int
) -> list[tuple]:
    """Return `(is_known, size, k, slack)` per side, or an empty list if the sizes cannot match."""
    min_overlap = max(
        math.ceil((size + known_size) * threshold / (1 + threshold) - 1e-9), 1
    )
    if min_overlap > min(size, known_size):
        return []
    k = min(min_overlap, max_k)
    while (
        k > 1
        and math.comb(max(size, known_size) - min_overlap + k, k) > _SIGNATURES_PER_SIZE
    ):
        k -= 1
    return [
        (False, size, k, size - min_overlap),
        (True, known_size, k, known_size - min_overlap),
    ]


def _generate_signatures(ranked: DataFrame, plans: list[tuple]) -> DataFrame:
    spark = ranked.sparkSession
    choices = [
        (slack, k, list(combinations(range(slack + k), k)))
        for k, slack in {p[2:] for p in plans}
    ]
    choices = create_small_table(
        spark, choices, "slack INT, k INT, choices ARRAY<ARRAY<INT>>"
    )
    plans_df = create_small_table(
        spark, plans, "is_known BOOLEAN, size INT, k INT, slack INT"
    )
    plans_df = size_aware_join(ranked, plans_df, ["is_known", "size"], "inner")
    max_k = max((k for *_, k, _ in plans), default=1)
    hash_args = ", ".join(f"get(pairs, get(choice, {i}))" for i in range(max_k))
    return (
        size_aware_join(plans_df, choices, ["slack", "k"], "inner")
        .selectExpr(
            "id", "is_known", "size", "k", "pairs", "explode(choices) AS choice"
        )
        .withColumn("skipped", F.expr("choice[k - 1] - (k - 1)"))
        .selectExpr(
            "id", "is_known", "size", "skipped", f"hash({hash_args}) AS signature"
        )
    )
