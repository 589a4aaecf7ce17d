"""A positional inverted index over documents, with phrase and proximity search.

The index is a table with one posting per word, sharded by document as in a search engine. Building
it therefore needs no shuffle of postings, and the posting list of a very frequent term is spread
across all shards. A search for a few phrases looks up their terms in every shard. A search for many
phrases fetches all their posting lists at once with a join. Only DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.llm.text import BARE_WORD_PATTERN, extract_normalized_words, select_texts
from linkready.scaling.joins import (
    lookup_join,
    size_aware_join,
    disable_broadcast,
    filter_by_ids,
)
from linkready.scaling.lookups import prune_by_keys, page_size_options
from linkready.scaling.scratch import (
    new_intermediate_path,
    materialize,
    materialize_counted,
)

ROWS_PER_PAGE = 2048

_DOC_KEY_SQL = "struct(doc_id, text_hash) AS doc"
_TABLES = ("postings", "terms", "documents")


@dataclass(frozen=True)
class PositionalIndex:
    """An index of three tables, where the `doc` key is a struct of `doc_id` and `text_hash`.

    `postings` holds both key columns, the 0-based word `position` and the `term`. `terms` holds
    each term's `count`, and `documents` the `doc` and `n_words` of each indexed row. A temporary
    index built for a single search also keeps its source `texts`.
    """

    postings: DataFrame
    terms: DataFrame
    documents: DataFrame
    texts: DataFrame | None = None

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index all texts without truncation and write to a new `path`, sorted for term lookups.

        Without a path, build a temporary index for one bulk search, kept until the program exits.
        A bulk search scans all shards anyway, so only the postings are stored, unsorted.
        """
        spark = docs.sparkSession
        texts = select_texts(docs).withColumn("text_hash", F.xxhash64("text"))
        n_words = (
            F.regexp_count("text", F.lit(BARE_WORD_PATTERN))
            .cast("long")
            .alias("n_words")
        )
        postings = _build_postings(texts)
        documents = texts.select(F.expr(_DOC_KEY_SQL), n_words)
        if path is None:
            path = new_intermediate_path(spark, "postings")
            postings.write.parquet(path, compression="zstd")
            postings = spark.read.schema(postings.schema).parquet(path)
            return cls(postings, postings.groupBy("term").count(), documents, texts)

        terms = postings.groupBy("term").count()
        postings = postings.sortWithinPartitions("term", "text_hash", "position")
        for name, table in zip(
            _TABLES, (postings, terms.sortWithinPartitions("term"), documents)
        ):
            writer = table.write.options(**page_size_options(ROWS_PER_PAGE))
            writer.parquet(f"{path}/{name}", compression="zstd")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an existing index from `path`."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in _TABLES))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find each phrase's words in order, allowing at most `slop` intervening words in total.

        `phrases` has a unique `phrase_id` and its `words`. The result has `doc`, `phrase_id`,
        `start`, `end` (exclusive) and `n_gaps`, which is 0 for an exact match. It contains the
        shortest match around each occurrence of the phrase's rarest term.

        The posting lists of the two rarest terms, shifted by their offsets, are intersected first.
        The other lists are needed only for the remaining documents. The postings are scanned at
        most twice: an index that uses one scan to count terms rebuilds those lists from the texts.
        """
        plans = self._rarest_first(phrases)
        anchors, n_anchors = materialize_counted(
            self._intersect_rarest(plans, slop), "anchors"
        )
        expected_terms = size_aware_join(
            anchors, plans, ["phrase_id"], "inner"
        ).selectExpr(
            "doc", "phrase_id", "anchor", "n_before", "n_after", "inline(terms)"
        )
        matches = (
            _match_term_positions(
                expected_terms, self._other_lists(plans, anchors, n_anchors), slop
            )
            .groupBy("doc", "phrase_id", "anchor", "n_before", "n_after")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(abs(distance), distance, shift))) AS seen"
                )
            )
            .withColumns(
                {
                    "left": _min_skipped_words(-1, "n_before"),
                    "right": _min_skipped_words(1, "n_after"),
                }
            )
        )
        return matches.filter(f"left + right <= {slop}").selectExpr(
            "doc",
            "phrase_id",
            "anchor - n_before - left AS start",
            "anchor + n_after + right + 1 AS end",
            "left + right AS n_gaps",
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Sort each phrase's terms by ascending frequency, with their offsets from the rarest.

        Phrases with a term that is not in the index are dropped.
        """
        terms = phrases.selectExpr("phrase_id", "posexplode(words) AS (offset, term)")
        ranked = (
            lookup_join(terms, _filter_by_terms(self.terms, terms), ["term"])
            .groupBy("phrase_id")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(count, offset, term))) AS ranked"
                )
            )
            .filter("ranked[0].count IS NOT NULL")
        )
        plans = ranked.selectExpr(
            "phrase_id",
            "ranked[0].offset AS n_before",
            "size(ranked) - 1 - ranked[0].offset AS n_after",
            "transform(ranked, r -> struct(r.term, r.offset - n_before AS distance)) AS terms",
        )
        return materialize(plans, "phrase-plans")

    def _intersect_rarest(self, plans: DataFrame, slop: int) -> DataFrame:
        rarest = plans.selectExpr(
            "phrase_id",
            "terms[0].term AS term",
            "coalesce(get(terms, 1), terms[0]) AS second",
        )
        lookup_terms = rarest.selectExpr("explode(array(term, second.term)) AS term")
        postings = materialize(
            _filter_by_terms(self.postings, lookup_terms), "rarest-lists"
        )
        expected_terms = size_aware_join(
            postings, rarest, ["term"], "inner"
        ).selectExpr(_DOC_KEY_SQL, "phrase_id", "position AS anchor", "second.*")
        matches = _match_term_positions(
            expected_terms,
            _filter_by_terms(postings, rarest.select("second.term")),
            slop,
        )
        return matches.select("doc", "phrase_id", "anchor").distinct()

    def _other_lists(
        self, plans: DataFrame, anchors: DataFrame, n_anchors: int
    ) -> DataFrame:
        """Return a superset of the query terms' postings in documents that have an anchor."""
        candidate_hashes = anchors.select("doc.text_hash").distinct()
        if self.texts is not None:
            return _build_postings(
                filter_by_ids(self.texts, candidate_hashes, n_anchors)
            )
        postings = prune_by_keys(
            self.postings, plans.selectExpr("explode(terms.term) AS term")
        )
        return filter_by_ids(
            prune_by_keys(postings, candidate_hashes), candidate_hashes, n_anchors
        )


def _build_postings(texts: DataFrame) -> DataFrame:
    words = F.posexplode(extract_normalized_words(F.col("text"))).alias(
        "position", "term"
    )
    return texts.select("doc_id", "text_hash", words)


def _filter_by_terms(df: DataFrame, terms: DataFrame) -> DataFrame:
    terms = terms.select("term").distinct()
    return size_aware_join(prune_by_keys(df, terms), terms, ["term"], "semi")


def _match_term_positions(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Return one row per expected term and `shift` away from the anchor at which it occurs."""
    candidates = expected_terms.selectExpr(
        "*", f"explode(sequence(0, {slop})) AS shift"
    ).withColumn("position", F.expr("anchor + distance + int(sign(distance)) * shift"))
    occurrences = disable_broadcast(
        postings.selectExpr(_DOC_KEY_SQL, "position", "term")
    )
    return candidates.join(occurrences, ["position", "term", "doc"], "semi")


def _min_skipped_words(direction: int, n_terms_col: str) -> Column:
    """Return the fewest words skipped to match all terms on one side of the anchor, or null."""
    return F.expr(f"""aggregate(seen, struct(0 AS n, 0 AS shift),
            (walk, term) -> IF(
                term.distance = {direction} * (walk.n + 1) AND term.shift >= walk.shift,
                struct(walk.n + 1 AS n, term.shift AS shift), walk),
            walk -> IF(walk.n = {n_terms_col}, walk.shift, NULL))""")
