"""Exact Jaccard self-join of documents using prefix filtering with multiple global token orders.

Two sufficiently similar sets share a prefix token under any total order of the tokens. False
positives differ between orders, so intersecting the candidates from several orders removes most
of them (Rong et al., 2013). A pair that meets the threshold is called a link. The steps are:

1. Deduplicate documents with identical shingle sets, using the minimum id as the set id.
2. Prune sets that share no prefix token under the first order. Partition the rest into bounded
   blocks by size and most frequent prefix token, which co-locates near-duplicates.
3. Make a set a candidate for a block if they share enough prefix tokens under every order. Prefixes
   for the remaining orders are computed only for sets that pass the first.
4. Group the mutual candidates of two blocks into a tile. One task intersects the filters of all
   orders for the tile's pairs, verifies the remaining pairs, and emits one edge and count per set.
5. Compute connected components over the edges.

A large near-duplicate cluster is therefore spread over many tiles, and its pairs are never
materialized as rows. Counting its links still needs a tile for every pair of blocks. When only the
components are needed, a few tiles per block first establish that the cluster is connected (a
`family`), and further comparisons within it are skipped.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linkready.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    release_memory,
    slice_batches,
)
from linkready.llm.shingles import TokenOrders, count_shared_tokens, build_shingle_sets
from linkready.llm.text import filter_documents, select_texts
from linkready.scaling.buckets import bucket_join
from linkready.scaling.components import connected_components
from linkready.scaling.joins import (
    lookup_join,
    size_aware_join,
    disable_broadcast,
    filter_by_ids,
)
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize, materialize_counted, workspace

_POSTINGS_PER_SALT = 4096
_TOKENS_TYPE = pa.list_(pa.int64())
_TILE_KEY_EXPRS = ("least(block, host) AS low", "greatest(block, host) AS high")
_COMPONENT_EXPRS = (
    "doc_id",
    "size AS n_shingles",
    "coalesce(component, set_id, doc_id) AS component_id",
)


class _ShingledCorpus(NamedTuple):
    """Corpus texts, row-to-set mapping, shared prefix postings (first order) and token orders."""

    texts: DataFrame
    members: DataFrame
    postings: DataFrame
    orders: Broadcast

    def texts_for(self, selected: DataFrame, n_selected: int) -> DataFrame:
        """Return one `text` per `set_id` in `selected`, which has at most `n_selected` rows."""
        texts = filter_by_ids(
            self.texts.toDF("set_id", "text"), selected.select("set_id"), n_selected
        )
        return texts.groupBy("set_id").agg(F.min("text").alias("text"))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have a Jaccard similarity >= `threshold`.

    Input has an integer `doc_id` and a `text`; other columns are ignored. Null or blank text yields
    an empty set, and rows with an empty set or a null id are never linked. Rows sharing an id are
    treated as duplicates of one document and do not count as links. The threshold is inclusive.
    Texts are never truncated; longer texts result in fewer sets per block. Shingles are compared
    as 64-bit tokens. The remaining settings affect only performance.
    """

    width: int = 5
    threshold: float = 0.8
    n_orders: int = 3
    sets_per_block: int = 512
    shingles_per_block: int = 1_000_000
    min_crowd: int = 4096

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and self.width >= 1 and 1 <= self.n_orders <= 64
        ):
            raise ValueError(
                "threshold must lie in (0, 1], width above 0 and n_orders in 1 to 64"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

        `component_id` is the minimum id in the row's connected component, including its own.
        `n_links` counts the other documents directly linked to it, including exact duplicates.
        """
        with workspace(docs.sparkSession, "similarity-components") as persist_result:
            corpus = self._distinct_sets(docs)
            blocks, _ = self._blocks(_assign_anchors(corpus))
            forest = self._forest(self._tiles(corpus, blocks), corpus.orders)
            labels = connected_components(forest).toDF("set_id", "component")
            link_counts = forest.groupBy("a").sum("n_links").toDF("set_id", "n_links")
            labeled = labels.join(link_counts, "set_id")
            labeled = lookup_join(
                corpus.members, labeled, ["set_id"], salt_nulls_by="doc_id"
            )
            n_links_expr = "coalesce(n_docs - 1, 0) + coalesce(n_links, 0) AS n_links"
            return persist_result(labeled.selectExpr(*_COMPONENT_EXPRS, n_links_expr))

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` for each row, as in `components`.

        Links are not counted, so runtime is linear in the size of a near-duplicate cluster. Only
        texts that are similar to a cluster but outside it are compared with all its members.
        """
        with workspace(docs.sparkSession, "similarity-groups") as persist_result:
            corpus = self._distinct_sets(docs)
            blocks, n_hot_sets = self._blocks(_assign_anchors(corpus))
            if n_hot_sets:
                families = self._families(
                    corpus, blocks.filter(self._is_crowded), n_hot_sets
                )
                family_blocks = lookup_join(blocks, families, ["set_id"])
                family_blocks = family_blocks.withColumn(
                    "anchor", F.xxhash64("anchor", "family")
                )
                blocks, _ = self._blocks(
                    family_blocks.drop("n_blocks", "slot", "block")
                )
            edges = self._forest(self._tiles(corpus, blocks), corpus.orders).select(
                "a", "b"
            )
            labels = connected_components(
                edges.union(families) if n_hot_sets else edges
            )
            labels = labels.toDF("set_id", "component")
            labeled = lookup_join(
                corpus.members, labels, ["set_id"], salt_nulls_by="doc_id"
            )
            return persist_result(labeled.selectExpr(*_COMPONENT_EXPRS))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return linked pairs (`set_a` < `set_b`, `similarity`) and each row's `set_id` or null."""
        corpus = self._distinct_sets(docs)
        blocks, _ = self._blocks(_assign_anchors(corpus))
        orders = corpus.orders

        def list_links(tile: pa.Table) -> pa.Table:
            a, b, similarity = self._verify(tile, orders.value)
            low, high = np.sort(tile["set_id"].to_numpy()[[a, b]], axis=0)
            return pa.table({"set_a": low, "set_b": high, "similarity": similarity})

        tiles = _group_by_tile(self._tiles(corpus, blocks))
        pairs = tiles.applyInArrow(
            list_links, "set_a long, set_b long, similarity double"
        )
        return pairs, corpus.members.select("doc_id", "set_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id from each component, preserving all columns.

        Rows with a null id are kept. Only the texts of rows with duplicate ids are shuffled,
        unless there are too many ids to broadcast.
        """
        duplicate_ids = (
            self.groups(docs)
            .groupBy("doc_id")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("every(doc_id = component_id) AS is_least"),
            )
            .filter("doc_id IS NOT NULL AND (n_rows > 1 OR NOT is_least)")
        )
        duplicate_ids, n_repeated = materialize_counted(
            duplicate_ids, "near-duplicates", "is_least"
        )

        def drop_duplicates(rows: DataFrame) -> DataFrame:
            unique_rows = filter_by_ids(
                rows, duplicate_ids.select("doc_id"), duplicate_ids.count(), "anti"
            )
            if not n_repeated:
                return unique_rows
            repeated_rows = filter_by_ids(
                rows, duplicate_ids.filter("is_least").select("doc_id"), n_repeated
            )
            return unique_rows.union(repeated_rows.dropDuplicates(["doc_id"]))

        return filter_documents(docs, drop_duplicates)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _is_crowded(self) -> str:
        return f"crowd >= {self.min_crowd}"

    def _distinct_sets(self, docs: DataFrame) -> _ShingledCorpus:
        texts = select_texts(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
        orders = docs.sparkSession.sparkContext.broadcast(
            TokenOrders.of_corpus(texts, self.width, self.n_orders, self._ratio)
        )
        rows = materialize(self._describe(texts, orders), "first-prefixes")
        sets = rows.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS set_id"), F.expr("count(DISTINCT doc_id) AS n_docs")
        )
        members = lookup_join(
            rows.drop("prefix"), sets, ["fingerprint"], salt_nulls_by="doc_id"
        )
        members, n_duplicates = materialize_counted(
            members, "set-members", "doc_id <> set_id"
        )
        duplicate_ids = members.filter("doc_id <> set_id").select("doc_id")
        postings = _build_shared_postings(
            filter_by_ids(rows, duplicate_ids, n_duplicates, "anti")
        )
        return _ShingledCorpus(texts, members, postings, orders)

    def _tiles(self, corpus: _ShingledCorpus, blocks: DataFrame) -> DataFrame:
        """Replicate each set in `blocks`, with its text, to tiles where it passes all filters."""
        orders = corpus.orders
        blocks = blocks.drop("crowd", "anchor", "n_blocks", "slot")
        postings = corpus.postings.withColumn("order_no", F.lit(0))
        postings = size_aware_join(postings, blocks, ["set_id"], "inner")
        assignments, n_assignments = materialize_counted(
            _assign_tiles(postings, orders.value, 1), "set-visits"
        )
        candidates = materialize(
            corpus.texts_for(assignments, n_assignments).join(blocks, "set_id"),
            "visitors",
        )
        if self.n_orders > 1:
            later_assignments = _assign_tiles(
                self._later_postings(candidates, orders),
                orders.value,
                self.n_orders - 1,
            )
            assignments = materialize(
                assignments.intersect(later_assignments), "set-visits"
            )
        return size_aware_join(candidates, assignments, ["set_id"], "inner")

    def _forest(self, tiles: DataFrame, orders: Broadcast) -> DataFrame:
        """Emit an edge from each linked set `a` to its root `b`, with `n_links`, for each tile."""

        def build_tile_forest(tile: pa.Table) -> pa.Table:
            a, b, _ = self._verify(tile, orders.value)
            ids = tile["set_id"].to_numpy()
            n_docs = tile["n_docs"].to_numpy()
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(n_links, np.r_[a, b], n_docs[np.r_[b, a]])
            roots = ids[_label_connected_components(len(ids), a, b)]
            return pa.table({"a": ids, "b": roots, "n_links": n_links}).filter(
                n_links > 0
            )

        forest = _group_by_tile(tiles).applyInArrow(
            build_tile_forest, "a long, b long, n_links long"
        )
        return materialize(forest, "similarity-forest")

    def _families(
        self, corpus: _ShingledCorpus, hot_sets: DataFrame, n_hot_sets: int
    ) -> DataFrame:
        """Return `set_id` and `family` for clusters larger than a block, using only a few tiles.

        Each anchor's blocks form a ring, and each block is compared with its two neighbors. The
        first blocks of different anchors are joined as usual. A later pass finds any missed links.
        """
        cross_anchor_tiles = self._tiles(corpus, hot_sets.filter("slot = 0"))
        neighbor_exprs = ", ".join(
            f"xxhash64(anchor, pmod(slot + {offset}, n_blocks))" for offset in (-1, 1)
        )
        ring_sets = hot_sets.filter("n_blocks > 1")
        ring_tiles = (
            corpus.texts_for(ring_sets, n_hot_sets)
            .join(ring_sets, "set_id")
            .selectExpr(
                "*", f"explode(array_distinct(array({neighbor_exprs}))) AS host"
            )
            .selectExpr("*", *_TILE_KEY_EXPRS)
        )
        forest = self._forest(
            cross_anchor_tiles.union(ring_tiles.select(cross_anchor_tiles.columns)),
            corpus.orders,
        )
        labels = connected_components(forest).toDF("set_id", "family")
        large_families = (
            labels.groupBy("family").count().filter(f"count > {self.sets_per_block}")
        )
        families = lookup_join(labels, large_families, ["family"], "semi")
        return materialize(families.select("set_id", "family"), "set-families")

    def _describe(self, texts: DataFrame, orders: Broadcast) -> DataFrame:
        """Compute each row's set `size`, `fingerprint` (null if unlinkable) and first `prefix`."""

        def compute_set_metadata(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                sets = build_shingle_sets(batch["text"], self.width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": list(map(len, sets)),
                        "fingerprint": list(map(xxhash.xxh3_128_digest, sets)),
                        "prefix": pa.array(
                            [orders.value.prefix(s, 0) for s in sets], _TOKENS_TYPE
                        ),
                    }
                )

        added_schema = "size long, fingerprint binary, prefix array<long>"
        return map_batches(
            texts, compute_set_metadata, ["doc_id"], added_schema
        ).withColumn(
            "fingerprint",
            F.expr("IF(size > 0 AND doc_id IS NOT NULL, fingerprint, NULL)"),
        )

    def _later_postings(self, candidates: DataFrame, orders: Broadcast) -> DataFrame:
        """Build each set's prefix postings (`token`, `place`) for every order after the first."""

        def add_prefixes(batches: Batches) -> Batches:
            for batch in slice_batches(batches, "text"):
                prefixes = [
                    [
                        orders.value.prefix(tokens, order)
                        for order in range(1, self.n_orders)
                    ]
                    for tokens in build_shingle_sets(batch["text"], self.width)
                ]
                prefixes = pa.array(prefixes, pa.list_(_TOKENS_TYPE))
                yield batch.drop_columns("text").append_column("prefixes", prefixes)

        passthrough_cols = candidates.drop("text", "n_docs").columns
        texts = candidates.select(*passthrough_cols, "text")
        added_schema = "prefixes array<array<long>>"
        return (
            materialize(
                map_batches(texts, add_prefixes, passthrough_cols, added_schema),
                "later-prefixes",
            )
            .selectExpr(*passthrough_cols, "posexplode(prefixes) AS (order_no, prefix)")
            .selectExpr(
                *passthrough_cols, "order_no", "posexplode(prefix) AS (place, token)"
            )
        )

    def _blocks(self, anchored_sets: DataFrame) -> tuple[DataFrame, int]:
        """Assign each set a `slot` in its anchor's `n_blocks` and a `block`; count hot-key sets."""
        block_fraction_expr = (
            f"greatest(size / {self.shingles_per_block}, 1 / {self.sets_per_block})"
        )
        block_counts = anchored_sets.groupBy("anchor").agg(
            F.expr(f"ceil(sum({block_fraction_expr})) AS n_blocks")
        )
        blocks = lookup_join(anchored_sets, block_counts, ["anchor"]).selectExpr(
            "*",
            "pmod(xxhash64(set_id), n_blocks) AS slot",
            "xxhash64(anchor, slot) AS block",
        )
        return materialize_counted(blocks, "set-blocks", self._is_crowded)

    def _verify(self, tile: pa.Table, orders: TokenOrders) -> tuple[np.ndarray, ...]:
        """Return both row indices and the similarity of each link between a tile's two blocks."""
        batches = slice_batches(tile.to_batches(), "text")
        sets = [
            tokens
            for batch in batches
            for tokens in build_shingle_sets(batch["text"], self.width)
        ]
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == tile[key_col].to_numpy())
            for key_col in ("low", "high")
        )
        links = _find_similar_pairs(sets, left, right, orders)
        del sets
        if tile.nbytes > SLICE_BYTES // 16:
            release_memory()
        return links


def _find_similar_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, orders: TokenOrders
) -> tuple[np.ndarray, ...]:
    """Apply the size filter and each order's prefix filter, then verify the remaining pairs."""
    sizes = np.array(list(map(len, sets)))
    numerator, denominator = orders.threshold.as_integer_ratio()
    a, b = np.ix_(left, right)
    candidates = (a < b) | (not np.array_equal(left, right))
    candidates &= denominator * np.minimum(
        sizes[a], sizes[b]
    ) >= numerator * np.maximum(sizes[a], sizes[b])
    for order in range(orders.n_orders):
        if candidates.any():
            prefixes = [orders.prefix(tokens, order) for tokens in sets]
            candidates &= (
                count_shared_tokens(
                    [prefixes[i] for i in left], [prefixes[i] for i in right]
                )
                > 0
            )

    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    left, right = left[rows], right[columns]
    if not len(left):
        return left, right, np.zeros(0)
    i, j = candidates[np.ix_(rows, columns)].nonzero()
    intersection_sizes = count_shared_tokens(
        [sets[row] for row in left], [sets[row] for row in right]
    )[i, j]
    union_sizes = sizes[left[i]] + sizes[right[j]] - intersection_sizes
    is_match = denominator * intersection_sizes >= numerator * union_sizes
    return (
        left[i[is_match]],
        right[j[is_match]],
        (intersection_sizes / union_sizes)[is_match],
    )


def _build_shared_postings(rows: DataFrame) -> DataFrame:
    """Build postings (`token`, `place`, `count`) for tokens in the `prefix` of two or more sets."""
    postings = rows.selectExpr(
        "doc_id AS set_id", "posexplode(prefix) AS (place, token)"
    )
    # AQE can only split a skewed join when both sides read directly from a shuffle.
    shared_tokens = (
        postings.groupBy("token").count().filter("count > 1").hint("rebalance")
    )
    return materialize(
        disable_broadcast(postings).join(shared_tokens, "token"), "shared-postings"
    )


def _assign_anchors(corpus: _ShingledCorpus) -> DataFrame:
    """Return each set's `size`, `n_docs`, top prefix token frequency (`crowd`) and `anchor`.

    The anchor is the blocking key: sets with the same anchor share their most frequent prefix
    token and differ in size by at most one eighth.
    """
    return (
        corpus.postings.groupBy("set_id")
        .agg(F.expr("max(struct(count, token)) AS most_crowded"))
        .join(
            corpus.members.filter("doc_id = set_id").dropDuplicates(["set_id"]),
            "set_id",
        )
        .withColumn("anchor", F.expr("xxhash64(most_crowded, floor(log(1.125, size)))"))
        .selectExpr("set_id", "size", "n_docs", "most_crowded.count AS crowd", "anchor")
    )


def _group_by_tile(tiles: DataFrame) -> GroupedData:
    return tiles.repartition(get_task_count(tiles.sparkSession), "low", "high").groupBy(
        "low", "high"
    )


def _assign_tiles(postings: DataFrame, orders: TokenOrders, n_orders: int) -> DataFrame:
    """Assign each set to tiles (`low`, `high`) that pair its block with a candidate block.

    A candidate block must pass the filter under all `n_orders` orders. If a token is among the
    first few that two sets share, their overlap is roughly bounded by the number of tokens from
    that position on. This gives an upper bound on the other set's size: the token's `reach`.
    """

    def multiply_expr(ratio: Fraction, expr: str) -> str:
        return f"(({expr}) * {ratio.numerator} div {ratio.denominator})"

    max_overlap_expr = (
        f"size - greatest(place - {multiply_expr(orders.spare, 'size')}, 0)"
    )
    reach_expr = (
        f"{multiply_expr(1 + 1 / orders.threshold, max_overlap_expr)} - size AS reach"
    )
    return (
        _with_host_blocks(postings.selectExpr("*", reach_expr))
        .filter(
            "size <= host_reach AND host_size <= reach AND (host <> block OR n_hosted > 1)"
        )
        .groupBy("set_id", "size", "block", "host", "order_no")
        .count()
        .filter(
            f"count > {multiply_expr(orders.spare, multiply_expr(orders.threshold, 'size'))}"
        )
        .groupBy("set_id", *map(F.expr, _TILE_KEY_EXPRS))
        .count()
        .filter(f"count = {n_orders}")
        .drop("count")
    )


def _with_host_blocks(postings: DataFrame) -> DataFrame:
    """Join each posting to every block (`host`) that contains its token.

    Postings with a `family` are first joined to the other families containing the token, and then
    to their blocks, so block pairs within a family are never generated. Postings for hot tokens
    are salted so that no single task joins all of a token's postings to all of its blocks.
    """
    join_keys, host_postings = ["token", "order_no"], postings
    if "family" in postings.columns:
        # Wrap `family` in a struct to make the join null-safe for sets without a family.
        host_postings = postings.withColumn("kin", F.struct("family"))
        token_families = disable_broadcast(
            host_postings.select(*join_keys, "kin").distinct()
        )
        postings = lookup_join(postings, token_families, join_keys, "inner")
        join_keys, postings = [*join_keys, "kin"], postings.filter(
            "(family = kin.family) IS NOT TRUE"
        )
    hosts = host_postings.groupBy(
        *reversed(join_keys), F.col("block").alias("host")
    ).agg(
        F.expr("min(size) AS host_size"),
        F.expr("max(reach) AS host_reach"),
        F.expr("count(*) AS n_hosted"),
    )
    # Hash collisions are safe because they can only add candidates.
    postings, hosts = (
        df.withColumn("key", F.xxhash64(*join_keys)) for df in (postings, hosts)
    )
    return bucket_join(
        hosts.drop(*join_keys), postings.drop("token"), "key", _POSTINGS_PER_SALT
    )


def _label_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    root = np.arange(n_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
