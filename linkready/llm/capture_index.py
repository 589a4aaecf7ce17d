"""Build a globally sorted index of all captures in WARC collections with an external merge sort.

Each task that reads archives sorts its captures by URL key and time, and stores them as a sorted
run. The runs are then range-partitioned into roughly equal ranges, and one task per range merges
the slices of all runs with a loser tree. Partitioning uses the full sort key, so even the captures
of a single URL can be spread across many tasks.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkready.llm.batches import Batches, map_batches
from linkready.llm.urls import url_key
from linkready.scaling.joins import lookup_join, size_aware_join
from linkready.scaling.scratch import materialize, materialize_counted

CAPTURES_PER_RANGE = 200_000
SORT_KEY = ("url_key", "date", "record_id", "archive", "offset")


def merge_runs(runs: Iterable[Iterable]) -> Iterator:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each item.

    Each internal node stores the loser of the match between its subtrees. After the winner is
    emitted, the next item of its run replays only the matches on the path from its leaf to the
    root. Ties go to the earlier run.
    """
    iterators = list(map(iter, runs))
    k = len(iterators)

    def read_next(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return True, None, run

    winners = [None] * k + [read_next(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if k else (True, None, None)
    while not exhausted:
        yield item
        winner, node = read_next(run), (k + run) // 2
        while node:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
            node //= 2
        exhausted, item, run = winner


def build_sorted_capture_runs(records: DataFrame) -> DataFrame:
    """Select captures from WARC records, with payload size and SHA-1, sorted within partitions.

    Requests, metadata and other records that do not capture the state of a URL are excluded.
    """
    is_capture = (
        "record_type IN ('response', 'revisit', 'resource') AND url IS NOT NULL"
    )
    captures = records.filter(is_capture).select(
        url_key(F.col("url")).alias("url_key"),
        *records.drop("payload").columns,
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    return captures.sortWithinPartitions(*SORT_KEY)


def merge_index(
    runs: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Merge all runs and assign each capture a 1-based `position` in `SORT_KEY` order."""

    def merge_range(batches: Batches) -> Batches:
        if not (batches := list(batches)):
            return
        captures = pa.Table.from_batches(batches)
        keys = list(
            zip(
                *(captures[name].to_pylist() for name in SORT_KEY), range(len(captures))
            )
        )
        # The sorted slices arrive concatenated, so a new run starts wherever the key decreases.
        run_starts = (row for row in range(1, len(keys)) if keys[row] < keys[row - 1])
        merged = merge_runs(
            keys[start:end] for start, end in pairwise([0, *run_starts, len(keys)])
        )
        ordered = captures.take([key[-1] for key in merged])
        yield from ordered.append_column(
            "rank", pa.array(range(1, len(keys) + 1))
        ).to_batches()

    runs, n_captures = materialize_counted(runs, "capture-runs")
    cores = runs.sparkSession.sparkContext.defaultParallelism
    ranges = runs.repartitionByRange(
        max(cores, -(-n_captures // captures_per_range)), *SORT_KEY
    )
    merged = map_batches(ranges, merge_range, runs.columns, "rank long")
    merged = materialize(
        merged.withColumn("range_no", F.spark_partition_id()), "capture-ranges"
    )
    range_offset = F.sum("count").over(Window.orderBy("range_no")) - F.col("count")
    starts = (
        merged.groupBy("range_no")
        .count()
        .select("range_no", range_offset.alias("n_before"))
    )
    return size_aware_join(
        merged, materialize(starts, "range-starts"), ["range_no"]
    ).selectExpr("n_before + rank AS position", *runs.columns)


def build_capture_histories(
    records: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return the merged index, numbering records as `capture_no` of `n_captures` per URL key.

    Captures with the same timestamp are ordered by record id. A revisit gets the payload size and
    digest of the response it references, and that response's page id as `refers_to`; all three are
    null if the response is not in `records`. A revisit with no record reference is matched by
    declared digest, with ties broken by the largest page id. Empty input returns no rows.
    """
    index = merge_index(build_sorted_capture_runs(records), captures_per_range)
    url_stats = index.groupBy("url_key").agg(
        F.expr("min(position) AS first"), F.expr("count(*) AS n_captures")
    )
    responses = (
        index.filter("record_type <> 'revisit'")
        .selectExpr(
            "*", "explode(array_compact(array(record_id, declared_digest))) AS referent"
        )
        .groupBy("referent")
        .agg(F.expr("max(struct(page_id, payload_bytes, payload_digest)) AS original"))
    )
    join_key_sql = (
        "IF(record_type = 'revisit', coalesce(refers_to_record, declared_digest), NULL)"
    )
    captures = lookup_join(index, url_stats, ["url_key"]).withColumn(
        "referent", F.expr(join_key_sql)
    )
    resolved = lookup_join(captures, responses, ["referent"], salt_nulls_by="position")
    return resolved.selectExpr(
        "position",
        "url_key",
        "date",
        "position - first + 1 AS capture_no",
        "n_captures",
        "url",
        "page_id",
        "record_type",
        "original.page_id AS refers_to",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "archive",
        "offset",
        "length",
    )
