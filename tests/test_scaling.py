import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pytest

from linkready.scaling.buckets import bucket_join, bucket_pairs
from linkready.scaling.components import connected_components
from linkready.scaling.cooccurrence import count_cooccurrences, build_tile_pairs
from linkready.scaling.joins import fits_broadcast, lookup_join, filter_by_ids
from linkready.scaling.scratch import (
    materialize_counted,
    new_scratch_path,
    temporary_table,
    workspace,
)
from linkready.sources import parts
from linkready.sources.folders import Folder, TempFolder
from linkready.sources.parts import PartFolder
from linkready.sources.tables import create_small_table
from tests.support import get_executed_plan, collect_sorted_rows


def reference_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


@pytest.mark.parametrize("edges_per_task", [0, 150, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(4)
    nodes = rng.sample(range(-5000, 5000), 700)
    edges = list(itertools.pairwise(nodes[:200]))
    edges += [(nodes[200], leaf) for leaf in nodes[200:400]] * 2
    edges += [tuple(rng.choices(nodes[400:], k=2)) for _ in range(120)] + [(9999, 9999)]
    edges_df = create_small_table(spark, [*edges, (8888, None)], "a BIGINT, b BIGINT")
    labels = connected_components(edges_df, edges_per_task).collect()
    assert sorted(labels) == sorted(reference_connected_components(edges).items())


def test_counts_cooccurrences_for_group_spanning_many_tiles(spark):
    rng = random.Random(5)
    rows = [(0, item) for item in range(40)] * 3
    rows += [(rng.randrange(1, 60), rng.randrange(50)) for _ in range(200)]
    item_counts = Counter(item for _, item in set(rows))
    pair_counts = Counter(
        (a, b)
        for (group_a, a), (group_b, b) in itertools.product(set(rows), repeat=2)
        if group_a == group_b
    )
    counts_df = count_cooccurrences(
        create_small_table(spark, rows, "g INT, i INT"), ["g"], "i", 3
    )
    assert sorted(
        counts_df.select("item_a", "item_b", "n_both", "n_a", "n_b").collect()
    ) == sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if a < b
    )


def test_lookup_join_splits_skewed_key_when_joining_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256)"
    )
    key_counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(
        skewed_df.join(key_counts_df, "key", "left")
    )
    assert "skew=true" in get_executed_plan(
        lookup_join(skewed_df, key_counts_df, ["key"])
    )


def test_fits_broadcast_checks_row_and_byte_limits(spark):
    assert fits_broadcast(spark.range(10), max_rows=10)
    assert not fits_broadcast(spark.range(11), max_rows=10)
    assert not fits_broadcast(
        spark.range(40).selectExpr("repeat(string(id % 10), 1000000) AS x")
    )


@pytest.mark.parametrize("n_ids, is_broadcast", [(3, True), (10**9, False)])
def test_filter_by_ids_broadcasts_only_small_id_sets(
    spark, configure, n_ids, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    filtered_df = filter_by_ids(spark.range(100), spark.range(3), n_ids)
    assert ("BroadcastHashJoin" in get_executed_plan(filtered_df)) == is_broadcast
    assert collect_sorted_rows(filtered_df) == [(0,), (1,), (2,)]


def test_materialized_rows_are_counted_in_the_same_pass(spark):
    materialized_df, n_even = materialize_counted(
        spark.range(5), "numbers", where="id % 2 = 0"
    )
    assert (materialized_df.count(), n_even) == (5, 3)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with temporary_table(spark, spark.range(3), "numbers") as temp_df:
        assert temp_df.count() == 3
    assert not any(Folder(spark, file).exists() for file in temp_df.inputFiles())


def test_temp_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempFolder(spark, str(tmp_path))


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "edges").startswith(
        "hdfs:///shared/linkready-edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "edges")


def test_part_folder_reads_only_committed_parts_and_rejects_stale_commit(
    spark, tmp_path
):
    folder = PartFolder(spark, tmp_path)
    stale_part = folder.stage(spark.range(5), "slow")
    assert folder.read("id BIGINT").isEmpty()
    folder.append(spark.range(1), "quick")
    with pytest.raises(RuntimeError, match="in the meantime"):
        folder.commit(stale_part)
    assert collect_sorted_rows(folder.read("id BIGINT")) == [(0,)]


def test_salted_join_preserves_all_pairs_in_skewed_bucket(spark):
    left_df = spark.range(60).selectExpr("least(id, 30) AS key", "id AS ours")
    right_df = spark.range(10, 90).selectExpr("least(id, 30) AS key", "id AS theirs")
    assert collect_sorted_rows(
        bucket_join(left_df, right_df, "key", 7)
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace(spark, "sums") as persist_result:
        intermediate_df, _ = materialize_counted(spark.range(4), "numbers")
        result_df = persist_result(intermediate_df.groupBy().sum())
    assert collect_sorted_rows(result_df) == [(6,)]
    assert not any(
        Folder(spark, file).exists() for file in intermediate_df.inputFiles()
    )


def test_tile_pairs_of_single_group_are_spread_across_partitions(spark):
    pairs_df = build_tile_pairs(
        spark.range(400).selectExpr("id DIV 400 AS g", "id AS item"), ["g"], 20
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in pairs_df.selectExpr("spark_partition_id()").collect()
    )
    assert (
        partition_sizes.total() == 20 * 21 / 2
        and max(partition_sizes.values()) < partition_sizes.total() / 4
    )


def test_latest_part_lookup_reads_only_last_marker_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MARKERS_PER_SHELF", 2)
    folder = PartFolder(spark, tmp_path)
    for part_number in range(5):
        folder.commit(parts.Part(part_number, "empty", "attempt"))
    assert [part.number for part in folder.newest_first()] == [4, 3, 2, 1, 0]
    (tmp_path / "_committed" / "000000" / "0-unreadable").touch()
    assert folder.latest().number == 4


@pytest.mark.parametrize("rows_per_salt", [7, 1000])
def test_bucket_pairs_emits_each_pair_once(spark, rows_per_salt):
    members_df = spark.range(90).selectExpr("id", "IF(id % 3 = 0, 0, id div 4) AS key")
    rows = members_df.collect()
    expected = [
        (a, b) for a, key_a in rows for b, key_b in rows if key_a == key_b and a < b
    ]
    assert (
        sorted(bucket_pairs(members_df, "key", "id", rows_per_salt).collect())
        == expected
    )
