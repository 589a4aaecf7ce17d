"""Incremental index updates must produce the same IDs as a full reclustering."""

import random
from collections import Counter

import pytest

from linkready import InputError
from linkready.jobs.clean_table import CleanTable
from linkready.jobs.person_index import PersonIndex
from linkready.operators.people import assign_clusters
from linkready.scaling import joins
from linkready.schema import IDENTITY_FIELDS
from linkready.sources.parts import PartFolder
from linkready.sources.tables import create_small_table
from tests.support import collect_sorted_rows


class IndexedStore:
    """A clean table and its index. Each test record is (name, person_ref), or None for a delete."""

    def __init__(self, spark, path, records, **options):
        self.spark = spark
        self.records = dict(records)
        self.n_changes = 0
        self.table = CleanTable(spark, path / "records")
        self.table.create(
            self._rows(records).drop("change_id", "changed_at", "is_delete")
        )
        self.index = PersonIndex(spark, path / "index", **options)
        self.index.create(assign_clusters(self.table.read()))
        self.parts = PartFolder(spark, path / "index")

    def change(self, records):
        self.table.patch(self._rows(records))
        self.records = {n: keys for n, keys in (self.records | records).items() if keys}

    def _rows(self, records):
        changes = enumerate(records.items(), self.n_changes)
        rows = [
            (change_id, n, not keys, *(keys or ("", "")))
            for change_id, (n, keys) in changes
        ]
        self.n_changes += len(rows)
        schema = "change_id LONG, record_id LONG, is_delete BOOLEAN, name STRING, person_ref STRING"
        return create_small_table(self.spark, rows, schema).selectExpr(
            "* EXCEPT (name)",
            "'sender' AS sender",
            "timestamp_seconds(change_id) AS changed_at",
            *(f"name AS {field}" for field in IDENTITY_FIELDS),
        )


def reference_clusters(records):
    clusters = {n: n for n in records}
    for a in records:
        for b in records:
            if any(x and x == y for x, y in zip(records[a], records[b])):
                low, high = sorted((clusters[a], clusters[b]))
                clusters = {n: low if c == high else c for n, c in clusters.items()}
    return clusters


def reference_id_candidates(members, clusters):
    """Map each existing person ID to the cluster it overlaps most, or None if no records remain."""
    candidates = {}
    for person_id in set(members.values()):
        overlap_counts = Counter(
            clusters[n] for n in clusters if members.get(n) == person_id
        )
        candidates[person_id] = max(
            sorted(overlap_counts), key=overlap_counts.get, default=None
        )
    return candidates


def test_ids_match_reference_after_random_changes(spark, tmp_path, monkeypatch):
    rng = random.Random(3)

    def generate_record():
        return tuple(
            str(rng.randrange(110)) if rng.random() < 0.8 else "" for _ in "ab"
        )

    store = IndexedStore(
        spark, tmp_path, {n: generate_record() for n in range(120)}, max_patches=2
    )
    members, retired = reference_clusters(store.records), {}
    for step in range(3):
        if step == 2:
            monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", 0)
        changed_ids = rng.sample(range(140), 25)
        store.change(
            {n: generate_record() if rng.random() < 0.7 else None for n in changed_ids}
        )
        report = store.index.with_unaffected(store.index.follow(store.table)).collect()

        clusters = reference_clusters(store.records)
        candidates = reference_id_candidates(members, clusters)
        person_by_cluster = {
            candidates[person_id]: person_id
            for person_id in sorted(candidates, reverse=True)
        } | {None: None}
        new_ids = {
            row.cluster_id: row.person_id for row in report if row.outcome == "fresh"
        }
        assert new_ids.keys() == set(clusters.values()) - person_by_cluster.keys()
        assert (
            len(set(new_ids.values()) - candidates.keys() - retired.keys())
            == len(new_ids)
            > 0
        )
        person_by_cluster |= new_ids
        assert sorted(row[:4] for row in report) == [
            (n, members.get(n), clusters.get(n), person_by_cluster[clusters.get(n)])
            for n in sorted(members | clusters)
        ]

        members = {n: person_by_cluster[cluster] for n, cluster in clusters.items()}
        retired |= {
            person_id: person_by_cluster[cluster]
            for person_id, cluster in candidates.items()
            if person_by_cluster[cluster] != person_id
        }
        assert collect_sorted_rows(store.index.members()) == sorted(
            members.items(), key=repr
        )
        assert collect_sorted_rows(store.index.retired()) == sorted(
            retired.items(), key=repr
        )

    compacted = store.parts.latest()
    assert compacted.label == "snapshot"
    assert (
        store.index.follow(store.table).isEmpty() and store.parts.latest() == compacted
    )


def test_update_applies_pending_patches_and_writes_only_affected_people(
    spark, tmp_path
):
    store = IndexedStore(
        spark, tmp_path, {n: (f"name{n // 2}", f"ref{n}") for n in range(2000)}
    )
    store.change({1: ("name0", "ref2")})
    store.change({10: None, 5000: None})

    assert collect_sorted_rows(
        store.index.follow(store.table), "record_id", "person_id", "outcome"
    ) == [
        (0, 0, "kept"),
        (1, 0, "kept"),
        (10, None, "withdrawn"),
        (11, 10, "kept"),
        (2, 0, "moved"),
        (3, 0, "moved"),
    ]
    assert (
        store.parts.read("record_id LONG", [store.parts.latest()], ["members"]).count()
        == 6
    )
    assert (
        store.index.members().count(),
        collect_sorted_rows(store.index.retired()),
    ) == (1999, [(2, 0)])


def test_incremental_update_requires_existing_index(spark, tmp_path):
    with pytest.raises(InputError, match="holds no index"):
        PersonIndex(spark, tmp_path / "index").follow(
            CleanTable(spark, tmp_path / "records")
        )
