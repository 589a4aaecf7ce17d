"""Person ids that remain stable as corrections merge and split record clusters."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkready.jobs.clean_table import MAX_PATCHES, CleanTable
from linkready.operators.people import assign_clusters, find_candidate_neighbours
from linkready.scaling.joins import MAX_BROADCAST_IDS, lookup_join, filter_by_ids
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize, materialize_counted, workspace
from linkready.schema import InputError
from linkready.sources.parts import SECTION, Part, PartFolder
from linkready.sources.tables import create_small_table

_SNAPSHOT, _PATCH = "snapshot", "patch"
# A record's current row has the highest `version`. For a withdrawn record, its `person_id` is null.
_SCHEMAS = {
    "members": "record_id BIGINT, person_id BIGINT, cluster_id BIGINT, version BIGINT",
    "retired": "person_id BIGINT, merged_into BIGINT",
    "followed": "record_id BIGINT, change_id BIGINT",
}
_MEMBER_COLUMNS = ("record_id", "person_id", "cluster_id")
_REPORT_SCHEMA = "record_id BIGINT, old_person_id BIGINT, cluster_id BIGINT, person_id BIGINT, outcome STRING"
_OUTCOME_SQL = """
    CASE
        WHEN cluster_id IS NULL THEN 'withdrawn'
        WHEN is_fresh THEN 'fresh'
        WHEN old_person_id IS NULL THEN 'added'
        WHEN person_id = old_person_id THEN 'kept'
        ELSE 'moved'
    END AS outcome"""


class PersonIndex:
    """A persisted mapping from records to person ids, plus the permanently retired ids.

    The index consists of a snapshot and at most `max_patches` later patches. Each update is
    committed atomically, so one that fails midway changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, max_patches: int = MAX_PATCHES):
        self._spark = spark
        self._path = path
        self._folder = PartFolder(spark, path)
        self._max_patches = max_patches

    def exists(self) -> bool:
        """Return whether the index has been created."""
        return self._folder.latest() is not None

    def create(self, clusters: DataFrame) -> None:
        """Create the index, using each record's `cluster_id` as its initial `person_id`."""
        if self.exists():
            raise InputError(f"{self._path} already holds an index")
        self._commit(
            _SNAPSHOT, members=clusters.withColumn("person_id", F.col("cluster_id"))
        )

    def members(self) -> DataFrame:
        """Return the `record_id` and `person_id` of every current record."""
        return self._members().drop("cluster_id")

    def retired(self) -> DataFrame:
        """Return each retired `person_id` and the id it was `merged_into` at the time, if any."""
        return self._read("retired")

    def update(self, clusters: DataFrame) -> DataFrame:
        """Update the index to each record's current `cluster_id` and return a per-record report.

        Each existing person id is a candidate for the cluster with most of that person's records,
        with ties broken by lowest cluster id. A cluster gets its lowest candidate id, or a
        never-used id if it has none. The `outcome` is `withdrawn`, `fresh`, `added` (a new record
        of a known person), `kept` or `moved`. The update is idempotent.
        """
        with workspace(self._spark, "person-changes") as persist_result:
            report, newly_retired = self._hand_over(self.members(), clusters)
            report = persist_result(report)
            members = report.filter("person_id IS NOT NULL")
            self._commit(
                _SNAPSHOT, members=members, retired=self.retired().union(newly_retired)
            )
        return report

    def follow(self, table: CleanTable) -> DataFrame:
        """Incrementally `update` an index that was built from `assign_clusters` on this table.

        Only people that the table's new changes can affect are clustered, written and reported.
        The index tracks which changes it has applied, so if a run fails after changing the table,
        the next run catches up. Nothing is written if there are no new changes.
        """
        if not self.exists():
            raise InputError(f"{self._path} holds no index")
        with workspace(self._spark, "person-changes") as persist_result:
            changes = table.last_changes()
            changes = changes.join(self._read("followed"), changes.columns, "anti")
            changes, n_changes = materialize_counted(changes, "new-changes")
            if not n_changes:
                return create_small_table(self._spark, [], _REPORT_SCHEMA)
            old_members, records = self._affected(
                table, changes.select("record_id"), n_changes
            )
            report, newly_retired = self._hand_over(
                old_members, assign_clusters(records)
            )
            report = persist_result(report)
            self._commit(
                _PATCH, members=report, retired=newly_retired, followed=changes
            )
        if len(self._folder.since(_SNAPSHOT)) - 1 > self._max_patches:
            self.compact()
        return report

    def with_unaffected(self, report: DataFrame) -> DataFrame:
        """Extend the latest `follow` report with all unaffected records, marked as `kept`."""
        unaffected = filter_by_ids(
            self._members(), report.select("record_id"), report.count(), "anti"
        )
        return report.union(
            unaffected.selectExpr(*_MEMBER_COLUMNS, "person_id", "'kept'")
        )

    def compact(self) -> None:
        """Merge all patches into a new snapshot to make reads cheaper."""
        applied = self._read("followed")
        self._commit(
            _SNAPSHOT, members=self._members(), retired=self.retired(), followed=applied
        )

    def _affected(
        self, table: CleanTable, changed_ids: DataFrame, n_changed: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored members and current records of all people the changes can affect.

        These are the people who own the changed records or their current neighbours. No cluster
        extends further, since two unchanged records that share a key already belong to one person.
        The neighbour search includes superseded rows, which may add a person but avoids a shuffle.
        """
        members, records = self.members(), table.read()
        revised = materialize(
            records.filter("change_id IS NOT NULL"), "revised-records"
        )
        stored = table.originals().unionByName(revised)
        neighbours = find_candidate_neighbours(
            stored, filter_by_ids(revised, changed_ids, n_changed)
        )
        seed_members = _filter_by_record_ids(members, changed_ids.union(neighbours))
        people = materialize_counted(
            seed_members.select("person_id").distinct(), "affected-people"
        )
        old_members = materialize(filter_by_ids(members, *people), "affected-members")
        return old_members, _filter_by_record_ids(
            records, changed_ids.union(old_members.select("record_id"))
        )

    def _hand_over(
        self, old_members: DataFrame, clusters: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Reassign person ids to the new clusters. Return the report and the ids to retire."""
        old_members = old_members.withColumnRenamed("person_id", "old_person_id")
        records = old_members.join(
            clusters.select("record_id", "cluster_id"), "record_id", "full"
        )
        records = materialize(records, "old-and-new")
        overlap_counts = records.groupBy("old_person_id", "cluster_id").count()
        candidates = (
            overlap_counts.filter("old_person_id IS NOT NULL")
            .groupBy("old_person_id")
            .agg(F.expr("min(struct(isnull(cluster_id), -count, cluster_id)) AS heir"))
        )
        candidates = materialize(
            candidates.select("old_person_id", "heir.cluster_id"), "offers"
        )
        person_ids = materialize(self._ids(records, candidates), "person-ids")

        report = lookup_join(
            records, person_ids, ["cluster_id"], salt_nulls_by="record_id"
        )
        newly_retired = (
            lookup_join(
                candidates, person_ids, ["cluster_id"], salt_nulls_by="old_person_id"
            )
            .filter("NOT person_id <=> old_person_id")
            .select("old_person_id", "person_id")
            .toDF("person_id", "merged_into")
        )
        return (
            report.selectExpr(*records.columns, "person_id", _OUTCOME_SQL),
            newly_retired,
        )

    def _ids(self, records: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign each cluster a `person_id`. New ids start outside the range of ids ever used."""
        used_ids = (
            self._read("members")
            .select("person_id")
            .union(self.retired().select("person_id"))
        )
        bounds = used_ids.selectExpr("min(person_id)", "max(person_id)").first()
        min_id, max_id = (bound or 0 for bound in bounds)
        last_id, step = (max_id, 1) if max_id < 2**62 else (min_id, -1)

        # Interleave ids across hash buckets, so no single task has to number all new people.
        n_buckets = get_task_count(self._spark)
        bucket = F.pmod(F.xxhash64("cluster_id"), F.lit(n_buckets))
        row_no = (
            F.row_number()
            .over(Window.partitionBy(bucket).orderBy("cluster_id"))
            .cast("long")
        )
        reused_ids = (
            candidates.dropna()
            .groupBy("cluster_id")
            .agg(F.min("old_person_id"), F.lit(False))
        )
        new_ids = (
            records.select("cluster_id")
            .dropna()
            .distinct()
            .join(reused_ids, "cluster_id", "anti")
            .select(
                "cluster_id",
                last_id + step * (row_no * n_buckets - bucket),
                F.lit(True),
            )
        )
        return reused_ids.union(new_ids).toDF("cluster_id", "person_id", "is_fresh")

    def _members(self) -> DataFrame:
        """Return the snapshot with its patches applied. Small patches need no snapshot shuffle."""
        parts = self._folder.since(_SNAPSHOT)
        snapshot = self._read("members", parts[:1]).select(*_MEMBER_COLUMNS)
        if not parts[1:]:
            return snapshot
        patches = self._read("members", parts[1:])
        latest_row = F.max_by(F.struct(*_MEMBER_COLUMNS), "version").alias("row")
        patched = patches.groupBy("record_id").agg(latest_row).select("row.*").dropna()
        unpatched = filter_by_ids(
            snapshot, patches.select("record_id"), patches.count(), "anti"
        )
        return unpatched.union(patched)

    def _read(self, section: str, parts: list[Part] | None = None) -> DataFrame:
        parts = self._folder.since(_SNAPSHOT) if parts is None else parts
        return self._folder.read(_SCHEMAS[section], parts, [section])

    def _commit(
        self, label: str, members: DataFrame, **extra_sections: DataFrame
    ) -> None:
        version = len(self._folder.since(_SNAPSHOT)) if label == _PATCH else 0
        sections = {
            "members": members.selectExpr(*_MEMBER_COLUMNS, f"{version}L AS version"),
            **extra_sections,
        }
        tables = (df.withColumn(SECTION, F.lit(name)) for name, df in sections.items())
        combined = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), tables
        )
        self._folder.append(combined, label, list(_SCHEMAS))


def _filter_by_record_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi-join on `record_id`. The key is not skewed, so an earlier shuffle on it can be reused."""
    ids, n_ids = materialize_counted(ids.distinct(), "affected-ids")
    return df.join(
        F.broadcast(ids) if n_ids <= MAX_BROADCAST_IDS else ids, "record_id", "semi"
    )
