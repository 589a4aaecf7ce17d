"""Persisted table of cleaned records that supports incremental updates without reprocessing."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkready.operators.nicknames import NicknameLookup
from linkready.scaling.scratch import materialize_counted
from linkready.schema import InputError
from linkready.sources.parts import Part, PartFolder

MAX_PATCHES = 16

_SNAPSHOT, _PATCH = "snapshot", "patch"


class CleanTable:
    """Merge-on-read table with one row per `record_id`, stored as a snapshot plus later patches.

    A change is a full cleaned row with `change_id`, `changed_at` and `is_delete`. Each record's
    latest change, ordered by `changed_at` then `change_id`, takes effect, and any change overrides
    the original row. Deletes are kept as tombstones, so late, duplicate and out-of-order changes
    are safe.

    Each update appends new files and commits them atomically, so an interrupted update leaves the
    table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, max_patches: int = MAX_PATCHES):
        self._spark = spark
        self._path = path
        self._folder = PartFolder(spark, path)
        self._max_patches = max_patches

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.latest() is not None

    def create(self, clean_df: DataFrame) -> "CleanTable":
        """Write the initial snapshot. The input must have one row per `record_id`."""
        if self.exists():
            raise InputError(f"{self._path} already holds a table")
        null_change_exprs = (
            "bigint(NULL) AS change_id",
            "timestamp(NULL) AS changed_at",
        )
        self._folder.append(
            clean_df.selectExpr("*", *null_change_exprs, "false AS is_delete"),
            _SNAPSHOT,
        )
        return self

    def read(self) -> DataFrame:
        """Return the current non-deleted records, each with its latest `change_id`, if any."""
        data_columns = "* EXCEPT (record_id, change_id, changed_at, is_delete)"
        return (
            self._state()
            .filter("NOT is_delete")
            .selectExpr("record_id", "change_id", data_columns)
        )

    def originals(self) -> DataFrame:
        """Return the snapshot's unchanged rows, ignoring later patches. Requires no shuffle."""
        snapshot_df = self._folder.read(self._schema.toDDL(), self._current_parts()[:1])
        return snapshot_df.filter("change_id IS NULL").drop("changed_at", "is_delete")

    def last_changes(self) -> DataFrame:
        """Return the latest `change_id` for each `record_id` that was ever changed or deleted."""
        return (
            self._state()
            .select("record_id", "change_id")
            .filter("change_id IS NOT NULL")
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Apply upserts and deletes, and write the result as a new snapshot."""
        self._folder.append(self._state(changes_df), _SNAPSHOT)

    def patch(self, changes_df: DataFrame) -> None:
        """Append changes as a patch. Cost scales with the number of changes, not the table size.

        Patches are merged with the snapshot on read, so once `max_patches` have accumulated they
        are compacted with the changes into a new snapshot instead.
        """
        if len(self._current_parts()) > self._max_patches:
            self.merge(changes_df)
        else:
            self._folder.append(
                _get_latest_changes(changes_df.to(self._schema)), _PATCH
            )

    def regroup(self, lookup: NicknameLookup) -> DataFrame:
        """Reassign nickname groups using `lookup` and return the records that need rehashing."""
        state_df = self._state()
        regrouped_df = lookup.assign(
            state_df.withColumnRenamed("given_nickname", "old_nickname")
        )
        changed_df, n_changed = materialize_counted(
            regrouped_df.filter(
                "NOT is_delete AND given_nickname <> old_nickname"
            ).select("record_id", "given_first_word", "old_nickname", "given_nickname"),
            "regrouped",
        )
        if n_changed:
            self._folder.append(regrouped_df.to(self._schema), _SNAPSHOT)
        return changed_df

    def superseded_paths(self) -> list[str]:
        """Return obsolete directories that a retention job can delete later."""
        return self._folder.paths_before(self._current_parts()[0])

    def _current_parts(self) -> list[Part]:
        """Return the latest snapshot followed by its patches."""
        if parts := self._folder.since(_SNAPSHOT):
            return parts
        raise InputError(f"{self._path} holds no table")

    @cached_property
    def _schema(self) -> StructType:
        return self._spark.read.parquet(
            self._folder.path_of(self._current_parts()[0])
        ).schema

    def _state(self, changes_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per record, including tombstones, after any `changes_df`."""
        snapshot_part, *patch_parts = self._current_parts()
        schema = self._schema.toDDL()
        snapshot_df = self._folder.read(schema, [snapshot_part])
        if changes_df is None and not patch_parts:
            return snapshot_df
        updates_df = self._folder.read(schema, patch_parts)
        if changes_df is not None:
            updates_df = updates_df.union(changes_df.to(self._schema))
        originals_df = snapshot_df.filter("change_id IS NULL")
        unchanged_df = originals_df.join(
            updates_df.select("record_id").distinct(), "record_id", "anti"
        )
        return _get_latest_changes(
            snapshot_df.filter("change_id IS NOT NULL").union(updates_df)
        ).unionByName(unchanged_df)


def _get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change per record. Partial aggregation avoids skew from hot keys."""
    return (
        changes_df.selectExpr(
            "record_id", "struct(changed_at, change_id) AS rank", "struct(*) AS row"
        )
        .groupBy("record_id")
        .agg(F.expr("max_by(row, rank) AS row"))
        .select("row.*")
    )
