"""Incremental maintenance of the clean table and its record history."""

from pyspark.sql import DataFrame, SparkSession

from linkready.jobs.clean_table import CleanTable
from linkready.jobs.person_index import PersonIndex
from linkready.operators import history
from linkready.operators.people import assign_clusters
from linkready.operators.standardize import Standardizer
from linkready.plans.dataset import Dataset
from linkready.scaling.scratch import new_scratch_path, use_zstd_compression
from linkready.schema import (
    BASE_FIELDS,
    CLEAN_FIELDS,
    IDENTITY_FIELDS,
    PERSON_REF,
    RAW_FIELDS,
)


def merge_person_changes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the clean table if needed, merge all changes into it, and return its contents."""
    dataset = Dataset(spark, folder)
    table = CleanTable(spark, output or new_scratch_path(spark, "clean-table"))
    if not table.exists():
        table.create(dataset.clean_records(CLEAN_FIELDS, PERSON_REF))
    table.merge(dataset.standardizer().standardize(dataset["person_changes"]))
    return table.read()


def regroup_clean_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Create the clean table if needed, apply the draft nicknames, and return records to rehash."""
    dataset = Dataset(spark, folder)
    table = CleanTable(spark, output or new_scratch_path(spark, "clean-table"))
    if not table.exists():
        table.create(
            dataset.standardizer().standardize(dataset["person_records"].distinct())
        )
    return table.regroup(dataset.draft_nicknames)


def maintain_person_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Keep person IDs stable as corrections merge and split clusters, and report ID changes."""
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "person-index")
    table = CleanTable(spark, f"{output}/records")
    index = PersonIndex(spark, f"{output}/index")
    with use_zstd_compression(spark):
        if not table.exists():
            table.create(dataset.clean_records(IDENTITY_FIELDS, PERSON_REF))
        if not index.exists():
            index.create(assign_clusters(table.read()))
        table.patch(
            Standardizer(dataset.folds).standardize(
                dataset["person_changes"], IDENTITY_FIELDS
            )
        )
        return index.with_unaffected(index.follow(table))


def identity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each record's cleaned identity history to show when each hash was valid."""
    dataset = Dataset(spark, folder)
    columns = ("record_id", "change_id", "changed_at", "is_delete", *RAW_FIELDS)
    changes = dataset["person_changes"].select(*columns).distinct()
    return history.build_identity_history(
        dataset.clean_records(BASE_FIELDS),
        Standardizer(dataset.folds).standardize(changes, BASE_FIELDS),
    )
