"""Factories for streaming jobs, configured with a dataset's lookup tables and registry.

Each function returns a job that saves its output and progress in `store` and resumes from there.
"""

from pyspark.sql import SparkSession

from linkready import streaming
from linkready.operators.standardize import Standardizer
from linkready.plans.dataset import Dataset
from linkready.scaling.partitions import repartition_small_scan
from linkready.schema import CLEAN_FIELDS, PERSON_REF


def standardize(spark: SparkSession, folder: str, store: str) -> streaming.StreamJob:
    """Standardize person records as they arrive."""
    return streaming.StandardizePeople(
        spark, store, Dataset(spark, folder).standardizer()
    )


def daily_quality(spark: SparkSession, folder: str, store: str) -> streaming.StreamJob:
    """Count late-arriving rows and rows with a field blanked by cleaning, per sender and day."""
    return streaming.DailyQuality(
        spark, store, Standardizer(Dataset(spark, folder).folds)
    )


def distinct_people(
    spark: SparkSession, folder: str, store: str
) -> streaming.StreamJob:
    """Deduplicate the stream by cleaned identity, keeping the first occurrence."""
    return streaming.DistinctPeople(
        spark, store, Standardizer(Dataset(spark, folder).folds)
    )


def apply_changes(spark: SparkSession, folder: str, store: str) -> streaming.StreamJob:
    """Apply a change stream to a clean table, loading the initial records on the first run."""
    dataset = Dataset(spark, folder)
    job = streaming.ApplyChanges(spark, store, dataset.standardizer())
    if not job.table.exists():
        job.table.create(dataset.clean_records(CLEAN_FIELDS, PERSON_REF))
    return job


def link_registry(spark: SparkSession, folder: str, store: str) -> streaming.StreamJob:
    """Link records to the registry as they arrive, and queue unlinked records for review."""
    dataset = Dataset(spark, folder)
    registry = repartition_small_scan(dataset["registry_records"])
    return streaming.LinkToRegistry(spark, store, dataset.standardizer(), registry)
