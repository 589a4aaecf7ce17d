"""Jobs that ingest delivered CSV files and write clean CSV output."""

from pyspark.sql import DataFrame, SparkSession

from linkready.jobs import csv_cleaning
from linkready.jobs.hashed_release import ReleaseStore
from linkready.operators import deliveries
from linkready.plans.dataset import EXAMPLE_SALT, Dataset
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import new_scratch_path
from linkready.schema import CLEAN_FIELDS, RAW_FIELDS
from linkready.sources import csv_writer
from linkready.sources.csv_reader import read_csv


def validate_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file's encoding, columns and records, with any rejection reason."""
    files = _files(Dataset(spark, folder)).select("file_id", "body")
    return deliveries.build_file_report(deliveries.inspect_files(files))


def list_delivered_headers(spark: SparkSession, folder: str) -> DataFrame:
    """List the column names in each sender's files, including misspelled and reserved names."""
    return deliveries.header_inventory(_files(Dataset(spark, folder)))


def find_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are byte-identical to an earlier delivery and would duplicate its records."""
    return deliveries.find_duplicate_files(Dataset(spark, folder)["csv_deliveries"])


def scan_people_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted files into one table of raw strings, regardless of column order."""
    inspected = deliveries.inspect_and_materialize(
        _files(Dataset(spark, folder)).select("file_id", "body")
    )
    columns = {name: name for name in ("person_ref", *RAW_FIELDS, "note")}
    return deliveries.extract_records(inspected, columns)


def clean_delivered_files(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one clean CSV per accepted file, in input order, and return the written lines."""
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "clean-files")
    return csv_cleaning.write_clean_csv_per_file(
        _files(dataset), dataset.standardizer(), output
    )


def conform_output(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all accepted files' clean records with one schema, and report column completeness."""
    dataset = Dataset(spark, folder)
    output = output or new_scratch_path(spark, "conformed")
    return csv_cleaning.write_combined_clean_csv(
        _files(dataset), dataset.standardizer(), output
    )


def write_clean_csv(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export the standardized person records as ready-to-hash CSV, then read them back."""
    passthrough = ["record_id", "sender", "person_ref", "note"]
    clean_df = Dataset(spark, folder).clean(
        "person_records", CLEAN_FIELDS, passthrough, spread=True
    )
    output = output or new_scratch_path(spark, "clean-csv")
    csv_writer.write_clean_csv(clean_df, output)
    return read_csv(spark, output, CLEAN_FIELDS)


def publish_hashed_release(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    salt: str = EXAMPLE_SALT,
) -> DataFrame:
    """Publish all accepted records as one hashed release, and return its verified manifest."""
    dataset = Dataset(spark, folder)
    release_store = ReleaseStore(spark, output or new_scratch_path(spark, "releases"))
    return release_store.publish(
        _files(dataset), dataset.standardizer(), salt
    ).manifest()


def _files(dataset: Dataset) -> DataFrame:
    return repartition_small_scan(dataset["csv_deliveries"])
