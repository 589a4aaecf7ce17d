"""Approximate queries using sketches, Bloom filters and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from linkready.operators import screening, sketches
from linkready.operators.match_keys import FULL_KEY, hash_tokens
from linkready.operators.similar_names import find_similar_names
from linkready.plans.dataset import EXAMPLE_SALT, Dataset
from linkready.scaling.scratch import new_scratch_path
from linkready.schema import IDENTITY_FIELDS
from linkready.sources.tables import store


def approx_distinct_people(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one sketch per sender, then estimate distinct people per sender and overall."""
    clean_df = Dataset(spark, folder).clean(
        "person_records", IDENTITY_FIELDS, ["sender"]
    )
    output = output or new_scratch_path(spark, "sketches")
    return sketches.estimate_distinct_people(
        store(sketches.build_identity_sketches(clean_df), output, replace=True)
    )


def approx_frequent_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find high-frequency names and placeholder values that would skew record linkage."""
    fields = ["given_first_word", "family", "complete"]
    return sketches.find_frequent_names(
        Dataset(spark, folder).clean("person_records", fields), fields
    )


def approx_similar_families(spark: SparkSession, folder: str) -> DataFrame:
    """Find similar registry spellings for family names with no exact match in the registry."""
    dataset = Dataset(spark, folder)
    record_names = dataset.clean("person_records", ["family"])
    registry_names = dataset.clean("registry_records", ["family"])
    return find_similar_names(record_names, registry_names).toDF(
        "family", "registry_family", "similarity"
    )


def approx_registry_screen(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    salt: str = EXAMPLE_SALT,
) -> DataFrame:
    """Write a registry Bloom filter, which contains no names, and screen records against it."""
    dataset = Dataset(spark, folder)
    records, registry = dataset.clean_sides(IDENTITY_FIELDS)
    capacity = dataset["registry_records"].count()
    bloom_filter = screening.build_bloom_filter(
        _hash_full_keys(registry, "registry_id", salt), capacity
    )
    stored_filter = store(
        bloom_filter,
        output or new_scratch_path(spark, "registry-summary"),
        replace=True,
    )
    return screening.probe_bloom_filter(
        _hash_full_keys(records, "record_id", salt), stored_filter
    )


def _hash_full_keys(clean_df: DataFrame, id_column: str, salt: str) -> DataFrame:
    keys = clean_df.selectExpr(id_column, f"{FULL_KEY.text} AS token").filter(
        "token IS NOT NULL"
    )
    return hash_tokens(keys, salt)
