"""Data quality reports for submitted records."""

from pyspark.sql import DataFrame, SparkSession

from linkready.functions.folding import FoldTable
from linkready.operators import name_statistics, quality
from linkready.operators.standardize import Standardizer
from linkready.plans.dataset import Dataset
from linkready.scaling.partitions import repartition_small_scan
from linkready.schema import BASE_FIELDS, PERSON_REF, RAW_FIELDS

_FIRST_GREEK_CODE_POINT = 880
_WIDER_YEARS = (1900, 2020)


def field_quality_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, blanked, modified and unchanged values per sender."""
    dataset = Dataset(spark, folder)
    return quality.field_quality(dataset["person_records"], Standardizer(dataset.folds))


def rejected_birth_values(spark: SparkSession, folder: str) -> DataFrame:
    """List the raw birth months and years rejected during cleaning, with reason and frequency."""
    return quality.rejected_birth_values(Dataset(spark, folder)["person_records"])


def birth_date_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect placeholder birth dates: valid dates that a sender uses for too many families."""
    clean_df = Dataset(spark, folder).clean(
        "person_records", ["family", "month", "year"], ["sender"]
    )
    return quality.birth_date_spikes(clean_df)


def unmapped_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Report characters in names that are missing from the transliteration table."""
    dataset = Dataset(spark, folder)
    return quality.unmapped_characters(
        dataset["person_records"], Standardizer(dataset.folds)
    )


def family_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List standardized family names with multiple raw spellings, and the most common spelling."""
    dataset = Dataset(spark, folder)
    records = dataset.records("name_last")
    return name_statistics.family_spelling_variants(
        records, Standardizer(dataset.folds)
    )


def name_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rank all first names, nickname groups and family names."""
    fields = ["given_first_word", "given_nickname", "family"]
    return name_statistics.name_frequencies(
        Dataset(spark, folder).clean_records(fields), fields
    )


def swapped_name_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Flag records whose given and family names are likely swapped."""
    dataset = Dataset(spark, folder)
    names = dataset.records("name_first_middle", "name_last")
    normalized_df = Standardizer(dataset.folds).normalize(names, ["given", "family"])
    return name_statistics.swapped_name_suspects(normalized_df)


def conflicting_person_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Find sender-assigned person IDs with conflicting names or birth dates after cleaning."""
    fields = ["given_nickname", "family", "month", "year"]
    return quality.conflicting_person_refs(
        Dataset(spark, folder).clean_records(fields, PERSON_REF)
    )


def compare_clean_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hashes per field that would differ if another party used different settings.

    The alternative settings use the draft nickname lookup, Latin-only character folding and a
    wider range of birth years.
    """
    dataset = Dataset(spark, folder)
    latin_folds = FoldTable(
        tuple(
            entry
            for entry in dataset.folds.entries
            if ord(entry[0]) < _FIRST_GREEK_CODE_POINT
        )
    )
    alt_standardizer = Standardizer(latin_folds, dataset.draft_nicknames, _WIDER_YEARS)
    records = repartition_small_scan(dataset["person_records"].select(*RAW_FIELDS))
    return quality.compare_runs(records, dataset.standardizer(), alt_standardizer)


def sample_for_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 20 records per sender, with raw and cleaned fields."""
    dataset = Dataset(spark, folder)
    sample = quality.stable_sample(dataset.records("sender", *RAW_FIELDS))
    return (
        Standardizer(dataset.folds)
        .standardize(sample, BASE_FIELDS, keep_raw=True)
        .select("record_id", "sender", "sample_no", *RAW_FIELDS, *BASE_FIELDS, "weight")
    )
