"""Jobs that standardize person records, either end to end or one step at a time."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkready import functions as fn
from linkready.operators.romanize import NAME_FIELDS
from linkready.operators.standardize import Standardizer
from linkready.plans.dataset import Dataset
from linkready.scaling.partitions import repartition_small_scan
from linkready.schema import BASE_FIELDS, MONTH_RANGE, YEAR_RANGE


def standardize_people(
    spark: SparkSession, folder: str, report: Observation | None = None
) -> DataFrame:
    """Replace the four raw fields of every row with the twelve ready-to-hash fields.

    The row count is reported as the observed metric `rows_processed`, both to the session's query
    listeners and to `report` if provided.
    """
    dataset = Dataset(spark, folder)
    clean_df = dataset.standardizer().standardize(dataset["person_records"])
    return clean_df.observe(
        report or Observation(), F.expr("count(*) AS rows_processed")
    )


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the four raw fields with their normalized values, preserving spaces in names."""
    dataset = Dataset(spark, folder)
    return Standardizer(dataset.folds).normalize(dataset["person_records"])


def strip_output_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the four raw fields and remove their spaces, leaving all other columns unchanged."""
    dataset = Dataset(spark, folder)
    return Standardizer(dataset.folds).standardize(
        dataset["person_records"], BASE_FIELDS
    )


def fold_to_ascii(spark: SparkSession, folder: str) -> DataFrame:
    """Transliterate documents with the shared fold table and count unmapped characters."""
    dataset = Dataset(spark, folder)
    text = F.col("text")
    return repartition_small_scan(dataset["documents"].select("doc_id", "text")).select(
        "doc_id",
        fn.fold_to_ascii(text, dataset.folds).alias("folded"),
        F.length(fn.unlisted_characters(text, dataset.folds))
        .cast("long")
        .alias("n_unmapped"),
    )


def clean_name(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize given and family names to lowercase ASCII letters, with and without spaces."""
    dataset = Dataset(spark, folder)
    raw_df = dataset["person_records"].select(
        "record_id", "name_first_middle", "name_last"
    )
    normalized = Standardizer(dataset.folds).normalize(raw_df, ["given", "family"])
    return normalized.toDF("record_id", "given_spaced", "family_spaced").withColumns(
        {
            name: fn.without_spaces(F.col(f"{name}_spaced"))
            for name in ("given", "family")
        }
    )


def romanize_all_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Romanize and clean names in any script, so that no real name ends up empty.

    `romanized` flags records that needed a transliteration beyond the fold table. All others have
    the same clean names, and therefore the same hashes, as with that table alone. `unread_letters`
    holds the unmapped letters, which fall back to a spelling derived from their code point.
    """
    dataset = Dataset(spark, folder)
    standardizer = Standardizer(dataset.folds)
    raw_struct = F.struct(*NAME_FIELDS).alias("raw")
    names = dataset["person_records"].select("record_id", *NAME_FIELDS, raw_struct)
    romanized = dataset.romanizer().apply(names, unread_as="unread_letters").distinct()
    normalized = standardizer.normalize(romanized, ["given", "family"]).selectExpr(
        "record_id",
        "raw.*",
        "given AS given_spaced",
        "family AS family_spaced",
        "unread_letters",
    )
    return standardizer.standardize(normalized, ["complete"], keep_raw=True).selectExpr(
        "* EXCEPT (complete, unread_letters)",
        *(f"replace({name}_spaced, ' ') AS {name}" for name in ("given", "family")),
        "given || family <> complete AS romanized",
        "unread_letters",
    )


def transliterate_native_names(spark: SparkSession, folder: str) -> DataFrame:
    """Clean native-script names using only the shared tables, to match other implementations.

    `n_unread` is the number of distinct letters in a record that the tables do not map.
    """
    dataset = Dataset(spark, folder)
    names = dataset["native_records"].select("record_id", *NAME_FIELDS)
    romanized = dataset.romanizer(use_built_in=False).apply(names, unread_as="unread")
    return (
        Standardizer(dataset.folds)
        .normalize(romanized, ["given", "family"])
        .selectExpr(
            "record_id",
            "given AS given_spaced",
            "family AS family_spaced",
            "bigint(length(unread)) AS n_unread",
        )
    )


def unread_letters(spark: SparkSession, folder: str) -> DataFrame:
    """List letters in names that have no transliteration and so cannot match a Latin spelling."""
    dataset = Dataset(spark, folder)
    names = dataset["person_records"].select(*NAME_FIELDS)
    if dataset.has("native_records"):
        names = names.union(dataset["native_records"].select(*NAME_FIELDS))
    return dataset.romanizer().unread_letters(names)


def propose_ascii_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared mappings plus rules for unmapped letters, for both parties to adopt."""
    dataset = Dataset(spark, folder)
    return dataset.romanizer().rules_for(dataset["person_records"])


def clean_bounded_integer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw birth month and year with its canonical value, which is empty if invalid."""
    return Dataset(spark, folder)["person_records"].select(
        "record_id",
        "mob",
        "yob",
        fn.clean_integer(F.col("mob"), *MONTH_RANGE).alias("month"),
        fn.clean_integer(F.col("yob"), *YEAR_RANGE).alias("year"),
    )


def clean_birth_month(spark: SparkSession, folder: str) -> DataFrame:
    """Keep birth months from 1 to 12, unpadded, and blank the rest."""
    people = Dataset(spark, folder)["person_records"].select("record_id", "mob")
    return people.withColumn("month", fn.clean_integer(F.col("mob"), *MONTH_RANGE))


def clean_birth_year(spark: SparkSession, folder: str) -> DataFrame:
    """Keep birth years from 1902 to 2010 and blank the rest, including two-digit years."""
    people = Dataset(spark, folder)["person_records"].select("record_id", "yob")
    return people.withColumn("year", fn.clean_integer(F.col("yob"), *YEAR_RANGE))


def tokenize_given_name(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each record's clean given name into one row per word, with its position."""
    dataset = Dataset(spark, folder)
    return (
        Standardizer(dataset.folds)
        .normalize(dataset.records("name_first_middle"), ["given"])
        .withColumn("words", fn.name_words(F.col("given")))
        .selectExpr("record_id", "size(words) AS n_words", "posexplode(words)")
        .selectExpr("record_id", "pos + 1 AS word_no", "col AS word", "n_words")
    )


def split_after_first_word(spark: SparkSession, folder: str) -> DataFrame:
    """Split every given name into its first word, middle initial and remaining words."""
    fields = ["given_first_word", "given_middle_initial", "given_all_but_first"]
    return Dataset(spark, folder).clean("person_records", fields, keep=["record_id"])


def split_before_final_word(spark: SparkSession, folder: str) -> DataFrame:
    """Split every given name of two or more words before its last word."""
    fields = ["given_all_but_final", "given_final_initial", "given_final_word"]
    return Dataset(spark, folder).clean("person_records", fields, keep=["record_id"])


def complete_name(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate the clean given and family names of every row."""
    return Dataset(spark, folder).clean(
        "person_records", ["complete"], keep=["record_id"]
    )


def assign_nickname_group(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the nickname group for the first word of each given name."""
    fields = ["given_first_word", "given_nickname"]
    return Dataset(spark, folder).clean("person_records", fields, keep=["record_id"])
