"""Jobs that load, audit and update the nickname lookup."""

from pyspark.sql import DataFrame, SparkSession

from linkready.operators import lookup_upkeep
from linkready.plans.dataset import Dataset
from linkready.scaling.scratch import materialize, new_scratch_path
from linkready.schema import PERSON_REF
from linkready.sources.csv_writer import write_csv


def scan_nickname_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Load the lookup and deduplicate it by alias, keeping the last entry for each."""
    return Dataset(spark, folder).nicknames.entries


def audit_nickname_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """List chained aliases and unnormalized names in the current and draft lookups."""
    dataset = Dataset(spark, folder)
    current_audit = dataset.nicknames.audit().selectExpr("'nicknames' AS lookup", "*")
    return current_audit.union(
        dataset.draft_nicknames.audit().selectExpr("'nickname_drafts'", "*")
    )


def nickname_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each nickname group is used and how many of its aliases occur."""
    dataset = Dataset(spark, folder)
    return lookup_upkeep.nickname_usage(
        dataset.clean_records(["given_first_word"]), dataset.nicknames
    )


def nickname_revision_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report the aliases that the draft adds, removes or regroups, and the rows affected."""
    dataset = Dataset(spark, folder)
    records, registry = dataset.clean_sides(["given_first_word"])
    return lookup_upkeep.revision_impact(
        dataset.nicknames, dataset.draft_nicknames, records, registry
    )


def flatten_nickname_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each draft alias transitively to its final group, and flag cycles."""
    return lookup_upkeep.flatten_chains(Dataset(spark, folder).draft_nicknames)


def rebuild_nickname_groups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the current and draft lookups into one that passes the audit, and write it as CSV."""
    dataset = Dataset(spark, folder)
    merged = lookup_upkeep.merge_lookups(
        dataset.folds, dataset.nicknames, dataset.draft_nicknames
    )
    merged = materialize(merged, "merged-lookup")
    write_csv(
        merged.select("raw_name", "name_group"),
        output or new_scratch_path(spark, "lookup"),
    )
    return merged


def mine_nickname_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest missing aliases from different first names recorded for the same person."""
    dataset = Dataset(spark, folder)
    clean_df = dataset.clean(
        "person_records", ["given_first_word", "family"], PERSON_REF
    )
    return lookup_upkeep.mine_candidates(clean_df, dataset.nicknames)
