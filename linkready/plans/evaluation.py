"""Jobs that evaluate match keys, blocking rules and links, and train on clerical review labels."""

from pyspark.sql import DataFrame, SparkSession

from linkready.operators import link_reports, match_model, match_weights, reviews
from linkready.operators.linkage import index_registry, link_cascade
from linkready.operators.match_keys import KEY_FIELDS, explode_match_keys
from linkready.plans.dataset import Dataset
from linkready.schema import CLEAN_FIELDS


def match_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each match key's coverage and uniqueness in the records and in the registry."""
    record_stats, registry_stats = map(
        link_reports.key_uniqueness, Dataset(spark, folder).clean_sides(KEY_FIELDS)
    )
    return record_stats.selectExpr("'person_records' AS side", "*").union(
        registry_stats.selectExpr("'registry_records' AS side", "*")
    )


def link_rates_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Report the key cascade's link rates by sender and birth decade to expose linkage bias."""
    dataset = Dataset(spark, folder)
    records = dataset.clean_records(KEY_FIELDS, keep=["sender"])
    record_keys = explode_match_keys(
        records, ["record_id", "sender", "year"], keep_keyless=True
    )
    registry_keys = explode_match_keys(
        dataset.clean_registry(KEY_FIELDS), ["registry_id"]
    )
    links = link_cascade(record_keys, index_registry(registry_keys, ["token"]))
    return link_reports.link_rates(links)


def blocking_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the candidate pairs and retained known matches for each of five blocking rules."""
    dataset = Dataset(spark, folder)
    fields = ["given_nickname", "family", "complete", "month", "year"]
    sides = dataset.stored_sides(fields)
    return link_reports.blocking_report(
        *sides, reviews.join_pair_records(dataset.verdicts, *sides)
    )


def match_key_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each match key's precision and recall against the clerical review verdicts."""
    dataset = Dataset(spark, folder)
    return link_reports.key_accuracy(
        dataset.verdicts, *dataset.reviewed_sides(KEY_FIELDS)
    )


def compare_reviewed_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comparison vector and latest verdict for each reviewed pair."""
    fields = list(reviews.COMPARISONS.values())
    return reviews.compare_pairs(Dataset(spark, folder).reviewed_pairs(fields))


def learn_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the match weights of the twelve clean fields from the reviewed matches."""
    dataset = Dataset(spark, folder)
    sides = dataset.stored_sides(CLEAN_FIELDS)
    return match_weights.learn_weights(
        reviews.join_pair_records(dataset.verdicts, *sides), *sides
    )


def em_match_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate match and non-match agreement rates by expectation-maximization, without labels."""
    # EM assumes independent comparisons, so exclude `same_given`, which implies two others.
    comparisons = [name for name in reviews.COMPARISONS if name != "same_given"]
    comparison_vectors = compare_reviewed_pairs(spark, folder)
    return match_weights.estimate_weights_without_verdicts(
        comparison_vectors, comparisons
    )


def learn_match_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return an out-of-fold score for every labelled pair, using five-fold cross-validation."""
    return match_model.cross_validate(Dataset(spark, folder).reviewed_pairs(KEY_FIELDS))


def match_threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report held-out precision and recall per probability threshold, to choose a link cutoff."""
    return link_reports.threshold_report(learn_match_classifier(spark, folder))
