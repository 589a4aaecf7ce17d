"""Deduplication and clustering of person records. Inputs must contain each clean record once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.components import connected_components
from linkready.scaling.cooccurrence import count_cooccurrences
from linkready.scaling.groups import crowded_keys, with_least
from linkready.scaling.joins import lookup_join, size_aware_join, filter_by_ids
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.schema import (
    BASE_FIELDS,
    HAS_IDENTITY,
    HAS_PERSON_REF,
    IDENTITY_KEY,
    PERSON_REF,
)

# The two keys used to link records. Each is null if any of its fields is missing.
_REF_KEY = (
    f"IF({HAS_PERSON_REF}, concat(length(sender), ':', {', '.join(PERSON_REF)}), NULL)"
)
_IDENTITY_KEY = f"IF({HAS_IDENTITY}, concat_ws(' ', {', '.join(IDENTITY_KEY)}), NULL)"


def dedupe(records: DataFrame) -> DataFrame:
    """Deduplicate by identity, keeping the lowest `record_id`. Incomplete records are not merged."""
    return (
        records.groupBy(
            *IDENTITY_KEY, F.expr(f"IF({HAS_IDENTITY}, NULL, record_id) AS alone")
        )
        .agg(
            F.expr("min(record_id) AS record_id"),
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT sender) AS n_senders"),
        )
        .select("record_id", *IDENTITY_KEY, "n_records", "n_senders")
    )


def assign_clusters(
    records: DataFrame, keep_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return `record_id`, `keep_columns` and `cluster_id`, the connected component's lowest id.

    Records are linked transitively by a shared identity or sender-assigned id. Each group sharing
    a key is represented by its lowest record id (its anchor). A record adds at most one edge,
    between its two anchors, and no edges are needed within a group, regardless of its size.
    """
    keyed = records.selectExpr(
        "record_id", *keep_columns, f"{_REF_KEY} AS ref", f"{_IDENTITY_KEY} AS identity"
    )
    with_anchors = keyed = materialize(keyed, "keyed-records")
    for key in ("identity", "ref"):
        with_anchors = with_least(
            with_anchors, keyed, [key], "record_id", f"{key}_anchor"
        ).drop(key)
    with_anchors = with_anchors.selectExpr(
        "record_id",
        *keep_columns,
        "coalesce(identity_anchor, ref_anchor, record_id) AS node",
        "ref_anchor",
    )
    with_anchors = materialize(with_anchors, "anchored-records")
    components = connected_components(
        with_anchors.selectExpr("node AS a", "ref_anchor AS b")
    )
    return lookup_join(with_anchors, components, ["node"]).selectExpr(
        "record_id", *keep_columns, "coalesce(component, node) AS cluster_id"
    )


def find_candidate_neighbours(records: DataFrame, seed_records: DataFrame) -> DataFrame:
    """Return the ids of `records` that `assign_clusters` would link directly to any seed record.

    Keys are compared by hash, so false positives are possible but false negatives are not. An id
    may appear twice. If `seed_records` has few keys, `records` is scanned without a shuffle.
    """

    def get_hashed_keys(df: DataFrame) -> DataFrame:
        keys = df.selectExpr(
            "record_id", f"explode(array({_REF_KEY}, {_IDENTITY_KEY})) AS key"
        )
        return keys.dropna().withColumn("key", F.xxhash64("key"))

    seed_keys, n_keys = materialize_counted(
        get_hashed_keys(seed_records).select("key").distinct(), "wanted-keys"
    )
    return filter_by_ids(get_hashed_keys(records), seed_keys, n_keys).select(
        "record_id"
    )


def with_cluster_sizes(clustered: DataFrame) -> DataFrame:
    """Add `cluster_size`, the number of rows with the same `cluster_id`."""
    sizes = clustered.groupBy("cluster_id").agg(F.expr("count(*) AS cluster_size"))
    return lookup_join(clustered, sizes, ["cluster_id"]).select(
        *clustered.columns, "cluster_size"
    )


def build_master_records(clustered: DataFrame) -> DataFrame:
    """Build one master record per `cluster_id` from each field's most frequent non-empty value.

    Ties are broken by latest `received_at`, then highest `record_id`. Regular clusters are shuffled
    once by `cluster_id`; only skewed clusters are shuffled by individual value for counting.
    """
    clustered = clustered.select("cluster_id", "record_id", "received_at", *BASE_FIELDS)
    clustered = materialize(clustered, "clustered-records")
    skewed_keys = crowded_keys(clustered, ["cluster_id"])
    if not skewed_keys:
        return _select_most_frequent_values(clustered.repartition("cluster_id"))
    regular, skewed = (
        size_aware_join(clustered, skewed_keys, ["cluster_id"], how)
        for how in ("anti", "semi")
    )
    return _select_most_frequent_values(regular.repartition("cluster_id")).union(
        _select_most_frequent_values(skewed)
    )


def _select_most_frequent_values(clustered: DataFrame) -> DataFrame:
    stack_args = ", ".join(f"'{field}', {field}" for field in BASE_FIELDS)
    rank_sql = "struct(value <> '', n_votes, latest)"
    return (
        clustered.selectExpr(
            "cluster_id",
            "struct(received_at, record_id) AS arrival",
            f"stack({len(BASE_FIELDS)}, {stack_args}) AS (field, value)",
        )
        .groupBy("cluster_id", "field", "value")
        .agg(F.expr("count(*) AS n_votes"), F.expr("max(arrival) AS latest"))
        .groupBy("cluster_id")
        .agg(
            *(
                F.expr(
                    f"max_by(value, IF(field = '{field}', {rank_sql}, NULL)) AS {field}"
                )
                for field in BASE_FIELDS
            ),
            F.expr(f"sum(n_votes) DIV {len(BASE_FIELDS)} AS n_records"),
        )
        .selectExpr(
            "cluster_id", *BASE_FIELDS, "given || family AS complete", "n_records"
        )
    )


def find_registry_duplicates(registry_keys: DataFrame) -> DataFrame:
    """Find registry rows that share a match key with a lower id, making links to both ambiguous.

    `key_no` is the strictest such key, and `first_registry_id` is the lowest id that shares it.
    """
    first_ids = registry_keys.groupBy("token").agg(
        F.expr("min(registry_id) AS first_id")
    )
    return (
        lookup_join(registry_keys, first_ids, ["token"])
        .filter("first_id < registry_id")
        .groupBy("registry_id")
        .agg(
            F.expr("min_by(first_id, key_no) AS first_registry_id"),
            F.expr("min(key_no) AS key_no"),
        )
    )


def sender_overlap(clean_records: DataFrame) -> DataFrame:
    """Compute the number of shared identities and the Jaccard index for each pair of senders."""
    identified = clean_records.filter(f"{HAS_IDENTITY} AND sender IS NOT NULL")
    return count_cooccurrences(identified, IDENTITY_KEY, "sender").selectExpr(
        "item_a AS sender_a",
        "item_b AS sender_b",
        "n_both AS n_shared",
        "n_both / (n_a + n_b - n_both) AS jaccard",
    )
