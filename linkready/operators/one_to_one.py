"""One-to-one linkage between each sender's people and registry rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.match_keys import (
    FINGERPRINT_COLUMNS,
    KEY_FIELDS,
    MATCH_KEYS,
    fingerprint_tokens,
    explode_match_keys,
)
from linkready.scaling.joins import lookup_join
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.schema import HAS_PERSON_REF, PERSON_REF

_BLOCK_COLUMNS = ("sender", "block", "block_key")


def link_one_to_one(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Link pairs that match on a stricter key than any other remaining candidate of either side.

    A person is keyed by `sender` and `person_ref`. Accepting a pair removes both sides from that
    sender's other candidates, which may break a tie on a looser key. Unresolved ties stay unlinked.

    Candidate pairs are never enumerated. For each person and token, only the count of unmatched
    registry rows with that token and the XOR of their ids are tracked. When one row remains, the
    XOR equals its id. Accepting a pair can only resolve pairs with a looser key, so the number of
    passes is bounded by the number of keys.

    A token shared by several rows is identified by their lowest id (`block`) and its key number
    (`block_key`). All tokens unique to a row form a single block with `block_key` 0, in which only
    a person's strictest key is kept.
    """
    registry = materialize(
        registry.select("registry_id", *KEY_FIELDS), "clean-registry"
    )
    registry_keys = fingerprint_tokens(explode_match_keys(registry, ["registry_id"]))
    blocks = registry_keys.groupBy(*FINGERPRINT_COLUMNS, "key_no").agg(
        F.expr("count(*) AS n_free"),
        F.expr("bit_xor(registry_id) AS free_xor"),
        F.expr("min(registry_id) AS block"),
    )
    blocks = materialize(blocks, "blocks")
    person_keys = fingerprint_tokens(
        explode_match_keys(records.filter(HAS_PERSON_REF), PERSON_REF)
    )
    candidates = (
        person_keys.drop("key_no")
        .join(blocks, list(FINGERPRINT_COLUMNS))
        .withColumn("block_key", F.expr("IF(n_free = 1, 0, key_no)"))
        .groupBy(*PERSON_REF, "block", "block_key", "n_free", "free_xor")
        .agg(F.expr("min(key_no) AS key_no"))
    )
    candidates = materialize(candidates, "options")
    shared_blocks = blocks.filter("n_free > 1").select(*FINGERPRINT_COLUMNS, "block")
    block_members = registry_keys.join(shared_blocks, list(FINGERPRINT_COLUMNS))
    block_members = materialize(
        block_members.selectExpr("registry_id", "block", "key_no block_key"), "shared"
    )

    accepted_per_pass = []
    for resolved_key in MATCH_KEYS:
        accepted, n_accepted = materialize_counted(
            _select_mutual_best_pairs(candidates, block_members), "accepted"
        )
        accepted_per_pass.append(accepted)
        if not n_accepted:
            break
        is_resolvable = f"n_free = 1 AND key_no > {resolved_key.number}"
        remaining = _drop_matched_candidates(candidates, accepted, block_members)
        candidates, n_resolvable = materialize_counted(
            remaining, "options", where=is_resolvable
        )
        if not n_resolvable:
            break
    return reduce(DataFrame.union, accepted_per_pass)


def _select_mutual_best_pairs(
    candidates: DataFrame, block_members: DataFrame
) -> DataFrame:
    """Return the pairs in which each side is the other's unique best match.

    A person has a best match if their strictest key matches exactly one row. It is accepted if no
    other person from the same sender matches that row on the same token or a stricter one.
    """
    counts_per_key_sql = ", ".join(
        f"sum(IF(key_no = {key.number}, n_free, 0))" for key in MATCH_KEYS
    )
    best_matches = (
        candidates.groupBy(*PERSON_REF)
        .agg(
            F.expr("min_by(free_xor, key_no) AS registry_id"),
            F.expr("min(key_no) AS best_key"),
            F.expr(
                f"element_at(array({counts_per_key_sql}), min(key_no)) AS n_partners"
            ),
        )
        .filter("n_partners = 1")
        .drop("n_partners")
    )
    person_counts = candidates.groupBy(*_BLOCK_COLUMNS, "key_no").count()
    return (
        lookup_join(
            _with_row_blocks(best_matches, block_members),
            person_counts,
            _BLOCK_COLUMNS,
            "inner",
        )
        .filter("key_no <= best_key")
        .groupBy(*best_matches.columns)
        .agg(F.expr("sum(count) AS n_suitors"))
        .filter("n_suitors = 1")
        .selectExpr(*PERSON_REF, "registry_id", "best_key AS key_no")
    )


def _drop_matched_candidates(
    candidates: DataFrame, accepted: DataFrame, block_members: DataFrame
) -> DataFrame:
    """Remove the people and registry rows in the accepted pairs from the candidates."""
    matched_per_block = (
        _with_row_blocks(accepted.select("sender", "registry_id"), block_members)
        .groupBy(*_BLOCK_COLUMNS)
        .agg(F.expr("count(*) AS n_taken"), F.expr("bit_xor(registry_id) AS taken_xor"))
    )
    unmatched = lookup_join(
        candidates, accepted.select(*PERSON_REF), PERSON_REF, "anti"
    )
    return (
        lookup_join(unmatched, matched_per_block, _BLOCK_COLUMNS)
        .selectExpr(
            *PERSON_REF,
            "key_no",
            "block",
            "block_key",
            "n_free - coalesce(n_taken, 0) AS n_free",
            "free_xor ^ coalesce(taken_xor, 0) AS free_xor",
        )
        .filter("n_free > 0")
    )


def _with_row_blocks(pairs: DataFrame, block_members: DataFrame) -> DataFrame:
    """Expand each pair to one row per block, singleton or shared, that contains its registry row."""
    singleton_blocks = pairs.selectExpr("*", "registry_id AS block", "0 AS block_key")
    return singleton_blocks.unionByName(
        lookup_join(pairs, block_members, ["registry_id"], "inner")
    )
