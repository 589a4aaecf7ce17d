"""Mergeable sketches for approximate distinct counts and frequent items."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.operators.name_statistics import field_values
from linkready.schema import HAS_IDENTITY, IDENTITY_KEY

# 2**15 registers take 32 KB and give a standard error of about 0.6%.
_LOG2_REGISTERS = 15

# Tree aggregation: per-partition sketches are merged in groups of this size, then across groups.
_PARTITIONS_PER_MERGE = 512
_MERGE_GROUP = f"spark_partition_id() DIV {_PARTITIONS_PER_MERGE} AS merge_group"


def build_identity_sketches(clean_df: DataFrame, by: str = "sender") -> DataFrame:
    """Build a fixed-size HyperLogLog `sketch` of the distinct identities in each group."""
    return (
        clean_df.filter(HAS_IDENTITY)
        .selectExpr(
            by, f"concat_ws(' ', {', '.join(IDENTITY_KEY)}) AS identity", _MERGE_GROUP
        )
        .groupBy(by, "merge_group")
        .agg(F.expr(f"hll_sketch_agg(identity, {_LOG2_REGISTERS}) AS sketch"))
        .groupBy(by)
        .agg(F.expr("hll_union_agg(sketch) AS sketch"))
    )


def estimate_distinct_people(sketches: DataFrame, by: str = "sender") -> DataFrame:
    """Estimate `n_people` per group and in total from one or more sketches per group."""
    estimate = F.expr(
        "coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) AS n_people"
    )
    groups = sketches.groupBy(by).agg(estimate).selectExpr(f"'{by}' AS level", "*")
    total = sketches.agg(estimate).selectExpr("'total' AS level", "*")
    return groups.unionByName(total, allowMissingColumns=True)


def find_frequent_names(
    clean_df: DataFrame, fields: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find names that occur in at least `min_share` of a field's populated rows, in fixed memory.

    There are no false negatives, and no name below half that share is returned. The guarantee is
    deterministic: a frequent-items sketch with k counters is off by at most 3.5 / k of the rows.
    """
    cutoff = 0.75 * min_share
    tolerance = 0.25 * min_share
    n_counters = math.ceil(3.5 / tolerance)
    top_k = math.ceil(2 / min_share)
    return (
        field_values(clean_df, fields)
        .selectExpr("*", _MERGE_GROUP)
        .groupBy("field", "merge_group")
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(value, {n_counters}) AS summary"),
        )
        .groupBy("field")
        .agg(
            F.expr("sum(total) AS total"),
            F.expr(f"approx_top_k_combine(summary, {n_counters}) AS summary"),
        )
        .selectExpr(
            "field", "total", f"inline(approx_top_k_estimate(summary, {top_k}))"
        )
        .filter(f"count >= {cutoff} * total")
        .selectExpr("field", "item AS name", "count AS n_rows")
    )
