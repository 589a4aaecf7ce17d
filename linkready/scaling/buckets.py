"""Many-to-many joins with salting for skewed keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import (
    lookup_join,
    disable_broadcast,
    within_broadcast_limits,
)
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize_counted

ROWS_PER_SALT = 200


def bucket_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Inner join on an integer key, salting hot keys to distribute them across tasks.

    Adaptive query execution (AQE) detects skew by input size, so it misses keys with small inputs
    but a large cross product. For these keys, right rows are salted into groups of about
    `rows_per_salt` and left rows are replicated for each salt, preserving all matching pairs.
    """
    with_n_salts = _make_salt_counter(right, key, rows_per_salt)
    if not with_n_salts:
        return left.join(disable_broadcast(right), key)
    replicated_df = _repartition_by_salt(
        with_n_salts(left), key, "explode(sequence(0, n_salts - 1))"
    )
    salted_df = _repartition_by_salt(
        with_n_salts(right), key, _row_salt_sql(*right.columns)
    )
    return replicated_df.join(disable_broadcast(salted_df), [key, "salt"]).drop("salt")


def bucket_pairs(
    members: DataFrame, key: str, member_column: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return all member pairs with `a` < `b`, once per shared bucket.

    Hot keys are salted as in `bucket_join`, but each pair of salt groups is joined only once.
    """
    members = members.selectExpr(key, f"{member_column} AS a")
    with_n_salts = _make_salt_counter(members, key, rows_per_salt)
    if not with_n_salts:
        return _join_unsalted_pairs(members, key)
    members = with_n_salts(members)
    skewed_df = members.filter("n_salts > 1").selectExpr(
        "*", f"{_row_salt_sql('a')} AS home"
    )
    replicated_df = _repartition_by_salt(
        skewed_df, key, "explode(sequence(home, n_salts - 1))"
    )
    salted_df = _repartition_by_salt(skewed_df, key, "home").selectExpr(
        key, "salt", "a AS b"
    )
    return (
        replicated_df.join(disable_broadcast(salted_df), [key, "salt"])
        .filter("home < salt OR a < b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .union(
            _join_unsalted_pairs(members.filter("n_salts = 1").select(key, "a"), key)
        )
    )


def _join_unsalted_pairs(members: DataFrame, key: str) -> DataFrame:
    """Generate pairs with a self-join. Both sides are identical, so they reuse one shuffle."""
    return (
        members.join(disable_broadcast(members.toDF(key, "b")), key)
        .filter("a < b")
        .drop(key)
    )


def _make_salt_counter(
    df: DataFrame, key: str, rows_per_salt: int
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds a per-key `n_salts` column, or None if there are no hot keys."""
    hot_keys = df.groupBy(key).agg(
        F.expr(f"ceil(count(*) / {rows_per_salt}) AS n_salts")
    )
    hot_keys, n_hot_keys = materialize_counted(
        hot_keys.filter("n_salts > 1"), "crowded-buckets"
    )

    def with_n_salts(input_df: DataFrame) -> DataFrame:
        if within_broadcast_limits(n_hot_keys, 16 * n_hot_keys):
            return input_df.join(F.broadcast(hot_keys), key, "left").fillna(
                {"n_salts": 1}
            )
        return lookup_join(input_df, hot_keys, [key]).fillna({"n_salts": 1})

    return with_n_salts if n_hot_keys else None


def _row_salt_sql(*columns: str) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), n_salts)"


def _repartition_by_salt(df: DataFrame, key: str, salt_sql: str) -> DataFrame:
    df = df.selectExpr("* EXCEPT (n_salts)", f"{salt_sql} AS salt")
    return df.repartition(get_task_count(df.sparkSession), key, "salt")
