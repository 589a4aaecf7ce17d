"""Skew-tolerant joins and broadcast size checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.schema import quoted

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Each ID in a broadcast hash table costs a row, a pointer and empty-slot overhead.
MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // 64

_KEY_HASH = "_linkready_key_hash"


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_nulls_by: str | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup `table` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides read directly from
    a shuffle and nothing downstream depends on the join's partitioning. This fails in the most
    common case, where `table` was just aggregated by the same keys. Adding a hash of the keys to
    the join key forces a new partitioning, so hot keys can always be split. It also lets Spark
    see the actual size of the aggregated table before choosing a broadcast join.

    Rows with a null key never match but are all shuffled to one partition. If they are common,
    set `salt_nulls_by` to an ID column of `rows` to distribute them evenly.
    """
    quoted_keys = list(map(quoted, keys))
    row_hash = key_hash = f"xxhash64({', '.join(quoted_keys)})"
    if salt_nulls_by:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in quoted_keys)
        row_hash = f"IF({has_null_key}, xxhash64({salt_nulls_by}), {key_hash})"
    return (
        rows.selectExpr("*", f"{row_hash} AS {_KEY_HASH}")
        .join(
            table.selectExpr("*", f"{key_hash} AS {_KEY_HASH}"), [_KEY_HASH, *keys], how
        )
        .drop(_KEY_HASH)
    )


def filter_by_ids(
    rows: DataFrame, ids: DataFrame, n_ids: int, how: str = "semi"
) -> DataFrame:
    """Semi-join `rows` to `ids`, which has one integer column and at most `n_ids` rows.

    Use `how="anti"` to return the unmatched rows instead. Small ID sets are broadcast to avoid
    shuffling `rows`.
    """
    if n_ids <= MAX_BROADCAST_IDS:
        return rows.join(F.broadcast(ids), ids.columns, how)
    return lookup_join(rows, ids, ids.columns, how)


def size_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a materialized `table` if it is small enough; otherwise use `lookup_join`."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(keys), how)
    return lookup_join(rows, table, keys, how)


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimates ignore rows added by `explode`."""
    return table.hint("merge")


def fits_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a table is small enough to broadcast, measuring at most `max_rows + 1` rows."""
    row_sizes = table.selectExpr(row_size_sql(table)).limit(max_rows + 1).collect()
    return within_broadcast_limits(
        len(row_sizes), sum(size for (size,) in row_sizes), max_rows
    )


def within_broadcast_limits(
    n_rows: int, n_bytes: int, max_rows: int = MAX_BROADCAST_ROWS
) -> bool:
    """Check whether the row count and byte size are within the broadcast limits."""
    return n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def row_size_sql(table: DataFrame) -> str:
    """Return a SQL expression that estimates the size of a row's values in bytes."""
    widths = (
        f"coalesce(octet_length(string({quoted(name)})), 0)" for name in table.columns
    )
    return " + ".join(widths)
