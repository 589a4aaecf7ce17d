"""Point lookups on large Parquet tables using predicate pushdown.

When files are sorted by key and have small pages, the reader skips pages whose min/max range
contains none of the keys. The keys must be pushed down as literals, which a join does not do.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_SCAN = 100
# Spark pushes down longer IN lists as one predicate, and the reader uses only their min and max.
_KEYS_PER_LIST = 10


def page_size_options(max_rows: int) -> dict[str, int]:
    """Return writer options that cap the rows per page, and so the cost of one key lookup."""
    return {"parquet.page.row.count.limit": max_rows}


def build_key_predicate(column: str, keys: Sequence) -> Column:
    """Build a predicate that allows per-key page skipping for up to `KEYS_PER_SCAN` keys."""
    predicates = (
        F.col(column).isin(chunk) for chunk in split_into_chunks(keys, _KEYS_PER_LIST)
    )
    return reduce(operator.or_, predicates, F.lit(False))


def prune_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `table` to the values in the single-column DataFrame `keys`.

    Return the table unfiltered if there are more than `KEYS_PER_SCAN` distinct keys.
    """
    values = [key for (key,) in keys.distinct().take(KEYS_PER_SCAN + 1)]
    return (
        table.filter(build_key_predicate(*keys.columns, values))
        if len(values) <= KEYS_PER_SCAN
        else table
    )


def split_into_chunks(items: Sequence, size: int) -> list[list]:
    """Split `items` into consecutive chunks of length `size`. The last chunk may be shorter."""
    return [list(items[start : start + size]) for start in range(0, len(items), size)]
