"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@cache
def applied(function: Callable[..., Column], *columns: str) -> Column:
    """Apply `function` to the named columns, caching the expression per process.

    Expressions are immutable, and building each expression node takes several JVM calls.
    """
    return function(*map(F.col, columns))


def evaluate_once(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Move `columns` to the end of the DataFrame and ensure they are evaluated once per row.

    The optimizer pushes filters and inferred join conditions through projections by duplicating
    expressions, regardless of cost. A single-row generator blocks this predicate pushdown.
    """
    columns_sql = ", ".join(columns)
    return frame.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
