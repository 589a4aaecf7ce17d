"""Conform cleaned tables with differing columns to a common schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from linkready.schema import CLEAN_FIELDS, RAW_FIELDS, quoted, require_columns


def union_conformed(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by name, keeping all columns and sorting them by name, uppercase first.

    The combined schema must include the twelve clean fields. Null strings become empty strings.
    """
    union = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    require_columns(union.columns, CLEAN_FIELDS)
    return union.selectExpr(
        *(
            (
                f"coalesce({quoted(name)}, '') AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in sorted(union.dtypes)
        )
    )


def build_column_aliases(header_names: Iterable[str]) -> dict[str, str]:
    """Map column aliases to header names for the raw fields and any extra columns.

    A header may contain any text, including names that differ only in case, which Spark cannot
    distinguish. Extra columns therefore use numbered aliases until they are written.
    """
    extra_names = (name for name in header_names if name not in RAW_FIELDS)
    return {name: name for name in RAW_FIELDS} | {
        f"column_{index}": name for index, name in enumerate(extra_names)
    }
