"""Nickname lookup that maps aliases of a first name, such as Bob and Rob, to a common group."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import MAX_BROADCAST_ROWS, fits_broadcast, lookup_join
from linkready.schema import require_columns


class NicknameLookup:
    """A lookup table built from rows of `line_no`, `raw_name` (the alias) and `name_group`.

    Groups are opaque labels: they are neither standardized nor resolved recursively.
    """

    def __init__(self, lines: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        require_columns(lines.columns, ["line_no", "raw_name", "name_group"])
        self._lines = lines
        self._max_broadcast_rows = max_broadcast_rows

    @property
    def entries(self) -> DataFrame:
        """Entries deduplicated by alias, keeping the last line. Nulls become empty strings."""
        return _get_last_entry_per_name(self._lines)

    def assign(self, people: DataFrame) -> DataFrame:
        """Add `given_nickname`: the group of `given_first_word`, falling back to the word itself.

        Uses a broadcast join if the lookup's measured size allows it, and a shuffle join otherwise.
        """
        columns = (
            "raw_name AS given_first_word",
            "replace(name_group, ' ') AS given_nickname",
        )
        if self._is_small:
            groups = _get_last_entry_per_name(self._lines.coalesce(1)).selectExpr(
                *columns
            )
            joined = people.join(F.broadcast(groups), "given_first_word", "left")
        else:
            joined = lookup_join(
                people, self.entries.selectExpr(*columns), ["given_first_word"]
            )
        return joined.withColumn(
            "given_nickname", F.expr("coalesce(given_nickname, given_first_word)")
        )

    def audit(self) -> DataFrame:
        """Return each invalid `name` and the `rule` it violates. A valid lookup returns no rows.

        A name is `chained` if it is both an alias and a group. Otherwise it is `not_normalized`
        unless it consists of the letters a-z, since it could never match a standardized name.
        """
        return (
            self.entries.selectExpr(
                "stack(2, raw_name, true, name_group, false) AS (name, alias)"
            )
            .groupBy("name")
            .agg(F.expr("bool_or(alias) AND bool_or(NOT alias) AS chained"))
            .filter(r"chained OR NOT name RLIKE r'\A[a-z]+\z'")
            .selectExpr("name", "IF(chained, 'chained', 'not_normalized') AS rule")
        )

    @cached_property
    def _is_small(self) -> bool:
        names = self._lines.select("raw_name", "name_group")
        return fits_broadcast(names, self._max_broadcast_rows)


def _get_last_entry_per_name(lines: DataFrame) -> DataFrame:
    return lines.groupBy(F.expr("coalesce(raw_name, '') AS raw_name")).agg(
        F.expr("max_by(coalesce(name_group, ''), line_no) AS name_group")
    )
