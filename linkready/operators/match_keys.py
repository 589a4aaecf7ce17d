"""Match keys: combinations of clean fields that two parties use to link their records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.functions.hashing import salted_digest
from linkready.schema import CLEAN_FIELDS, all_non_empty_sql


class MatchKey(NamedTuple):
    """A match key, defined for rows whose given name, family name and `parts` are all non-empty."""

    number: int
    name: str
    parts: tuple[str, ...]

    @property
    def text(self) -> str:
        """SQL for the pipe-delimited key name and parts; null if a required field is missing."""
        has_key = all_non_empty_sql(["given", "family", *self.parts])
        return f"IF({has_key}, concat_ws('|', '{self.name}', {', '.join(self.parts)}), NULL)"


# Ordered from strictest to loosest.
MATCH_KEYS = (
    MatchKey(1, "full", ("complete", "month", "year")),
    MatchKey(
        2,
        "initial",
        ("given_first_word", "given_middle_initial", "family", "month", "year"),
    ),
    MatchKey(3, "first", ("given_first_word", "family", "month", "year")),
    MatchKey(4, "nickname", ("given_nickname", "family", "month", "year")),
    MatchKey(5, "no_month", ("complete", "year")),
)
FULL_KEY, INITIAL_KEY, FIRST_KEY, NICKNAME_KEY, NO_MONTH_KEY = MATCH_KEYS

# The clean fields required to build the match keys.
KEY_FIELDS = tuple(
    dict.fromkeys(["given", *(part for key in MATCH_KEYS for part in key.parts)])
)

FINGERPRINT_COLUMNS = ("token_high", "token_low")


def explode_match_keys(
    df: DataFrame, keep_columns: Sequence[str], keep_keyless: bool = False
) -> DataFrame:
    """Explode to one row per match key, with `keep_columns`, `key_no` and the unhashed `token`.

    If `keep_keyless` is set, rows with no match key appear once, with null `key_no` and `token`.
    """
    key_columns = [str(key.number) for key in MATCH_KEYS]
    # A row with any key also has the loosest one, so a null there means the row has no keys.
    predicate = (
        f"token IS NOT NULL OR ({keep_keyless} AND key_no = '{NO_MONTH_KEY.number}')"
    )
    return (
        df.selectExpr(
            *keep_columns, *(f"{key.text} AS `{key.number}`" for key in MATCH_KEYS)
        )
        .unpivot(list(keep_columns), key_columns, "key_no", "token")
        .filter(predicate)
        .selectExpr(
            *keep_columns, "IF(token IS NULL, NULL, int(key_no)) AS key_no", "token"
        )
    )


def hash_tokens(keys: DataFrame, salt: str) -> DataFrame:
    """Replace each `token` with its salted digest, which is safe to share with the other party."""
    return keys.withColumn("token", salted_digest(F.col("token"), salt))


def fingerprint_tokens(keys: DataFrame) -> DataFrame:
    """Replace `token` with two 64-bit hashes (`FINGERPRINT_COLUMNS`) that are cheaper to shuffle.

    With 128 bits, the probability of a collision among a billion tokens is below 1 in 10^20.
    Fingerprints provide no privacy protection and must not be shared with the other party.
    """
    hash_exprs = (
        f"xxhash64({seed}, token) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    return keys.selectExpr("* EXCEPT (token)", *hash_exprs)


def with_key_names(keys: DataFrame) -> DataFrame:
    """Add the `key_name` corresponding to `key_no`."""
    names = ", ".join(f"'{key.name}'" for key in MATCH_KEYS)
    return keys.selectExpr("*", f"elt(key_no, {names}) AS key_name")


def hash_fields(df: DataFrame, salt: str, keep_columns: Sequence[str]) -> DataFrame:
    """Return `keep_columns` and the salted digests of the twelve clean fields.

    All other columns are dropped so that free text cannot accidentally leak a name.
    """
    digests = (salted_digest(F.col(field), salt).alias(field) for field in CLEAN_FIELDS)
    return df.select(*keep_columns, *digests)
