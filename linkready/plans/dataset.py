"""Access to the folder of input tables that a job reads."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from linkready.functions.folding import FoldTable
from linkready.operators.nicknames import NicknameLookup
from linkready.operators.reviews import get_latest_verdicts, join_pair_records
from linkready.operators.romanize import Romanizer
from linkready.operators.standardize import Standardizer, get_raw_fields
from linkready.scaling.joins import lookup_join
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize
from linkready.sources.folders import Folder
from linkready.sources.tables import read_table

# For examples only. A production exchange needs a secret salt known only to the two parties.
EXAMPLE_SALT = "example-salt"


class Dataset:
    """Reads named Parquet tables from a folder and cleans them using its lookup tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._folder, name)
        return self._tables[name]

    def has(self, name: str) -> bool:
        """Return whether an optional table exists in the folder."""
        return Folder(self._spark, f"{self._folder}/{name}.parquet").exists()

    @cached_property
    def folds(self) -> FoldTable:
        """The transliteration table shared by both parties."""
        schema = "code_point BIGINT, ascii_text STRING"
        return FoldTable.from_frame(
            read_table(self._spark, self._folder, "ascii_folds", schema)
        )

    @cached_property
    def nicknames(self) -> NicknameLookup:
        """The current nickname lookup."""
        return NicknameLookup(self["nicknames"])

    @cached_property
    def draft_nicknames(self) -> NicknameLookup:
        """The proposed replacement for the nickname lookup."""
        return NicknameLookup(self["nickname_drafts"])

    def romanizer(self, use_built_in: bool = True) -> Romanizer:
        """Build a romanizer for all scripts, preferring `script_spellings` if that table exists."""
        spellings = self["script_spellings"] if self.has("script_spellings") else None
        return Romanizer.of(self.folds, spellings, use_built_in)

    def standardizer(self) -> Standardizer:
        """Build a standardizer from the fold table and nickname lookup shared by both parties."""
        return Standardizer(self.folds, self.nicknames)

    def records(self, *columns: str) -> DataFrame:
        """Return `record_id` and the given raw columns, deduplicating redelivered records."""
        return self["person_records"].selectExpr("record_id", *columns).distinct()

    def clean(
        self,
        table: str,
        fields: Sequence[str],
        keep: Sequence[str] = (),
        spread: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns and clean `fields` of a table, without deduplicating.

        `spread` repartitions a small table across all cores, which helps with heavy downstream work.
        """
        raw_df = self[table].selectExpr(*keep, *get_raw_fields(fields))
        return self._standardize(
            repartition_small_scan(raw_df) if spread else raw_df, fields
        )

    def clean_records(
        self, fields: Sequence[str], keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return `record_id`, the `keep` columns and clean `fields`, with one row per record."""
        return self._standardize(self.records(*keep, *get_raw_fields(fields)), fields)

    def clean_registry(self, fields: Sequence[str]) -> DataFrame:
        """Return `registry_id` and the clean `fields` of every registry row."""
        return self.clean("registry_records", fields, keep=["registry_id"], spread=True)

    def clean_sides(self, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the records and the registry, cleaned with the same rules."""
        return self.clean_records(fields), self.clean_registry(fields)

    def stored_sides(
        self, fields: Sequence[str], keep: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Like `clean_sides`, but materialized for jobs that read a side more than once."""
        sides = self.clean_records(fields, keep), self.clean_registry(fields)
        return [materialize(side, "clean-side") for side in sides]

    @property
    def verdicts(self) -> DataFrame:
        """The latest verdict for each reviewed pair."""
        return get_latest_verdicts(self["reviewed_pairs"])

    def reviewed_sides(self, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Like `clean_sides`, but with the records filtered to those in a reviewed pair."""
        raw_df = self["person_records"].selectExpr("record_id", *get_raw_fields(fields))
        reviewed_ids = self["reviewed_pairs"].select("record_id").distinct()
        raw_df = lookup_join(raw_df, reviewed_ids, ["record_id"], "semi").distinct()
        return self._standardize(raw_df, fields), self.clean_registry(fields)

    def reviewed_pairs(self, fields: Sequence[str]) -> DataFrame:
        """Join the latest verdicts to the clean `fields` of both the record and registry row."""
        return join_pair_records(self.verdicts, *self.reviewed_sides(fields))

    def _standardize(self, raw_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        lookup = self.nicknames if "given_nickname" in fields else None
        return Standardizer(self.folds, lookup).standardize(raw_df, fields)
