"""Streaming jobs. Each consumes a stream of raw rows and fails at startup if a column is missing.

No job uses a watermark, so late rows are processed like any others.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from linkready.jobs.clean_table import CleanTable
from linkready.operators.linkage import index_registry, link_cascade
from linkready.operators.match_keys import KEY_FIELDS, MATCH_KEYS, explode_match_keys
from linkready.operators.quality import daily_quality
from linkready.operators.standardize import Standardizer
from linkready.scaling.joins import MAX_BROADCAST_IDS, filter_by_ids
from linkready.scaling.lookups import (
    KEYS_PER_SCAN,
    split_into_chunks,
    build_key_predicate,
    page_size_options,
)
from linkready.scaling.scratch import temporary_table
from linkready.schema import BASE_FIELDS, HAS_IDENTITY, IDENTITY_KEY, IDENTITY_FIELDS
from linkready.sources.parts import SECTION, PartFolder
from linkready.streaming.arrivals import CHANGES_SCHEMA, first_arrivals
from linkready.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    StreamJob,
    make_idempotent_appender,
)

REGISTRY_ROWS_PER_SHARD = 200_000
ENTRIES_PER_PAGE = 128
MAX_LOOKUP_KEYS = 10_000


class StandardizePeople(StreamJob):
    """Standardizes each incoming row and appends it to `<folder>/clean`."""

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/clean")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        standardized = self.standardizer.standardize(stream)
        return standardized.writeStream.format("parquet").option(
            "path", f"{self.folder}/clean"
        )


class DailyQuality(StreamJob):
    """Maintains counts per sender and day of late rows and rows missing a field after cleaning."""

    _SCHEMA = "sender STRING, day DATE, n_rows BIGINT, n_late BIGINT, " + ", ".join(
        f"n_no_{field} BIGINT" for field in BASE_FIELDS
    )

    def read(self) -> DataFrame:
        latest = self._output.latest()
        return self._output.read(self._SCHEMA, [latest] if latest else [])

    def superseded_paths(self) -> list[str]:
        """Return the directories of superseded snapshots, for a retention job to delete later."""
        return self._output.paths_before(self._output.latest())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = daily_quality(self.standardizer.standardize(stream, BASE_FIELDS))
        return counts.writeStream.outputMode("complete").foreachBatch(
            make_idempotent_appender(self._output)
        )

    @property
    def _output(self) -> PartFolder:
        return PartFolder(self.spark, f"{self.folder}/counts")


class DistinctPeople(StreamJob):
    """Deduplicates identities, emitting each with a `record_id` from the first batch it is in."""

    default_settings = ROCKSDB_STATE_SETTINGS

    def read(self) -> DataFrame:
        return self._output.read(
            "complete STRING, month STRING, year STRING, record_id BIGINT"
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        identities = self.standardizer.standardize(stream, IDENTITY_FIELDS).filter(
            HAS_IDENTITY
        )
        deduplicated = first_arrivals(
            identities.select(*IDENTITY_KEY, "record_id"), IDENTITY_KEY
        )
        return deduplicated.writeStream.foreachBatch(
            make_idempotent_appender(self._output)
        )

    @property
    def _output(self) -> PartFolder:
        return PartFolder(self.spark, f"{self.folder}/identities")


class ApplyChanges(StreamJob):
    """Applies a stream of change records to the clean table in `<folder>/table`.

    Create that table through the `table` attribute before the first run.
    """

    input_schema = CHANGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, standardizer: Standardizer):
        super().__init__(spark, folder, standardizer)
        self.table = CleanTable(spark, f"{self.folder}/table")

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Applying changes is idempotent, so replayed batches need no special handling.
        changes = self.standardizer.standardize(stream)
        return changes.writeStream.foreachBatch(
            lambda batch_df, _: self.table.patch(batch_df)
        )


class LinkToRegistry(StreamJob):
    """Links each incoming record once, routing matches to a crosswalk and others to a review queue.

    `registry` is the raw registry. Its match keys are indexed on the first run, sharded and sorted
    by hash, so a small batch reads one or two Parquet pages per key regardless of registry size.
    The index is stored in the job's directory; call `index_registry` after the registry changes.
    """

    default_settings = ROCKSDB_STATE_SETTINGS

    _SCHEMA = "record_id BIGINT, status STRING, registry_id BIGINT, key_no INT"
    _INDEX_SCHEMA = "token_hash BIGINT, token STRING, n_rows BIGINT, registry_id BIGINT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        standardizer: Standardizer,
        registry: DataFrame,
    ):
        super().__init__(spark, folder, standardizer)
        self._registry = registry
        self._output = PartFolder(spark, f"{self.folder}/links")
        self._index = PartFolder(spark, f"{self.folder}/index")

    def index_registry(self, rows_per_shard: int = REGISTRY_ROWS_PER_SHARD) -> None:
        """Write a new index for subsequent batches, labelled with its shard and page counts."""
        n_rows = self._registry.count()
        n_shards = n_rows // rows_per_shard + 1
        label = f"{n_shards}-{n_rows * len(MATCH_KEYS) // ENTRIES_PER_PAGE}"
        keys = explode_match_keys(
            self.standardizer.standardize(self._registry, KEY_FIELDS), ["registry_id"]
        )
        index = index_registry(keys, ["token"]).selectExpr(
            "*",
            "xxhash64(token) AS token_hash",
            f"pmod(token_hash, {n_shards}) AS {SECTION}",
        )
        sorted_df = index.repartition(SECTION).sortWithinPartitions(
            SECTION, "token_hash"
        )
        self._index.append(
            sorted_df, label, range(n_shards), **page_size_options(ENTRIES_PER_PAGE)
        )

    def index_entries(self, keys: DataFrame) -> DataFrame:
        """Look up the index entries for each `token` in the materialized `keys`.

        Falls back to a full scan if there are too many keys for a predicate, or if they would hit
        most pages anyway. If there are also too many to broadcast, the index is returned
        unfiltered to avoid a shuffle.
        """
        part = self._index.latest()
        n_shards, _, n_pages = part.label.partition("-")
        n_shards, n_pages = int(n_shards), int(n_pages or 0)
        hashes = keys.filter("token IS NOT NULL").selectExpr(
            "xxhash64(token) AS token_hash"
        )
        n_keys = hashes.count()
        if not 0 < n_keys <= min(max(n_pages // 2, KEYS_PER_SCAN), MAX_LOOKUP_KEYS):
            index = self._index.read(self._INDEX_SCHEMA, [part], range(n_shards))
            return (
                filter_by_ids(index, hashes, n_keys)
                if n_keys <= MAX_BROADCAST_IDS
                else index
            )

        def lookup_hashes(chunk: list[int]) -> DataFrame:
            shards = self._index.read(
                self._INDEX_SCHEMA, [part], {h % n_shards for h in chunk}
            )
            return shards.filter(build_key_predicate("token_hash", chunk))

        sorted_hashes = sorted(
            {h for (h,) in hashes.collect()}, key=lambda h: (h % n_shards, h)
        )
        return reduce(
            DataFrame.union,
            map(lookup_hashes, split_into_chunks(sorted_hashes, KEYS_PER_SCAN)),
        )

    def crosswalk(self) -> DataFrame:
        """Return the linked records."""
        return self._output.read(self._SCHEMA, sections=["crosswalk"])

    def review_queue(self) -> DataFrame:
        """Return the unlinked records, with the reason in `status`."""
        return self._output.read(self._SCHEMA, sections=["review"])

    def read(self) -> DataFrame:
        return self.crosswalk().union(self.review_queue())

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        standardized = self.standardizer.standardize(stream, KEY_FIELDS)
        if not self._index.latest():
            self.index_registry()
        deduplicated = first_arrivals(
            standardized.select("record_id", *KEY_FIELDS), ["record_id"]
        )
        append_batch = make_idempotent_appender(
            self._output, self._link, ["crosswalk", "review"]
        )
        return deduplicated.writeStream.foreachBatch(append_batch)

    @contextmanager
    def _link(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        # Use the job's session: a stateful stream's session disables AQE, which handles join skew.
        with temporary_table(self.spark, batch_df, "batch-records") as records:
            keys = explode_match_keys(records, ["record_id"], keep_keyless=True)
            yield link_cascade(keys, self.index_entries(keys)).selectExpr(
                "*", f"IF(status = 'linked', 'crosswalk', 'review') AS {SECTION}"
            )
