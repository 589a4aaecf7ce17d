"""Shared support for streaming jobs: checkpointing, query execution and idempotent appends."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linkready.operators.standardize import Standardizer
from linkready.session import default_settings
from linkready.sources.parts import PartFolder
from linkready.streaming.arrivals import RECORDS_SCHEMA

logger = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 10

# Unbounded deduplication state outgrows the heap, so keep it on disk in RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that keeps its output and checkpoint under one directory on shared storage.

    Restarting a job on the same directory resumes from the checkpoint with exactly-once
    semantics. `input_schema` is the default schema of the input stream.
    """

    input_schema = RECORDS_SCHEMA
    default_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, standardizer: Standardizer):
        self.spark = spark
        self.folder = str(folder)
        self.standardizer = standardizer

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output that the job has written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the job in the background; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        with default_settings(self.spark, self.default_settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, stream: DataFrame, **trigger) -> dict[int, int]:
        """Run until termination, logging each batch, and return input row counts by batch ID."""
        query = self.start(stream, **trigger)
        row_counts = {}
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for batch in query.recentProgress:
                if "addBatch" in batch.durationMs and batch.batchId not in row_counts:
                    row_counts[batch.batchId] = batch.numInputRows
                    logger.info(
                        "batch %d processed %d rows", batch.batchId, batch.numInputRows
                    )
        return row_counts

    def catch_up(self, stream: DataFrame) -> dict[int, int]:
        """Process all currently available input, then stop."""
        return self.run(stream, availableNow=True)


def make_idempotent_appender(
    output: PartFolder,
    prepare: Callable[[DataFrame], AbstractContextManager[DataFrame]] = nullcontext,
    sections: Sequence[str] = (),
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` function that appends each batch exactly once, even if replayed.

    `prepare` turns a batch into the output rows, and may hold resources while they are written.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        latest = output.latest()
        if latest and latest.label == label:
            # The batch is already committed, but it must still run to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            with prepare(batch_df) as output_df:
                output.append(output_df, label, sections)

    return append_batch
