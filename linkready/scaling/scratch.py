"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkready.scaling.joins import row_size_sql, within_broadcast_limits
from linkready.scaling.partitions import is_local
from linkready.session import default_settings
from linkready.sources.folders import TempFolder
from linkready.sources.tables import store

# Maps each shared folder to this process's subfolder for intermediate tables.
_temp_folders: dict[str, TempFolder] = {}
_workspace: ContextVar[TempFolder | None] = ContextVar("workspace", default=None)

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkready-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/linkready-{label}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, deleted when the process or `workspace` exits."""
    base_path = get_shared_folder(spark)
    if base_path not in _temp_folders:
        _temp_folders[base_path] = TempFolder(
            spark, new_scratch_path(spark, "intermediate")
        )
    return f"{(_workspace.get() or _temp_folders[base_path]).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def workspace(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a context that deletes intermediate tables on exit and shuffle files after each query.

    Yields a function that persists a single result so it remains available after the context exits.
    """
    result_path = new_intermediate_path(spark, label)
    folder = TempFolder(spark, f"{result_path}-steps")
    token = _workspace.set(folder)
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield lambda result: store(result, result_path)
    finally:
        _workspace.reset(token)
        folder.discard()


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use zstd, which compresses names and digests well, unless a codec is set."""
    return default_settings(spark, _COMPRESSION_SETTINGS)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a `new_intermediate_path` and read it back to avoid recomputation."""
    return store(frame, new_intermediate_path(frame.sparkSession, label))


def materialize_counted(
    frame: DataFrame, label: str, where: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching `where` in the same pass."""
    metrics = Observation()
    stored_df = materialize(
        frame.observe(metrics, F.expr(f"count_if({where}) AS n")), label
    )
    return stored_df, metrics.get["n"]


def materialize_measured(frame: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """Materialize the DataFrame and check whether it fits the broadcast limits in the same pass."""
    metrics = Observation()
    n_bytes = F.expr(f"coalesce(sum({row_size_sql(frame)}), 0) AS n_bytes")
    stored_df = materialize(
        frame.observe(metrics, F.expr("count(*) AS n_rows"), n_bytes), label
    )
    return stored_df, within_broadcast_limits(**metrics.get)


@contextmanager
def temporary_table(
    spark: SparkSession, frame: DataFrame, label: str
) -> Iterator[DataFrame]:
    """Write the DataFrame, read it back using the `spark` session, and delete the files on exit."""
    folder = TempFolder(spark, new_scratch_path(spark, label))
    try:
        store(frame, f"{folder.path}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{folder.path}/rows")
    finally:
        folder.discard()
