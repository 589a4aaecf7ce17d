"""Checkpoint pipeline stages so that an interrupted run resumes after its last completed stage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from linkready.scaling.partitions import repartition_small_scan
from linkready.schema import InputError
from linkready.sources.parts import PartFolder


def resume_stages(
    docs: DataFrame,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    path: str,
    inputs: Sequence[str],
) -> dict[str, str]:
    """Run the stages in order and return their Parquet paths under `path`, keyed by stage name.

    A stage is complete once its entire output is written, and is not rerun. Partial output from an
    interrupted attempt is never read. `inputs` are the files and directories the results depend
    on. Raises `InputError` if they or the stage names have changed since an earlier run at `path`.
    """
    spark = docs.sparkSession
    if not all(map(str.isidentifier, stages)):
        raise ValueError("the name of a stage must be an identifier")
    folder = PartFolder(spark, path)
    version = _fingerprint(spark, inputs)
    labels = [f"{name}-{version}" for name in stages]
    completed = sorted(folder.newest_first())
    if [part.label for part in completed] != labels[: len(completed)]:
        raise InputError(
            f"{path} holds a run with other input or stages and is left alone"
        )

    for label, stage in list(zip(labels, stages.values()))[len(completed) :]:
        stage_input = (
            spark.read.parquet(folder.path_of(completed[-1])) if completed else docs
        )
        completed.append(
            folder.stage(stage(repartition_small_scan(stage_input)), label)
        )
        folder.commit(completed[-1])
    return dict(zip(stages, map(folder.path_of, completed)))


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the files' paths, sizes and modification times without reading their contents."""
    files = spark.read.load(
        list(map(str, paths)), "binaryFile", recursiveFileLookup=True
    )
    hash_expr = "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    return files.selectExpr(f"lower(hex({hash_expr}))").first()[0]
