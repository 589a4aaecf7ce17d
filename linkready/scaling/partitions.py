"""Helpers for choosing partition counts and task parallelism."""

from pyspark.sql import DataFrame, SparkSession

# Half of Spark's minimum split size for a scan task.
_SMALL_BYTES_PER_CORE = 2 * 2**20


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage whose cost cannot be estimated from its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_memory_per_task(spark: SparkSession) -> int:
    """Return the heap memory per concurrent task, in bytes."""
    sc = spark.sparkContext
    if is_local(spark):
        return (
            spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
            // sc.defaultParallelism
        )
    heap_bytes = sc.getConf()._jconf.getSizeAsMb("spark.executor.memory", "1g") * 2**20
    return heap_bytes // int(sc.getConf().get("spark.executor.cores", "8"))


def is_local(spark: SparkSession) -> bool:
    """Check whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan that would leave most cores idle. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return df.repartition(n_cores) if n_bytes <= n_cores * _SMALL_BYTES_PER_CORE else df
