"""Read and write Parquet tables, and create small DataFrames from in-memory rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkready.schema import InputError
from linkready.sources.folders import Folder

_MARKER_FILE_GLOBS = "_SUCCESS,_temporary,.*.crc"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}.parquet")


def store(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write `df` as Parquet and read it back. The path must not exist unless `replace` is set."""
    writer = safe_table_overwrite_writer(df, path, "parquet") if replace else df.write
    # IDs, names and digests rarely repeat within a page, so dictionary encoding is a net cost.
    writer.option("parquet.enable.dictionary", False).parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(str(path))


def check_safe_to_overwrite(spark: SparkSession, path: str, output_glob: str) -> None:
    """Raise if `path` contains anything but Spark markers and entries matching `output_glob`."""
    if not Folder(spark, path).holds_only(f"{{{output_glob},{_MARKER_FILE_GLOBS}}}"):
        raise InputError(
            f"{path} holds something other than earlier output and is left alone"
        )


def safe_overwrite_writer(
    df: DataFrame, path: str, output_glob: str
) -> DataFrameWriter:
    """Return a writer that overwrites only previous output, guarding against mistyped paths."""
    check_safe_to_overwrite(df.sparkSession, path, output_glob)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def safe_table_overwrite_writer(
    df: DataFrame, path: str, file_format: str
) -> DataFrameWriter:
    """Like `safe_overwrite_writer`, but also compare columns, as Spark's file names are generic."""
    spark = df.sparkSession
    output_glob = f"part-*.{file_format}"
    writer = safe_overwrite_writer(df, path, output_glob)
    if name := next(Folder(spark, path).names_descending(output_glob), None):
        if set(spark.read.load(f"{path}/{name}", file_format).columns) != set(
            df.columns
        ):
            raise InputError(
                f"{path} holds a table with other columns and is left alone"
            )
    return writer


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
