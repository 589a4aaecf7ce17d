"""Streaming file sources, their schemas and stream deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkready.schema import RAW_FIELDS, require_columns
from linkready.sources.folders import Folder

_PERSON_SCHEMA = """
    sender STRING, person_ref STRING,
    name_first_middle STRING, name_last STRING, mob STRING, yob STRING"""

RECORDS_SCHEMA = f"""
    record_id BIGINT, {_PERSON_SCHEMA}, note STRING, extracted_at TIMESTAMP, received_at TIMESTAMP"""

CHANGES_SCHEMA = f"""
    change_id BIGINT, record_id BIGINT, is_delete BOOLEAN, {_PERSON_SCHEMA}, changed_at TIMESTAMP"""


def read_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a directory using an explicit schema.

    Spark silently fills missing columns with nulls, so if files already exist, one is checked up
    front for the raw fields that the schema declares.
    """
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    stream = reader.parquet(str(folder))
    if sample_file := next(
        Folder(spark, folder).names_descending("[^._]*.parquet"), None
    ):
        required = [name for name in RAW_FIELDS if name in stream.columns]
        require_columns(spark.read.parquet(f"{folder}/{sample_file}").columns, required)
    return stream


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on `keys`, keeping one row from the first batch containing each key.

    The state store holds only the keys. Each task deduplicates locally before the shuffle to
    limit skew from hot keys. There is no watermark, because a duplicate may arrive arbitrarily
    late.
    """

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                {key: batch[key] for key in keys} | {"row": np.arange(len(batch))}
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].to_numpy())

    return stream.mapInArrow(
        deduplicate_locally, stream.schema.toNullable()
    ).dropDuplicates(list(keys))
