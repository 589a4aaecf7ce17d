"""Read UTF-8 CSV files with headers, selecting string columns by header name."""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import filterfalse, islice

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkready.functions import csv_text
from linkready.scaling.evaluation import applied, evaluate_once
from linkready.scaling.joins import lookup_join, size_aware_join
from linkready.scaling.partitions import get_memory_per_task
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.schema import InputError, quoted
from linkready.sources import csv_records
from linkready.sources.csv_writer import FILE_PATTERN
from linkready.sources.folders import Folder
from linkready.sources.tables import create_small_table

# Files up to this size do not benefit from splitting, so the first pass reads them whole.
_SMALL_FILE_BYTES = 8 * 2**20

# A whole-file read runs in a single task and needs about ten times the file size in memory.
_MEMORY_PER_BYTE = 16
_MAX_WHOLE_FILE_BYTES = 128 * 2**20

# Success markers and checksum files that Spark and Hadoop write alongside data files.
_MARKER_NAMES = "{_SUCCESS,.*.crc}"
_MARKER = re.compile(r"/(_SUCCESS|\.[^/]*\.crc)\Z")

# Spark reports percent-encoded paths, in which a plus sign is literal rather than a space.
_DECODED_PATH_SQL = "url_decode(replace(path, '+', '%2B')) AS path"
_PATHS_PER_SEARCH, _PATHS_PER_MESSAGE = 10_000, 20

_RECORD_POSITION_SQL = "struct(file_no, position[0] AS block, position[1] AS line_no)"
_RECORDS_PER_CHUNK = 1_000_000

_VALIDATION_ERROR_SQL = """
    CASE
        WHEN bad_encoding THEN 'is not valid UTF-8'
        WHEN size(absent) > 0 THEN 'lacks the columns: ' || array_join(absent, ', ')
        WHEN long_record THEN 'has a record longer than its header'
    END"""


class CsvFiles:
    """Reader for the CSV files at a path, whose columns and column order may differ per file.

    The constructor validates all files in one distributed pass. It raises `InputError` if a file
    is not UTF-8, is missing a `required` column or has a record with more fields than its header,
    and for anything Spark would silently skip: empty files, hidden files and subdirectories.
    Uncommitted output from this library is also rejected. Records with fewer fields are accepted.

    Large files are split across tasks by line, without a shuffle. If validation finds multiline
    records, files up to `whole_file_bytes` are read whole instead, and records in larger files are
    reassembled from their lines. By default, that limit is derived from the memory per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: Sequence[str],
        whole_file_bytes: int | None = None,
    ):
        folder = Folder(spark, path)
        if folder.holds(FILE_PATTERN) and not folder.holds("_SUCCESS"):
            raise InputError(f"{path} holds the files of a write that did not finish")
        if whole_file_bytes is None:
            budget_bytes = get_memory_per_task(spark) // _MEMORY_PER_BYTE
            whole_file_bytes = min(budget_bytes, _MAX_WHOLE_FILE_BYTES)
        header_word = max(required, key=len)
        self._records, self._files = _read_records(
            spark, str(path), header_word, whole_file_bytes
        )

        missing_columns = F.array_except(csv_text.text_array(required), "header")
        self._totals = totals = (
            self._files.withColumn("absent", missing_columns)
            .selectExpr(
                f"min(path || ' ' || {_VALIDATION_ERROR_SQL}) AS fault",
                "sum(n_records) AS n_records",
                "count(*) AS n_files",
                "IF(min(header) = max(header), min(header), NULL) AS common_header",
            )
            .first()
        )
        all_read = totals.n_files == folder.count_contents(_MARKER_NAMES)
        skipped = (
            []
            if all_read and not folder.has_nested_contents()
            else self._unread(folder)
        )
        if skipped or not totals.n_files:
            raise InputError(
                f"{', '.join(skipped) or path} is empty, hidden or a subfolder, and so lacks the "
                f"columns: {', '.join(required)}"
            )
        if totals.fault:
            raise InputError(totals.fault)

    def _unread(self, folder: Folder) -> list[str]:
        """Return the first few paths the scan skipped, checking the listing in bounded batches."""
        paths = filterfalse(_MARKER.search, folder.contents())
        while batch := list(islice(paths, _PATHS_PER_SEARCH)):
            listed = create_small_table(
                self._files.sparkSession, zip(batch), "path STRING"
            )
            skipped = listed.join(
                self._files.selectExpr(_DECODED_PATH_SQL), "path", "anti"
            )
            if first_rows := skipped.orderBy("path").take(_PATHS_PER_MESSAGE):
                return [row.path for row in first_rows]
        return []

    @cached_property
    def columns(self) -> list[str]:
        """The sorted union of column names across all headers."""
        return sorted(set(self._totals.common_header or union_headers(self._files)))

    @cached_property
    def _file_numbers(self) -> DataFrame:
        """Each file's rank by path, used as a compact sort key in place of the full path."""
        paths = self._files.selectExpr("path AS listed", _DECODED_PATH_SQL)
        ranked = paths.select("listed", F.row_number().over(Window.orderBy("path")))
        return materialize(ranked.toDF("path", "file_no"), "csv-file-numbers")

    @property
    def n_records(self) -> int:
        """The number of records, excluding headers."""
        return self._totals.n_records

    def select(
        self, columns: Mapping[str, str], order_as: str | None = None
    ) -> DataFrame:
        """Return one row per record; `columns` maps each output column to a header name.

        Missing fields and columns become empty strings. `order_as` names an optional extra column
        that sorts records by file, then by position within the file.
        """
        records = self._records.filter("NOT is_header AND text <> ''")
        if header := self._totals.common_header:
            ordinals = {name: str(ordinal) for ordinal, name in enumerate(header)}
            positions = ", ".join(
                ordinals.get(name, "int(NULL)") for name in columns.values()
            )
            records = records.selectExpr("*", f"array({positions}) AS positions")
        else:
            names = csv_text.text_array(list(columns.values()))
            positions = csv_text.positions_in(F.col("header"), names).alias("positions")
            records = lookup_join(
                records, self._files.select("path", positions), ["path"]
            )

        value_exprs = [
            f"coalesce(get(fields, positions[{index}]), '') AS {quoted(column)}"
            for index, column in enumerate(columns)
        ]
        order_exprs = (
            [f"{_RECORD_POSITION_SQL} AS {quoted(order_as)}"] if order_as else []
        )
        if order_as and self._totals.n_files == 1:
            records = records.withColumn("file_no", F.lit(1))
        elif order_as:
            records = size_aware_join(records, self._file_numbers, ["path"])
        records = records.withColumn("fields", applied(csv_text.split_fields, "text"))
        return evaluate_once(records, ["fields"]).selectExpr(*value_exprs, *order_exprs)


def _read_records(
    spark: SparkSession, path: str, header_word: str, whole_file_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return records and materialized per-file stats, using the cheapest valid read strategy."""
    size_threshold = min(_SMALL_FILE_BYTES, whole_file_bytes)
    lines = csv_records.read_large_file_lines(spark, path, size_threshold)
    records = csv_records.read_small_file_records(spark, path, size_threshold)
    records = records.union(csv_records.lines_as_records(lines, header_word))
    file_stats, n_misparsed = _summarize_files(records)
    if n_misparsed:
        lines = csv_records.read_large_file_lines(spark, path, whole_file_bytes)
        records = csv_records.read_small_file_records(spark, path, whole_file_bytes)
        if not lines.isEmpty():
            records = records.union(csv_records.stitch_records(lines))
        file_stats, _ = _summarize_files(records)
    return records, file_stats


def _summarize_files(records: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized per-file stats and the number of files misparsed by line-based reads."""
    file_stats = (
        records.withColumns(
            {
                "n_fields": applied(csv_text.count_fields, "text"),
                "is_cut_short": F.col("guessed")
                & applied(csv_text.ends_inside_quotes, "text"),
                "header_text": F.expr("IF(is_header, text, NULL)"),
            }
        )
        # Run the numeric aggregates first: they need no sort and shrink the next step's input.
        .groupBy("path", "guessed", "header_text", F.expr("position[0] AS block"))
        .agg(
            F.expr("min(position[1]) AS first_line"),
            F.expr("count_if(text <> '') AS n"),
            F.expr("max(n_fields) AS n_fields"),
            F.expr("bool_or(text IS NULL) AS bad_encoding"),
            F.expr("bool_or(is_cut_short) AS is_cut_short"),
        )
        .groupBy("path", "guessed")
        .agg(
            F.expr("min_by(header_text, struct(block, first_line)) AS header_text"),
            F.expr("sum(IF(header_text IS NULL, 0, n)) AS n_headers"),
            F.expr("sum(IF(header_text IS NULL, n, 0)) AS n_records"),
            F.expr("max(n_fields) AS n_fields"),
            F.expr("bool_or(bad_encoding) AS bad_encoding"),
            F.expr("bool_or(is_cut_short) AS is_cut_short"),
        )
        .withColumn("header", applied(csv_text.split_fields, "header_text"))
        .selectExpr(
            "path",
            "header",
            "n_records",
            "bad_encoding",
            "n_fields > size(header) AS long_record",
            "guessed AND (is_cut_short OR header IS NULL OR n_headers > 1) AS misread",
        )
    )
    return materialize_counted(
        file_stats, "csv-files", where="misread AND NOT bad_encoding"
    )


def union_headers(files: DataFrame) -> list[str]:
    """Return the sorted union of column names across every file's `header`."""
    return sorted(
        name for (name,) in files.selectExpr("explode(header)").distinct().collect()
    )


def read_csv(spark: SparkSession, path: str, required: Sequence[str]) -> DataFrame:
    """Read all columns of the CSV files at `path`, sorted by name, as non-null strings."""
    files = CsvFiles(spark, path, required)
    return files.select({name: name for name in files.columns})


def read_numbered_csv(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read `columns` with a leading `record_no`, numbered from 1 across files in name order."""
    records = CsvFiles(spark, path, columns).select(
        dict(zip(columns, columns)), order_as="place"
    )
    chunk_key = F.expr(
        f"array(place.file_no, place.block, place.line_no DIV {_RECORDS_PER_CHUNK})"
    )
    records = materialize(records, "placed-records").withColumn("stretch", chunk_key)
    line_no = F.col("place.line_no")
    chunk_offset = F.sum("count").over(Window.orderBy("stretch")) - F.col("count")
    chunks = (
        records.groupBy("stretch")
        .agg(
            F.count("*").alias("count"),
            F.min(line_no).alias("low"),
            F.max(line_no).alias("high"),
        )
        .select("*", chunk_offset.alias("n_before"))
    )
    chunks, n_with_gaps = materialize_counted(
        chunks, "stretches", where="high - low >= count"
    )
    # Only skipped empty lines cause gaps. With no gaps, offset line numbers replace row_number().
    if n_with_gaps:
        row_no = F.row_number().over(Window.partitionBy("stretch").orderBy(line_no))
    else:
        chunks = chunks.withColumn("n_before", F.expr("n_before - low + 1"))
        row_no = line_no
    return size_aware_join(
        records, chunks.select("stretch", "n_before"), ["stretch"]
    ).select((F.col("n_before") + row_no).alias("record_no"), *map(quoted, columns))


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a nickname lookup file as `raw_name`, `name_group` and the sort key `line_no`."""
    columns = {"raw_name": "raw_name", "name_group": "name_group"}
    return CsvFiles(spark, path, list(columns)).select(columns, order_as="line_no")
