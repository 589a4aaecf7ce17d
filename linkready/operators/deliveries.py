"""Validate and parse delivered CSV files, stored as raw bytes in a table's `body` column.

Each file has its own schema. An invalid file gets an error status and never affects other files.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkready.functions import csv_text
from linkready.operators.standardize import Standardizer
from linkready.scaling.evaluation import applied, evaluate_once
from linkready.scaling.joins import lookup_join
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize
from linkready.schema import CLEAN_FIELDS, RAW_FIELDS, quoted

LARGE_FILE_BYTES = 2**20

_RESERVED_NAME = rf"(?i)\A({'|'.join(CLEAN_FIELDS)})\z"

_FIRST_ERROR_SQL = """
    CASE
        WHEN header IS NULL THEN array('bad_encoding', NULL)
        WHEN size(absent) > 0 THEN array('missing_column', array_join(absent, ','))
        WHEN size(reserved) > 0 THEN array('reserved_column', reserved[0])
        WHEN long_record > 0 THEN array('long_record', string(long_record))
    END"""


def inspect_files(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Validate each file, replacing `body` with `status`, `detail`, `header` and raw `records`.

    The status is the first applicable error, or `ok` if there is none: `bad_encoding`,
    `missing_column` (the detail lists the missing raw fields), `reserved_column` (the first name
    that a clean field would shadow), `long_record` (the number of the first record with more fields
    than the header). Header and records are null unless the status is `ok`. Records of files
    flagged `is_large` are later repartitioned across tasks for all downstream processing.
    """
    validated = (
        files.selectExpr("*", f"octet_length(body) > {large_file_bytes} AS is_large")
        .withColumn("body", applied(csv_text.split_records, "body"))
        .selectExpr(
            "*", "body[0] AS header", "slice(body, 2, array_size(body)) AS records"
        )
        .withColumn("header", applied(csv_text.split_fields, "header"))
        .withColumn("long_record", applied(_first_long_record, "header", "records"))
        .selectExpr(
            "*",
            f"array_except(array{RAW_FIELDS}, header) AS absent",
            f"filter(header, name -> name RLIKE r'{_RESERVED_NAME}') AS reserved",
        )
        .withColumn("fault", F.expr(_FIRST_ERROR_SQL))
        .selectExpr(
            *(quoted(name) for name in files.columns if name != "body"),
            "is_large",
            "coalesce(fault[0], 'ok') AS status",
            "fault[1] AS detail",
            "IF(fault IS NULL, header, NULL) AS header",
            "IF(fault IS NULL, records, NULL) AS records",
        )
    )
    return evaluate_once(validated, ["status", "detail", "header", "records"])


def inspect_and_materialize(files: DataFrame) -> DataFrame:
    """Materialize `inspect_files` so that records and reports share one scan of `body`."""
    return materialize(inspect_files(files), "inspected-files")


def _first_long_record(header: Column, records: Column) -> Column:
    is_long = F.transform(
        records, lambda record: csv_text.count_fields(record) > F.size(header)
    )
    return F.array_position(is_long, True)


def build_file_report(inspected: DataFrame) -> DataFrame:
    """Return each file's `status` and `detail`, plus `n_records` for accepted files."""
    return inspected.selectExpr(
        "* EXCEPT (is_large, header, records)",
        "bigint(array_size(records)) AS n_records",
    )


def extract_records(
    inspected: DataFrame, columns: Mapping[str, str], keep: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per record of the accepted files, with a 1-based `record_no` per file.

    `columns` maps each output column to a header name. A value is null if the name is not in the
    header, and empty if it is but the record is too short. `keep` lists file columns to retain.
    """
    header_names = csv_text.text_array(list(columns.values()))
    value_exprs = (
        f"nvl2(positions[{index}], coalesce(get(fields, positions[{index}]), ''), NULL)"
        f" AS {quoted(column)}"
        for index, column in enumerate(columns)
    )
    files = inspected.withColumn(
        "positions", csv_text.positions_in(F.col("header"), header_names)
    )
    records = _explode_records(files, [*keep, "positions"])
    return records.selectExpr(*keep, "place + 1L AS record_no", *value_exprs)


def _explode_records(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode `records` into a 0-based index `place`, `text` and `fields`, plus `keep` columns."""
    small, large = (
        files.filter(size_filter).selectExpr(
            *keep, "posexplode(records) AS (place, text)"
        )
        for size_filter in ("NOT is_large", "is_large")
    )
    records = small.union(
        large.repartition(get_task_count(files.sparkSession), "place")
    )
    return records.withColumn("fields", applied(csv_text.split_fields, "text"))


def header_inventory(files: DataFrame) -> DataFrame:
    """Count files per sender and `column_name`, and label each column's `role` in cleaning.

    Rejected files are included, unless they are not UTF-8, because their headers show what to fix.
    """
    role_expr = f"""
        CASE
            WHEN column_name IN {RAW_FIELDS} THEN 'required'
            WHEN column_name RLIKE r'{_RESERVED_NAME}' THEN 'reserved'
            ELSE 'passed_through'
        END AS role"""
    return (
        files.withColumn("header", applied(csv_text.split_records, "body")[0])
        .withColumn("header", applied(csv_text.split_fields, "header"))
        .selectExpr("sender", "explode(array_distinct(header)) AS column_name")
        .groupBy("sender", "column_name")
        .count()
        .selectExpr("sender", "column_name", role_expr, "count AS n_files")
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files identical to an earlier delivery, with the original's id as `first_file_id`."""
    digests = files.selectExpr(
        "file_id", "sender", "delivered_at", "sha2(body, 256) AS digest"
    )
    digests = materialize(digests, "file-digests")
    originals = digests.groupBy("digest").agg(
        F.expr("min_by(file_id, struct(delivered_at, file_id)) AS first_file_id")
    )
    return (
        lookup_join(digests, originals, ["digest"])
        .filter("file_id <> first_file_id")
        .drop("digest")
    )


def build_clean_csv_lines(
    inspected: DataFrame,
    standardizer: Standardizer,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build each accepted file's clean CSV as rows of `file_id`, `record_no`, `line` and `values`.

    Record 0 is the header: the twelve clean fields and the file's extra columns, sorted by name.
    If `columns` is given, all files use those columns instead and the header is omitted. Files are
    cleaned together regardless of which or how many columns they have.
    """
    clean_names = csv_text.text_array(CLEAN_FIELDS)
    raw_names = csv_text.text_array(RAW_FIELDS)
    header = F.col("header")
    output_names = F.col("written")
    default_columns = F.sort_array(
        F.concat(clean_names, F.array_except(header, raw_names))
    )
    csv_line = applied(csv_text.join_fields, "written")
    raw_records = (
        inspected.filter("status = 'ok'")
        .withColumn(
            "written", csv_text.text_array(columns) if columns else default_columns
        )
        .withColumns(
            {
                "inputs": csv_text.positions_in(header, raw_names),
                "outputs": csv_text.positions_in(
                    F.concat(clean_names, header), output_names
                ),
                "records": F.concat(
                    F.array(F.lit("") if columns else csv_line), "records"
                ),
            }
        )
        .transform(_explode_records, ["file_id", "inputs", "outputs"])
        .filter("place > 0" if columns else "true")
        .selectExpr(
            "* EXCEPT (inputs)",
            *(
                f"get(fields, inputs[{index}]) AS {name}"
                for index, name in enumerate(RAW_FIELDS)
            ),
        )
    )
    line = F.when(F.expr("place = 0"), F.col("text")).otherwise(csv_line)
    return (
        standardizer.standardize(raw_records)
        .selectExpr("*", f"array({', '.join(CLEAN_FIELDS)}) || fields AS available")
        .transform(evaluate_once, ["available"])
        .selectExpr(
            "*", "transform(outputs, place -> get(available, place)) AS written"
        )
        .withColumn("line", line)
        .selectExpr(
            "file_id", "bigint(place) AS record_no", "line", "written AS values"
        )
    )
