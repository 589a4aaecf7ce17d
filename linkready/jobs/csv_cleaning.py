"""Jobs that standardize raw CSV files for hashing."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkready.functions.folding import FoldTable, unlisted_characters
from linkready.operators import deliveries
from linkready.operators.conform import build_column_aliases
from linkready.operators.nicknames import NicknameLookup
from linkready.operators.romanize import NAME_FIELDS, Romanizer
from linkready.operators.standardize import Standardizer
from linkready.scaling.scratch import materialize
from linkready.schema import (
    CLEAN_FIELDS,
    RAW_FIELDS,
    YEAR_RANGE,
    InputError,
    check_person_columns,
)
from linkready.sources.csv_reader import CsvFiles, union_headers, read_lookup_csv
from linkready.sources.csv_writer import (
    write_clean_csv,
    write_csv,
    write_lines,
    write_one_csv_per_file,
)
from linkready.sources.folders import Folder
from linkready.sources.tables import create_small_table

logger = logging.getLogger(__name__)


class CleaningReport(NamedTuple):
    """Input and output row counts, plus counts of rows that cannot be fully matched.

    Unmapped characters are dropped from names. Unread letters (those with no known romanization)
    are encoded by code point, so they match only the same letter and never a Latin spelling.
    """

    rows_read: int
    rows_completed: int
    rows_with_unmapped: int
    rows_with_unread: int


def clean_csv(
    spark: SparkSession,
    input_path: str,
    lookup_path: str | None,
    output_path: str,
    folds: FoldTable | None = None,
    years: tuple[int, int] = YEAR_RANGE,
    romanize: bool = True,
    spellings: DataFrame | None = None,
    keep_order: bool = False,
) -> CleaningReport:
    """Standardize CSV person records and overwrite the output directory with cleaned CSV files.

    Extra columns pass through unchanged. All input is validated before writing, so an invalid file
    raises `InputError` and leaves existing output intact. Without a lookup, each first name is its
    own nickname group. `folds` defaults to the built-in Latin-script table. Other scripts are
    romanized using `spellings` and the built-in rules (see `Romanizer`), unless `romanize` is
    false. `keep_order` preserves row order at the cost of a shuffle, with both input and output
    files ordered by name.
    """
    for path in filter(None, (input_path, lookup_path)):
        if Folder(spark, output_path).encloses(path):
            raise InputError(f"writing to {output_path} would replace the input {path}")

    lookup = (
        NicknameLookup(read_lookup_csv(spark, lookup_path)) if lookup_path else None
    )
    files = CsvFiles(spark, input_path, RAW_FIELDS)
    check_person_columns(files.columns)
    logger.info("read %d rows from %s", files.n_records, input_path)

    aliases = build_column_aliases(files.columns)
    order_col = "place" if keep_order else None
    people_df = files.select(aliases, order_as=order_col)
    folds = folds or FoldTable.latin()
    if romanize:
        people_df = Romanizer.of(folds, spellings).apply(people_df, unread_as="unread")
    else:
        people_df = people_df.withColumn("unread", F.lit(""))

    metrics = Observation()
    unmapped_chars = unlisted_characters(F.concat(*NAME_FIELDS), folds)
    people_df = people_df.observe(
        metrics,
        F.count_if(unmapped_chars != "").alias("unmapped"),
        F.expr("count_if(unread <> '') AS unread"),
    )
    clean_df = Standardizer(folds, lookup, years).standardize(people_df.drop("unread"))
    n_completed = write_clean_csv(clean_df, output_path, aliases, order_by=order_col)
    logger.info("completed %d rows in %s", n_completed, output_path)
    n_unmapped, n_unread = (
        metrics.get[key] if n_completed else 0 for key in ("unmapped", "unread")
    )
    if n_unmapped:
        logger.warning(
            "%d rows have a name with a character that the fold table lacks", n_unmapped
        )
    if n_unread:
        logger.warning(
            "%d rows have a letter without a reading, spelled by code point", n_unread
        )
    return CleaningReport(files.n_records, n_completed, n_unmapped, n_unread)


def write_clean_csv_per_file(
    files_df: DataFrame, standardizer: Standardizer, output_path: str
) -> DataFrame:
    """Write one cleaned CSV per input file and return the written lines.

    Overwrites three directories under `output_path`: `clean` has a subdirectory per accepted file,
    `completed` lists their record counts, and `rejected` lists rejected files with the reason.
    """
    inspected_df = deliveries.inspect_and_materialize(files_df)
    lines_df = materialize(
        deliveries.build_clean_csv_lines(inspected_df, standardizer).drop("values"),
        "lines",
    )
    write_one_csv_per_file(lines_df, f"{output_path}/clean")

    completed_df = lines_df.groupBy("file_id").agg(
        F.expr("count_if(record_no > 0) AS n_records")
    )
    rejected_df = (
        deliveries.build_file_report(inspected_df)
        .filter("status <> 'ok'")
        .drop("n_records")
    )
    n_completed = write_csv(completed_df, f"{output_path}/completed")
    n_rejected = write_csv(rejected_df, f"{output_path}/rejected")
    logger.info(
        "cleaned %d files and set %d aside in %s", n_completed, n_rejected, output_path
    )
    return lines_df


def write_combined_clean_csv(
    files_df: DataFrame, standardizer: Standardizer, output_path: str
) -> DataFrame:
    """Write cleaned records from all accepted files as CSV files with a shared, sorted header.

    Returns one row per output column with its `column_name`, `column_no` and counts of non-empty
    and empty values.
    """
    inspected_df = deliveries.inspect_and_materialize(
        files_df.select("file_id", "body")
    )
    input_columns = union_headers(inspected_df.filter("array_size(records) > 0"))
    output_columns = sorted({*CLEAN_FIELDS, *input_columns} - set(RAW_FIELDS))
    filled_mask_expr = "array_join(transform(values, value -> IF(value <> '', '1', '0')), '') AS filled"
    lines_df = deliveries.build_clean_csv_lines(
        inspected_df, standardizer, output_columns
    ).selectExpr("line", filled_mask_expr)
    lines_df = materialize(lines_df, "lines")
    n_records = write_lines(lines_df.select("line"), output_path, output_columns)
    logger.info("completed %d rows in %s", n_records, output_path)

    filled_counts_df = (
        lines_df.groupBy("filled")
        .count()
        .selectExpr("count", "posexplode(split(filled, ''))")
        .groupBy(F.expr("pos + 1 AS column_no"))
        .agg(F.expr("sum(count * int(col)) AS n"))
    )
    columns_df = create_small_table(
        files_df.sparkSession,
        enumerate(output_columns, 1),
        "column_no INT, name STRING",
    )
    return columns_df.join(filled_counts_df, "column_no", "left").selectExpr(
        "name AS column_name",
        "column_no",
        "coalesce(n, 0) AS n_filled",
        f"{n_records} - coalesce(n, 0) AS n_empty",
    )
