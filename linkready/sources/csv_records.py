"""Split CSV files of any size into records, in parallel.

Each record is a row with the file's `path`, a `position` that orders records within the file,
`is_header`, and the record's `text`, which is null if it is not valid UTF-8. `guessed` flags
records whose boundaries have not been validated yet.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from linkready.functions.csv_text import ends_inside_quotes, split_records
from linkready.scaling.evaluation import applied
from linkready.scaling.joins import size_aware_join
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize

LINES_PER_BLOCK = 4096
LINES_PER_TASK = 250_000


def read_small_file_records(
    spark: SparkSession, path: str, max_bytes: int
) -> DataFrame:
    """Read each file of up to `max_bytes` whole and split it into records."""
    return (
        spark.read.text(path, wholetext=True)
        .filter(f"_metadata.file_size <= {max_bytes}")
        .select(
            "_metadata.file_path", F.posexplode_outer(applied(split_records, "value"))
        )
        .selectExpr(
            "file_path AS path",
            "array(0L, pos) AS position",
            "pos = 0 AS is_header",
            "col AS text",
            "false AS guessed",
        )
    )


def read_large_file_lines(spark: SparkSession, path: str, min_bytes: int) -> DataFrame:
    """Read files larger than `min_bytes` by line, letting Spark split them across tasks."""
    return (
        spark.read.text(path)
        .filter(f"_metadata.file_size > {min_bytes}")
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS line_id",
            "value AS line",
        )
    )


def lines_as_records(lines: DataFrame, header_word: str) -> DataFrame:
    """Treat each line as a record, and any line containing `header_word` as the header.

    This avoids a shuffle, but the caller must validate both assumptions.
    """
    return lines.withColumn(
        "is_header", F.col("line").contains(header_word)
    ).selectExpr(
        "path",
        "array(block, line_id) AS position",
        "is_header",
        "try_validate_utf8(line) AS text",
        "true AS guessed",
    )


def stitch_records(lines: DataFrame) -> DataFrame:
    """Reassemble lines into records, including multiline records that cross block boundaries.

    A task cannot know whether its block starts inside quotes, so each block is evaluated for both
    initial states. A pass over one summary row per block then resolves the actual state. Input
    splits are divided into small blocks and repartitioned based on the line count, so memory per
    task is independent of file and split sizes.
    """
    n_tasks = max(get_task_count(lines.sparkSession), lines.count() // LINES_PER_TASK)
    block_key = F.expr(f"struct(block AS start, line_id DIV {LINES_PER_BLOCK} AS part)")
    lines = lines.withColumn("block", block_key).repartition(n_tasks, "path", "block")
    block_window = Window.partitionBy("path", "block").orderBy("line_id")
    file_window = Window.partitionBy("path").orderBy("block")
    line = F.col("line")

    lines = lines.withColumns(
        {
            "open_from_closed": ends_inside_quotes(line),
            "open_from_open": ends_inside_quotes(F.concat(F.lit('"'), line)),
        }
    )
    boundary_columns = {}
    for initial_state, starts_open in (("closed", False), ("open", True)):
        ends_open = F.col(f"open_from_{initial_state}")
        prev_ends_open = F.lag(ends_open, default=starts_open).over(block_window)
        boundary_columns[f"ended_from_{initial_state}"] = F.count_if(~ends_open).over(
            block_window
        )
        boundary_columns[f"whole_from_{initial_state}"] = ~(prev_ends_open | ends_open)
    lines = _accumulate_quote_state(lines, block_window).withColumns(boundary_columns)
    # Line IDs are not stable across scans, so materialize them once for all downstream reads.
    lines = materialize(lines, "csv-lines")

    state_fields = (
        "open_from_closed, open_from_open, ended_from_closed, ended_from_open"
    )
    n_completed = F.expr("IF(starts_open, ended_from_open, ended_from_closed)")
    blocks = (
        lines.groupBy("path", "block")
        .agg(F.expr(f"max_by(struct({state_fields}), line_id) AS at_end"))
        .select("path", "block", "at_end.*")
        .transform(_accumulate_quote_state, file_window)
        .withColumn(
            "starts_open", F.lag("open_from_closed", default=False).over(file_window)
        )
        .withColumn("ended_before", F.sum(n_completed).over(file_window) - n_completed)
        .select("path", "block", "starts_open", "ended_before")
    )

    ends_record = F.expr("int(NOT IF(starts_open, open_from_open, open_from_closed))")
    blocks = materialize(blocks, "csv-blocks")
    numbered_lines = size_aware_join(
        lines, blocks, ["path", "block"], "inner"
    ).withColumn("number", F.col("ended_before") + n_completed - ends_record)
    is_single_line = "IF(starts_open, whole_from_open, whole_from_closed)"
    multiline_records = (
        numbered_lines.filter(f"NOT {is_single_line}")
        .groupBy("path", "number")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(block, line_id, line))).line AS lines"
            )
        )
        .selectExpr("path", "number", r"array_join(lines, '\n') AS line")
    )
    return (
        numbered_lines.filter(is_single_line)
        .select("path", "number", "line")
        .union(materialize(multiline_records, "csv-records"))
        .selectExpr(
            "path",
            "array(0L, number) AS position",
            "number = 0 AS is_header",
            "try_validate_utf8(line) AS text",
            "false AS guessed",
        )
    )


def _accumulate_quote_state(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition with the cumulative transition over `window`.

    Each row preserves the state, toggles it or resets it to a fixed value. The state after a row
    is therefore the last reset value, inverted once for each toggle since.
    """
    is_toggle = F.expr("open_from_closed AND NOT open_from_open")
    reset_state = F.expr(
        "IF(open_from_closed = open_from_open, open_from_closed <> flipped, NULL)"
    )

    def is_open_after(starts_open: bool) -> Column:
        return F.expr(f"coalesce(last_forced, {starts_open}) <> flipped")

    return (
        steps.withColumn("flipped", F.count_if(is_toggle).over(window) % 2 == 1)
        .withColumn("last_forced", F.last(reset_state, ignorenulls=True).over(window))
        .withColumns(
            {
                "open_from_closed": is_open_after(False),
                "open_from_open": is_open_after(True),
            }
        )
        .drop("flipped", "last_forced")
    )
