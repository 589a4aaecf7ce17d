"""Build a slowly changing dimension (SCD Type 2) history of each record's cleaned identity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkready.scaling.joins import lookup_join
from linkready.scaling.partitions import get_task_count
from linkready.scaling.scratch import materialize, materialize_counted
from linkready.schema import BASE_FIELDS

CHANGES_PER_TASK = 20_000

# Both columns are null for the original row, so it sorts first.
_CHANGE_ORDER_SQL = "ORDER BY changed_at, change_id"


def build_identity_history(
    records: DataFrame, changes: DataFrame, changes_per_task: int = CHANGES_PER_TASK
) -> DataFrame:
    """Return one row per interval in which a record existed with its four clean fields unchanged.

    Both inputs must be cleaned and deduplicated. `version_no` numbers a record's versions from 1.
    `valid_from` is null for the original row, and `valid_to` is null for the current version.

    To handle skew, a record with more than `changes_per_task` changes is split into time slices
    that are processed in parallel and then merged.
    """
    identity = f"struct({', '.join(BASE_FIELDS)})"
    states = changes.selectExpr(
        "record_id",
        "changed_at",
        "change_id",
        f"IF(is_delete, NULL, {identity}) AS state",
    ).unionByName(
        records.selectExpr("record_id", f"{identity} AS state"),
        allowMissingColumns=True,
    )

    counts = changes.groupBy("record_id").count()
    hot_keys, n_hot_keys = materialize_counted(
        counts.filter(f"count > {changes_per_task}"), "busy-records"
    )
    if n_hot_keys:
        runs = _deduplicate_consecutive_states(
            lookup_join(states, hot_keys, ["record_id"], "anti"), "record_id"
        ).unionByName(
            _deduplicate_states_across_slices(
                lookup_join(states, hot_keys, ["record_id"], "semi")
            ),
            allowMissingColumns=True,
        )
    else:
        runs = _deduplicate_consecutive_states(states, "record_id")
    return runs.filter("state IS NOT NULL").selectExpr(
        "record_id",
        "int(version_no) AS version_no",
        "state.*",
        "valid_from",
        "valid_to",
    )


def _deduplicate_consecutive_states(
    states: DataFrame, *partition_keys: str
) -> DataFrame:
    """Keep the first row of each run of equal states per key. A null state marks a deletion."""
    window = f"OVER (PARTITION BY {', '.join(partition_keys)} {_CHANGE_ORDER_SQL})"
    starts_run = (
        f"row_number() {window} = 1 OR state IS DISTINCT FROM lag(state) {window}"
    )
    return (
        states.selectExpr("*", f"{starts_run} AS starts_run")
        .filter("starts_run")
        .selectExpr(
            *partition_keys,
            "state",
            f"row_number() {window} AS run_no",
            f"count(state) {window} AS version_no",
            "changed_at AS valid_from",
            f"lead(changed_at) {window} AS valid_to",
        )
    )


def _deduplicate_states_across_slices(states: DataFrame) -> DataFrame:
    sliced = states.repartitionByRange(
        get_task_count(states.sparkSession), "record_id", "changed_at", "change_id"
    ).withColumn("slice", F.spark_partition_id())
    # Range boundaries are sampled, so materialize to ensure both uses see the same slices.
    runs = materialize(
        _deduplicate_consecutive_states(sliced, "record_id", "slice"), "sliced-runs"
    )

    slice_window = "PARTITION BY record_id ORDER BY slice"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_boundaries = (
        runs.groupBy("record_id", "slice")
        .agg(
            F.expr("min_by(struct(state), run_no) AS opening"),
            F.expr("max_by(struct(state), run_no) AS closing"),
            F.expr("max(version_no) AS n_versions"),
            F.expr("min(IF(run_no = 1, valid_from, NULL)) AS first_start"),
            F.expr("min(IF(run_no = 2, valid_from, NULL)) AS second_start"),
        )
        .selectExpr("*", f"opening <=> lag(closing) OVER ({slice_window}) AS continues")
        .selectExpr(
            "*",
            "int(continues AND opening.state IS NOT NULL) AS n_continued",
            "IF(continues, second_start, first_start) AS start",
        )
        .selectExpr(
            "record_id",
            "slice",
            "continues",
            f"sum(n_versions - n_continued) OVER ({slice_window}) - n_versions AS shift",
            f"last(start, true) OVER ({slice_window} DESC {preceding_frame}) AS next_start",
        )
    )
    return (
        lookup_join(runs, slice_boundaries, ["record_id", "slice"])
        .filter("run_no > 1 OR NOT continues")
        .selectExpr(
            "record_id",
            "state",
            "version_no + shift AS version_no",
            "valid_from",
            "coalesce(valid_to, next_start) AS valid_to",
        )
    )
