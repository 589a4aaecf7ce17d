"""Incremental ingestion of delivered files into a single clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.operators import deliveries
from linkready.operators.standardize import Standardizer
from linkready.scaling.joins import filter_by_ids
from linkready.scaling.partitions import repartition_small_scan
from linkready.scaling.scratch import materialize_counted, workspace
from linkready.schema import CLEAN_FIELDS, RAW_FIELDS
from linkready.sources.parts import SECTION, Part, PartFolder

MAX_ID_RANGES = 32

_RECORDS_SCHEMA = "file_id BIGINT, record_no BIGINT, " + ", ".join(
    f"{name} STRING" for name in ("sender", "person_ref", *CLEAN_FIELDS)
)
_LEDGER_SCHEMA = (
    "file_id BIGINT, sender STRING, status STRING, detail STRING, n_records BIGINT"
)


class DeliveryIntake:
    """A persisted clean table and a ledger of the files already processed.

    Each run commits its records and ledger entries atomically. If it fails before the commit,
    neither is visible and the next run reprocesses the same files. Files are identified by
    `file_id`, so they may arrive in any order.
    """

    def __init__(self, spark: SparkSession, path: str, standardizer: Standardizer):
        self._folder = PartFolder(spark, path)
        self._standardizer = standardizer

    def run(self, files: DataFrame) -> None:
        """Standardize and commit the delivered `files` that are not yet in the ledger."""
        if staged := self.stage(files):
            self._folder.commit(staged)

    def stage(self, files: DataFrame) -> Part | None:
        """Stage a run's output without committing it. Return None if there are no new files."""
        with workspace(files.sparkSession, "intake"):
            unprocessed_ids = files.select("file_id").join(
                self.ledger(), "file_id", "anti"
            )
            new_ids, n_new = materialize_counted(unprocessed_ids, "new-files")
            if not n_new:
                return None

            in_range = files.select("file_id", "sender", "body").filter(
                _build_id_range_predicate(new_ids)
            )
            new_files = filter_by_ids(repartition_small_scan(in_range), new_ids, n_new)
            inspected = deliveries.inspect_and_materialize(new_files)
            columns = {name: name for name in ("person_ref", *RAW_FIELDS)}
            raw = deliveries.extract_records(
                inspected, columns, keep=("file_id", "sender")
            )
            records = self._standardizer.standardize(raw).withColumn(
                SECTION, F.lit("records")
            )
            ledger = deliveries.build_file_report(inspected).withColumn(
                SECTION, F.lit("ledger")
            )
            combined = records.unionByName(ledger, allowMissingColumns=True)
            return self._folder.stage(combined, "run", ["records", "ledger"])

    def records(self) -> DataFrame:
        """Return the clean records of all accepted files."""
        return self._folder.read(_RECORDS_SCHEMA, sections=["records"])

    def ledger(self) -> DataFrame:
        """Return every ingested or rejected file with its status."""
        return self._folder.read(_LEDGER_SCHEMA, sections=["ledger"])

    def rejected(self) -> DataFrame:
        """Return the rejected files, with the reason in `status` and `detail`."""
        return self.ledger().filter("status <> 'ok'").drop("n_records")


def _build_id_range_predicate(ids: DataFrame) -> str:
    """Build a SQL predicate of a few ranges covering all ids, so the scan can prune row groups."""
    min_id, max_id = ids.selectExpr("min(file_id)", "max(file_id)").first()
    width = (max_id - min_id) // (MAX_ID_RANGES - 1) + 1
    ranges = ids.groupBy(F.expr(f"file_id DIV {width}")).agg(
        F.min("file_id"), F.max("file_id")
    )
    return " OR ".join(
        f"file_id >= {lo} AND file_id <= {hi}" for _, lo, hi in ranges.collect()
    )
