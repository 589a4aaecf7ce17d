"""Publish all delivered records as a single hashed release that the recipient can verify.

A release is a folder containing `manifest` (JSON Lines, one row per sender) and `records` (CSV
files with headers, partitioned as `sender_no=<n>/piece=<n>`). Each line holds `file_id`,
`record_no` and the salted digests of the twelve clean fields. It contains no plaintext names,
birth values, free text or salt.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkready.operators import deliveries
from linkready.operators.match_keys import hash_fields
from linkready.operators.standardize import Standardizer
from linkready.scaling.joins import size_aware_join
from linkready.scaling.scratch import materialize, workspace
from linkready.schema import CLEAN_FIELDS, RAW_FIELDS, InputError
from linkready.sources.csv_writer import LINE_END, header_line, write_one_csv_per_file
from linkready.sources.folders import Folder
from linkready.sources.parts import PartFolder

COLUMNS = ("file_id", "record_no", *sorted(CLEAN_FIELDS))
RECORDS_PER_FILE = 500_000

_MANIFEST_SCHEMA = "sender STRING, " + ", ".join(
    f"{name} BIGINT"
    for name in ("n_accepted", "n_rejected", "n_records", "checksum", "sender_no")
)
# A sender's checksum is the XOR of this value over its lines, so it is order-independent.
_LINE_CHECKSUM_SQL = "bigint(conv(left(sha2(line, 256), 15), 16, 10))"
_MAX_ERRORS_SHOWN = 20

logger = logging.getLogger(__name__)


class ReleaseStore:
    """A store of the releases published at a path. Readers see the latest one.

    Each attempt writes to its own folder, and a single commit marker then publishes its files and
    manifest atomically. An attempt that fails at any point leaves the previous release intact.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folder = PartFolder(spark, path)

    def publish(
        self,
        files: DataFrame,
        standardizer: Standardizer,
        salt: str,
        records_per_file: int = RECORDS_PER_FILE,
    ) -> "Release":
        """Write a release and publish it only after it passes the recipient's verification checks.

        `files` has `file_id`, `sender` and `body`. Every record of an accepted file produces one
        line, including duplicates. Senders are compared exactly, and null is a distinct sender.
        Each sender's lines are hash-partitioned into files of about `records_per_file` records,
        regardless of the sender's size.
        """
        attempt = self._folder.reserve("release")
        path = self._folder.path_of(attempt)
        manifest = write_records(files, standardizer, salt, path, records_per_file)
        manifest.write.json(f"{path}/manifest", ignoreNullFields=False)
        release = Release(self._spark, path)
        self._folder.commit(attempt)
        logger.info("published %s", path)
        return release

    def latest(self) -> "Release":
        """Verify and return the most recently published release."""
        if not (part := self._folder.latest()):
            raise InputError(f"{self._path} holds no published release")
        return Release(self._spark, self._folder.path_of(part))

    def superseded_paths(self) -> list[str]:
        """Return the paths of earlier releases, for a retention job to delete later."""
        return self._folder.paths_before(self._folder.latest())


class Release:
    """A single release, verified against its manifest when opened.

    Raises `InputError` listing the affected senders if lines are missing, added or altered. A
    folder without a complete manifest is also rejected. Verification needs only the folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        if not Folder(spark, f"{path}/manifest").holds("_SUCCESS"):
            raise InputError(f"{path} lacks a complete manifest and is no release")
        self.path = path
        self._spark = spark
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).json(
            f"{path}/manifest", mode="FAILFAST"
        )
        if errors := self._faults().orderBy("fault").take(_MAX_ERRORS_SHOWN):
            raise InputError(
                f"{path} is refused: {'; '.join(error for (error,) in errors)}"
            )

    def manifest(self) -> DataFrame:
        """Return `n_accepted` and `n_rejected` files, `n_records` and `checksum` per `sender`."""
        return self._manifest.drop("sender_no")

    def records(self) -> DataFrame:
        """Return the `sender`, `file_id`, `record_no` and twelve digests of each line."""
        lines = (
            self._lines()
            .filter("NOT is_header")
            .withColumn("fields", F.split("line", ","))
        )
        senders = self._manifest.select("sender_no", "sender")
        return size_aware_join(lines, senders, ["sender_no"]).selectExpr(
            "sender",
            *(
                f"{'string' if name in CLEAN_FIELDS else 'bigint'}(fields[{index}]) AS {name}"
                for index, name in enumerate(COLUMNS)
            ),
        )

    def _lines(self) -> DataFrame:
        # With this option, a corrupt file surfaces as a verification error for its sender.
        reader = self._spark.read.option("ignoreCorruptFiles", True)
        lines = reader.text(
            f"{self.path}/records", lineSep=LINE_END, recursiveFileLookup=True
        )
        sender_no = F.regexp_extract(
            "_metadata.file_path", ".*/records/sender_no=(-?[0-9]+)/", 1
        )
        return lines.select(
            sender_no.try_cast("long").alias("sender_no"),
            "_metadata.file_path",
            "_metadata.file_size",
            F.col("value").alias("line"),
            (F.col("value") == header_line(COLUMNS)).alias("is_header"),
        )

    def _faults(self) -> DataFrame:
        """Return an error message per sender whose files differ from the manifest, in one scan."""
        n_bytes_sql = f"sum(octet_length(line) + {len(LINE_END)})"
        actual_stats = (
            self._lines()
            .groupBy("sender_no", "file_path", "file_size")
            .agg(
                F.expr("count_if(NOT is_header) AS n"),
                F.expr(f"bit_xor(IF(is_header, 0, {_LINE_CHECKSUM_SQL})) AS sum"),
                F.expr(
                    f"count_if(is_header) = 1 AND {n_bytes_sql} = file_size AS is_whole"
                ),
            )
            .groupBy("sender_no")
            .agg(
                F.expr("sum(n) n"),
                F.expr("bit_xor(sum) sum"),
                F.expr("every(is_whole) is_whole"),
            )
        )
        sender_sql = "'sender ' || nvl('\"' || sender || '\"', 'null')"
        error_sql = f"""
            CASE
                WHEN n_records IS NULL THEN n || ' lines belong to no sender of the manifest'
                WHEN n_records <> nvl(n, 0)
                    THEN {sender_sql} || ' has ' || nvl(n, 0) || ' lines instead of ' || n_records
                WHEN NOT (checksum <=> nvl(sum, 0) AND nvl(is_whole, true))
                    THEN {sender_sql} || ' has altered lines'
            END AS fault"""
        return (
            self._manifest.join(actual_stats, "sender_no", "full")
            .selectExpr(error_sql)
            .dropna()
        )


def write_records(
    files: DataFrame,
    standardizer: Standardizer,
    salt: str,
    path: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> DataFrame:
    """Write `<path>/records` as the first step of publishing, and return the manifest to write."""
    with workspace(files.sparkSession, "release-manifest") as persist_result:
        inspected = deliveries.inspect_and_materialize(
            files.select("file_id", "sender", "body")
        )
        senders = inspected.groupBy("sender").agg(
            F.expr("count_if(status = 'ok') AS n_accepted"),
            F.expr("count_if(status <> 'ok') AS n_rejected"),
            F.expr("coalesce(sum(array_size(records)), 0) AS n_records"),
            # Sender names cannot be partition values: they may be null, empty or differ only in case.
            F.expr("min(file_id) AS sender_no"),
        )
        senders = materialize(senders, "senders")
        # Wrap the sender in a struct to make the join key null-safe.
        layout = senders.filter("n_records > 0").selectExpr(
            "struct(sender) sender",
            "sender_no",
            f"ceil(n_records / {records_per_file}) n_pieces",
        )
        keyed_files = inspected.withColumn("sender", F.struct("sender"))
        keyed_files = size_aware_join(keyed_files, layout, ["sender"], "inner")
        lines = materialize(
            _build_hashed_lines(keyed_files, standardizer, salt), "lines"
        )

        headers = layout.selectExpr(
            "sender_no", "explode(sequence(0, n_pieces - 1))", "0"
        )
        csv_lines = lines.union(headers.withColumn("line", F.lit(header_line(COLUMNS))))
        write_one_csv_per_file(csv_lines, f"{path}/records", ["sender_no", "piece"])

        checksums = lines.groupBy("sender_no").agg(
            F.expr(f"bit_xor({_LINE_CHECKSUM_SQL}) AS checksum")
        )
        return persist_result(
            senders.join(checksums, "sender_no", "left").fillna({"checksum": 0})
        )


def _build_hashed_lines(
    inspected: DataFrame, standardizer: Standardizer, salt: str
) -> DataFrame:
    keep_cols = ("sender_no", "n_pieces", "file_id")
    raw = deliveries.extract_records(
        inspected, dict(zip(RAW_FIELDS, RAW_FIELDS)), keep_cols
    )
    return hash_fields(
        standardizer.standardize(raw), salt, [*keep_cols, "record_no"]
    ).selectExpr(
        "sender_no",
        "pmod(xxhash64(file_id, record_no), n_pieces) AS piece",
        "record_no",
        f"concat_ws(',', {', '.join(COLUMNS)}) AS line",
    )
