"""Append-only Parquet storage with atomic commits, so interrupted jobs expose no partial writes."""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from linkready.sources.folders import Folder
from linkready.sources.tables import create_small_table

SECTION = "section"
MARKERS_PER_SHELF = 1000


class Part(NamedTuple):
    """A single write, identified by a commit sequence number, a label and a unique attempt ID."""

    number: int
    label: str
    attempt: str

    @property
    def name(self) -> str:
        """The name of both the part's directory and its commit marker."""
        return f"{self.number:08d}.{self.label}.{self.attempt}"


class PartFolder:
    """A directory of uniquely named parts, each visible only once its empty commit marker exists.

    Files are never overwritten, renamed or deleted, so concurrent reads are safe on any file
    system. Only one writer at a time is supported. Markers are bucketed into numbered
    subdirectories, so finding the latest part lists one bucket instead of the full history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = str(path).rstrip("/")

    def newest_first(self) -> Iterator[Part]:
        """Yield the committed parts, newest first."""
        for bucket in self._markers().names_descending("[0-9]*"):
            for name in self._markers(bucket).names_descending("[0-9]*"):
                number, label, attempt = name.split(".")
                yield Part(int(number), label, attempt)

    def latest(self) -> Part | None:
        """Return the most recently committed part, if any."""
        return next(self.newest_first(), None)

    def since(self, label: str) -> list[Part]:
        """Return the latest part with `label` and all later parts, oldest first; [] if not found."""
        later_parts = []
        for part in self.newest_first():
            if part.label == label:
                return [part, *reversed(later_parts)]
            later_parts.append(part)
        return []

    def path_of(self, part: Part) -> str:
        """Return the data directory of a part."""
        return f"{self._path}/{part.name}"

    def paths_before(self, part: Part | None) -> list[str]:
        """Return the data directories of all parts committed before `part`."""
        return [
            self.path_of(p)
            for p in self.newest_first()
            if part and p.number < part.number
        ]

    def reserve(self, label: str) -> Part:
        """Return the next part for the caller to write and then commit."""
        return Part(self._next_number(), label, uuid.uuid4().hex[:12])

    def stage(
        self, rows: DataFrame, label: str, sections: Sequence = (), **options
    ) -> Part:
        """Write a part with the given writer `options`, without committing it.

        `sections` lists all possible values of the `section` partition column. Each gets a
        directory, even if empty, so readers do not need an existence check.
        """
        part = self.reserve(label)
        writer = rows.write.options(**options)
        writer.parquet(self.path_of(part), partitionBy=SECTION if sections else None)
        folder = Folder(self._spark, self.path_of(part))
        written_partitions = set(folder.names_descending(f"{SECTION}=*"))
        for name in {
            f"{SECTION}={section}" for section in sections
        } - written_partitions:
            folder.write(f"{name}/_SUCCESS")
        return part

    def commit(self, part: Part) -> None:
        """Commit a staged part, raising if another part was committed since it was staged."""
        if part.number != self._next_number():
            raise RuntimeError(
                f"another part was committed to {self._path} in the meantime"
            )
        self._markers(f"{part.number // MARKERS_PER_SHELF:06d}").write(part.name)

    def append(
        self, rows: DataFrame, label: str, sections: Sequence = (), **options
    ) -> None:
        """Stage a part and commit it."""
        self.commit(self.stage(rows, label, sections, **options))

    def read(
        self,
        schema: str,
        parts: Sequence[Part] | None = None,
        sections: Sequence | None = None,
    ) -> DataFrame:
        """Read the given parts and sections, defaulting to all committed data."""
        paths = [
            self.path_of(part)
            for part in (self.newest_first() if parts is None else parts)
        ]
        if sections is not None:
            paths = [
                f"{path}/{SECTION}={section}" for path in paths for section in sections
            ]
        if not paths:
            return create_small_table(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _markers(self, bucket: str = "") -> Folder:
        return Folder(self._spark, f"{self._path}/_committed/{bucket}")

    def _next_number(self) -> int:
        latest = self.latest()
        return latest.number + 1 if latest else 0
