"""Directory operations on any Hadoop file system that Spark is configured for."""

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession


class Folder:
    """A directory that may or may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_of = self._hadoop.Path
        self._path = self._path_of(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, for consistent use across nodes."""
        return self._files.makeQualified(self._path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the URI scheme is not `file`."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names_descending(self, pattern: str) -> Iterator[str]:
        """Lazily yield the entry names that match a glob pattern, in descending order."""
        entries = self._matching(pattern)
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def contents(self) -> Iterator[str]:
        """Lazily yield the full paths of the entries at this path, which may be a glob.

        Matching files are yielded directly; matching directories are expanded to their children.
        """
        return (entry.getPath().toString() for entry in self._listing())

    def count_contents(self, exclude_glob: str) -> int:
        """Count the `contents` whose names do not match `exclude_glob`, without fetching them."""
        return len(self._listing()) - len(
            self._listing(self._hadoop.GlobFilter(exclude_glob))
        )

    def has_nested_contents(self) -> bool:
        """Return whether any entry is named like a partition directory, which Spark would scan."""
        return len(self._listing(self._hadoop.GlobFilter("*=*"))) > 0

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches a glob pattern."""
        return len(self._matching(pattern)) > 0

    def holds_only(self, pattern: str) -> bool:
        """Return whether all entries match a glob pattern; True for a missing or empty directory."""
        if not self.exists():
            return True
        return len(self._matching(pattern)) == len(self._files.listStatus(self._path))

    def encloses(self, path: str) -> bool:
        """Return whether `path` is this directory or one of its descendants."""
        candidate = self._path_of(str(path))
        candidate = (
            candidate.getFileSystem(self._files.getConf())
            .makeQualified(candidate)
            .toString()
        )
        root = self._files.makeQualified(self._path).toString()
        return f"{candidate}/".startswith(f"{root.rstrip('/')}/")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the directory."""
        src = self._path_of(self._path, name)
        dst = self._path_of(self._path, new_name)
        if not self._files.rename(src, dst):
            raise OSError(f"could not rename {src.toString()} to {dst.toString()}")

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a small file, creating the directory if needed."""
        stream = self._files.create(self._path_of(self._path, name))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _listing(self, *name_filter) -> Sequence:
        if not (matches := self._files.globStatus(self._path)):
            return []
        return self._files.listStatus(
            self._hadoop.FileUtil.stat2Paths(matches), *name_filter
        )

    def _matching(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_of(self._path, pattern)) or []


class TempFolder(Folder):
    """A temporary directory that is deleted on exit, unless discarded earlier.

    The path must not exist yet, so cleanup can never delete pre-existing data.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.path = path
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
