"""Import path and file system helpers for Spark's Python workers."""

import os
import re
from pathlib import Path
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the workers' `PYTHONPATH`."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    root = str(Path(__file__).resolve().parents[2])
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for use inside a task."""
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", quote(uri, safe=":/@")))
