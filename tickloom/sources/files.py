"""Directory operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Fixed schema of Spark's ``binaryFile`` source, which reads file contents only if the ``content`` column is used.
BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """List the sorted names in ``folder``, except those Spark treats as hidden. Empty if ``folder`` is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_partition_numbers(spark: SparkSession, folder: str) -> list[int]:
    """List the sorted integer partition values of subdirectories named like ``batch=7``."""
    return sorted(int(name.partition("=")[2]) for name in list_children(spark, folder))


def to_exact_glob(path: str) -> str:
    """Return a glob matching exactly ``path``. File streams accept directories and globs, but not plain file paths."""
    return re.sub(r"([^/]+)$", r"{\1}", path)


def _move(spark: SparkSession, source: str, destination: str) -> None:
    file_system, target = _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not rename {source} to {destination}")


def publish(spark: SparkSession, folder: str, write: Callable[[str], None]) -> bool:
    """Create ``folder`` atomically. If it already exists, leave it unchanged and return False.

    ``write`` populates a hidden sibling staging directory that is then renamed, so readers never see partial output
    and retries are safe.
    """
    if exists(spark, folder):
        return False
    staging_dir = f"{folder.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    write(staging_dir)
    _move(spark, staging_dir, folder)
    return True


class ManagedDirectories:
    """Tracks the directories it creates and restricts deletion to those."""

    def __init__(self):
        self._made: set[str] = set()

    def new_name(self, parent: str) -> str:
        """Register and return a unique directory path under ``parent`` for the caller to write to."""
        self._made.add(path := f"{parent}/table-{uuid.uuid4().hex}")
        return path

    def publish(
        self, spark: SparkSession, folder: str, write: Callable[[str], None]
    ) -> bool:
        """Call the module-level ``publish`` and track ``folder`` if it was created."""
        if is_new := publish(spark, folder, write):
            self._made.add(folder)
        return is_new

    def remove(self, spark: SparkSession, is_spent: Callable[[str], bool]) -> None:
        """Delete the tracked directories whose path satisfies ``is_spent``."""
        for path in list(filter(is_spent, self._made)):
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
            self._made.remove(path)
