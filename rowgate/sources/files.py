"""Small-file access through Spark's Hadoop file systems, so any URI that Spark reads works."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, path = _resolve_path(spark, uri)
    return file_system.makeQualified(path).toString()


def to_absolute_path(spark: SparkSession, uri: str) -> str:
    """Return an absolute path, resolving a relative one against the working directory."""
    _, path = _resolve_path(spark, uri)
    return uri if path.isAbsolute() else qualify_path(spark, uri)


def names_matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the base names of the paths that match a glob, in name order."""
    file_system, path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _resolve_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or folder exists at a path."""
    file_system, path = _resolve_path(spark, uri)
    return file_system.exists(path)


def read(spark: SparkSession, uri: str) -> str:
    """Return the text of a file."""
    file_system, path = _resolve_path(spark, uri)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, uri: str, text: str) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, path = _resolve_path(spark, uri)
    _, temp_path = _resolve_path(spark, f"{uri.rpartition('/')[0]}/_{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(uri)


class TemporaryFolder:
    """A temporary folder, deleted on context exit or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str):
        self.uri = f"{parent}/rowgate-{uuid.uuid4().hex}"
        self._file_system, self._path = _resolve_path(spark, self.uri)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
