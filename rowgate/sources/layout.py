"""Metadata for the folders and files that make up a lake table."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowgate.functions.text import sql_string


@dataclass(frozen=True)
class Table:
    """A table snapshot: its folders and their sizes in bytes, excluding the ``replaced`` files.

    Paths are relative to ``location``. File paths are URL-encoded, as Spark reports them.
    """

    location: str
    schema: str
    partition_by: str | None
    folders: dict[str, int]
    replaced: list[str] = field(default_factory=list)

    @property
    def paths(self) -> list[str]:
        return [f"{self.location}/{folder}" for folder in self.folders]

    def keeping(self, predicate: Callable[[str], bool]) -> "Table":
        """Return a copy with only the folders that satisfy ``predicate``."""
        folders = {
            folder: size for folder, size in self.folders.items() if predicate(folder)
        }
        replaced = [file for file in self.replaced if folder_of(file) in folders]
        return replace(self, folders=folders, replaced=replaced)

    def without(self, file_sizes: Mapping[str, int]) -> "Table":
        """Return a copy without the given files, passed as a mapping of path to size in bytes."""
        remaining_bytes = dict(self.folders)
        for file, size in file_sizes.items():
            remaining_bytes[folder_of(file)] -= size
        updated = replace(
            self,
            folders=remaining_bytes,
            replaced=sorted([*self.replaced, *file_sizes]),
        )
        return updated.keeping(lambda folder: remaining_bytes[folder] > 0)

    def scan(self, spark: SparkSession) -> DataFrame:
        """Read the table. A column that was added later is null in the earlier folders."""
        reader = spark.read.schema(self.schema)
        if not self.folders:
            return reader.parquet().limit(0)
        if self.partition_by:
            reader = reader.options(
                basePath=self.location, ignoreInvalidPartitionPaths=True
            )
        df = reader.parquet(*self.paths)
        return df.filter(~self.is_in(self.replaced)) if self.replaced else df

    def file(self) -> Column:
        """Return the relative path of each scanned row's source file."""
        return expr(self._file)

    def is_in(self, files: Iterable[str]) -> Column:
        """Return a predicate for rows from the given files. Spark prunes all other files."""
        return expr(f"{self._file} IN ({', '.join(map(sql_string, files))})")

    @property
    def _file(self) -> str:
        return f"substring_index(_metadata.file_path, '/', {-3 if self.partition_by else -2})"


def folder_of(file: str) -> str:
    """Return the URL-decoded parent folder of a data file."""
    return unquote(file.rpartition("/")[0])


def write_of(folder: str) -> str:
    """Return the write id in a folder name such as ``<write id>/sale_month=2025-03``."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return the partition value in a folder name such as ``<write id>/sale_month=2025-03``."""
    return unquote(folder.partition("=")[2])
