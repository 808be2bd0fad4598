"""Write-audit-publish for Parquet tables, with atomic multi-table commits.

Every write goes to a new folder, ``<table>/<write id>``, and every run ends by adding one JSON
log, ``logs/run-<number>.json``. The log records the run's metrics and the folders that make up
each table, and readers use the latest log. Writing the log is therefore the commit, and a run
that is blocked or interrupted leaves the published tables unchanged.

Merges are copy-on-write: only files with a changed row are rewritten, and the log lists the files
they replace. Nothing is ever overwritten or deleted. A lake supports one writer at a time.
"""

import json
import time
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, nvl2, struct

from rowgate.operators.joins import (
    prefilter_for_join,
    fits_broadcast,
    split_by_bloom_filter,
    spread_join,
)
from rowgate.session import default_setting, run_concurrently
from rowgate.sources import catalog, files
from rowgate.sources.layout import Table, folder_of, partition_of
from rowgate.sources.scratch import create_scratch_folder

LOGS = "logs"

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers one row group, so these two limits bound a write task's memory use.
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 2**20


def _rebalance_for_write(
    df: DataFrame, partition_by: str | None, sort_by: str | None = None
) -> DataFrame:
    """Rebalance by partition to avoid small files, splitting skewed partitions across tasks."""
    df = df.hint("rebalance", partition_by) if partition_by else df
    return (
        df.sortWithinPartitions(*filter(None, (partition_by, sort_by)))
        if sort_by
        else df
    )


def _join_preserving_layout(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    how: str,
    partition_by: str | None,
) -> DataFrame:
    """Apply a ``left`` or ``left_anti`` join to target rows that are about to be rewritten.

    A broadcast join avoids shuffling the target. Otherwise, only rows that may match are shuffled.
    """
    if fits_broadcast(source_df):
        return spread_join(target_df, source_df, keys, how, null_safe=True)
    candidates_df, unmatched_df = split_by_bloom_filter(target_df, source_df, keys)
    joined_df = spread_join(candidates_df, source_df, keys, how, null_safe=True)
    if how == "left_anti":
        # The anti join leaves few rows per task, so rebalance to avoid small files.
        joined_df = _rebalance_for_write(joined_df, partition_by)
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True)


def _write_partitions(df: DataFrame, partition_by: str, path: str) -> None:
    """Write with one concurrent writer per partition, avoiding Spark's default per-task sort.

    A task that exceeds the open file limit sorts its remaining rows, spilling as needed.
    """
    writer = df.write.partitionBy(partition_by).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    )
    with default_setting(df.sparkSession, MAX_WRITERS_KEY, str(_MAX_OPEN_FILES)):
        writer.parquet(path)


def _get_logged_tables(log: Mapping[str, Any]) -> dict[str, Table]:
    return {name: Table(**table) for name, table in log["tables"].items()}


class Lake:
    """A set of tables and the logs of the runs that wrote them.

    Tables and logs are stored under ``root``, unless a keyword argument overrides their location.
    ``started`` is the first run's ``time.monotonic()`` start time, if it began before Spark did.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        started: float | None = None,
        **locations: str,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._started = started
        self._locations = locations
        self._known_run = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Return an empty lake that lasts as long as the application."""
        return cls(spark, create_scratch_folder(spark))

    def location(self, name: str) -> str:
        """Return the folder for a table, the logs or the checkpoints."""
        return self._locations.get(name, f"{self.root}/{name}").rstrip("/")

    def log_path(self, run_no: int) -> str:
        return f"{self.location(LOGS)}/run-{run_no:010d}.json"

    def last_log(self) -> dict[str, Any]:
        """Return the log of the latest run. An empty lake is at run 0."""
        self._known_run = self._last_run_no()
        defaults = {"run_no": 0, "bookmarks": {}, "registered": {}, "tables": {}}
        return defaults | self._log(self._known_run) if self._known_run else defaults

    def draft(self) -> "Draft":
        """Start a run from the currently published snapshot."""
        started, self._started = self._started or time.monotonic(), None
        return Draft(self, started)

    def tables(self, run_no: int | None = None) -> dict[str, Table]:
        """Return the published tables as of the given run, or the latest run by default."""
        return _get_logged_tables(
            self.last_log() if run_no is None else self._log(run_no)
        )

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return Draft(self, time.monotonic()).read(name)

    def register(self, database: str, *names: str) -> None:
        """Register tables in the catalog as external tables, refreshed on every later publish."""
        draft = self.draft()
        for name in names:
            catalog.ensure_not_managed(self.spark, database, name)
            draft.registered[name] = sorted({*draft.registered.get(name, ()), database})
        draft.commit({})

    def _log(self, run_no: int) -> dict[str, Any]:
        if not self._has_run(run_no):
            raise LookupError(f"There is no run {run_no} in {self.root}.")
        return json.loads(files.read(self.spark, self.log_path(run_no)))

    def _has_run(self, run_no: int) -> bool:
        return files.exists(self.spark, self.log_path(run_no))

    def _last_run_no(self) -> int:
        """Find the latest run number by exponential search, as runs are numbered without gaps."""
        last, step = max(self._known_run, 1), 1
        if not self._has_run(last):
            # The lake is empty, or its early logs have expired.
            names = files.names_matching(
                self.spark, f"{self.location(LOGS)}/run-*.json"
            )
            return (
                int(names[-1].removeprefix("run-").removesuffix(".json"))
                if names
                else 0
            )
        while self._has_run(last + step):
            last, step = last + step, step * 2
        while step := step // 2:
            last += step if self._has_run(last + step) else 0
        return last


class Draft:
    """One run's staged changes to a lake, invisible to other readers until ``commit``."""

    def __init__(self, lake: Lake, started: float):
        self._started = started
        self._lake = lake
        self._base = lake.last_log()
        self.tables = _get_logged_tables(self._base)
        self.bookmarks: dict[str, Any] = dict(self._base["bookmarks"])
        self.registered: dict[str, list[str]] = dict(self._base["registered"])

    def table(self, name: str) -> Table:
        """Return a table's metadata, including staged changes."""
        if name not in self.tables:
            raise LookupError(
                f"No table {name!r} has been published in {self._lake.root}."
            )
        return self.tables[name]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or selected partitions, including staged changes."""
        table = self.table(name)
        if partitions is not None:
            table = table.keeping(lambda folder: partition_of(folder) in partitions)
        return table.scan(self._lake.spark)

    def clear(self, *names: str, partitions: Collection[str] | None = None) -> None:
        """Drop whole tables, or selected partitions, from the draft."""
        for name in self.tables.keys() & names:
            table = self.tables.pop(name)
            if partitions is not None:
                self.tables[name] = table.keeping(
                    lambda f: partition_of(f) not in partitions
                )

    def append(
        self,
        dfs: Mapping[str, DataFrame],
        partition_by: str | None = None,
        sort_by: str | None = None,
        in_place: Collection[str] = (),
    ) -> dict[str, DataFrame]:
        """Append rows to the named tables, and return the new rows as read back from storage.

        Sorting by a column enables data skipping for lookups on it. Tables listed in ``in_place``
        are written without rebalancing or sorting, in one file per task and partition.
        """
        prepared_dfs = {
            name: (
                df
                if name in in_place
                else _rebalance_for_write(df, partition_by, sort_by)
            )
            for name, df in dfs.items()
        }
        writes = (
            partial(self._write, name, df, partition_by)
            for name, df in prepared_dfs.items()
        )
        return dict(zip(dfs, run_concurrently(self._lake.spark, *writes)))

    def upsert(
        self,
        dfs: Mapping[str, DataFrame],
        keys_df: DataFrame,
        partition_by: str | None = None,
    ) -> None:
        """In each named table, delete the rows that match ``keys_df`` and insert the given rows.

        Key matching is null-safe. Only files that contain a match are rewritten. ``keys_df`` is
        read several times, so it should be materialized or cached.
        """

        def upsert_table(name: str) -> None:
            merged_df = _rebalance_for_write(dfs[name], partition_by)
            if touched_files := self._files_holding(name, keys_df):
                target_df = self._take_files(name, touched_files)
                unmatched_df = _join_preserving_layout(
                    target_df, keys_df, keys_df.columns, "left_anti", partition_by
                )
                merged_df = unmatched_df.unionByName(
                    merged_df, allowMissingColumns=True
                )
            self._write(name, merged_df, partition_by)

        run_concurrently(
            self._lake.spark, *(partial(upsert_table, name) for name in dfs)
        )

    def update(self, name: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Update matching rows with the non-key columns of ``updates_df``, which is unique by key."""
        if touched_files := self._files_holding(name, updates_df.select(*keys)):
            columns = updates_df.drop(*keys).columns
            partition_by = self.tables[name].partition_by
            updates_df = updates_df.select(*keys, struct(*columns).alias("_new"))
            target_df = self._take_files(name, touched_files)
            joined_df = _join_preserving_layout(
                target_df, updates_df, keys, "left", partition_by
            )
            values = {
                column: nvl2("_new", col("_new")[column], column) for column in columns
            }
            self._write(name, joined_df.withColumns(values).drop("_new"), partition_by)

    def remove(self, names: Iterable[str], keys_df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` from the named tables."""
        for name in names:
            if touched_files := self._files_holding(name, keys_df):
                partition_by = self.tables[name].partition_by
                target_df = self._take_files(name, touched_files)
                unmatched_df = _join_preserving_layout(
                    target_df, keys_df, keys_df.columns, "left_anti", partition_by
                )
                self._write(name, unmatched_df, partition_by)

    def merge_folders(self, name: str, folders: Collection[str]) -> None:
        """Compact the given folders of a table into a single write of well-sized files."""
        table = self.table(name)
        self.tables[name] = table.keeping(lambda folder: folder not in folders)
        df = table.keeping(lambda folder: folder in folders).scan(self._lake.spark)
        partition_by = table.partition_by
        df = (
            _rebalance_for_write(df, partition_by)
            if partition_by
            else df.hint("rebalance")
        )
        self._write(name, df, partition_by)

    def commit(
        self, metrics: Mapping[str, Any], publish: bool = True
    ) -> dict[str, Any]:
        """Write and return the run log. Staged changes take effect only if ``publish`` is set."""
        catalog_tables = (
            sorted(self.registered.keys() & self.tables.keys()) if publish else []
        )
        for name in catalog_tables:
            # Catalog tables point at whole folders, so rewrite any that contain replaced files.
            if replaced_files := self.tables[name].replaced:
                self.merge_folders(name, set(map(folder_of, replaced_files)))
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        log = {
            "run_no": self._base["run_no"] + 1,
            "executed_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
            **metrics,
            "duration_seconds": round(time.monotonic() - self._started, 2),
            "published": publish,
            "bookmarks": self.bookmarks if publish else self._base["bookmarks"],
            "registered": self.registered,
            "tables": tables if publish else self._base["tables"],
        }
        log_json = json.dumps(log, indent=2, ensure_ascii=False)
        files.create(self._lake.spark, self._lake.log_path(log["run_no"]), log_json)
        for name in catalog_tables:
            for database in self.registered[name]:
                catalog.serve(
                    self._lake.spark, database, name, self.tables[name], log["run_no"]
                )
        return log

    def _write(self, name: str, df: DataFrame, partition_by: str | None) -> DataFrame:
        """Write ``df`` to a new folder of a table, and return it as read back from storage."""
        lake = self._lake
        spark = self._lake.spark
        existing = self.tables.get(name)
        if existing:
            df = self._conform(name, df, partition_by)
        location = files.to_absolute_path(
            spark, existing.location if existing else lake.location(name)
        )
        write_id = f"run-{self._base['run_no'] + 1:010d}-{uuid.uuid4().hex[:12]}"
        path = f"{location}/{write_id}"
        if partition_by:
            df = df.select(*df.drop(partition_by).columns, partition_by)
            _write_partitions(df, partition_by, path)
            partitions = files.names_matching(spark, f"{path}/{partition_by}=*")
            new_folders = [f"{write_id}/{partition}" for partition in partitions]
        else:
            df.write.parquet(path)
            new_folders = [write_id]
        folder_sizes = {
            folder: files.total_bytes(spark, f"{location}/{folder}")
            for folder in new_folders
        }
        added = Table(
            location, df.schema.toNullable().toDDL(), partition_by, folder_sizes
        )
        self.tables[name] = added
        if existing:
            folder_sizes = existing.folders | folder_sizes
            self.tables[name] = replace(
                existing, schema=added.schema, folders=folder_sizes
            )
        return added.scan(spark)

    def _conform(self, name: str, df: DataFrame, partition_by: str | None) -> DataFrame:
        """Align ``df`` with a table's schema. Columns may be added or missing, but not retyped."""
        table = self.tables[name]
        if partition_by != table.partition_by:
            raise ValueError(
                f"{name} is partitioned by {table.partition_by}, not {partition_by}."
            )
        empty_df = replace(table, folders={}).scan(self._lake.spark)
        existing_types = dict(empty_df.dtypes)
        for column, dtype in df.dtypes:
            if existing_types.get(column, dtype) != dtype:
                raise ValueError(
                    f"{name}.{column} is {existing_types[column]}, not {dtype}."
                )
        return empty_df.unionByName(df, allowMissingColumns=True)

    def _files_holding(self, name: str, keys_df: DataFrame) -> dict[str, int]:
        """Map each file with a row matching ``keys_df`` to its size. Only key columns are read."""
        table = self.tables.get(name)
        if not table or not table.folders:
            return {}
        file_columns = table.file().alias("_file"), col("_metadata.file_size").alias(
            "_bytes"
        )
        target_df = prefilter_for_join(
            self.read(name).select(*keys_df.columns, *file_columns),
            keys_df,
            keys_df.columns,
        )
        matched_df = spread_join(
            target_df, keys_df, keys_df.columns, "left_semi", null_safe=True
        )
        return dict(matched_df.select("_file", "_bytes").distinct().collect())

    def _take_files(self, name: str, touched_files: Mapping[str, int]) -> DataFrame:
        """Remove the given files from a table's metadata, and return their rows."""
        table = self.tables[name]
        folders = set(map(folder_of, touched_files))
        self.tables[name] = table.without(touched_files)
        df = table.keeping(lambda folder: folder in folders).scan(self._lake.spark)
        covers_whole_folders = folders.isdisjoint(self.tables[name].folders)
        return df if covers_whole_folders else df.filter(table.is_in(touched_files))
