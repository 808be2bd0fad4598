"""Lake maintenance: compacts tables to keep reads fast, and lists unused folders for cleanup."""

from collections import defaultdict
from urllib.parse import unquote

from rowgate.sources import files
from rowgate.sources.catalog import served_run
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.layout import partition_of, write_of

SMALL_FOLDER_BYTES = 2**30
MAX_SMALL_FOLDERS = 32


def compact(lake: Lake, *names: str) -> None:
    """Compact each table into a single write of well-sized files, and publish the result."""
    draft = lake.draft()
    for name in names:
        draft.merge_folders(name, draft.table(name).folders)
    draft.commit({"compacted": list(names)})


def compact_small_folders(draft: Draft) -> None:
    """Compact the small folders of each partition that has more than ``MAX_SMALL_FOLDERS``.

    A stream adds folders with every batch. Large folders are skipped, so compaction cost does not
    grow with the table, and the folder count scales with the table's size rather than its age.
    """
    for name, table in list(draft.tables.items()):
        small_folders = defaultdict(list)
        for folder, size in table.folders.items():
            if size < SMALL_FOLDER_BYTES:
                small_folders[partition_of(folder)].append(folder)
        to_compact = [
            group for group in small_folders.values() if len(group) > MAX_SMALL_FOLDERS
        ]
        if to_compact:
            draft.merge_folders(name, set().union(*to_compact))


def list_unused_folders(lake: Lake, keep_runs: int = 1) -> list[str]:
    """List the folders and files that were replaced, blocked or abandoned before the retained runs.

    The library never deletes them, since a reader may still be using one. Pass the list to the
    storage system's lifecycle rules. The list excludes the folders of an in-progress run, and those
    of a run that the catalog still points to because a later run was interrupted.
    """
    if keep_runs < 1:
        raise ValueError("The last run must be kept.")
    last_log = lake.last_log()
    registered = [
        (db, name)
        for name, databases in last_log["registered"].items()
        for db in databases
    ]
    catalog_runs = filter(
        None, (served_run(lake.spark, *table) for table in registered)
    )
    retained_runs = range(
        min([max(last_log["run_no"] - keep_runs, 0) + 1, *catalog_runs]),
        last_log["run_no"] + 1,
    )
    active_folders = defaultdict(set)
    for run_no in retained_runs:
        for table in lake.tables(run_no).values():
            active_folders[table.location].update(table.folders)

    oldest_tables = lake.tables(retained_runs.start).values() if retained_runs else ()
    unused_paths = [
        f"{table.location}/{unquote(file)}"
        for table in oldest_tables
        for file in table.replaced
    ]
    for location, folders in sorted(active_folders.items()):
        active_write_ids = set(map(write_of, folders))
        for write_id in files.names_matching(lake.spark, f"{location}/run-[0-9]*-*"):
            if (
                int(write_id.split("-")[1]) >= retained_runs.start
                or write_id in folders
            ):
                continue
            candidates = [write_id]
            if write_id in active_write_ids:
                partitions = files.names_matching(
                    lake.spark, f"{location}/{write_id}/*=*"
                )
                candidates = [f"{write_id}/{partition}" for partition in partitions]
            unused_paths += [
                f"{location}/{folder}" for folder in candidates if folder not in folders
            ]
    return unused_paths
