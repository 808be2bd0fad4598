"""Table maintenance must preserve all rows and never report a retained run's folders as unused."""

from pathlib import Path

import pytest

from rowgate.plans.layers import TRUSTED, read_both_layers
from rowgate.sources import catalog, upkeep
from rowgate.sources.tables import load, load_stream
from rowgate.streaming.ingest import start_ingest
from rowgate.streaming.ingest_sql import FILE_ARRIVAL_INGEST
from tests.support import (
    assert_same_rows,
    get_data_files,
    make_notes_df,
    publish,
    run_sql,
    tuples,
)


@pytest.fixture
def merge_early(monkeypatch):
    monkeypatch.setattr(upkeep, "MAX_SMALL_FOLDERS", 1)


@pytest.mark.usefixtures("merge_early")
def test_compacts_only_small_folders_in_partitions_over_threshold(
    spark, lake, monkeypatch
):
    publish(
        lake,
        make_notes_df(spark, *[(i, f"large {i}", "x") for i in range(10, 2000)]),
        "month",
    )
    ((large_folder, size_bytes),) = lake.tables()["t"].folders.items()
    monkeypatch.setattr(upkeep, "SMALL_FOLDER_BYTES", size_bytes)
    publish(lake, make_notes_df(spark, (1, "a", "x"), (2, "b", "y")), "month")
    publish(lake, make_notes_df(spark, (3, "c", "x")), "month")
    (partition_y_folder,) = (
        folder for folder in lake.tables()["t"].folders if folder.endswith("=y")
    )

    draft = lake.draft()
    upkeep.compact_small_folders(draft)
    folders = draft.tables["t"].folders
    assert len(folders) == 3 and {large_folder, partition_y_folder} < folders.keys()
    assert tuples(draft.read("t")) == tuples(lake.read("t"))


@pytest.mark.usefixtures("merge_early")
def test_stream_compacts_folders_from_earlier_batches(spark, lake, odd_dir):
    sales = load_stream(spark, odd_dir, "raw_sales", maxFilesPerTrigger=1)
    start_ingest(
        lake, sales, lambda: load(spark, odd_dir, "customer_versions")
    ).awaitTermination()
    assert (lake.last_log()["run_no"], len(lake.tables()[TRUSTED].folders)) == (3, 2)
    assert_same_rows(read_both_layers(lake), run_sql(odd_dir, FILE_ARRIVAL_INGEST))


def test_replaced_and_unpublished_folders_are_listed_as_unused_but_not_deleted(
    spark, lake
):
    publish(lake, spark.range(1))
    replaced_paths = lake.tables()["t"].paths
    draft = lake.draft()
    draft.clear("t")
    draft.append({"t": spark.range(2)})
    draft.commit({}, publish=False)
    assert upkeep.list_unused_folders(lake) == []

    publish(lake, spark.range(3), replace=True)
    lake.draft().append({"t": spark.range(4)})
    assert upkeep.list_unused_folders(lake, keep_runs=2) == []
    unused_folders = upkeep.list_unused_folders(lake)
    assert unused_folders == replaced_paths + draft.tables["t"].paths
    assert all(Path(folder).exists() for folder in unused_folders)


def test_partially_replaced_write_is_listed_by_partition(spark, lake):
    publish(lake, make_notes_df(spark, (1, "a", "x"), (2, "b", "y")), "month")
    _, cleared_path = lake.tables()["t"].paths
    draft = lake.draft()
    draft.clear("t", partitions=["y"])
    draft.commit({})
    assert upkeep.list_unused_folders(lake) == [cleared_path]


def test_replaced_file_is_listed_individually(spark, lake):
    publish(lake, spark.range(0, 4, numPartitions=2))
    files_before = get_data_files(lake.read("t"))
    draft = lake.draft()
    draft.remove(["t"], spark.range(1))
    draft.commit({})
    assert upkeep.list_unused_folders(lake, keep_runs=2) == []
    assert set(
        map(Path, upkeep.list_unused_folders(lake))
    ) == files_before - get_data_files(lake.read("t"))


def test_folder_referenced_by_catalog_is_not_listed_as_unused(spark, lake, monkeypatch):
    lake.register("behind", "t")
    publish(lake, spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "serve", lambda *_: None)
        publish(lake, spark.range(2), replace=True)
    assert (
        spark.table("behind.t").count() == 1 and upkeep.list_unused_folders(lake) == []
    )
    lake.draft().commit({})
    assert (
        spark.table("behind.t").count() == 2
        and len(upkeep.list_unused_folders(lake)) == 1
    )


def test_empty_lake_has_no_unused_folders_and_zero_keep_runs_is_rejected(lake):
    assert upkeep.list_unused_folders(lake) == []
    with pytest.raises(ValueError, match="last run"):
        upkeep.list_unused_folders(lake, keep_runs=0)
