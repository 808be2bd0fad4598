import os
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from rowgate.session import CHECKPOINT_DIR, get_shared_folder, run_concurrently
from rowgate.sources import files
from rowgate.sources.lake import Lake
from rowgate.sources.scratch import (
    materialize,
    materialize_only,
    create_scratch_folder,
    scratch_scope,
)
from tests.support import (
    get_data_files,
    make_notes_df,
    publish,
    stopped_at_commit,
    tuples,
)


def test_uncommitted_and_unpublished_changes_are_not_visible(spark, lake):
    publish(lake, spark.range(2))
    draft = lake.draft()
    draft.clear("t")
    draft.append({"t": spark.range(5), "u": spark.range(1)})
    draft.bookmarks["position"] = 5
    assert (draft.read("t").count(), lake.read("t").count()) == (5, 2)
    log = draft.commit({"status": "FAILED"}, publish=False)
    assert (log["run_no"], log["bookmarks"], lake.read("t").count()) == (2, {}, 2)
    with pytest.raises(LookupError):
        lake.read("u")


def test_relative_lake_root_logs_absolute_table_locations(spark, tmp_path):
    publish(Lake(spark, os.path.relpath(tmp_path)), spark.range(2))
    reopened_lake = Lake(spark, str(tmp_path))
    assert urlparse(reopened_lake.tables()["t"].location).path == str(tmp_path / "t")
    assert reopened_lake.read("t").count() == 2


def test_second_concurrent_commit_is_rejected(spark, lake):
    stale_draft = lake.draft()
    publish(lake, spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.commit({})
    assert lake.read("t").count() == 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_upsert_rewrites_only_affected_partitions(spark, lake, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    publish(
        lake,
        make_notes_df(spark, (1, "a", "x"), (None, "b", "y: z"), (3, "c", "y: z")),
        "month",
    )
    unaffected_folder, affected_folder = lake.tables()["t"].folders
    updates_df = make_notes_df(spark, (None, "moved", "x"), (4, "new", "w"))
    draft = lake.draft()
    draft.upsert({"t": updates_df}, updates_df.select("id"), "month")
    draft.commit({})
    folders = lake.tables()["t"].folders
    assert unaffected_folder in folders and affected_folder not in folders
    assert tuples(lake.read("t")) == [
        (None, "moved", "x"),
        (1, "a", "x"),
        (3, "c", "y: z"),
        (4, "new", "w"),
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_update_sets_only_given_columns_of_matching_rows(
    spark, lake, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    publish(
        lake,
        make_notes_df(
            spark, (1, "a", "x"), (2, "b", "y"), (2, "c", "y"), (3, "d", "y")
        ),
        "month",
    )
    unaffected_folder, _ = lake.tables()["t"].folders
    draft = lake.draft()
    draft.update(
        "t",
        make_notes_df(spark, (2, None, ""), (9, "absent", "")).drop("month"),
        ["id"],
    )
    assert unaffected_folder in draft.tables["t"].folders
    assert tuples(draft.read("t")) == [
        (1, "a", "x"),
        (2, None, "y"),
        (2, None, "y"),
        (3, "d", "y"),
    ]


def test_upsert_rewrites_only_files_with_matching_keys(spark, lake):
    publish(lake, spark.range(0, 40, numPartitions=20).withColumn("note", lit("old")))
    for key in (7, 7, 30):
        files_before = get_data_files(lake.read("t"))
        draft = lake.draft()
        updates_df = spark.range(key, key + 1).withColumn("note", lit("new"))
        draft.upsert({"t": updates_df}, updates_df.select("id"))
        draft.commit({})
        assert len(files_before - get_data_files(lake.read("t"))) == 1
    expected = [(n, "new" if n in (7, 30) else "old") for n in range(40)]
    assert tuples(lake.read("t")) == expected
    lake.register("merged", "t")
    assert tuples(spark.table("merged.t"), "id", "note") == expected


def test_last_log_is_found_without_directory_listing(spark, lake, monkeypatch):
    lake.draft().commit({})
    monkeypatch.setattr(files, "names_matching", None)
    for run_no in range(2, 20):
        lake.draft().commit({})
        assert Lake(spark, lake.root).last_log()["run_no"] == run_no


def test_last_log_is_found_after_older_logs_expire(spark, lake):
    files.create(spark, lake.log_path(41), '{"run_no": 41}')
    assert lake.draft().commit({})["run_no"] == 42


def test_only_first_run_duration_includes_startup_time(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), started=time.monotonic() - 100)
    first_duration, second_duration = (
        lake.draft().commit({})["duration_seconds"] for _ in range(2)
    )
    assert second_duration < 100 <= first_duration


def test_append_allows_new_columns_but_rejects_type_and_partitioning_changes(
    spark, lake
):
    publish(lake, spark.range(1))
    publish(lake, spark.range(1, 2).withColumn("note", lit("new")))
    assert tuples(lake.read("t")) == [(0, None), (1, "new")]
    with pytest.raises(ValueError, match="t.id is bigint"):
        publish(lake, spark.range(1).select(col("id").cast("string")))
    with pytest.raises(ValueError, match="partitioned"):
        publish(lake, make_notes_df(spark, (1, "a", "x")), "month")


def test_reregistering_refreshes_catalog_table(spark, lake):
    for row_count in (2, 0, 3):
        publish(
            lake,
            make_notes_df(spark, *[(i, "a", "x") for i in range(row_count)]),
            "month",
            replace=True,
        )
        lake.register("refreshed", "t")
        assert spark.sql("SELECT count(note) FROM refreshed.t").first()[0] == row_count


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_catalog_syncs_on_every_publish_without_copying_files(
    spark, lake, partition_by
):
    database = f"follows_{partition_by}"
    lake.register(database, "t")
    batches = [
        [(1, "a", "x"), (2, "b", "it's: y")],
        [(3, "c", "z")],
        [(4, "d", "x")],
        [],
    ]
    for replace in (False, True):
        for rows in batches:
            files_before = (
                set()
                if replace or not lake.tables()
                else get_data_files(lake.read("t"))
            )
            publish(lake, make_notes_df(spark, *rows), partition_by, replace)
            catalog_df = spark.table(f"{database}.t").drop("write_id")
            assert tuples(catalog_df) == tuples(
                lake.read("t")
            ) and files_before <= get_data_files(catalog_df)


def test_catalog_ignores_unpublished_and_interrupted_runs_but_syncs_new_columns(
    spark, lake
):
    lake.register("guarded", "t")
    publish(lake, spark.range(2))
    draft = lake.draft()
    draft.append({"t": spark.range(5)})
    draft.commit({}, publish=False)
    with stopped_at_commit():
        publish(lake, spark.range(9), replace=True)
    assert tuples(spark.table("guarded.t")) == [(0,), (1,)]

    publish(lake, make_notes_df(spark, (1, "a", "x")), replace=True)
    metadata = {
        row[0]: row[1] for row in spark.sql("DESCRIBE EXTENDED guarded.t").collect()
    }
    for table_df in (
        spark.table("guarded.t"),
        spark.read.parquet(metadata["Location"]),
    ):
        assert tuples(table_df) == [(1, "a", "x")]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_adds_column_without_recreating_catalog_table(spark, lake, partition_by):
    table_name = f"widened_{partition_by}.t"
    notes_df = make_notes_df(spark, (1, "a", "x"))
    lake.register(*table_name.split("."))
    publish(lake, notes_df, partition_by)
    spark.sql(f"ALTER TABLE {table_name} SET TBLPROPERTIES ('steward' = 'finance')")
    publish(
        lake,
        notes_df.withColumn("sales channel", lit("web")),
        partition_by,
        replace=True,
    )
    assert tuples(spark.table(table_name), "id", "sales channel", "month") == [
        (1, "web", "x")
    ]
    assert (
        spark.sql(f"SHOW TBLPROPERTIES {table_name} ('steward')").first()["value"]
        == "finance"
    )

    publish(lake, notes_df.drop("note"), partition_by, replace=True)
    assert tuples(spark.table(table_name)) == [(1, "x")]


def test_month_filter_prunes_partitions(spark, lake):
    publish(
        lake, make_notes_df(spark, (1, "a", "2025-01"), (2, "b", "2025-02")), "month"
    )
    publish(lake, make_notes_df(spark, (3, "c", "2025-01")), "month")
    lake.register("pruned", "t")
    for data_file in Path(lake.tables()["t"].paths[1]).glob("*.parquet"):
        data_file.write_text("made unreadable for the test")
    for table_df in (spark.table("pruned.t"), lake.read("t")):
        assert tuples(table_df.filter("month = '2025-01'"), "id") == [(1,), (3,)]


def test_cleared_partition_is_not_registered_in_catalog(spark, lake):
    publish(lake, make_notes_df(spark, (1, "a", "x"), (2, "b", "y")), "month")
    draft = lake.draft()
    draft.clear("t", partitions=["y"])
    draft.commit({})
    lake.register("cleared", "t")
    assert tuples(spark.table("cleared.t")) == [(1, "a", "x")]


def test_register_does_not_replace_managed_table(spark, lake):
    spark.sql("CREATE DATABASE managed")
    spark.range(4).write.saveAsTable("managed.t")
    publish(lake, spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        lake.register("managed", "t")
    assert spark.table("managed.t").count() == 4


def test_materialize_writes_to_shared_folder(spark):
    shared_path = urlparse(get_shared_folder(spark)).path
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///scratch/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_spark) == "hdfs:///scratch"


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_path = Path(urlparse(create_scratch_folder(spark)).path)
    with scratch_scope():
        (folder,) = run_concurrently(spark, lambda: create_scratch_folder(spark))
        inner_path = Path(urlparse(folder).path)
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_materialize_only_keeps_result_and_removes_intermediate_tables(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert tuples(materialize_only(spark, build_result)) == [(1,), (2,)]
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )
