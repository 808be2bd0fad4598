"""Applies each micro-batch of a stream to a lake exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowgate.operators.joins import (
    materialize_with_stats,
    spread_join,
    filter_by_key_ranges,
)
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize, scratch_scope
from rowgate.sources.upkeep import compact_small_folders

CHECKPOINTS = "checkpoints"


def start_batches(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    apply_batch: Callable[[DataFrame, Draft], object],
    trigger_interval: str | None = None,
    aggregated: bool = False,
) -> StreamingQuery:
    """Call ``apply_batch`` with each micro-batch and a draft of the lake, which it must commit.

    The batch id is committed atomically with the rows, so a batch that Spark replays after a
    restart is detected and skipped. With a ``trigger_interval`` such as ``"1 minute"`` the query
    keeps running; otherwise it stops once all available data is processed. An ``aggregated``
    stream uses update mode, emitting only the groups that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        draft = lake.draft()
        bookmark = draft.bookmarks.get(name, {"query_id": query_id, "batch_no": -1})
        if bookmark["query_id"] != query_id:
            raise RuntimeError(
                f"The checkpoint of {name} is not the one that filled {lake.root}."
            )
        if batch_id > bookmark["batch_no"]:
            draft.bookmarks[name] = {"query_id": query_id, "batch_no": batch_id}
            compact_small_folders(draft)
            with scratch_scope():
                apply_batch(batch_df, draft)
        elif aggregated:
            # Spark saves an aggregation's state only when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update" if aggregated else "append")
        .option("checkpointLocation", f"{lake.location(CHECKPOINTS)}/{name}")
        .trigger(**trigger)
        .start()
    )


def read_matching_partitions(
    draft: Draft, table: str, df: DataFrame, partition_by: str
) -> DataFrame:
    """Read only the table partitions, one per calendar period, whose values appear in ``df``."""
    partitions = {row[0] for row in df.select(partition_by).distinct().collect()}
    return draft.read(table, partitions)


def append_new_rows(
    draft: Draft, table: str, df: DataFrame, keys: Sequence[str], partition_by: str
) -> DataFrame:
    """Append and return the rows whose keys are not yet in the table. ``df`` must be unique by key.

    Rows are deduplicated against the table itself, so keys never expire and executors hold no
    state. Duplicates must fall into the same partition. The first key should be an id: files are
    sorted and rows are prefiltered by it, so the other key columns are read only for existing ids.
    """
    if table not in draft.tables:
        return draft.append({table: df}, partition_by, sort_by=keys[0])[table]
    df = materialize(df)

    def find_existing_keys(source_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        target_df = read_matching_partitions(draft, table, source_df, partition_by)
        target_df = filter_by_key_ranges(target_df, source_df, keys[0]).select(*columns)
        source_keys_df = source_df.select(*columns).distinct()
        matched_df = spread_join(
            target_df, source_keys_df, columns, "left_semi", null_safe=True
        )
        return materialize_with_stats(matched_df.distinct())

    existing_keys_df = find_existing_keys(df, keys[:1])
    if len(keys) > 1:
        candidates_df = materialize(
            spread_join(df, existing_keys_df, keys[:1], "left_semi", null_safe=True)
        )
        existing_keys_df = find_existing_keys(candidates_df, keys)
    new_df = spread_join(df, existing_keys_df, keys, "left_anti", null_safe=True)
    return draft.append({table: new_df}, partition_by, sort_by=keys[0])[table]
