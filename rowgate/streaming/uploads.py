"""Converts object store notifications into run requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from rowgate.functions.periods import month_label
from rowgate.functions.text import parent_path
from rowgate.operators.bursts import merge_spans
from rowgate.operators.joins import spread_join
from rowgate.plans.deliveries import filter_trigger_events
from rowgate.sources.lake import Draft, Lake
from rowgate.sources.scratch import materialize
from rowgate.sources.tables import load_stream
from rowgate.streaming.batches import append_new_rows, start_batches

REQUESTS = "run_requests"
BURSTS = "upload_bursts"
EVENT_MONTH = "event_month"
BURST_GAP_SECONDS = 600


def _append_new_requests(draft: Draft, batch: DataFrame) -> DataFrame:
    requests = batch.distinct().withColumn(EVENT_MONTH, month_label("event_time"))
    return append_new_rows(draft, REQUESTS, requests, ["event_id"], EVENT_MONTH)


def start_requests_stream(
    lake: Lake, trigger_events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Store one run request per ``filter_trigger_events`` event, even if late or redelivered."""

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        _append_new_requests(draft, batch)
        draft.commit({})

    return start_batches(trigger_events, lake, REQUESTS, process_batch, every)


def start_bursts_stream(
    lake: Lake,
    trigger_events: DataFrame,
    every: str | None = None,
    gap_seconds: int = BURST_GAP_SECONDS,
) -> StreamingQuery:
    """Store run requests and sessionize them into bursts per folder.

    New requests are merged with stored bursts within ``gap_seconds``. Unlike a session window, a
    burst is never finalized, so an arbitrarily late event can extend one or merge two.
    """
    start_col = "first_event_time"
    end_col = "last_event_time"
    sum_cols = ["trigger_count", "total_bytes"]

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        spans = _append_new_requests(draft, batch).select(
            parent_path("object_key").alias("folder"),
            col("event_time").alias(start_col),
            col("event_time").alias(end_col),
            lit(1).alias("trigger_count"),
            col("object_size").alias("total_bytes"),
        )
        if BURSTS in draft.tables:
            gap = make_dt_interval(secs=lit(gap_seconds))
            time_bounds = spans.groupBy("folder").agg(
                (F.min(start_col) - gap).alias("earliest"),
                (F.max(end_col) + gap).alias("latest"),
            )
            candidate_bursts = materialize(
                spread_join(draft.read(BURSTS), time_bounds, ["folder"], "inner")
                .filter(
                    (col(end_col) >= col("earliest"))
                    & (col(start_col) <= col("latest"))
                )
                .select(*spans.columns)
            )
            draft.remove([BURSTS], candidate_bursts.select("folder", start_col))
            spans = spans.union(candidate_bursts)
        bursts = merge_spans(spans, "folder", start_col, end_col, gap_seconds, sum_cols)
        draft.append(
            {BURSTS: bursts.withColumn(EVENT_MONTH, month_label(start_col))},
            EVENT_MONTH,
        )
        draft.commit({})

    return start_batches(trigger_events, lake, BURSTS, process_batch, every)


def arrival_trigger_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the storage notifications, filtering for new sales files.

    Returns one row per event, with redeliveries deduplicated. Job outputs are written under other
    prefixes, so they never trigger a run.
    """
    lake = Lake.temporary(spark)
    events = load_stream(spark, data_dir, "storage_events")
    start_requests_stream(lake, filter_trigger_events(events)).awaitTermination()
    return lake.read(REQUESTS).drop(EVENT_MONTH)


def stream_upload_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the storage notifications, grouping uploads that a single run could process.

    Returns one row per store folder and burst. A gap of more than ten minutes ends a burst.
    """
    lake = Lake.temporary(spark)
    events = load_stream(spark, data_dir, "storage_events")
    start_bursts_stream(lake, filter_trigger_events(events)).awaitTermination()
    return lake.read(BURSTS).drop(EVENT_MONTH)
