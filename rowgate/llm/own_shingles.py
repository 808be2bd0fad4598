"""Prune texts that have too many group-exclusive shingles to match a text in another group.

Shingles are shuffled as packed arrays of (shingle, group, node) entries, partitioned by hash. Each
task first collapses a common shingle to a single entry on the map side, so a passage quoted by
every text does not become a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, zeroifnull

from rowgate.llm.order_minhash import OrderMinHash, with_occurrences
from rowgate.llm.text import iter_text_chunks, count_by_key

_COMMON_SHINGLE_MARKER = -1
# A shingle found in more texts than this is treated as common even if they all belong to one group.
# This can only retain extra candidates, never drop one.
_COMMON_SHINGLE_THRESHOLD = 64
_PORTION_BYTES = 1 << 21
_SLICE_SHINGLES = 500_000


def find_link_candidates(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the ``node`` and ``size`` of texts that share enough shingles with other groups.

    ``texts`` must also have ``group`` and ``text`` columns. A text with a near duplicate in
    another group is never filtered out.
    """
    num_slices = (texts.agg(F.sum("size")).first()[0] or 0) // _SLICE_SHINGLES + 1

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_keys = np.column_stack([batch["group"], batch["node"]])
            for chunk in iter_text_chunks(batch["text"], _PORTION_BYTES):
                shingle_sets = [
                    with_occurrences(shingles)
                    for shingles in method.shingles(pa.array(chunk))
                ]
                repeated_keys = np.repeat(
                    text_keys[: len(shingle_sets)], [*map(len, shingle_sets)], axis=0
                )
                entries = _collapse_common_shingles(
                    np.column_stack(
                        [np.concatenate(shingle_sets).view(np.int64), repeated_keys]
                    )
                )
                slice_ids, counts = count_by_key(entries[:, 0] % num_slices)
                parts = np.split(
                    entries[np.argsort(entries[:, 0] % num_slices)],
                    counts.cumsum()[:-1],
                )
                yield pa.record_batch(
                    {"slice": slice_ids, "entries": [p.tobytes() for p in parts]}
                )
                text_keys = text_keys[len(shingle_sets) :]

    def count_exclusive_shingles(parts: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            b"".join(parts["entries"].to_pylist()), np.int64
        ).reshape(-1, 3)
        return pa.table(
            list(count_by_key(_collapse_common_shingles(entries)[:, 2])),
            ["node", "own"],
        )

    exclusive_counts = (
        texts.select("node", "group", "text")
        .mapInArrow(partition_shingles, "slice long, entries binary")
        .groupBy("slice")
        .applyInArrow(count_exclusive_shingles, "node long, own long")
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
    )
    min_overlap = ceil(F.round(col("size") * method.similarity, 6))
    shingle_counts = texts.select("node", "size").join(exclusive_counts, "node", "left")
    return shingle_counts.filter(col("size") - zeroifnull("own") >= min_overlap).drop(
        "own"
    )


def _collapse_common_shingles(entries: np.ndarray) -> np.ndarray:
    """Collapse each common shingle to a single entry with a sentinel group and node."""
    entries = entries[np.argsort(entries[:, 0])]
    _, counts = count_by_key(entries[:, 0])
    starts = np.cumsum(counts) - counts
    groups = entries[:, 1]
    spans_groups = np.minimum.reduceat(groups, starts) != np.maximum.reduceat(
        groups, starts
    )
    is_common = spans_groups | (counts > _COMMON_SHINGLE_THRESHOLD)
    entries[starts[is_common], 1:] = _COMMON_SHINGLE_MARKER
    keep_mask = ~np.repeat(is_common, counts)
    keep_mask[starts] = True
    return entries[keep_mask]
