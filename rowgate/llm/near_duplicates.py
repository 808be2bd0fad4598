"""Cluster exact and near duplicates using Order MinHash, verified by sequence alignment.

Texts with a matching sketch share a *bucket*. A bucket may hold a third of the corpus, so its pairs
are never enumerated. Instead, tasks process bounded-size *tiles* and emit only the edges that merge
groups:

1. Deduplicate identical texts.
2. Route each text to the smallest node id it shares a bucket with. This co-locates a cluster of
   duplicates in one tile (or overlapping tiles if large) and finds nearly all edges at linear cost.
3. Treat a bucket as unresolved if it still spans multiple groups and tiles. Prune texts that share
   too few shingles with other groups, such as texts that only quote the same passage.
4. Pool unresolved buckets that have the same largest group. Compare the texts outside that group
   against the whole pool, tile by tile, so that no pair with a matching sketch is missed.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from rowgate.llm.order_minhash import OrderMinHash
from rowgate.llm.own_shingles import find_link_candidates
from rowgate.llm.text import sanitize_text
from rowgate.operators.components import find_connected_components
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.sources.scratch import materialize, materialize_only

TILE_SHINGLES = 250_000

# Added to each text's shingle count so that tiles are bounded in rows as well as bytes.
_ROW_OVERHEAD_SHINGLES = 2_000


def assign_duplicate_classes(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add the ``class_id`` (minimum id) and ``class_size`` of each row's duplicate class.

    A class is a connected component of near duplicates as defined by ``method``; ``tile_shingles``
    only controls task size. Case and punctuation are ignored, but a text without words only matches
    identical texts, and null is treated as empty. All rows and their other columns are preserved,
    and repeated rows each count toward the size. Ids are only labels, so they may repeat or be null.
    """
    compute_classes = partial(_compute_classes, docs, key, text, method, tile_shingles)
    classes = materialize_only(docs.sparkSession, compute_classes)
    rows = spread_join(_wrap_rows(docs, key, text), classes, ["digest"], "inner")
    class_cols = ["class_id", "class_size"]
    input_cols = [
        col("row")[name].alias(name) for name in docs.drop(*class_cols).columns
    ]
    return rows.select(*input_cols, *class_cols)


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = OrderMinHash(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one unmodified row per duplicate class, by smallest id (nulls last)."""
    compute_classes = partial(_compute_classes, docs, key, text, method, tile_shingles)
    representatives = materialize_only(docs.sparkSession, compute_classes).filter(
        "is_kept"
    )
    return (
        _wrap_rows(docs, key, text)
        .groupBy("digest")
        .agg(min_by("row", struct(isnull("id"), "id")).alias("row"))
        .join(representatives, "digest", "left_semi")
        .select("row.*")
    )


def _wrap_rows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Wrap each row in a struct to avoid name collisions with intermediate columns."""
    return docs.select(
        struct("*").alias("row"),
        col(key).alias("id"),
        sanitize_text(text).alias("text"),
    ).withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))


def _compute_classes(
    docs: DataFrame, key: str, text: str, method: OrderMinHash, tile_shingles: int
) -> DataFrame:
    """Return ``class_id``, ``class_size`` and ``is_kept`` for each distinct text digest."""
    rows = _wrap_rows(docs, key, text).drop("row")
    texts = materialize(_get_distinct_texts(rows, method))
    members = materialize(_find_shared_buckets(texts))
    candidates = materialize(_fetch_candidates(rows, texts, members, tile_shingles))

    def find_edges(tiles: DataFrame, tile_cols: Sequence[str]) -> DataFrame:
        # This stage is CPU-heavy for its data size, so AQE must not coalesce the partitions.
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        partitioned = tiles.select(
            *tile_cols, "group", "keys", "text"
        ).repartitionByRange(num_partitions, *tile_cols)
        edges = partitioned.groupBy(*tile_cols).applyInArrow(
            lambda tile: method.links(tile), "a long, b long"
        )
        return materialize(edges.hint("rebalance"))

    def assign_groups(edges: DataFrame) -> DataFrame:
        tile_key = xxhash64("home", col("tiles")[0]).alias("place")
        components = find_connected_components(
            candidates.select("node", tile_key), "node", edges
        )
        return materialize(
            components.select("node", "place", col("group_id").alias("group"))
        )

    initial_tiles = candidates.withColumns(
        {"group": col("node"), "tile": explode("tiles")}
    )
    edges = find_edges(initial_tiles, ["home", "tile"])
    groups = assign_groups(edges)
    unresolved = _filter_unresolved_buckets(members.join(groups, "node"))
    if not unresolved.isEmpty():
        unresolved_texts = candidates.join(
            unresolved.select("node", "group").distinct(), "node"
        )
        remaining = materialize(
            unresolved.join(find_link_candidates(unresolved_texts, method), "node")
        )
        tiles = _build_tile_grid(remaining, tile_shingles).join(candidates, "node")
        new_edges = find_edges(tiles, ["pool", "down", "across"])
        if not new_edges.isEmpty():
            groups = assign_groups(edges.union(new_edges))
    return _assign_class_ids(texts, groups)


def _get_distinct_texts(rows: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``node``, minimum ``id``, ``copies``, ``size`` and ``keys`` per distinct text."""

    @arrow_udf("size long, keys array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sketches = [
            (len(shingles), method.sketch(shingles))
            for shingles in method.shingles(texts)
        ]
        return pa.array(
            sketches, pa.struct({"size": pa.int64(), "keys": pa.list_(pa.int64())})
        )

    return (
        rows.select("id", "digest", compute_sketches("text").alias("sketch"))
        .groupBy("digest", "sketch.size", "sketch.keys")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _find_shared_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of multi-text buckets, with each bucket's minimum node as ``leader``."""
    members = texts.select("node", explode("keys").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("texts"))
        .filter(col("texts") > 1)
        .drop("texts")
    )
    return spread_join(members, materialize(shared_buckets), ["bucket"], "inner")


def _fetch_candidates(
    rows: DataFrame, texts: DataFrame, members: DataFrame, tile_shingles: int
) -> DataFrame:
    """Fetch the texts that share a bucket, assigning each a ``home`` and up to two ``tiles``."""
    home_nodes = members.groupBy("node").agg(F.min("leader").alias("home"))
    candidates = materialize(texts.join(home_nodes, "node"))
    # Double the tile count when a home exceeds one tile, since each text is assigned twice.
    min_tiles = _tile_count(_row_weight(), tile_shingles)
    tile_counts = candidates.groupBy("home").agg(
        when(min_tiles > 1, 2 * min_tiles).otherwise(1).alias("tiles")
    )
    candidate_texts = spread_join(
        rows, candidates, ["digest", "id"], "inner", null_safe=True
    )
    tiles = array_distinct(array(_assign_tile("tiles", 0), _assign_tile("tiles", 1)))
    assignments = spread_join(
        candidates.select("node", "home"),
        materialize_with_stats(tile_counts),
        ["home"],
        "inner",
    )
    return (
        candidate_texts.select("node", "size", "keys", "text")
        .distinct()
        .join(assignments.withColumn("tiles", tiles), "node")
    )


def _is_unresolved_bucket() -> Column:
    """Check whether a bucket may contain a pair that is neither connected nor compared yet."""
    has_multiple = [F.min(column) != F.max(column) for column in ("group", "place")]
    return (has_multiple[0] & has_multiple[1]).alias("is_open")


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    buckets = members.groupBy("bucket").agg(_is_unresolved_bucket()).filter("is_open")
    return materialize(
        spread_join(members, materialize_with_stats(buckets), ["bucket"], "left_semi")
    )


def _build_tile_grid(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build a grid of comparison tiles for each pool of unresolved buckets.

    All members are split along ``across``, and those outside the largest group along ``down``.
    """
    largest_groups = (
        members.groupBy("bucket", "group")
        .agg(F.sum(_row_weight()).alias("weight"))
        .groupBy("bucket")
        .agg(max_by("group", struct("weight", "group")).alias("pool"))
        .join(
            members.groupBy("bucket").agg(_is_unresolved_bucket()).filter("is_open"),
            "bucket",
            "left_semi",
        )
    )
    members = materialize(
        spread_join(
            members, materialize_with_stats(largest_groups), ["bucket"], "inner"
        )
        .select("pool", "node", "group", "size")
        .distinct()
    )
    is_other_group = col("group") != col("pool")
    grid_sizes = members.groupBy("pool").agg(
        _tile_count(when(is_other_group, _row_weight()), tile_shingles).alias("height"),
        _tile_count(_row_weight(), tile_shingles).alias("width"),
    )
    members = spread_join(
        members, materialize_with_stats(grid_sizes), ["pool"], "inner"
    )

    def explode_range(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    grid_columns = members.withColumns(
        {"down": explode_range("height"), "across": _assign_tile("width", 0)}
    )
    other_members = members.filter(is_other_group)
    grid_rows = other_members.withColumns(
        {"down": _assign_tile("height", 1), "across": explode_range("width")}
    )
    return (
        grid_columns.union(grid_rows)
        .select("pool", "down", "across", "node", "group")
        .distinct()
    )


def _assign_class_ids(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Label each class with its minimum id and flag one text with that id as its representative."""
    grouped_texts = texts.join(groups, "node").select("group", "digest", "id", "copies")
    classes = grouped_texts.groupBy("group").agg(
        F.min("id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        min_by("digest", struct(isnull("id"), "id", "digest")).alias("kept"),
    )
    labelled = spread_join(
        grouped_texts, materialize_with_stats(classes), ["group"], "inner"
    ).select(
        "digest",
        "class_id",
        "class_size",
        (col("digest") == col("kept")).alias("is_kept"),
    )
    singletons = texts.join(groups, "node", "left_anti").select(
        "digest", "id", "copies", lit(True)
    )
    return labelled.union(singletons)


def _row_weight() -> Column:
    return col("size") + _ROW_OVERHEAD_SHINGLES


def _tile_count(weight: Column, tile_shingles: int) -> Column:
    return ceil(F.sum(weight) / tile_shingles)


def _assign_tile(count_col: str, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), "node"), col(count_col))
