"""Mixes sources according to target weights, sampling in blocks with a fixed word count.

Sainte-Lague apportionment allocates a whole number of blocks to each source and then distributes
them across its shards. Shards are seeded groups of a few thousand documents that split a large
source into many small tasks. Each shard sorts its documents in a seeded order and divides them into
blocks. It fills its quota with as many full passes as fit, then takes the remainder from the first
blocks.

Planning shuffles only counts and produces one row per shard, so the texts are not shuffled as long
as that table is small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rowgate.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from rowgate.operators.joins import materialize_with_stats, spread_join
from rowgate.operators.ordered import running_total
from rowgate.sources.scratch import materialize, materialize_only

Weights = DataFrame | Mapping[str | None, float]

_IDENTITY_COLUMNS = ("source", "id", "draw")
_SHARD_KEYS = ["source", "shard"]
_PLAN_COLUMNS = ("size", "source_size", "target", "taken")
# To limit rounding error, blocks shrink until the smallest target spans this many of them.
_BLOCKS_PER_TARGET = 200


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    The output has ``share`` times the corpus word count, and each document appears at most
    ``max_passes`` times.
    """

    share: float = 1.0
    max_passes: int = 3
    max_block_words: int = 2048
    shard_documents: int = 2048
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        docs.select(col(source).alias("source"))
        .distinct()
        .orderBy(asc_nulls_last("source"))
        .withColumns(
            {"place": monotonically_increasing_id(), "part": spark_partition_id()}
        )
    )
    ranked = running_total(sources, [], "place", col("part"), lit(1))
    weight_idx = ((col("running_total") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add the ``size``, ``source_size``, ``target`` and ``taken`` word counts to each row.

    ``weights`` is a mapping from source to weight, or a DataFrame with ``source`` and ``weight``
    columns. Null is treated as a separate source, and sources without a positive weight are not
    sampled. Each target is capped at ``max_passes`` times the source size, and the excess is
    redistributed to the other sources by weight.

    ``taken`` is the number of words sampled from the row, including repeats. It is a multiple of
    ``size``, except for the one document per shard in which the last block ends. Rows with the same
    ID, source and text split their allocation equally, with rounding. Null texts have size 0, and
    IDs may be null. All rows and all other columns are preserved. The result is deterministic for a
    given seed, regardless of row order or partitioning.
    """
    rows = _add_random_draw(docs, config, key, text, source)
    allocations = materialize_only(
        docs.sparkSession,
        lambda: _allocate_words(rows, weights, config).select(
            *_IDENTITY_COLUMNS, *_PLAN_COLUMNS
        ),
    )
    input_columns = [
        col("row")[name].alias(name) for name in docs.drop(*_PLAN_COLUMNS).columns
    ]
    return spread_join(
        rows, allocations, _IDENTITY_COLUMNS, "inner", null_safe=True
    ).select(*input_columns, *_PLAN_COLUMNS)


def mix_documents(
    docs: DataFrame,
    weights: Weights,
    config: MixConfig = MixConfig(),
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Return each row, unchanged, as many times as ``plan_mix`` samples it.

    Texts are never truncated: a document that extends past the last block is included if at least
    half of it is sampled. Documents with no words are never sampled.
    """
    rows = _add_random_draw(docs, config, key, text, source)
    needs_extra_copy = F.round(try_divide("taken", "size")) > col("passes")
    last_draw = F.max(when(needs_extra_copy, col("draw"))).alias("last_draw")
    shard_plan = materialize_only(
        docs.sparkSession,
        lambda: _allocate_words(rows, weights, config)
        .groupBy(*_SHARD_KEYS, "shards", "passes")
        .agg(last_draw),
    )
    shard_counts = materialize_with_stats(
        shard_plan.select("source", "shards").distinct()
    )
    non_empty_rows = _assign_shards(
        rows.filter(col("text").rlike(r"\S")), shard_counts
    ).drop("shards")
    num_copies = col("passes") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
    with_plan = spread_join(non_empty_rows, shard_plan, _SHARD_KEYS, "inner")
    return with_plan.select(inline(array_repeat("row", num_copies.cast("int"))))


def _add_random_draw(
    docs: DataFrame, config: MixConfig, key: str, text: str, source: str
) -> DataFrame:
    """Add a seeded hash as ``draw``, nesting the input columns in a struct to avoid collisions."""
    return docs.select(
        struct("*").alias("row"),
        _source_key(source),
        col(key).alias("id"),
        col(text).alias("text"),
        xxhash64(lit(config.seed), key, text).alias("draw"),
    )


def _assign_shards(rows: DataFrame, sources: DataFrame) -> DataFrame:
    with_shard_counts = spread_join(rows, sources, ["source"], "inner")
    return with_shard_counts.withColumn("shard", pmod("draw", "shards"))


def _allocate_words(rows: DataFrame, weights: Weights, config: MixConfig) -> DataFrame:
    """Return the identity columns, shard and sampled word count (``taken``) per distinct row."""
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = rows.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    doc_sizes = materialize(
        rows.groupBy(*_IDENTITY_COLUMNS, word_count("text").alias("size"))
        .agg(count("*").alias("repeats"))
        .withColumn("words", col("size") * col("repeats"))
    )
    source_targets = _compute_source_targets(doc_sizes, weights, config)
    sharded_docs = _assign_shards(doc_sizes, source_targets)
    quotas = materialize(_compute_shard_quotas(sharded_docs, source_targets, config))

    shard_window = Window.partitionBy(_SHARD_KEYS).orderBy("draw", "id")
    preceding_words = F.sum("words").over(shard_window) - col("words")
    partial_pass_words = greatest(least(col("rest") - preceding_words, "words"), lit(0))
    sampled_words = col("passes") * col("size") + F.round(
        partial_pass_words / col("repeats")
    ).cast("long")
    with_quotas = sharded_docs.join(quotas, _SHARD_KEYS, "left").fillna(
        0, ["passes", "rest"]
    )
    return with_quotas.withColumn("taken", sampled_words)


def _source_key(source: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col(source).cast("string").alias("name")).alias("source")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and number of ``shards``."""
    weights = (
        weights.filter(col("weight") > 0)
        .groupBy(_source_key("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        doc_sizes.groupBy("source")
        .agg(
            F.sum("words").alias("source_size"),
            ceil(count("*") / config.shard_documents).alias("shards"),
        )
        .join(weights, "source", "left")
        .fillna(0, ["weight"])
        .withColumn("cap", col("source_size") * config.max_passes)
    )
    total_target = (sources.agg(F.sum("source_size")).first()[0] or 0) * config.share
    return allocate_capped_shares(sources, total_target).select(
        "source", "source_size", "target", "shards"
    )


def _compute_shard_quotas(
    sharded_docs: DataFrame, source_targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each shard's quota as a number of full ``passes`` plus remaining words (``rest``)."""
    active_sources = source_targets.filter(col("target") > 0).select(
        "source", col("target").alias("votes")
    )
    min_target, total_target = (
        active_sources.agg(F.min("votes"), F.sum("votes")).fillna(0).first()
    )
    block_words = min(
        max(int(min_target // _BLOCKS_PER_TARGET), 1), config.max_block_words
    )
    # Materialize so that Spark does not constant-fold this join key and plan a cross join.
    with_total_blocks = materialize(
        active_sources.withColumn(
            "house", lit(round(round(total_target) / block_words))
        )
    )
    source_blocks = allocate_sainte_lague(
        with_total_blocks, ["house"], "source"
    ).select("source", col("seats").alias("house"))
    shards = sharded_docs.groupBy(_SHARD_KEYS).agg(F.sum("words").alias("votes"))
    shards = spread_join(
        shards.filter(col("votes") > 0), materialize(source_blocks), ["source"], "inner"
    )
    quota_words = least(col("seats") * block_words, col("votes") * config.max_passes)
    return allocate_sainte_lague(materialize(shards), ["source"], "shard").select(
        "source",
        "shard",
        floor(quota_words / col("votes")).alias("passes"),
        (quota_words % col("votes")).alias("rest"),
    )
