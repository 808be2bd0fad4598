"""Skew-aware joins and join prefilters."""

import math
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    make_dt_interval,
    map_from_arrays,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rowgate.functions.periods import time_bucket
from rowgate.sources.scratch import materialize

_SALT = "_salt"
_SAMPLE_FRACTION = 0.01
# Keys beyond this rank each hold under 0.1% of the rows and are left to adaptive query execution.
_HOT_KEY_RANKS = 1000
_SALTS_PER_PARTITION = 4
_KEY_RANGES = 32
# Bloom filter sizing: one 64-bit word for every two keys, capped at 8 MiB.
_KEYS_PER_WORD = 2
_MAX_WORDS = 2**20
_BITS_PER_KEY = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``.

    Where the session does not reveal its estimates the answer is no, and Spark picks the join.
    """
    try:
        limit = (
            df.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
        return (
            int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            <= limit
        )
    except (AttributeError, Py4JError):
        return False


def materialize_with_stats(summary: DataFrame) -> DataFrame:
    """Materialize a large table's aggregate so join planning uses its size, not its input's."""
    return summary if fits_broadcast(summary) else materialize(summary)


def prune_lookup_table(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune a large lookup table to the keys in ``keys_df`` with a broadcast semi join.

    Spark cannot broadcast the left side of a left join, so a small batch would otherwise shuffle
    the whole table. Pruning applies only if ``keys_df`` can be broadcast and the table's keys
    cannot; otherwise the table is returned unchanged.
    """
    keys_df = keys_df.select(*keys)
    if fits_broadcast(table.select(*keys)) or not fits_broadcast(keys_df):
        return table
    return table.join(broadcast(keys_df.distinct()), list(keys), "left_semi")


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into possible matches for ``keys_df`` and non-matches, without shuffling it.

    Only the first part needs to be joined. It contains every match, including null keys, plus the
    Bloom filter's false positives. The filter size is capped, so the false positive rate rises with
    tens of millions of keys. ``keys_df`` is read several times, so materialize or cache it.
    """
    if table.select(*keys).dtypes != keys_df.select(*keys).dtypes:
        # Equal values of different types hash differently.
        return table, table.limit(0)
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_WORDS))
    bit_offsets = (
        shiftrightunsigned(key_hash, 58 - 6 * n) % 64 for n in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    words = materialize(
        keys_df.groupBy(word_index.alias("_slot")).agg(bit_or(mask).alias("_word"))
    )
    probed = table.join(broadcast(words), word_index == col("_slot"), "left")
    may_match = zeroifnull("_word").bitwiseAND(mask) == mask
    return probed.filter(may_match).drop(*words.columns), probed.filter(
        ~may_match
    ).drop(*words.columns)


def prefilter_for_join(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a Bloom filter before an inner or semi join to avoid shuffling unmatched rows."""
    if fits_broadcast(keys_df) or fits_broadcast(table):
        return table
    return split_by_bloom_filter(table, keys_df, keys)[0]


def filter_by_key_ranges(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep a superset of the rows matching ``keys_df``, using range predicates for data skipping.

    Integer keys are covered by several ranges, so a few old ids among many new ones do not force
    a scan of every file between them.
    """
    column = col(key)
    bounds = F.min(column), F.max(column)
    low, high, null_count = keys_df.agg(*bounds, count_if(column.isNull())).first()
    ranges = [] if low is None else [(low, high)]
    if isinstance(low, int):
        bucket_width = (high - low) / _KEY_RANGES + 1
        buckets = (
            keys_df.dropna(subset=[key])
            .groupBy(floor(column / bucket_width))
            .agg(*bounds)
        )
        ranges = [bucket[1:] for bucket in buckets.collect()]
    predicate = column.isNull() if null_count else lit(False)
    for first, last in ranges:
        predicate |= column.between(first, last)
    return table.filter(predicate)


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a potentially skewed table to one with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result has the left
    columns in order, then the non-key right columns. The right side is broadcast if small enough.
    Otherwise the left side's hot keys are salted, which costs an extra scan of its join keys.
    When chaining joins, pass the first table in the chain as ``skewed_like``. Hot keys are then
    sampled from that table, which avoids recomputing the earlier joins.
    """
    if fits_broadcast(right):
        right = broadcast(right)
    elif not fits_broadcast(left):
        left, right = _salt_hot_keys(left, right, keys, skewed_like)
    aliases = {key: f"_right_{key}" for key in [*keys, _SALT] if key in right.columns}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        _SALT, *aliases.values()
    )


def as_of_join(
    left: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of: str,
    valid_from: str,
) -> DataFrame:
    """Join each left row to its key's latest version with ``valid_from`` at or before ``as_of``.

    ``versions`` must be unique by key and ``valid_from``. Unmatched rows get nulls. Both sides are
    unioned and versions are forward-filled over a window, which avoids pairing a row with every
    version. Hot keys get one window partition per salt.
    """
    value_cols = [column for column in versions.columns if column not in keys]
    versions = versions.dropna(subset=[*keys, valid_from]).select(
        *keys, col(valid_from).alias(as_of), struct(*value_cols).alias("_version")
    )
    salted_left, versions = _salt_hot_keys(left, versions, keys)
    window = (
        Window.partitionBy(*versions.drop(as_of, "_version").columns)
        .orderBy(asc_nulls_first(as_of), isnull("_version"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        salted_left.unionByName(versions, allowMissingColumns=True)
        .withColumn("_current", F.last("_version", ignorenulls=True).over(window))
        .filter(isnull("_version"))
        .select(*left.columns, "_current.*")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    span: timedelta,
) -> DataFrame:
    """Join on ``keys`` where ``left[start] <= right[end] <= left[start] + span``.

    The join key includes a time bucket, so a left row is only compared with rows in its own bucket
    and the next.
    """
    bucket_seconds = math.ceil(span.total_seconds())
    bucket = time_bucket(col(start), bucket_seconds)
    pairs = spread_join(
        left.withColumn("_slot", explode(array(bucket, bucket + 1))),
        right.withColumn("_slot", time_bucket(col(end), bucket_seconds)),
        [*keys, "_slot"],
        "inner",
    )
    upper_bound = col(start) + make_dt_interval(secs=lit(span.total_seconds()))
    return pairs.filter(col(end).between(col(start), upper_bound)).drop("_slot")


def _salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt the left side's hot keys and replicate the matching right rows for each salt.

    The salt is derived from the input partition id. This spreads even identical rows and, unlike
    a random salt, is deterministic across task retries.
    """
    key_types = left.schema.toNullable()
    key_hash = xxhash64(*(col(key).try_cast(key_types[key].dataType) for key in keys))
    salt_counts = _estimate_salt_counts(
        left if skewed_like is None else skewed_like, key_hash
    )
    if not salt_counts:
        return left, right
    lookup = map_from_arrays(lit(list(salt_counts)), lit(list(salt_counts.values())))
    num_salts = when(key_hash.isin(*salt_counts), lookup[key_hash]).otherwise(1)
    return (
        left.withColumn(_SALT, pmod(spark_partition_id(), num_salts)),
        right.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1))),
    )


def _estimate_salt_counts(df: DataFrame, key_hash: Column) -> dict[int, int]:
    """Estimate each hot key's salt count from a sample. This affects performance, not results."""
    counts = (
        df.select(key_hash.alias("key"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
        .orderBy(desc("count"))
    )
    rows_by_key = dict(counts.take(_HOT_KEY_RANKS + 1))
    total_rows = rows_by_key.pop(None, 0)
    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key: math.ceil(total_salts * rows / total_rows)
        for key, rows in rows_by_key.items()
    }
    return {key: count for key, count in salt_counts.items() if count > 1}
