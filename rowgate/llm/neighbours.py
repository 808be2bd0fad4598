"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Each vector is encoded as a learned binary code. Vectors are hash-partitioned by id into shards and
queries into blocks, both of bounded size, so duplicate vectors do not cause skew. Each task indexes
one shard, retrieves all codes within the Hamming radius of each query in one block, and reranks
those candidates by exact cosine similarity.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from rowgate.llm.binary_codes import Coder, MultiIndex, hamming
from rowgate.sources.scratch import materialize

_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "hamming": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """Indexed ``rows`` (``id``, ``vector``, ``code``), with their count and search parameters.

    ``recall`` is the fraction of true neighbours within ``radius``, measured during calibration.
    Each task holds about ``task_numbers`` indexed vector components and as many query components.
    """

    rows: DataFrame
    size: int
    coder: Coder
    radius: int = 0
    recall: float = 1.0
    task_numbers: int = 1 << 22


def build_index(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    k: int = 5,
    recall: float = 0.98,
    bits: int = 256,
    sample_rows: int = 8192,
    calibration_queries: int = 200,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid vectors and choose the smallest radius that achieves ``recall`` at ``k``.

    Codes of ``bits`` bits are trained on at most ``sample_rows`` vectors. The radius is calibrated
    by a brute-force search of all rows for up to ``calibration_queries`` held-out vectors.

    A row is skipped if its id or vector is null, or if its vector is zero, has a null or non-finite
    component, or does not have the most common dimension. Rows are deduplicated by id, keeping the
    vector that sorts first. Other columns are not read.
    """
    valid_vectors = materialize(_get_valid_vectors(vectors, key, vector))
    dim_counts = valid_vectors.groupBy(F.size("vector").alias("length")).count()
    dim, size = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    sample_key = pmod(xxhash64(lit(seed), "id"), lit(max(size, 1)))
    sample_size = calibration_queries + sample_rows
    sample = materialize(
        valid_vectors.filter(
            (F.size("vector") == dim) & (sample_key < 2 * sample_size + 64)
        )
        .orderBy(sample_key, "id")
        .limit(sample_size)
    )
    # The codes fit their training vectors best, so calibrating on those underestimates the radius.
    sample = sample.orderBy(sample_key, "id")
    holdout_size = min(calibration_queries, size // 2)
    training_set = sample.offset(holdout_size).limit(sample_rows).toArrow()
    unit_vectors = np.unique(
        _to_unit_vectors(training_set["vector"].combine_chunks(), dim), axis=0
    )
    coder = Coder.fit(unit_vectors if size else np.ones((1, 1)), bits, seed)
    index = VectorIndex(
        materialize(_add_binary_codes(valid_vectors, coder)), size, coder
    )

    holdout = materialize(_add_binary_codes(sample.limit(holdout_size), coder))
    distances = (
        _search(index, holdout, k, None)
        .select("hamming")
        .toArrow()["hamming"]
        .to_numpy()
    )
    if not len(distances):
        return index
    radius = int(np.quantile(distances, recall, method="higher"))
    return replace(index, radius=radius, recall=float(np.mean(distances <= radius)))


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    ``score`` is the cosine similarity of the original vectors in double precision. Ties go to the
    smaller id, and a query never matches the row with its own id. Queries with fewer than ``k``
    matches are retried with a larger radius, so fewer are returned only if the index is exhausted.
    Queries are validated in the same way as indexed rows.
    """
    pending = materialize(
        _add_binary_codes(_get_valid_vectors(queries, key, vector), index.coder)
    )
    radius, step, results = index.radius, 2, None
    while True:
        matches = materialize(_search(index, pending, k, radius).drop("hamming"))
        completed = matches.filter(col("rank") == k).select("query_id")
        pending = materialize(pending.join(completed.toDF("id"), "id", "left_anti"))
        is_last = radius >= index.coder.bits or pending.isEmpty()
        if not is_last:
            matches = matches.join(completed, "query_id", "left_semi")
        results = matches if results is None else results.union(matches)
        if is_last:
            return results.orderBy("query_id", "rank")
        radius, step = radius + step, step * 4


def _get_valid_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    rows = vectors.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("vector", lambda component: component != 0)
    valid_rows = rows.filter(col("id").isNotNull() & is_finite & is_nonzero)
    return valid_rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _add_binary_codes(rows: DataFrame, coder: Coder) -> DataFrame:
    dim = len(coder.mean)

    @arrow_udf("binary")
    def binary_code(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [code.tobytes() for code in coder.encode(_to_unit_vectors(vectors, dim))]
        )

    return rows.filter(F.size("vector") == dim).withColumn(
        "code", binary_code("vector")
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, radius: int | None
) -> DataFrame:
    """Return each query's top ``k`` rows within ``radius``, searching all rows if it is None."""
    coder, dim = index.coder, len(index.coder.mean)
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(queries.count() * dim / index.task_numbers), 1)
    num_shards = max(
        math.ceil(index.size * dim / index.task_numbers),
        math.ceil(num_cores / num_blocks),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        ids, codes, unit_vectors = _to_arrays(shard.sort_by("id"), coder)
        multi_index = None if radius is None else MultiIndex(codes, radius)
        matches = []
        for query_id, query_code, query_vector in zip(*_to_arrays(block, coder)):
            rows = (
                multi_index.within_radius(query_code)
                if multi_index
                else np.arange(len(ids))
            )
            rows = rows[ids[rows] != query_id]
            # Unlike matmul, einsum scores identical vectors equally regardless of row position.
            scores = np.einsum("ij,j->i", unit_vectors[rows], query_vector)
            top_k = _top_k_indices(scores, k)
            distances = hamming(codes[rows[top_k]], query_code)
            matches.append(
                (
                    np.full(len(top_k), query_id),
                    ids[rows[top_k]],
                    scores[top_k],
                    distances,
                )
            )
        columns = [np.concatenate(parts) for parts in zip(*matches)]
        return (
            pa.table(columns, schema=_MATCH_SCHEMA)
            if matches
            else _MATCH_SCHEMA.empty_table()
        )

    def partition_and_replicate(
        rows: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        return (
            rows.withColumn(hash_col, pmod(F.hash("id"), lit(num_buckets)))
            .withColumn(replica_col, explode(sequence(lit(0), lit(num_replicas - 1))))
            .repartition(min(num_shards * num_blocks, 16 * num_cores), "block", "shard")
            .groupBy("block", "shard")
        )

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        partition_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            partition_and_replicate(
                index.rows, "shard", num_shards, "block", num_blocks
            )
        )
        .applyInArrow(
            search_shard, "query_id long, vec_id long, score double, hamming int"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "hamming")
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -math.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _to_arrays(
    rows: pa.Table, coder: Coder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    unit_vectors = _to_unit_vectors(rows["vector"].combine_chunks(), len(coder.mean))
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64)
    return rows["id"].to_numpy(), codes.reshape(-1, coder.bits // 64), unit_vectors


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
