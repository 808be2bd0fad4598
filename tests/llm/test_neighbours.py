import math
from dataclasses import replace

import numpy as np
import pytest

from rowgate.llm.binary_codes import Coder, MultiIndex
from rowgate.llm.neighbours import build_index, nearest_neighbours
from rowgate.llm.queries import similar_embeddings
from tests.llm.support import with_clashes
from tests.support import assert_same_rows, read_rows, tuples


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        2
    )


def brute_force_neighbours(vectors, query_ids, k=5):
    unit_vectors = {
        n: np.divide(vector, math.hypot(*vector)) for n, vector in vectors.items()
    }
    for query in query_ids:
        scored = sorted(
            (-math.fsum(unit_vectors[query] * u), n)
            for n, u in unit_vectors.items()
            if n != query
        )
        yield from (
            (query, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        )


def recall(retrieved, exact):
    exact = {(query, n) for query, _, n, _ in exact}
    return len(exact & {(query, n) for query, _, n, _ in retrieved}) / len(exact)


def generate_clustered_vectors(count, dimensions):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, dimensions))
    return centres[np.arange(count) % 40] + 0.3 * rng.standard_normal(
        (count, dimensions)
    )


@pytest.mark.parametrize(("words", "count"), [(1, 3000), (1, 7), (3, 500), (2, 0)])
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(words, count):
    rng, bits = np.random.default_rng(0), 64 * words
    code = rng.integers(0, 1 << 64, words, np.uint64)
    flip_mask = rng.random((count, bits)) < rng.random((count, 1))
    codes = code ^ np.packbits(flip_mask, axis=1).view(np.uint64)
    for radius in range(bits + 2):
        expected = np.flatnonzero(flip_mask.sum(axis=1) <= radius)
        assert np.array_equal(MultiIndex(codes, radius).within_radius(code), expected)


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    vectors = generate_clustered_vectors(2000, 96)
    coder = Coder.fit(vectors, 64)
    projected = (vectors - coder.mean) @ coder.projection
    randomly_rotated = (
        projected @ np.linalg.qr(np.random.default_rng(1).standard_normal((64, 64)))[0]
    )
    assert np.allclose(coder.projection.T @ coder.projection, np.eye(64))
    assert np.abs(projected).mean() > 1.05 * np.abs(randomly_rotated).mean()


def test_clustered_vectors_use_small_radius_and_results_are_independent_of_tiling(
    spark,
):
    vectors = dict(enumerate(generate_clustered_vectors(1200, 96).tolist()))
    vectors |= {n: vectors[0] for n in range(0, 1200, 3)}
    df = embeddings(spark, list(vectors.items()))
    index = build_index(df, sample_rows=400)
    queries = df.filter("vec_id % 20 = 0")
    assert (index.size, index.rows.count()) == (1200, 1200)
    assert index.radius < index.coder.bits / 4
    actual = tuples(nearest_neighbours(index, queries))
    assert recall(actual, brute_force_neighbours(vectors, range(0, 1200, 20))) >= 0.95
    assert [n for _, _, n, _ in actual[:5]] == [3, 6, 9, 12, 15]
    assert (
        tuples(nearest_neighbours(replace(index, task_numbers=3000), queries)) == actual
    )
    assert nearest_neighbours(replace(index, radius=0), queries).count() == len(actual)


def test_ignores_invalid_rows_and_returns_all_valid_neighbours(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [2.0, 0.0], 3: [1e300, 1e300], 4: [-1e-300, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_clashes(embeddings(spark, rows + list(enumerate(invalid_vectors, 10))))
    actual = nearest_neighbours(build_index(df), df)
    assert_same_rows(actual, brute_force_neighbours(valid_vectors, valid_vectors))


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_fewer_than_two_rows_have_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert nearest_neighbours(build_index(df), df).isEmpty()


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(large_dir, "embeddings")
    }
    query_ids = sorted(n for n in vectors if n % 50 == 0)
    actual = similar_embeddings(spark, large_dir).collect()
    assert [row[:2] for row in actual] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    exact = list(brute_force_neighbours(vectors, query_ids, len(vectors)))
    assert recall(actual, [row for row in exact if row[1] <= 5]) >= 0.9
    cosines = {(query, n): score for query, _, n, score in exact}
    assert all(
        abs(row.score - cosines[row.query_id, row.vec_id]) < 1e-14 for row in actual
    )
