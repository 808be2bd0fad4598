import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowgate.llm import own_shingles
from rowgate.llm.alignment import banded_edit_distance, is_within_edit_distance
from rowgate.llm.near_duplicates import drop_near_duplicates, assign_duplicate_classes
from rowgate.llm.order_minhash import OrderMinHash, with_occurrences
from rowgate.llm.queries import near_duplicate_classes
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    edit_distance,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import read_rows, tuples

SEQUENCES = st.lists(st.integers(0, 3), max_size=30)


def brute_force_clusters(texts):
    """Compare all pairs of texts that share a shingle and label each cluster by its minimum ID."""
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\W_]+", text.lower())
        shingles[doc_id] = [
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        ]
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)
    classes, shingle_counts = {n: n for n in texts}, {
        n: Counter(shingles[n]) for n in texts
    }
    groups = {tuple(sorted(ids)) for ids in inverted_index.values()}
    for a, b in sorted(
        {pair for ids in groups for pair in itertools.combinations(ids, 2)}
    ):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if (
            classes[a] == classes[b]
            or 5 * (shingle_counts[a] & shingle_counts[b]).total() < 4 * max_length
        ):
            continue
        if (
            shingles[a] == shingles[b]
            or 5 * edit_distance(shingles[a], shingles[b]) <= max_length
        ):
            low, high = sorted((classes[a], classes[b]))
            classes = {
                n: low if class_id == high else class_id
                for n, class_id in classes.items()
            }
    return classes


def signature_match_rate(a, b):
    minhash = OrderMinHash(sketches=2000)
    first, second = map(minhash.sketch, minhash.shingles(pa.array([a, b])))
    return np.mean(first == second)


@settings(max_examples=500)
@given(SEQUENCES, SEQUENCES, st.integers(0, 20), st.integers(1, 9))
def test_banded_edit_distance_matches_exact_distance_within_limit(
    a, b, limit, strip_size
):
    exact = edit_distance(a, b)
    banded = banded_edit_distance(a, b, limit, strip_size)
    assert banded == exact if exact <= limit else banded >= exact
    assert is_within_edit_distance(a, b, limit, strip_size) == (exact <= limit)


@given(SEQUENCES, SEQUENCES)
def test_occurrence_labels_turn_multisets_into_sets(a, b):
    item_hashes = np.random.default_rng(0).integers(0, 1 << 63, 4).astype(np.uint64)
    first, second = (set(with_occurrences(item_hashes[items])) for items in (a, b))
    assert (
        len(first) == len(a)
        and len(first & second) == (Counter(a) & Counter(b)).total()
    )


def test_sketches_are_sensitive_to_order_and_content():
    parts = [prose(seed, 300) for seed in range(10)]
    assert signature_match_rate(" ".join(parts), " ".join(parts[:8])) == pytest.approx(
        0.8**3, abs=0.04
    )
    assert signature_match_rate(" ".join(parts), " ".join(parts[::-1])) < 0.03
    assert signature_match_rate(f"{parts[0]} " * 2, f"{parts[0]} " * 20) < 0.01


@pytest.mark.parametrize("small_tiles", [False, True])
def test_classes_match_brute_force_for_variants_chains_and_shared_passages(
    spark, request, small_tiles
):
    rng = random.Random(0)
    original = prose("family", 100)
    passage = prose("passage", 70)
    texts = [apply_random_edits(original, n, rng.randint(1, 6)) for n in range(90)] + [
        original
    ] * 30
    texts += [f"{prose(n, rng.randint(8, 60))} {passage}" for n in range(60)]
    texts += itertools.accumulate(
        range(40), lambda t, n: apply_random_edits(t, -n, 3), initial=prose("c", 100)
    )
    texts += [prose(f"alone {n}", 50) for n in range(30)]
    rng.shuffle(texts)
    if small_tiles:
        request.getfixturevalue("no_broadcast")
    options = {"tile_shingles": 12_000} if small_tiles else {}
    actual = assign_duplicate_classes(documents(spark, texts), **options)
    expected = brute_force_clusters(dict(enumerate(texts)))
    sizes = Counter(expected.values())
    assert tuples(actual, "doc_id", "class_id", "class_size") == [
        (doc_id, class_id, sizes[class_id]) for doc_id, class_id in expected.items()
    ]


def test_link_candidates_share_enough_shingles_with_other_groups(spark, monkeypatch):
    monkeypatch.setattr(own_shingles, "_SLICE_SHINGLES", 100)
    passage = prose("passage", 84)
    group_suffix = prose("family", 30)
    suffixes = [
        (0, ""),
        (1, prose(1, 20)),
        (2, prose(2, 21)),
        (3, group_suffix),
        (3, group_suffix),
    ]
    texts = [(group, f"{passage} {suffix}") for group, suffix in suffixes]
    rows = [
        (n, group, len(text.split()) - 4, text) for n, (group, text) in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "node long, group long, size long, text string")
    assert tuples(own_shingles.find_link_candidates(df, OrderMinHash())) == [
        (0, 80),
        (1, 100),
    ]


def test_similarity_threshold_is_inclusive_and_applies_to_full_text(spark):
    words = prose(1, 104).split()
    long_text = prose(2, 60_000)
    other_words = prose(3, 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]).upper(),
        " ".join(other_words),
        " ".join(other_words[:83]),
    ]
    texts += [" ".join(words[52:] + words[:52])]
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 900),
        long_text + prose(4, 20_000),
    ]
    actual = tuples(
        assign_duplicate_classes(documents(spark, texts)), "doc_id", "class_id"
    )
    assert [class_id for _, class_id in actual] == [0, 0, 2, 3, 4, 5, 5, 7]


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    rows = [*make_edge_case_rows(), (None, "A!"), (None, "No id, at all."), (60, "!?")]
    docs = with_clashes(documents(spark, rows))
    classes = assign_duplicate_classes(docs)
    deduplicated = drop_near_duplicates(docs)
    assert classes.count() == len(rows)
    assert tuples(classes.filter("class_size > 1"), "class_id", "doc_id") == [
        *[(None, None)] * 2,
        *[(0, 0), (0, 1), (5, None), (5, 5)],
        *[(50, 50)] * 2,
    ]
    assert deduplicated.columns == docs.columns
    assert [n for (n,) in tuples(deduplicated, "doc_id")] == [
        None,
        0,
        *range(2, 11),
        50,
        50,
        60,
    ]
    assert_extra_columns_preserved(classes, "class_id")
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_classes(spark):
    assert assign_duplicate_classes(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    actual = dict(
        tuples(near_duplicate_classes(spark, medium_dir), "doc_id", "class_id")
    )
    assert actual == brute_force_clusters(texts)
    assert len(set(actual.values())) < len(set(texts.values()))
