"""Toxicity classifier tests, using made-up words in place of real insults."""

import math
import random

import numpy as np
import pytest

from rowgate.llm import toxicity
from rowgate.llm.queries import toxicity_scores
from rowgate.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from rowgate.sources.tables import load
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    make_edge_case_rows,
    with_clashes,
)
from tests.support import get_query_plan, tuples

VOCABULARY = generate_words(0, 500)


def generate_text_with_phrase(seed, phrase="", prefix_length=40):
    """Surround a phrase with random neutral words, replacing each "?" in it with a neutral word."""
    rng = random.Random(seed)
    words = [*"?" * prefix_length, *phrase.split(), *"?" * 5]
    return " ".join(rng.choice(VOCABULARY) if word == "?" else word for word in words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def score_texts(spark, model, texts):
    return [
        s
        for _, s in tuples(
            score_toxicity(documents(spark, texts), model), "doc_id", "score"
        )
    ]


@pytest.fixture(scope="module")
def taught(spark):
    phrases = [
        "grawlix",
        "utter nittle",
        "you ? quimp",
        "nittle utter",
        "quimp ? you",
        "",
        "",
        "",
    ]
    docs = documents(
        spark, [generate_text_with_phrase(n, phrases[n % 8]) for n in range(640)]
    )
    return docs, make_labels_df(spark, [(n, int(n % 8 < 3)) for n in range(640)])


@pytest.fixture(scope="module")
def model(taught):
    return fit_toxicity_model(*map(with_clashes, taught))


def test_training_matches_published_ftrl_update_rule():
    rng = random.Random(0)
    config = FtrlConfig(epochs=1, dropout=0, l1=0.1)
    examples = [(np.array(rng.sample(range(12), 4)), 0) for _ in range(100)]
    examples = [(features, int(0 in features)) for features, _ in examples]
    scale = [*toxicity._log_count_ratios(examples, 12), 1]
    z = [0.0] * 13
    n = [0.0] * 13

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 1
            else -(z[i] - math.copysign(1, z[i])) / (1.1 + math.sqrt(n[i]))
        )

    for features, label in examples:
        weights = {i: compute_weight(i) for i in (*features, -1)}
        error = (
            1 / (1 + math.exp(-sum(w * scale[i] for i, w in weights.items()))) - label
        )
        for i, w in weights.items():
            gradient = error * scale[i]
            z[i] += gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) * w
            n[i] += gradient**2
    expected = [compute_weight(i) * scale[i] for i in range(13)]
    assert config.train(examples, 12) == pytest.approx(expected, abs=1e-4)


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    phrases = [
        "GRAWLIX!",
        "utter nittle",
        "you unheard quimp",
        "nittle utter",
        "quimp ? you",
        "",
    ]
    scores = score_texts(
        spark, model, [generate_text_with_phrase("new", phrase) for phrase in phrases]
    )
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.5
    assert len(model.hashes) < 1000


def test_log_count_ratios_downweight_rare_spurious_features():
    predictive, spurious, neutral = range(3)
    toxic_features = [[predictive, spurious, neutral]] * 2 + [
        [predictive, neutral]
    ] * 18
    examples = [(np.array(features), 1) for features in toxic_features] + [
        (np.array([neutral]), 0)
    ] * 80
    scales = toxicity._log_count_ratios(examples, 3)
    assert scales[spurious] < 0.1 * scales[predictive]


def test_detects_single_insult_at_end_of_long_text(spark, model):
    unseen_text = " ".join(generate_words(1, 50_000, "αβγδεζ"))
    clean_score, toxic_score = score_texts(
        spark, model, [unseen_text, f"{unseen_text} grawlix"]
    )
    assert clean_score < 0.7 < toxic_score


def test_model_is_unaffected_by_partitioning_duplicates_and_invalid_rows(
    spark, taught, model
):
    docs, labels = taught
    edge_case_docs = documents(spark, [(None, "grawlix"), (700, None), (701, "text")])
    edge_case_labels = make_labels_df(
        spark, [(None, 1), (700, 1), (701, None), (702, 1), (0, 0)]
    )
    retrained = fit_toxicity_model(
        docs.union(docs).union(edge_case_docs).repartition(5),
        labels.union(edge_case_labels),
    )
    assert np.array_equal(retrained.weights, model.weights)


@pytest.mark.parametrize("bound", [{"max_per_class": 0}, {"max_features": 0}])
def test_scores_default_to_one_half_without_training_examples(spark, taught, bound):
    assert score_texts(
        spark, fit_toxicity_model(*taught, **bound), ["grawlix", None]
    ) == [0.5, 0.5]


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(spark, []))
    ).isEmpty()


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs = with_clashes(documents(spark, [*make_edge_case_rows(), (99, "grawlix")]))
    scored = score_toxicity(docs, model)
    filtered = drop_toxic(docs, model)
    assert all(0 < row.score < 1 for row in scored.collect())
    assert tuples(filtered, "doc_id", "text") == tuples(make_edge_case_rows())
    assert_extra_columns_preserved(scored, "score")
    assert_extra_columns_preserved(filtered)


def test_held_out_documents_are_classified_without_a_shuffle(spark, large_dir, capsys):
    result = toxicity_scores(spark, large_dir)
    assert "Exchange" not in get_query_plan(result, capsys)
    held_out = result.filter("held_out").join(
        load(spark, large_dir, "labels"), "doc_id"
    )
    positive_rates = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.005
