import math
import re
from collections import Counter

import numpy as np
import pytest

from rowgate.llm import language
from rowgate.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from rowgate.llm.queries import document_languages
from rowgate.sources.tables import load
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import get_query_plan, tuples

# Two synthetic languages with overlapping alphabets.
TRAINING_ROWS = [
    (1, prose(1, 60, "abcde"), "ab"),
    (2, prose(2, 40, "abcde"), "ab"),
    (3, prose(3, 80, "cdefg"), "fg"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(4, None, "zz"), (5, "ffff gggg", None)]
    return fit_language_model(
        with_clashes(documents(spark, TRAINING_ROWS + invalid_rows))
    )


def grams(text):
    words = [f" {word} " for word in re.findall("[a-z]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return Counter(gram for gram in ngrams if gram != " ")


def test_posteriors_match_naive_bayes_without_feature_hashing(spark, model):
    texts = ["c", "D, e!", "ed", "fad", "abba"]
    predictions = identify_language(documents(spark, texts), model)
    actual = tuples(predictions, "doc_id", "lang_pred", "score")
    for text, (_, predicted, score) in zip(texts, actual):
        joint = {}
        for label in model.languages:
            training_texts = [text for _, text, lang in TRAINING_ROWS if lang == label]
            counts = grams(" ".join(training_texts))
            total = counts.total() + 0.05 * model.log_probabilities.shape[1]
            likelihoods = (
                (counts[gram] + 0.05) / total for gram in grams(text).elements()
            )
            joint[label] = len(training_texts) * math.prod(likelihoods)
        assert predicted == max(joint, key=joint.get)
        assert score == pytest.approx(joint[predicted] / sum(joint.values()), abs=1e-4)


def test_log_likelihoods_are_independent_of_window_size(model, monkeypatch):
    texts = [prose(seed, 30, "abcdefg") for seed in range(5)] + [""]
    expected = language._log_likelihoods(texts, model.log_probabilities, 4)
    monkeypatch.setattr(language, "_WINDOW_CHARACTERS", 7)
    assert np.allclose(
        language._log_likelihoods(texts, model.log_probabilities, 4), expected
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{prose(5, 90_000, 'abcde')} {prose(6, 120_000, 'cdefg')}"
    assert (
        identify_language(documents(spark, [text]), model).first()["lang_pred"] == "fg"
    )


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, model):
    result = identify_language(
        with_clashes(documents(spark, make_edge_case_rows())), model
    )
    rows = result.collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert 0.5 <= row.score <= 1 if has_letter else row.score == 0
    assert_extra_columns_preserved(result, "score")


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = documents(spark, [(1, "same", "yy"), (1, "same", "xx")])
    tied_model = fit_language_model(docs)
    assert (
        tuples(identify_language(docs, tied_model), "lang_pred", "score")
        == [("xx", 0.5)] * 2
    )
    assert filter_by_language(docs, tied_model).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = with_clashes(documents(spark, ["abba baba", "gaff fegg", "123", None]))
    assert tuples(filter_by_language(docs, model), "doc_id") == [(0,), (1,)]
    assert tuples(filter_by_language(docs, model, languages=["fg"]), "doc_id") == [(1,)]
    assert_extra_columns_preserved(filter_by_language(docs, model))


def test_rejects_unseen_script_despite_high_posterior(spark, model):
    docs = documents(spark, [prose(7, 300, "абвгде"), prose(8, 300, "abcde"), None])
    unseen, known, blank = tuples(
        identify_language(docs, model), "doc_id", "score", "lang_fit"
    )
    assert unseen[1] > 0.99 and unseen[2] < blank[2] == 0 < known[2]
    assert tuples(filter_by_language(docs, model), "doc_id") == [(1,)]
    assert tuples(filter_by_language(docs, model, min_fit=-math.inf), "doc_id") == [
        (0,),
        (1,),
    ]


def test_empty_model_predicts_undetermined_and_keeps_all_rows(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs = documents(spark, ["some text"])
    assert tuples(identify_language(docs, empty_model), "lang_pred", "score") == [
        ("und", 0.0)
    ]
    assert filter_by_language(docs, empty_model).count() == 1


def test_model_size_is_bounded_with_many_languages(spark):
    large_model = fit_language_model(
        documents(spark, [(n, prose(n, 3), f"l{n}") for n in range(300)])
    )
    assert (
        len(large_model.languages) == 300
        and large_model.log_probabilities.nbytes <= 64 << 20
    )


def test_held_out_documents_are_identified_without_a_shuffle(spark, medium_dir, capsys):
    result = document_languages(spark, medium_dir)
    assert "Exchange" not in get_query_plan(result, capsys)
    held_out = result.filter("held_out").join(
        load(spark, medium_dir, "documents"), "doc_id"
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
