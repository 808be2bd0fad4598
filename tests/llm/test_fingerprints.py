import pytest
from pyspark.sql.functions import lit

from rowgate.llm.fingerprints import (
    add_fingerprints,
    fingerprint,
    estimate_similarity,
    extract_lz78_phrases,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashes,
)


def compute_similarities(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(1)
    return [
        row[0]
        for row in df.select(
            estimate_similarity(fingerprint("a"), fingerprint("b"))
        ).collect()
    ]


def jaccard(a, b):
    return len(extract_lz78_phrases(a) & extract_lz78_phrases(b)) / len(
        extract_lz78_phrases(a) | extract_lz78_phrases(b)
    )


def test_lz78_phrases_are_shortest_unseen_substrings():
    assert extract_lz78_phrases("abababababa") == {"a", "b", "ab", "aba", "ba"}


def test_similarity_is_exact_for_short_texts_and_approximate_for_long_texts(spark):
    short_pairs = [(prose(n, 12), prose(n, 6) + prose(-1, 6)) for n in range(5)]
    long_pairs = [
        (prose(n, 3000), prose(n, 500 * n) + prose(-9, 3000 - 500 * n))
        for n in range(7)
    ]
    assert compute_similarities(spark, short_pairs) == [
        jaccard(*pair) for pair in short_pairs
    ]
    assert compute_similarities(spark, long_pairs) == pytest.approx(
        [jaccard(*pair) for pair in long_pairs], abs=0.12
    )


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_similarities(
        spark, [(None, ""), ("", "text"), ("text", "text")]
    ) == [1, 0, 1]
    null_similarity = estimate_similarity(lit(None).cast("string"), lit(""))
    assert spark.range(1).select(null_similarity).first()[0] is None


def test_suffix_of_long_text_affects_similarity(spark):
    prefix = prose(1, 60_000)
    (similarity,) = compute_similarities(
        spark, [(prefix + prose(2, 60_000, "αβγδεζηθ"), prefix)]
    )
    assert 0.3 < similarity < 0.8


def test_edge_case_rows_preserve_columns_and_get_deterministic_fingerprints(spark):
    result = add_fingerprints(with_clashes(documents(spark, make_edge_case_rows())))
    actual = [(row.text or "", row.fingerprint) for row in result.collect()]
    assert len(actual) == len(make_edge_case_rows()) and len(set(actual)) == len(
        dict(actual)
    )
    assert dict(actual)[""] == "" and max(map(len, dict(actual).values())) == 8 * 128
    assert_extra_columns_preserved(result, "fingerprint")
    assert add_fingerprints(documents(spark, [])).isEmpty()
