import json
from array import array
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowgate.llm.queries import token_counts
from rowgate.llm.tokens import count_tokens, load_tokenizer, find_single_token_strings
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import get_query_plan, read_rows, tuples

TEXT_FRAGMENTS = [
    *" \n\t'stdmSé1²!\xa0\x1c",
    "  ",
    "re",
    "ve",
    "ll",
    "the",
    "<|endoftext|>",
    "<|endof",
]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2)).map("".join),
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(tokenizer, plain_ids, texts):
    for chunk_bytes in (2, 1000):
        with patch("rowgate.llm.tokens._PORTION_BYTES", chunk_bytes):
            actual = list(tokenizer.ids(pa.array(texts, pa.string())))
        assert [array("I", ids).tolist() for ids in actual] == list(
            map(plain_ids, texts)
        )


def test_bpe_merge_skips_single_token_and_cached_pre_tokens(spark, tokenizer_path):
    fresh_tokenizer = load_tokenizer(spark, tokenizer_path)
    with patch.object(
        fresh_tokenizer, "_merge", wraps=fresh_tokenizer._merge
    ) as merge_spy:
        for _ in range(2):
            list(fresh_tokenizer.counts(pa.array(["the house zqxj and zqxj."])))
    assert [list(call.args[0]) for call in merge_spy.call_args_list] == [[" zqxj"], []]


def test_merge_cache_eviction_preserves_token_ids(
    spark, tokenizer_path, plain_ids, monkeypatch
):
    monkeypatch.setattr("rowgate.llm.tokens._MEMO_BYTES", 0)
    uncached_tokenizer = load_tokenizer(spark, tokenizer_path)
    for text in [f"{prose(n % 3, 40)}<|endoftext|>" for n in range(7)]:
        assert array(
            "I", *uncached_tokenizer.ids(pa.array([text]))
        ).tolist() == plain_ids(text)


def test_unreachable_vocabulary_entry_is_not_a_single_token(
    spark, tokenizer_path, tmp_path
):
    config = json.loads(Path(tokenizer_path).read_text())
    vocabulary = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    config["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    (path := tmp_path / "tiny.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    assert find_single_token_strings(
        Tokenizer.from_file(str(path))
    ).keys() == vocabulary.keys() - {"abc"}
    assert next(
        load_tokenizer(spark, str(path)).counts(pa.array(["abc", "bc"]))
    ).tolist() == [2, 1]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(spark, str(Path(tokenizer_path).with_name("word_bpe_49k.json")))


def test_counts_tokens_in_edge_case_rows_without_truncation(
    spark, tokenizer, plain_ids
):
    rows = [*make_edge_case_rows(), (99, prose(1, 100_000))]
    result = count_tokens(with_clashes(documents(spark, rows)), tokenizer)
    expected = [(doc_id, len(plain_ids(text))) for doc_id, text in rows]
    assert tuples(result, "doc_id", "n_tokens") == tuples(expected)
    assert_extra_columns_preserved(result, "n_tokens")
    assert count_tokens(documents(spark, []), tokenizer).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer, plain_ids
):
    malformed_df = spark.sql("SELECT cast(x'61FF62' AS string) AS text")
    assert tuples(count_tokens(malformed_df, tokenizer), "n_tokens") == [
        (len(plain_ids("a�b")),)
    ]


def test_query_returns_exact_counts_without_a_shuffle(
    spark, small_dir, plain_ids, capsys
):
    result = token_counts(spark, small_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    counts = [
        (doc_id, len(text.encode()), len(plain_ids(text))) for doc_id, text in rows
    ]
    assert tuples(result) == tuples([(*row, row[-1] > 1024) for row in counts])
    assert "Exchange" not in get_query_plan(result, capsys)
