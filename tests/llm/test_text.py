import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rowgate.llm.text import (
    split_by_text,
    convert_in_chunks,
    hash_ngrams,
    iter_text_chunks,
    word_hashes,
    iter_word_hashes,
)


def hashes(*texts):
    return [words.tolist() for words in iter_word_hashes(pa.array(texts, pa.string()))]


@given(st.lists(st.text("abAé ,\n", max_size=12), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [text.lower().replace(",", " ").split() for text in texts]
    actual = hashes(*texts)
    assert list(map(len, actual)) == list(map(len, words))
    pairs = {pair for text in zip(words, actual) for pair in zip(*text)}
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_each_character_of_an_unspaced_script_is_a_word():
    assert hashes("ab漢字cd") == hashes("ab 漢 字 cd")


def test_skip_grams_ignore_skipped_word_and_differ_from_bigrams():
    first, second, bigram = iter_word_hashes(pa.array(["a x b", "a y b", "a b"]))
    assert (
        hash_ngrams(first, (0, 2))
        == hash_ngrams(second, (0, 2))
        != hash_ngrams(bigram, (0, 1))
    )
    assert not len(hash_ngrams(bigram, (0, 2)))


@given(st.lists(st.text(max_size=300), max_size=20))
def test_chunks_preserve_whole_texts_and_order(texts):
    assert sum(iter_text_chunks(pa.array(texts, pa.string()), size=400), []) == texts


@given(st.lists(st.text("ab é,", max_size=40), max_size=4))
def test_chunked_conversion_preserves_word_hashes(texts):
    actual = split_by_text(
        convert_in_chunks(pa.array(texts, pa.string()), word_hashes, size=3)
    )
    assert [words.tolist() for words in actual] == hashes(*texts)
