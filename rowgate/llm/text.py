"""Convert batches of texts into arrays of code points and word hashes on the executors.

Functions that take multiple texts return one flat array for all of them, plus ``bounds``: the
values for text ``i`` are in the slice ``bounds[i]:bounds[i + 1]``.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

# Per-row overhead, so that chunks are bounded in rows as well as bytes.
_ROW_BYTES = 128
_PORTION_BYTES = 1 << 18
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE_BEFORE_WORD = re.compile(r" (?=\w)")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Kana and Han characters, which are written without spaces between words.
_CJK_CODE_POINTS = range(0x3040, 0xA000)

RaggedArray = tuple[np.ndarray, np.ndarray]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a batch size in bytes.

    With Spark's 64 MB default, each executor holds several times that much in off-heap copies.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_chunks(
    texts: pa.Array, size: int = _PORTION_BYTES
) -> Iterator[list[str]]:
    """Yield texts in order, in chunks of about ``size`` bytes, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    split_indices = np.flatnonzero(np.diff(end_offsets // size)) + 1
    for start, end in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield texts[start:end].to_pylist()


def convert_in_chunks(
    texts: pa.Array,
    convert: Callable[[Sequence[str]], RaggedArray],
    size: int = _PORTION_BYTES,
) -> Iterator[RaggedArray]:
    """Apply ``convert`` to each chunk of texts and yield the resulting values and bounds.

    Oversized texts are converted in segments to keep intermediate arrays small. Each segment after
    the first starts at a space before a word, so no word or token is split.
    """
    for chunk in iter_text_chunks(texts, size):
        # A text larger than the chunk size is always first in its chunk.
        start, prefix_arrays = 0, []
        while chunk and (boundary := _SPACE_BEFORE_WORD.search(chunk[0], start + size)):
            prefix_arrays.append(convert([chunk[0][start : boundary.start()]])[0])
            start = boundary.start()
        values, bounds = convert(
            [chunk[0][start:], *chunk[1:]] if prefix_arrays else chunk
        )
        bounds[1:] += sum(map(len, prefix_arrays))
        yield np.concatenate([*prefix_arrays, values]), bounds


def split_by_text(chunks: Iterable[RaggedArray]) -> Iterator[np.ndarray]:
    """Yield one array of values per text."""
    for values, bounds in chunks:
        for start, end in pairwise(bounds.tolist()):
            yield values[start:end]


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Return the code points of the texts, and their bounds."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return points, np.cumsum([0, *map(len, texts)])


def map_code_points(
    points: np.ndarray, map_char: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point to an integer, calling ``map_char`` once per distinct character."""
    points = points.astype(np.intp)
    counts = np.bincount(points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        map_char(chr(point)) for point in np.flatnonzero(counts).tolist()
    ]
    return lookup.take(points)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def word_hashes(texts: Sequence[str]) -> RaggedArray:
    """Return a 64-bit hash of every word, and the bounds of the texts.

    A word is a run of letters, marks and digits, or one Kana or Han character. Case is ignored.
    """
    points, bounds = code_points([f" {text}" for text in texts])
    chars = map_code_points(points, _normalize_word_char, np.uint32)
    is_cjk = (chars >= _CJK_CODE_POINTS.start) & (chars < _CJK_CODE_POINTS.stop)
    starts = (
        np.flatnonzero((chars[1:] > 0) & ((chars[:-1] == 0) | is_cjk[1:] | is_cjk[:-1]))
        + 1
    )
    # Polynomial hash over the whole array; divide each word's sum by the power at its start offset.
    powers = np.cumprod(np.full(len(chars), _HASH_MULTIPLIER, np.uint64))
    inverse = np.uint64(pow(_HASH_MULTIPLIER, -len(chars), 1 << 64))
    sums = np.add.reduceat(powers * chars, starts) * powers[::-1][starts] * inverse
    return mix_bits(sums), np.searchsorted(starts, bounds)


def iter_word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text in a batch."""
    return split_by_text(convert_in_chunks(texts, word_hashes))


def hash_ngrams(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at ascending ``offsets`` from each position, e.g. (0, 1) for bigrams."""
    num_ngrams = max(len(words) - offsets[-1], 0)
    hashes = np.full(num_ngrams, sum(1 << offset for offset in offsets), np.uint64)
    for offset in offsets:
        hashes *= _HASH_MULTIPLIER
        hashes += words[offset : offset + num_ngrams]
    return mix_bits(hashes)


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and their counts."""
    keys = np.sort(keys)
    boundaries = np.ones(len(keys) + 1, bool)
    np.not_equal(keys[1:], keys[:-1], out=boundaries[1:-1])
    boundaries = np.flatnonzero(boundaries)
    return keys[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def _normalize_word_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )
