"""Lempel-Ziv phrase fingerprints (Raff and Nicholas, 2017).

Text is parsed as in dictionary compression: each phrase is the shortest substring that is not yet
in the dictionary. Texts that would compress well together share many phrases, and the smallest
hashes of two phrase sets (bottom-k MinHash) give an estimate of their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    array_union,
    arrow_udf,
    concat,
    lit,
    regexp_extract_all,
    sort_array,
    try_divide,
    when,
)
from xxhash import xxh32_intdigest

from rowgate.llm.text import iter_text_chunks, count_by_key, sanitize_text

SIGNATURE_SIZE = 128


def extract_lz78_phrases(text: str) -> set[str]:
    """Return the phrase dictionary built by an LZ78 parse of the full text."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: Column | str, size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest phrase hashes in ascending order, as 8 hex digits each.

    Identical texts have identical fingerprints. Null or empty text produces an empty string.
    """

    def compute_signature(text: str) -> str:
        hashes = np.fromiter(
            map(xxh32_intdigest, map(str.encode, extract_lz78_phrases(text))), np.uint32
        )
        return count_by_key(hashes)[0][:size].astype(">u4").tobytes().hex()

    @arrow_udf("string")
    def phrase_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_signature(text)
                for chunk in iter_text_chunks(texts)
                for text in chunk
            ],
            pa.string(),
        )

    return phrase_fingerprint(sanitize_text(text))


def estimate_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Both fingerprints must have been computed with at least this ``size``. Returns 1 if both texts
    are empty, 0 if only one is empty, and null if either fingerprint is null.
    """
    left_hashes, right_hashes = (
        regexp_extract_all(side, lit(".{8}"), 0) for side in (left, right)
    )
    bottom_k = F.slice(sort_array(array_union(left_hashes, right_hashes)), 1, size)
    num_shared = array_size(
        array_intersect(bottom_k, array_intersect(left_hashes, right_hashes))
    )
    both_empty = concat(left, right) == ""
    return when(both_empty, 1.0).otherwise(try_divide(num_shared, array_size(bottom_k)))


def add_fingerprints(
    docs: DataFrame, text: str = "text", size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a ``fingerprint`` column, preserving duplicate rows and all other columns."""
    return docs.withColumn("fingerprint", fingerprint(text, size))
