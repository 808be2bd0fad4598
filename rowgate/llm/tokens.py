"""Exact byte-level BPE tokenization and token counts, with a fast path for single tokens.

Each vocabulary string is encoded up front to build a lookup of those that encode to exactly one
token. Each task then splits its texts into pre-tokens, looks them up, and runs BPE merges only for
the distinct pre-tokens missing from the lookup.
"""

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowgate.llm.text import (
    RaggedArray,
    split_by_text,
    code_points,
    convert_in_chunks,
    iter_text_chunks,
    map_code_points,
    sanitize_text,
)

ID_BYTES = 4

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that the byte-level split pattern keeps attached to a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_PORTION_BYTES = 5 << 20
_MEMO_BYTES = 1 << 24


def find_single_token_strings(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each vocabulary string that encodes to a single token to that token's id.

    Vocabulary membership is not enough: the merges may never produce an entry, and an entry may
    hold only part of a multi-byte character.
    """
    strings = {
        token: tokenizer.decode([token], False)
        for token in tokenizer.get_vocab().values()
    }
    return {
        string: token
        for token, string in strings.items()
        if tokenizer.encode(string, add_special_tokens=False).ids == [token]
    }


class FastPathTokenizer:
    """Produces the same ids as a byte-level BPE tokenizer, without adding BOS or EOS tokens.

    Special token strings in the text are encoded as those tokens. Output is never truncated.
    """

    def __init__(
        self, spark: SparkSession, tokenizer: Tokenizer, lookup: Mapping[str, int]
    ):
        ids = [token.to_bytes(ID_BYTES, "little") for token in lookup.values()]
        cache = [
            pa.array(list(lookup), pa.large_string()),
            pa.array(ids, pa.large_binary()),
        ]
        # Workers reuse their copy of a broadcast across tasks, so new encodings are cached in it.
        self._shared = spark.sparkContext.broadcast((tokenizer, cache))
        self._whole_count = len(lookup)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._alphabet = _byte_alphabet()

    def counts(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield per-text token counts, one array for each chunk of the batch."""
        for lengths, bounds in convert_in_chunks(
            texts, self._pre_token_lengths, _PORTION_BYTES
        ):
            yield np.diff(np.append(0, np.cumsum(lengths))[bounds])

    def ids(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield each text's token ids, packed as little-endian uint32 values."""
        return (
            ids.tobytes()
            for ids in split_by_text(
                convert_in_chunks(texts, self._all_ids, _PORTION_BYTES)
            )
        )

    def _pre_token_lengths(self, texts: Sequence[str]) -> RaggedArray:
        encodings, indices, bounds = self._encode_distinct(texts)
        return pc.binary_length(encodings).to_numpy()[indices] // ID_BYTES, bounds

    def _all_ids(self, texts: Sequence[str]) -> RaggedArray:
        encodings, indices, bounds = self._encode_distinct(texts)
        _, offsets, data = encodings.take(indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[bounds] // ID_BYTES
        return np.frombuffer(data, "<u4", bounds[-1]), bounds

    def _encode_distinct(
        self, texts: Sequence[str]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct encodings, each pre-token's index into them, and text boundaries."""
        cached_strings, cached_ids = cache = self._shared.value[1]
        # Splitting uses many bytes of memory per character, so process the texts in small chunks.
        pre_tokens, counts = zip(
            *map(self._split, iter_text_chunks(pa.array(texts, pa.large_string())))
        )
        # Cached strings come first in the dictionary, so the remaining entries are cache misses.
        dict_array = pa.concat_arrays([cached_strings, *pre_tokens]).dictionary_encode()
        misses = dict_array.dictionary[len(cached_strings) :].to_numpy(
            zero_copy_only=False
        )
        encodings = pa.concat_arrays(
            [cached_ids, pa.array(self._merge(misses), cached_ids.type)]
        )
        cache[:] = dict_array.dictionary, encodings
        if dict_array.dictionary.nbytes + encodings.nbytes > _MEMO_BYTES:
            cache[:] = [
                column[: (self._whole_count + len(column)) // 2] for column in cache
            ]
        indices = dict_array.indices.to_numpy()[len(cached_strings) :]
        return encodings, indices, np.cumsum(np.concatenate([[0], *counts]))

    def _merge(self, pre_tokens: Iterable[str]) -> list[bytes]:
        tokenize = self._shared.value[0].model.tokenize
        encodings = []
        for pre_token in pre_tokens:
            symbols, _ = codecs.charmap_decode(
                pre_token.encode(), "strict", self._alphabet
            )
            encodings.append(
                array("I", [token.id for token in tokenize(symbols)]).tobytes()
            )
        return encodings

    def _split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens, including special tokens, and the pre-token count per text."""
        codepoints, bounds = code_points(texts)
        special_spans = [
            (text_start + match.start(), text_start + match.end())
            for text_start, text in zip(bounds.tolist(), texts)
            for match in self._special.finditer(text)
        ]
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[bounds] = is_boundary[np.array(special_spans, np.intp)] = True
        starts = _pre_token_starts(
            codepoints, map_code_points(codepoints, self._kind, np.uint8), is_boundary
        )
        for start, end in special_spans:
            starts[start + 1 : end] = False
        starts = np.flatnonzero(starts)

        data = "".join([*texts, " "]).encode()
        offsets = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)[starts]
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return pre_tokens, np.diff(np.searchsorted(starts, bounds))

    def _kind(self, character: str) -> int:
        """Classify a character via the tokenizer, whose Unicode tables may differ from Python's."""
        pre_tokenize = self._shared.value[0].pre_tokenizer.pre_tokenize_str
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(pre_tokenize(example + character)) == 1:
                return char_class
        return _SPACE


def load_tokenizer(spark: SparkSession, path: str | None = None) -> FastPathTokenizer:
    """Load a ``tokenizers`` file, build its single-token lookup, and broadcast both.

    ``path`` is read only on the driver, and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return FastPathTokenizer(
        spark, *_build_tokenizer_and_lookup(Path(path).read_text(encoding="utf-8"))
    )


def count_tokens(
    docs: DataFrame, tokenizer: FastPathTokenizer, text: str = "text"
) -> DataFrame:
    """Set ``n_tokens`` to the untruncated token count of each text, without a shuffle.

    Null and empty texts count as zero. All rows, including duplicates, and all other columns are
    preserved.
    """

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate(list(tokenizer.counts(texts))))

    return docs.withColumn("n_tokens", token_count(sanitize_text(text)))


@lru_cache(maxsize=2)
def _build_tokenizer_and_lookup(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or config["model"].get("dropout")
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "The shortcut needs a byte-level tokenizer that takes text as it is."
        )
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, find_single_token_strings(tokenizer)


def _byte_alphabet() -> str:
    """Return the symbol for each byte: itself if printable, else the next symbol above 255."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    )


def _pre_token_starts(
    codepoints: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of byte-level pre-token starts, always splitting at ``is_boundary``."""
    starts = is_boundary.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last character of a whitespace run. A literal space prefixes the next pre-token.
    last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    starts[:-2] |= last_space
    starts[1:-1] &= ~(last_space & (codepoints[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codepoints == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts
