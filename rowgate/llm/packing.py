"""Pack documents into training sequences, ordered along a Hilbert curve by word content.

Each document's hashed word counts are randomly projected to a few dimensions. The Hilbert curve
maps that point to a single sort key, so range partitioning and sorting co-locate similar documents.
Each range is then tokenized and split into sequences in a streaming pass: texts are shuffled once,
and token ids are never shuffled.

Range bounds are computed here from a bounded sample. Spark's range partitioner would project every
text twice, balance by row count instead of bytes, and send all duplicates of a row to one task.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    greatest,
    inline,
    lit,
    octet_length,
    rand,
    substring,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rowgate.llm.text import convert_in_chunks, count_by_key, sanitize_text, word_hashes
from rowgate.llm.tokens import ID_BYTES, FastPathTokenizer

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)
_BUCKET_BITS = 16
_BATCH_TOKENS = 1 << 20
_DIMENSIONS = 6
# Per-row overhead, so that empty texts also count toward the size of a range.
_ROW_BYTES = 64
# Each range ends in a partial sequence, so require this many bytes per token of sequence length.
_MIN_RANGE_BYTES_PER_TOKEN = 512
_MAX_RANGE_BYTES = 1 << 28
_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES = 1 << 22


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of coordinates (Skilling, 2004)."""
    axes = list(coords.astype(np.int64).T.copy())
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def compute_hilbert_indices(
    texts: pa.Array, dimensions: int = _DIMENSIONS, seed: int = 0
) -> np.ndarray:
    """Return the Hilbert index of each text in a batch."""
    bits = min(62 // dimensions, 31)
    directions = np.random.default_rng(seed).standard_normal(
        (dimensions, 1 << _BUCKET_BITS)
    )

    def project(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        num_texts = len(bounds) - 1
        text_indices = np.repeat(np.arange(num_texts, dtype=np.uint32), np.diff(bounds))
        word_buckets = (words >> (64 - _BUCKET_BITS)).astype(np.uint32)
        packed_keys, counts = count_by_key(
            (text_indices << _BUCKET_BITS) | word_buckets
        )
        rows, buckets = np.divmod(packed_keys.astype(np.intp), 1 << _BUCKET_BITS)
        norms = np.sqrt(np.bincount(rows, counts**2, num_texts)).clip(min=1)
        sums = [
            np.bincount(rows, direction[buckets] * counts, num_texts)
            for direction in directions
        ]
        return np.column_stack(sums) / norms[:, None]

    points = np.concatenate(
        [project(*chunk) for chunk in convert_in_chunks(texts, word_hashes)]
    )
    # The coordinates are standard normal; this approximates their CDF to make them roughly uniform.
    uniform_points = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_index(uniform_points * ((1 << bits) - 1), bits)


def curve_key(
    text: Column | str, dimensions: int = _DIMENSIONS, seed: int = 0
) -> Column:
    """Return a text's Hilbert index. Texts with equal relative word frequencies share an index."""

    @arrow_udf("long")
    def hilbert_key(texts: pa.Array) -> pa.Array:
        return pa.array(compute_hilbert_indices(texts, dimensions, seed))

    return hilbert_key(sanitize_text(text))


def pack_sequences(
    docs: DataFrame,
    tokenizer: FastPathTokenizer,
    length: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``token_ids`` and ``pieces``.

    Each document is tokenized, terminated with ``eos_id``, and split at sequence boundaries.
    ``token_ids`` holds little-endian unsigned 32-bit integers. Only the last sequence of a range
    can be short; it is padded with ``pad_id`` unless its length is a power of two. Each piece
    records its ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its
    ``length``, and its ``offset`` in the sequence.

    Sequence ids increase along the curve, with gaps between ranges. Document order is
    deterministic, with ties broken by ascending id, but range bounds depend on the input
    partitioning. A null or empty text produces only ``eos_id``, null ids are preserved, duplicate
    rows are each packed, and empty input produces no sequences. Other columns are not read.
    """
    eos, pad = (token.to_bytes(ID_BYTES, "little") for token in (eos_id, pad_id))

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = (
            (doc_id.as_py(), token_ids + eos)
            for batch in batches
            for doc_id, token_ids in zip(batch["doc_id"], tokenizer.ids(batch["text"]))
        )
        numbered = enumerate(
            _split_into_sequences(documents, length),
            TaskContext.get().partitionId() << 32,
        )
        sequences = (
            {
                "sequence_id": sequence_id,
                "token_ids": _pad_sequence(token_ids, length, pad),
                "pieces": pieces,
            }
            for sequence_id, (token_ids, pieces) in numbered
        )
        for rows in batched(sequences, max(_BATCH_TOKENS // length, 1)):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCE_SCHEMA)
        # The Python worker is reused, and Arrow would retain the tokenizer's freed buffers.
        pa.default_memory_pool().release_unused()

    rows = docs.select(col(key).cast("long").alias("doc_id"), col(text).alias("text"))
    return (
        _partition_by_range(rows, _compute_range_bounds(rows, length, seed), seed)
        .sortWithinPartitions("place", "doc_id", "text")
        .mapInArrow(pack_range, from_arrow_schema(_SEQUENCE_SCHEMA))
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of ``token_ids`` and that slice's CRC-32."""
    piece_tokens = substring(
        "token_ids", col("offset") * ID_BYTES + 1, col("length") * ID_BYTES
    )
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_tokens).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_tokens.alias("token_ids"),
    )


def _tie_breaker() -> Column:
    return coalesce("doc_id", lit(np.iinfo(np.int64).min))


def _range_count(spark: SparkSession, total_bytes: int, length: int) -> int:
    """Return the number of ranges, which defaults to the shuffle partition count.

    Large inputs get more ranges, and small inputs get fewer if AQE coalescing is enabled.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        num_partitions = min(
            num_partitions, total_bytes // (length * _MIN_RANGE_BYTES_PER_TOKEN)
        )
    return max(num_partitions, total_bytes // _MAX_RANGE_BYTES + 1)


def _compute_range_bounds(
    rows: DataFrame, length: int, seed: int
) -> list[tuple[int, int]]:
    """Return (Hilbert index, id) bounds that split the input into ranges of similar byte size."""
    row_bytes = zeroifnull(octet_length("text")) + _ROW_BYTES
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    num_ranges = _range_count(rows.sparkSession, total_bytes, length)
    if num_ranges == 1:
        return []
    # Texts are sampled in proportion to size, and each sample represents at least this many bytes.
    bytes_per_sample = total_bytes / min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample = (
        rows.where(rand(seed) * bytes_per_sample < row_bytes)
        .select(
            curve_key("text", seed=seed),
            _tie_breaker(),
            greatest(row_bytes, lit(bytes_per_sample)),
        )
        .toArrow()
    )
    curve_keys, ids, weights = (column.to_numpy() for column in sample.columns)
    order = np.lexsort((ids, curve_keys))
    cdf = weights[order].cumsum() / weights.sum()
    bound_indices = order[np.searchsorted(cdf, np.arange(1, num_ranges) / num_ranges)]
    return list(zip(curve_keys[bound_indices].tolist(), ids[bound_indices].tolist()))


def _partition_by_range(
    rows: DataFrame, bounds: list[tuple[int, int]], seed: int
) -> DataFrame:
    """Add each row's Hilbert index as ``place`` and repartition to one partition per range."""
    broadcast_bounds = rows.sparkSession.sparkContext.broadcast(bounds)

    @arrow_udf("place long, range int")
    def assign_ranges(texts: pa.Array, ids: pa.Array) -> pa.Array:
        curve_keys = compute_hilbert_indices(texts, seed=seed)
        partition_id = TaskContext.get().partitionId()
        range_ids = []
        for key in zip(curve_keys.tolist(), ids.to_pylist()):
            # Spread duplicates that span several ranges by partition id, which is stable on retry.
            first = bisect_left(broadcast_bounds.value, key)
            last = bisect_right(broadcast_bounds.value, key)
            range_ids.append(first + partition_id % max(last - first, 1))
        return pa.StructArray.from_arrays(
            [curve_keys, np.int32(range_ids)], ["place", "range"]
        )

    return (
        rows.withColumn("text", sanitize_text("text"))
        .withColumn("at", assign_ranges("text", _tie_breaker()))
        .select("doc_id", "text", "at.*")
        .repartitionById(len(bounds) + 1, "range")
    )


def _split_into_sequences(
    documents: Iterable[tuple[int | None, bytes]], length: int
) -> Iterator[tuple[bytes, list[tuple]]]:
    sequence, pieces = bytearray(), []
    for doc_id, token_ids in documents:
        start, doc_tokens = 0, len(token_ids) // ID_BYTES
        while start < doc_tokens:
            offset = len(sequence) // ID_BYTES
            piece_length = min(doc_tokens - start, length - offset)
            sequence += token_ids[start * ID_BYTES : (start + piece_length) * ID_BYTES]
            pieces.append((doc_id, start, piece_length, doc_tokens, offset))
            start += piece_length
            if offset + piece_length == length:
                yield bytes(sequence), pieces
                sequence, pieces = bytearray(), []
    if pieces:
        yield bytes(sequence), pieces


def _pad_sequence(token_ids: bytes, length: int, pad: bytes) -> bytes:
    num_tokens = len(token_ids) // ID_BYTES
    return (
        token_ids
        if num_tokens.bit_count() == 1
        else token_ids + pad * (length - num_tokens)
    )
