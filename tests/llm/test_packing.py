import itertools
import random
import zlib
from array import array
from collections import Counter

import numpy as np
import pytest

from rowgate.llm.packing import curve_key, hilbert_index, pack_sequences, explode_pieces
from rowgate.llm.queries import packed_pieces
from tests.llm.support import (
    documents,
    generate_words,
    make_edge_case_rows,
    prose,
    with_clashes,
)
from tests.support import get_query_plan, read_rows, settings, tuples


def collect_sorted(pieces):
    return sorted(pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset))


def sequence_lengths(pieces):
    lengths = {}
    for piece in pieces:
        assert piece.offset == lengths.get(piece.sequence_id, 0) and piece.length > 0
        lengths[piece.sequence_id] = piece.offset + piece.length
    return list(lengths.values())


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    indices = hilbert_index(cells, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_across_range_partitions(spark, tokenizer, plain_ids):
    rows = make_edge_case_rows() + [(100 + n, prose(n, 10 * n)) for n in range(40)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sequences = pack_sequences(
            with_clashes(documents(spark, rows)), tokenizer, length=100
        )
        pieces = collect_sorted(explode_pieces(sequences))
    restored = []
    for piece in pieces:
        if piece.start == 0:
            restored.append((piece.doc_id, []))
        assert (piece.doc_id, piece.start) == (restored[-1][0], len(restored[-1][1]))
        restored[-1][1].extend(array("I", piece.token_ids))
    assert tuples(restored) == tuples(
        [(doc_id, [*plain_ids(text), 1]) for doc_id, text in rows]
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 100 and 1 < sum(length < 100 for length in lengths) <= 8


@pytest.mark.parametrize(
    ("count", "expected"), [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1, 1, 1, 1])]
)
def test_breaks_ties_by_id_and_skips_padding_for_power_of_two_length(
    spark, tokenizer, count, expected
):
    docs = documents(spark, [(count - n, "") for n in range(count)])
    (sequence,) = pack_sequences(docs, tokenizer, length=8, pad_id=9).collect()
    assert array("I", sequence.token_ids).tolist() == expected
    assert [piece.doc_id for piece in sequence.pieces] == list(range(1, count + 1))


def test_range_partitions_are_balanced_despite_length_and_key_skew(spark, tokenizer):
    rows = [(n, prose(n, 600 if n < 60 else 10)) for n in range(2_000)]
    rows += [(None, prose("repeated", 50))] * 1_000
    docs = documents(spark, rows).repartition(16)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pieces = collect_sorted(
            explode_pieces(pack_sequences(docs, tokenizer, length=32))
        )
    tokens_per_partition = Counter()
    for piece in pieces:
        tokens_per_partition[piece.sequence_id >> 32] += piece.length
    assert max(tokens_per_partition.values()) < 0.15 * tokens_per_partition.total()

    sorted_rows = docs.orderBy(curve_key("text"), "doc_id").collect()
    packed_ids = [piece.doc_id for piece in pieces if piece.start == 0]
    assert packed_ids == [row.doc_id for row in sorted_rows]


def test_empty_input_returns_no_sequences(spark, tokenizer):
    assert pack_sequences(documents(spark, []), tokenizer).isEmpty()


def test_adjacent_documents_in_hilbert_order_mostly_share_a_topic(spark, tokenizer):
    rng = random.Random(0)
    topics = [generate_words(topic, 30) for topic in range(10)]
    texts = [" ".join(rng.choices(topics[n % 10], k=200)) for n in range(400)]
    pieces = collect_sorted(
        explode_pieces(pack_sequences(documents(spark, texts), tokenizer))
    )
    topic_ids = [piece.doc_id % 10 for piece in pieces if piece.start == 0]
    assert np.mean(np.diff(topic_ids) == 0) > 0.75


def test_query_packs_every_token_once_with_one_shuffle(
    spark, small_dir, plain_ids, capsys
):
    result = packed_pieces(spark, small_dir)
    assert get_query_plan(result, capsys).count(") Exchange\n") == 1
    token_ids = {
        row["doc_id"]: [*plain_ids(row["text"]), 1]
        for row in read_rows(small_dir, "documents")
    }
    pieces = collect_sorted(result)
    packed_counts = dict.fromkeys(token_ids, 0)
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(token_ids[doc_id]))
        assert checksum == zlib.crc32(
            array("I", token_ids[doc_id][start : start + length])
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert np.mean(sequence_lengths(pieces)) > 0.98 * 2048
