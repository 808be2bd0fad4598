"""Order MinHash (Marçais et al., 2019): locality-sensitive hashing for edit similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from rowgate.llm.alignment import is_within_edit_distance
from rowgate.llm.text import hash_ngrams, mix_bits, iter_word_hashes

_RANK_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class OrderMinHash:
    """Parameters and matching logic for near-duplicate detection.

    A text is represented as a sequence of shingles of ``shingle_words`` words. Two texts are near
    duplicates if their edit similarity, ``1 - edits / longer length``, is at least ``similarity``.

    Each of the ``sketches`` selects the ``picks`` shingles with the smallest hashes, in text order.
    With the defaults, the probability that two long texts have no matching sketch is about 1 in
    80,000 at the threshold, and less than 1 in 10 billion at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketches: int = 32
    picks: int = 3
    seed: int = 0

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle hashes. A text with too few words, or none, has one shingle."""
        for row, words in enumerate(iter_word_hashes(texts)):
            if len(words):
                yield hash_ngrams(words, range(min(self.shingle_words, len(words))))
            else:
                yield np.array(
                    [xxh64_intdigest(texts[row].as_py().encode())], np.uint64
                )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one signed 64-bit key per sketch."""
        hashes = with_occurrences(shingles)
        keys = mix_bits(
            np.arange(1, self.sketches + 1, dtype=np.uint64) + (self.seed << 32)
        )
        multipliers = keys.astype(np.uint32) | 1
        batch_size = max(_RANK_BATCH_SIZE // len(hashes), 1)
        indices = [
            self._least_places(
                np.outer(
                    multipliers[start : start + batch_size], hashes.astype(np.uint32)
                )
            )
            for start in range(0, self.sketches, batch_size)
        ]
        for selected in hashes[np.concatenate(indices)].T:
            keys = mix_bits(keys + selected)
        return keys.view(np.int64)

    def links(self, tile: pa.Table) -> pa.Table:
        """Merge the groups of a tile's near duplicates, emitting one edge (``a``, ``b``) per merge.

        ``tile`` has the columns ``group``, ``keys`` and ``text``. Two texts are aligned only if
        they have a matching sketch, are still in different groups, and share enough shingles.
        """
        sequences = list(self.shingles(tile["text"].combine_chunks()))
        keys = tile["keys"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        groups = tile["group"].to_numpy().copy()
        sizes = np.array([*map(len, sequences)])
        hashes = np.concatenate([*map(with_occurrences, sequences)])
        shingle_ids = np.unique(hashes, return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes

        edges = []
        for row in range(1, len(tile)):
            is_candidate = (keys[:row] == keys[row]).any(axis=1) & (
                groups[:row] != groups[row]
            )
            if not is_candidate.any():
                continue
            shingle_mask = np.zeros(len(shingle_ids), bool)
            shingle_mask[shingle_ids[starts[row] : starts[row] + sizes[row]]] = True
            overlaps = np.add.reduceat(
                shingle_mask[shingle_ids[: starts[row]]], starts[:row]
            )
            max_sizes = np.maximum(sizes[:row], sizes[row])
            max_edits = np.round((1 - self.similarity) * max_sizes, 6).astype(int)
            for other in np.flatnonzero(
                is_candidate & (overlaps >= max_sizes - max_edits)
            ).tolist():
                pair = memoryview(sequences[row]), memoryview(sequences[other])
                if groups[other] != groups[row] and is_within_edit_distance(
                    *pair, int(max_edits[other])
                ):
                    edges.append((groups[other], groups[row]))
                    groups[groups == groups[row]] = groups[other]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    def _least_places(self, ranks: np.ndarray) -> np.ndarray:
        indices = np.empty((len(ranks), min(self.picks, ranks.shape[1])), np.intp)
        for min_indices in indices.T:
            min_indices[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_indices] = 0xFFFFFFFF
        return np.sort(indices)


def with_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles distinct by hashing each with its zero-based occurrence index."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence_indices = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    hashes = shingles.copy()
    hashes[np.argsort(shingles, kind="stable")] ^= mix_bits(
        occurrence_indices.astype(np.uint64)
    )
    return hashes
