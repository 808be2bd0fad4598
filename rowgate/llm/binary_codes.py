"""Binary quantization of vectors, with an index for exact Hamming radius search.

Each code is stored as a row of unsigned 64-bit words.
"""

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_STEPS = 20


@dataclass(frozen=True)
class Coder:
    """Encodes unit vectors as the sign bits of their rotated principal components."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, bits: int, seed: int = 0) -> "Coder":
        """Fit an encoder for codes of length ``bits``, which must be a positive multiple of 64.

        If the vectors have fewer than ``bits`` dimensions, multiple rotations are concatenated.
        """
        if bits <= 0 or bits % 64:
            raise ValueError("The bits of a code must be a multiple of 64.")
        mean = unit_vectors.mean(axis=0)
        rng = np.random.default_rng(seed)
        centred = unit_vectors - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, -bits:]
        reduced = centred @ components
        num_rotations = math.ceil(bits / components.shape[1])
        rotations = np.hstack(
            [_fit_itq_rotation(reduced, rng) for _ in range(num_rotations)]
        )
        return cls(mean, components @ rotations[:, :bits])

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one binary code per input vector."""
        return np.packbits(
            (unit_vectors - self.mean) @ self.projection > 0, axis=1
        ).view(np.uint64)


def hamming(codes: np.ndarray, query_code: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each row of ``codes`` to ``query_code``."""
    return np.bitwise_count(codes ^ query_code).sum(axis=1, dtype=np.int32)


class MultiIndex:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet, 2012).

    The substring length is chosen to give roughly one code per bucket.
    """

    def __init__(self, codes: np.ndarray, radius: int):
        self._codes = codes
        self._radius = radius
        self._tables = []
        bits = 64 * codes.shape[1]
        num_tables = math.ceil(bits / min(max(len(codes).bit_length(), 8), 16))
        bit_ranges = np.array_split(np.arange(bits), num_tables)
        self._place_values = np.zeros((bits, num_tables), np.float32)
        for table_idx, bit_range in enumerate(bit_ranges):
            self._place_values[bit_range, table_idx] = 1 << np.arange(len(bit_range))
        for table_idx, substrings in enumerate(self._substrings(codes).T):
            values = np.arange(1 << len(bit_ranges[table_idx]))
            # By the pigeonhole principle, a code that exceeds this distance in every table is
            # outside the search radius.
            flip_masks = values[
                np.bitwise_count(values).astype(int)
                <= (radius - table_idx) // num_tables
            ]
            bucket_sizes = np.bincount(substrings, minlength=len(values))
            self._tables.append(
                (
                    flip_masks,
                    bucket_sizes,
                    np.cumsum(bucket_sizes),
                    np.argsort(substrings),
                )
            )

    def within_radius(self, query_code: np.ndarray) -> np.ndarray:
        """Return the sorted indices of codes within Hamming distance ``radius``, inclusive."""
        is_candidate = np.zeros(len(self._codes), bool)
        for substring, (flip_masks, bucket_sizes, bucket_ends, rows) in zip(
            self._substrings(query_code), self._tables
        ):
            buckets = flip_masks ^ substring
            probed_sizes = bucket_sizes[buckets]
            offsets = np.repeat(
                bucket_ends[buckets] - np.cumsum(probed_sizes), probed_sizes
            )
            is_candidate[rows[offsets + np.arange(len(offsets))]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming(self._codes[candidates], query_code) <= self._radius]

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(codes.view(np.uint8), axis=-1) @ self._place_values
        ).astype(np.intp)


def _fit_itq_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that minimizes binary quantization error (ITQ; Gong and Lazebnik, 2011)."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))[0]
    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation
