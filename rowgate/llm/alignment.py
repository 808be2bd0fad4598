"""Banded edit distance between two sequences, using the Myers (1999) bit-vector algorithm."""

from collections.abc import Sequence

_STRIP_ROWS = 2048


def is_within_edit_distance(
    a: Sequence[int], b: Sequence[int], max_distance: int, block_size: int = _STRIP_ROWS
) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_distance``.

    A narrow diagonal band is enough for near duplicates, so the band is widened only as needed.
    An alignment costing at most ``max_distance`` always stays within a band of that size.
    """
    if abs(len(a) - len(b)) > max_distance:
        return False
    band = abs(len(a) - len(b)) + block_size // 4 + 1
    while banded_edit_distance(a, b, band, block_size) > max_distance:
        if band >= max_distance:
            return False
        band = min(4 * band, max_distance)
    return True


def banded_edit_distance(
    a: Sequence[int], b: Sequence[int], band: int, block_size: int = _STRIP_ROWS
) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    The distance matrix is processed ``block_size`` rows at a time, so memory is linear in the input
    lengths. Only the deltas between adjacent cells (-1, 0 or 1) are stored.
    """
    h_deltas = [1] * len(b)
    for block_start in range(0, len(a), block_size):
        block = a[block_start : block_start + block_size]
        match_masks: dict[int, int] = {}
        for row, symbol in enumerate(block):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row
        block_mask = (1 << len(block)) - 1
        high_bit = 1 << (len(block) - 1)
        v_pos, v_neg = block_mask, 0
        for column in range(
            max(block_start - band, 0), min(block_start + len(block) + band, len(b))
        ):
            eq_mask = match_masks.get(b[column], 0)
            h_in = h_deltas[column]
            xv = eq_mask | v_neg
            eq_mask |= h_in < 0
            xh = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask
            h_pos = v_neg | (block_mask ^ (xh | v_pos))
            h_neg = v_pos & xh
            h_deltas[column] = 1 if h_pos & high_bit else -1 if h_neg & high_bit else 0
            h_pos = h_pos << 1 | (h_in > 0)
            h_neg = h_neg << 1 | (h_in < 0)
            v_pos = (h_neg | (block_mask ^ (xv | h_pos))) & block_mask
            v_neg = h_pos & xv
    return len(a) + sum(h_deltas)
