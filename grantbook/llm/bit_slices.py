"""A bit-sliced index over one block of integer vectors.

See Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic" (2001). A slice is a bitmap holding one bit of one
attribute for every row, so each machine word operation adds or compares 64 rows at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BitSlicedBlock:
    """Rows sorted by ``ids``. ``slices[b, a]`` holds bit b of attribute a's offset from its minimum, ``lows[a]``."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        """Build the index. Requires at least one row."""
        order = np.argsort(ids, kind="stable")
        min_values = vectors.min(axis=0)
        offsets = np.ascontiguousarray((vectors[order] - min_values).T).view(np.uint64)
        num_bits = max(1, int(offsets.max()).bit_length())
        return cls(
            ids[order],
            min_values,
            np.stack([_pack_bitmaps(offsets >> bit & 1) for bit in range(num_bits)]),
        )

    def top_rows(
        self, query_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the top ``k`` rows by inner product for each query in ``weights``, excluding the query's own ID.

        Returns the query indices, row IDs and scores. Scores are arbitrary-precision Python integers.
        """
        score_slices = self._weighted_sums(weights)
        selected, tied = map(
            self._row_flags,
            _select_top_k(
                score_slices, _pack_bitmaps(self.ids != query_ids[:, None]), k
            ),
        )
        # Tied rows have exactly the same score. Rows are sorted by ID, so ties are broken by lowest ID.
        remaining_slots = k - selected.sum(axis=1, keepdims=True)
        query_idx, row_idx = np.nonzero(
            selected | tied & (np.cumsum(tied, axis=1) <= remaining_slots)
        )

        score_bits = (
            score_slices[:, query_idx, row_idx // 64]
            >> (row_idx % 64).astype(np.uint64)
            & 1
        )
        powers = np.array([1 << bit for bit in range(len(score_slices))], object)
        bigint_weights = weights.astype(object)
        baselines = bigint_weights @ self.lows.astype(object) + np.minimum(
            bigint_weights, 0
        ).sum(axis=1) * (2 ** len(self.slices) - 1)
        return (
            query_idx,
            self.ids[row_idx],
            powers @ score_bits.astype(object) + baselines[query_idx],
        )

    def _weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute each query's bit-sliced scores, minus a per-query constant, using shift-and-add.

        Negative weights multiply the bitwise complement of their attribute, which avoids subtraction.
        """
        num_bits, num_attributes, num_words = self.slices.shape
        operands = np.concatenate(
            [self.slices, ~self.slices, np.zeros((num_bits, 1, num_words), np.uint64)],
            axis=1,
        )
        operand_idx = np.arange(num_attributes) + num_attributes * (weights < 0)
        zero_operand_idx = 2 * num_attributes
        magnitudes = np.abs(weights).view(np.uint64)
        indices_by_shift = []
        for shift in range(max(1, int(magnitudes.max()).bit_length())):
            is_set = (magnitudes >> shift & 1).astype(bool)
            indices = np.sort(np.where(is_set, operand_idx, zero_operand_idx), axis=1)
            indices_by_shift.append(indices[:, : max(1, is_set.sum(axis=1).max())].T)

        sums, carries = [], []
        while addends := carries + [
            operands[len(sums) - shift][indices]
            for shift, indices in enumerate(indices_by_shift)
            if 0 <= len(sums) - shift < num_bits
        ]:
            sum_slice, carries = _add_bitmaps(np.concatenate(addends))
            sums.append(sum_slice)
        return np.stack(sums)

    def _row_flags(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            bitmaps.view(np.uint8), axis=1, count=len(self.ids), bitorder="little"
        ).view(bool)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum bitmaps of equal significance in place using carry-save addition. Returns the sum bitmap and the carries."""
    carries = []
    while len(addends) > 2:
        chunk_size = len(addends) // 3
        first = addends[:chunk_size]
        second = addends[chunk_size : 2 * chunk_size]
        third = addends[2 * chunk_size : 3 * chunk_size]
        carry = first & second
        first ^= second
        carry |= np.bitwise_and(first, third, out=second)
        third ^= first
        carries.append(carry)
        addends = addends[2 * chunk_size :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends), carries


def _select_top_k(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan from the most significant slice, returning rows definitely in the top ``k`` and rows tied at the cutoff."""
    selected = np.zeros_like(candidates)
    tied = candidates
    for bit_slice in score_slices[::-1]:
        expanded = selected | tied & bit_slice
        within_limit = np.bitwise_count(expanded).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_limit, expanded, selected)
        tied = tied & np.where(within_limit, ~bit_slice, bit_slice)
    return np.ascontiguousarray(selected), np.ascontiguousarray(tied)
