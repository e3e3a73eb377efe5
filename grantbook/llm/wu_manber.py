"""Multi-pattern search over word sequences.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). Here the symbols are token ids and a
block is two tokens. The text is split into lanes that advance in lockstep, so each step is vectorised in NumPy.
"""

from __future__ import annotations

import numpy as np

from grantbook.llm.arrays import hash64

_BLOCK_SIZE = 2
_LANE_SIZE = 256
_SLOTS_PER_PATTERN = 8
_MAX_SHIFT = np.iinfo(np.uint8).max


class WuManber:
    """Matcher for distinct patterns of equal ``length``, each identified by its start offset in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> None:
        self.symbols = symbols
        self.starts = starts
        self.length = length
        self.block = min(_BLOCK_SIZE, length)
        self.last_block = length - self.block
        self.slot_bits = max(12, (len(starts) * _SLOTS_PER_PATTERN).bit_length())
        # Shift table: how far the search window can safely advance, indexed by the hash of its last block.
        self.shifts = np.full(
            2**self.slot_bits, min(self.last_block + 1, _MAX_SHIFT), np.uint8
        )
        for offset in range(self.last_block + 1):
            self.shifts[self._slots(symbols, starts + offset)] = min(
                self.last_block - offset, _MAX_SHIFT
            )
        keys = self._bucket_keys(symbols, starts)
        self.bucket_members = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.bucket_members]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted start offsets and the pattern indices of all matches in ``text``, including overlaps."""
        starts = self.candidates(text)
        keys = self._bucket_keys(text, starts)
        cursors, bucket_ends = (
            np.searchsorted(self.bucket_keys, keys, side) for side in ("left", "right")
        )
        matched_patterns = np.full(len(starts), -1)
        pending = np.arange(len(starts))
        while len(pending := pending[cursors[pending] < bucket_ends[pending]]):
            patterns = self.bucket_members[cursors[pending]]
            text_starts, pattern_starts = starts[pending], self.starts[patterns]
            is_match = np.all(
                [
                    text[text_starts + i] == self.symbols[pattern_starts + i]
                    for i in range(self.length)
                ],
                axis=0,
            )
            matched_patterns[pending[is_match]] = patterns[is_match]
            cursors[pending] += 1
            pending = pending[~is_match]
        return starts[matched_patterns >= 0], matched_patterns[matched_patterns >= 0]

    def candidates(self, text: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets that the shift table cannot rule out."""
        start_count = max(len(text) - self.length + 1, 0)
        is_candidate = np.zeros(start_count, bool)
        starts = np.arange(0, start_count, _LANE_SIZE)
        lane_ends = np.minimum(starts + _LANE_SIZE, start_count)
        while len(starts):
            shifts = self.shifts[self._slots(text, starts + self.last_block)]
            is_candidate[starts] = shifts == 0
            starts = starts + np.maximum(shifts, 1)
            in_lane = starts < lane_ends
            starts = starts[in_lane]
            lane_ends = lane_ends[in_lane]
        return np.flatnonzero(is_candidate)

    def _slots(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        blocks = (
            symbols[positions].astype(np.int64) << 32
            ^ symbols[positions + self.block - 1]
        )
        return (hash64(blocks) >> (64 - self.slot_bits)).astype(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from the hash of the last block (high bits) and of the first block (low bits)."""
        return self._slots(
            symbols, starts + self.last_block
        ) << self.slot_bits | self._slots(symbols, starts)
