"""Simple-8b encoding of token IDs: each 64-bit word holds a selector and as many IDs as fit.

Each slot stores ``id + 1``. Zero is an escape code for the next ID in a separate list, so a rare large
ID does not reduce the packing density of its word. Every block of ``BLOCK_SIZE`` IDs starts a new
word, and the block offsets allow any range to be decoded without reading earlier blocks.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 480
# Slot count and bit width of the 60-bit payload, indexed by selector (the top four bits of a word).
SLOT_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint8)

_PAYLOAD_BITS = 60
_OVERFLOW_WIDTH = 255


@dataclass(frozen=True)
class PackedIds:
    """A packed sequence of ``count`` IDs. Both offset arrays have one entry per block plus an end offset."""

    count: int
    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray) -> "PackedIds":
        """Pack unsigned 32-bit IDs."""
        # Escaping saves space above 15 bits with two-byte escapes, and above 20 bits with four-byte escapes.
        slot_bits, escape_dtype = (
            (15, np.uint16) if ids.max(initial=0) < 1 << 16 else (20, np.uint32)
        )
        escape_positions = np.flatnonzero(ids >= (1 << slot_bits) - 1)
        values = ids.astype(np.uint32) + np.uint32(1)
        values[escape_positions] = 0

        selectors = _densest_selectors(values)
        starts = _find_word_starts(SLOT_COUNTS.astype(np.uint8)[selectors])
        selectors = selectors[starts]
        words = selectors.astype(np.uint64) << _PAYLOAD_BITS
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            positions, shifts = _slot_positions_and_shifts(
                selector, starts[word_indices]
            )
            words[word_indices] |= np.bitwise_or.reduce(values[positions] << shifts)
        block_bounds = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
        offsets = (
            np.searchsorted(positions, block_bounds).astype(np.uint32)
            for positions in (starts, escape_positions)
        )
        return cls(
            len(ids), words, ids[escape_positions].astype(escape_dtype), *offsets
        )

    def decode(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Decode the IDs in ``[start, end)``. Unpacking is vectorised over all words with the same selector."""
        end = self.count if end is None else min(end, self.count)
        start = min(start, end)
        start_block = start // BLOCK_SIZE
        end_block = -(-end // BLOCK_SIZE)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
        counts = SLOT_COUNTS[selectors]
        starts = np.cumsum(counts) - counts
        values = np.empty(counts.sum(), np.uint32)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            positions, shifts = _slot_positions_and_shifts(
                selector, starts[word_indices]
            )
            values[positions] = (words[word_indices] >> shifts) & (
                (1 << int(BIT_WIDTHS[selector])) - 1
            )
        ids = values - np.uint32(1)
        ids[values == 0] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE]


def _slot_positions_and_shifts(
    selector: int, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID positions (one row per slot, one column per word) and the bit shift of each slot."""
    slots = np.arange(SLOT_COUNTS[selector])[:, None]
    return starts + slots, (slots * BIT_WIDTHS[selector]).astype(np.uint64)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position, without crossing a block boundary."""
    n_blocks = -(-len(values) // BLOCK_SIZE)
    max_widths = np.full(n_blocks * BLOCK_SIZE, _OVERFLOW_WIDTH, np.uint8)
    max_widths[: len(values)] = np.frexp(values.astype(np.float32))[1]
    max_widths = max_widths.reshape(n_blocks, BLOCK_SIZE)
    selectors = np.full(max_widths.shape, len(SLOT_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SLOT_COUNTS) - 1)):
        extra_slots = SLOT_COUNTS[selector] - SLOT_COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        fits = max_widths <= BIT_WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(values)]


def _find_word_starts(slot_counts: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing one word at a time across all blocks at once."""
    is_start = np.zeros(len(slot_counts) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(slot_counts), BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + slot_counts[positions]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])
