"""Build shingle sets and compare them by Jaccard similarity within a bounded group of documents."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowlens.llm.ragged import Ragged, hash_words, splitmix64, split_words

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than ``width`` words yields
    one shingle, and a text without words yields none.
    """
    vocabulary, word_ids = split_words(pc.ascii_lower(texts))
    padding = width - 1
    padded = np.insert(
        hash_words(vocabulary)[word_ids.values],
        np.repeat(word_ids.offsets[1:], padding),
        0,
    )
    hashes = padded.copy()
    for offset in range(1, width):
        hashes *= np.uint64(_HASH_MULTIPLIER)
        hashes[:-offset] += padded[offset:]
    counts = np.maximum(word_ids.lengths - padding, word_ids.lengths > 0)
    return (
        Ragged.of_lengths(hashes.view(np.int64), word_ids.lengths + padding)
        .heads(counts)
        .distinct()
    )


class PairwiseSetComparator:
    """Finds similar pairs among a few thousand sets using length and prefix filtering.

    ``shared_shingles`` holds each set's shingles in ascending frequency order, excluding those unique to
    that set; ``sizes`` holds the full set sizes. Under any global ordering, similar sets overlap within
    their first ``prefix_lengths`` shingles. A pair is therefore verified only if its prefixes overlap
    under the given ordering and under ``orders - 1`` pseudorandom ones.
    """

    def __init__(
        self,
        shared_shingles: Ragged,
        sizes: np.ndarray,
        prefix_lengths: np.ndarray,
        threshold: Fraction,
        orders: int,
    ):
        self._sizes = sizes.astype(np.int64)
        self._threshold = threshold
        length_mask = (
            self._sizes[:, None] * threshold.denominator
            >= self._sizes * threshold.numerator
        )
        self.candidates = (
            length_mask
            & length_mask.T
            & _pairwise_overlap_mask(shared_shingles.heads(prefix_lengths))
        )
        for seed in range(1, orders):
            reordered = shared_shingles.with_values(
                splitmix64(shared_shingles.values.view(np.uint64) + seed)
            ).distinct()
            self.candidates &= _pairwise_overlap_mask(reordered.heads(prefix_lengths))
        self._bits = _build_bit_matrix(
            shared_shingles.rows(),
            np.unique(shared_shingles.values, return_inverse=True)[1],
        )

    def partners(self, index: int, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Jaccard similarities of the sets in ``mask`` that are similar to set ``index``."""
        candidates = np.flatnonzero(self.candidates[index] & mask)
        intersection = np.bitwise_count(self._bits[candidates] & self._bits[index]).sum(
            axis=1, dtype=np.int64
        )
        union = self._sizes[candidates] + self._sizes[index] - intersection
        is_similar = (
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        return candidates[is_similar], intersection[is_similar] / union[is_similar]

    def groups(self) -> Iterator[list[int]]:
        """Yield connected components, each starting with its lowest index. Visited sets are skipped as candidates."""
        unvisited = np.ones(len(self._sizes), bool)
        for root in range(len(unvisited)):
            if unvisited[root]:
                unvisited[root], component = False, [root]
                for member in component:
                    if not unvisited.any():
                        break
                    neighbours, _ = self.partners(member, unvisited)
                    unvisited[neighbours] = False
                    component += neighbours.tolist()
                yield component


def _pairwise_overlap_mask(sets: Ragged) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that intersect. All sets must be non-empty."""
    codes = np.unique(sets.values, return_inverse=True)[1]
    inverted_index = _build_bit_matrix(codes, sets.rows())
    overlap_bits = np.bitwise_or.reduceat(
        inverted_index[codes], sets.offsets[:-1]
    ).astype("<u8")
    return np.unpackbits(
        overlap_bits.view(np.uint8), axis=1, count=len(sets), bitorder="little"
    ).view(bool)


def _build_bit_matrix(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Build a bit matrix of 64-bit words with a bit set for each (row, column) pair. Pairs must be distinct."""
    height = rows.max() + 1
    width = columns.max() // 64 + 1
    words = np.zeros(height * width, np.uint64)
    np.add.at(
        words,
        rows * width + (columns >> 6),
        np.uint64(1) << (columns & 63).astype(np.uint64),
    )
    return words.reshape(height, width)
