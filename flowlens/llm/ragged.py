"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of Arrow batches in tasks."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at a time, regardless of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        return cls.of_lengths(
            lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from non-null strings or binary values."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, indices: np.ndarray) -> "Ragged":
        return self._runs(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )

    def heads(self, lengths: np.ndarray) -> "Ragged":
        """Truncate each row ``i`` to at most ``lengths[i]`` values."""
        return self._runs(self.offsets[:-1], np.minimum(lengths, self.lengths))

    def sums(self) -> np.ndarray:
        non_empty = self.lengths > 0
        sums = np.zeros(len(self))
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=float
        )
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.with_values(values).where(is_first[:-1])

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def _runs(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return Ragged(self.values[indices], offsets)


def chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of non-null texts, about ``target_bytes`` each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(
            np.diff((np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes)
        )
        + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
        if end > start
    )


def find_split_offsets(texts: Ragged, split_table: np.ndarray) -> np.ndarray:
    """Return the text boundaries and every offset where ``split_table[left byte, right byte]`` is true."""
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1:-1] = split_table.take(
        texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace and return the vocabulary and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = Ragged.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(tokens).to_numpy()
    )
    empty_id = pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, (
        word_ids if empty_id < 0 else word_ids.where(word_ids.values != empty_id)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
