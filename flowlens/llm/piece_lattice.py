"""Sample SentencePiece segmentations by forward filtering and backward sampling.

The lattice of a text has an edge wherever a piece matches. It splits into independent segments at
every boundary that no piece can span, so it is built once per distinct segment. All segments in a
batch are then processed together with vectorized NumPy operations.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from flowlens.llm.ragged import Ragged, chunks, find_split_offsets, splitmix64

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_CHAR_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
_DEAD, _ROOT = 0, 1
# Target chunk size. Sampling uses roughly 50 times the size of its input text in memory.
LATTICE_BYTES = 720 << 10
# The odd increment that SplitMix64 adds to its state between draws.
_STRIDE = 0x9E3779B97F4A7C15


class _Lattice(NamedTuple):
    """Lattice edges in CSR layout. Those ending at byte ``i`` are ``first[i]:first[i + 1]``, longest first."""

    first: np.ndarray
    pieces: np.ndarray
    lengths: np.ndarray
    chances: np.ndarray


class PieceModel:
    """A SentencePiece vocabulary with byte fallback, weighted for sampling.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    the power ``alpha``. A unigram model provides these directly. A BPE model only ranks its pieces,
    so a Zipf distribution is assumed.
    """

    def __init__(self, model: bytes, alpha: float):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self._byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self._byte_pieces.tolist())):
            raise ValueError(
                "only a model with byte fallback can encode every text without loss"
            )
        self._leading_space = "".join(processor.encode("a", out_type=str)).startswith(
            _SPACE_MARKER
        )

        piece_bytes = [_piece_to_bytes(processor, piece) for piece in ids]
        self._spellings = pa.array([*piece_bytes, _REPLACEMENT_CHAR_BYTES], pa.binary())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_pieces = {
            piece: piece_bytes[piece]
            for piece in ids
            if not any(check(piece) for check in special_checks)
        }
        self._weights = alpha * _log_probabilities(
            np.array([processor.get_score(piece) for piece in ids]), normal_pieces
        )
        self._trie, self._piece_at = _build_trie(normal_pieces)
        self._never_spanned = np.ones((256, 256), bool)
        self._never_spanned[:, 0x80:0xC0] = False
        for left, right in {
            pair
            for encoded in normal_pieces.values()
            for pair in zip(encoded, encoded[1:])
        }:
            self._never_spanned[left, right] = False

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> Ragged:
        """Sample one segmentation per text. The result depends only on the text and its seed."""
        text_bytes = Ragged.of_bytes(texts)
        if self._leading_space:
            non_empty = text_bytes.lengths > 0
            text_bytes = Ragged.of_lengths(
                np.insert(
                    text_bytes.values, text_bytes.offsets[:-1][non_empty], ord(" ")
                ),
                text_bytes.lengths + non_empty,
            )
        split_offsets = find_split_offsets(text_bytes, self._never_spanned)
        segments = Ragged(text_bytes.values, split_offsets).as_binary()
        # Each random draw is a hash of the seed and the byte's offset within its own text.
        base_states = (
            seeds.view(np.uint64) - text_bytes.offsets[:-1].astype(np.uint64) * _STRIDE
        )
        base_states = np.repeat(
            base_states, np.diff(np.searchsorted(split_offsets, text_bytes.offsets))
        )

        piece_ending_at = np.full(len(text_bytes.values), -1, np.int32)
        for chunk in chunks(segments, 2 * LATTICE_BYTES):
            dict_encoded = segments[chunk].dictionary_encode()
            distinct_segments = Ragged.of_bytes(dict_encoded.dictionary)
            nodes = distinct_segments.offsets[1:][dict_encoded.indices.to_numpy()] - 1
            starts = split_offsets[:-1][chunk]
            positions = split_offsets[1:][chunk] - 1
            _sample_backward(
                self._filter_forward(distinct_segments),
                nodes,
                starts,
                positions,
                base_states[chunk],
                piece_ending_at,
            )
        return text_bytes.with_values(piece_ending_at).where(piece_ending_at >= 0)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of ids to bytes. Control pieces are dropped and unknown ids become U+FFFD."""
        unknown_id = len(self._spellings) - 1
        valid_ids = np.where(
            (ids.values < 0) | (ids.values > unknown_id), unknown_id, ids.values
        )
        piece_bytes = Ragged.of_bytes(self._spellings.take(valid_ids))
        texts = Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]).as_binary()
        if not self._leading_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _matches(self, segments: Ragged) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Return the lattice edges as (length, last byte positions, piece ids) groups, longest first."""
        data = segments.values
        segment_ends = np.repeat(segments.offsets[1:], segments.lengths)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(data))
        has_piece = np.zeros(len(char_starts), bool)
        char_indices = np.arange(len(char_starts))
        positions = char_starts
        nodes = np.full(len(char_starts), _ROOT)
        matches = []
        while len(positions):
            length, byte = len(matches) + 1, data[positions]
            nodes = self._trie[self._trie[nodes * 16 + (byte >> 4)] * 16 + (byte & 15)]
            pieces = self._piece_at[nodes]
            matched = np.flatnonzero(pieces >= 0)
            matches.append((length, positions[matched], pieces[matched]))
            has_piece[char_indices[matched]] |= (
                char_widths[char_indices[matched]] == length
            )
            active = np.flatnonzero(
                (nodes != _DEAD) & (positions + 1 < segment_ends[positions])
            )
            char_indices = char_indices[active]
            positions = positions[active] + 1
            nodes = nodes[active]
        fallback_positions = np.flatnonzero(np.repeat(~has_piece, char_widths))
        return [
            *reversed(matches),
            (1, fallback_positions, self._byte_pieces[data[fallback_positions]]),
        ]

    def _filter_forward(self, segments: Ragged) -> _Lattice:
        """Run the forward pass: sum the weights of all paths to each byte and normalize its incoming edges."""
        matches = self._matches(segments)
        num_bytes = len(segments.values)
        edge_counts = np.bincount(
            np.concatenate([positions for _, positions, _ in matches]),
            minlength=num_bytes,
        )
        edges = Ragged.of_lengths(np.arange(edge_counts.sum()), edge_counts)
        pieces, lengths = np.empty((2, len(edges.values)), np.int32)
        next_slot = edges.offsets[:-1].copy()
        for length, positions, matched_pieces in matches:
            slots = next_slot[positions]
            pieces[slots], lengths[slots], next_slot[positions] = (
                matched_pieces,
                length,
                slots + 1,
            )

        log_totals = np.zeros(num_bytes)
        edge_probs = np.empty(len(pieces))
        end_positions = np.flatnonzero(edge_counts)
        depths = segments.places()[end_positions]
        by_depth = Ragged.of_lengths(
            end_positions[np.argsort(depths, kind="stable")], np.bincount(depths)
        )
        for depth in np.flatnonzero(by_depth.lengths):
            positions = by_depth.values[
                by_depth.offsets[depth] : by_depth.offsets[depth + 1]
            ]
            incoming = edges.take(positions)
            in_degrees = edge_counts[positions]
            edge_lengths = lengths[incoming.values]
            group_starts = incoming.offsets[:-1]
            prefix_scores = np.where(
                edge_lengths > depth,
                0.0,
                log_totals[np.repeat(positions, in_degrees) - edge_lengths],
            )
            scores = prefix_scores + self._weights[pieces[incoming.values]]
            max_scores = np.maximum.reduceat(scores, group_starts)
            exp_scores = np.exp(scores - np.repeat(max_scores, in_degrees))
            sums = np.add.reduceat(exp_scores, group_starts)
            log_totals[positions], edge_probs[incoming.values] = max_scores + np.log(
                sums
            ), exp_scores / np.repeat(sums, in_degrees)
        # The last edge at each byte absorbs any probability mass lost to rounding.
        edge_probs[edges.offsets[end_positions + 1] - 1] = np.inf
        return _Lattice(edges.offsets, pieces, lengths, edge_probs)


def _sample_backward(
    lattice: _Lattice,
    nodes: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    base_states: np.ndarray,
    piece_ending_at: np.ndarray,
) -> None:
    """Sample pieces from each segment's end back to its start, writing each to ``piece_ending_at`` at its last byte."""
    while len(positions):
        draws = (
            splitmix64(base_states + positions.view(np.uint64) * _STRIDE) >> 11
        ).view(np.int64) * 2.0**-53
        edges = lattice.first[nodes]
        draws -= lattice.chances[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] += 1
            draws[pending] -= lattice.chances[edges[pending]]
            pending = pending[draws[pending] >= 0]
        piece_ending_at[positions] = lattice.pieces[edges]
        lengths = lattice.lengths[edges]
        positions = positions - lengths
        nodes = nodes - lengths
        active = np.flatnonzero(positions >= starts)
        nodes = nodes[active]
        starts = starts[active]
        positions = positions[active]
        base_states = base_states[active]


def _piece_to_bytes(
    processor: sentencepiece.SentencePieceProcessor, piece: int
) -> bytes:
    token = processor.id_to_piece(piece)
    if processor.is_byte(piece):
        return bytes([int(token[1:-1], 16)])
    if processor.is_unknown(piece):
        return _REPLACEMENT_CHAR_BYTES
    return (
        b""
        if processor.is_control(piece)
        else token.replace(_SPACE_MARKER, " ").encode()
    )


def _log_probabilities(
    scores: np.ndarray, normal_pieces: dict[int, bytes]
) -> np.ndarray:
    """Return unigram scores unchanged, or convert all-integer scores (BPE ranks) to Zipf log probabilities."""
    if (scores != np.rint(scores)).any():
        return scores
    ranked = sorted(normal_pieces, key=lambda piece: -scores[piece])
    zipf = 1 / np.arange(1, len(ranked) + 1)
    log_probs = np.full(len(scores), np.log(zipf[-1] / zipf.sum()))
    log_probs[ranked] = np.log(zipf / zipf.sum())
    return log_probs


def _build_trie(piece_bytes: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build a nibble trie. Return its transition table (16 children per node) and each node's piece id or -1."""
    children, pieces = {}, {}
    for piece, encoded in piece_bytes.items():
        node = _ROOT
        for byte in encoded:
            for nibble in divmod(byte, 16):
                node = children.setdefault(
                    node * 16 + nibble, len(children) + _ROOT + 1
                )
        pieces[node] = piece
    piece_at = np.full(len(children) + _ROOT + 1, -1, np.int32)
    piece_at[list(pieces)] = list(pieces.values())
    trie = np.full(len(piece_at) * 16, _DEAD, np.int32)
    trie[list(children)] = list(children.values())
    return trie, piece_at
