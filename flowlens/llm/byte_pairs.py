"""Tokenize batches of text with a ``tokenizers`` file, encoding each distinct word only once."""

import json
from string import ascii_letters

import numpy as np
import pyarrow as pa
import tokenizers

from flowlens.llm.ragged import Ragged, find_split_offsets

_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_WHITESPACE_FINAL_BYTES = {
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
}


class BatchTokenizer:
    """Caching tokenizer that returns the same ids as encoding each full text without adding special tokens.

    A byte-level tokenizer always splits where whitespace begins, and between a letter and punctuation.
    Texts are pre-split at those boundaries, so most segments hit the cache. Other tokenizers get unsplit texts.
    """

    def __init__(self, tokenizer_json: bytes, special_as_text: bool):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._splits = _build_safe_split_table(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        text_bytes = Ragged.of_bytes(texts)
        split_offsets = find_split_offsets(text_bytes, self._splits)
        segments = (
            Ragged(text_bytes.values, split_offsets).as_binary().dictionary_encode()
        )

        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        packed_ids = Ragged.of_bytes(
            self._ids_of(distinct_segments).take(segments.indices)
        )
        return Ragged(
            packed_ids.values.view(np.uint32),
            packed_ids.offsets[np.searchsorted(split_offsets, text_bytes.offsets)] // 4,
        )

    def _ids_of(self, segments: np.ndarray) -> pa.Array:
        """Return each segment's token ids as packed uint32 bytes, encoding only cache misses."""
        packed_ids = np.fromiter(map(self._known.get, segments), object, len(segments))
        cache_misses = np.flatnonzero(np.equal(packed_ids, None))
        if len(cache_misses):
            words = [segment.decode() for segment in segments[cache_misses]]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, int), minlength=len(cache_misses)
            )
            token_ids = Ragged.of_lengths(np.array(encoding.ids, np.uint32), lengths)
            packed_ids[cache_misses] = token_ids.as_binary().to_numpy(
                zero_copy_only=False
            )
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(
                    entry
                    for entry in zip(segments[cache_misses], packed_ids[cache_misses])
                    if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
                )
        return pa.array(packed_ids, pa.binary())


def _build_safe_split_table(tokenizer_config: dict) -> np.ndarray:
    """Build a 256x256 lookup table marking the byte pairs that the tokenizer always splits between."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    added_tokens = tokenizer_config.get("added_tokens") or []
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not tokenizer_config.get("normalizer")
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
    )
    split_table = np.zeros((256, 256), bool)
    if splits_at_spaces:
        split_table[ord("!") : 0x7F, list(b" \n")] = True
        split_table[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
        split_table[
            np.ix_(
                sorted(set(range(0x80, 0xC0)) - _WHITESPACE_FINAL_BYTES), list(b" \n")
            )
        ] = True
    for token_bytes in (token["content"].encode() for token in added_tokens):
        split_table[list(token_bytes[:-1]), list(token_bytes[1:])] = False
    return split_table
