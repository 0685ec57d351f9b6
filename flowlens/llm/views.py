"""Hashed feature sets for the quality classifier's two document views: content and metadata."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowlens.llm.columns import column
from flowlens.llm.ragged import Ragged, hash_words, split_words

_FEATURE_BYTES = 3
_NUM_FEATURES = 1 << 8 * _FEATURE_BYTES
_STEM_CHARS = 5
_PUNCTUATION = ".,;:?\"'()"
# Word ratios are thermometer-encoded, with one feature for each edge that the ratio reaches.
_RATIO_BIN_EDGES = np.array([0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])


def content_features(texts: pa.Array) -> Ragged:
    """Extract hashed words and stems, plus ratios of uppercase, non-alphabetic, long and repeated words."""
    vocabulary, words = split_words(texts)
    terms = pc.utf8_lower(pc.utf8_trim(vocabulary, _PUNCTUATION)).dictionary_encode()
    stems = pc.utf8_slice_codeunits(
        terms.dictionary, 0, _STEM_CHARS
    ).dictionary_encode()
    hashes = np.stack(
        [
            hash_words(terms.dictionary),
            hash_words(stems.dictionary)[stems.indices.to_numpy()],
        ],
        axis=1,
    )
    term_ids = terms.indices.to_numpy()
    distinct_terms = words.with_values(term_ids[words.values]).distinct()
    lexical_features = (
        (hashes % _NUM_FEATURES).astype(np.int32)[distinct_terms.values].ravel()
    )

    def count_matching(vocab_mask: pa.Array) -> np.ndarray:
        return words.with_values(
            vocab_mask.to_numpy(zero_copy_only=False)[words.values]
        ).sums()

    repeats_previous = np.append(np.diff(words.values, prepend=-1) == 0, False)
    repeats_previous[words.offsets] = False
    counts = [
        count_matching(pc.utf8_is_upper(vocabulary)),
        count_matching(
            pc.invert(pc.utf8_is_alpha(terms.dictionary)).take(terms.indices)
        ),
        count_matching(
            pc.greater(pc.utf8_length(terms.dictionary), _STEM_CHARS).take(
                terms.indices
            )
        ),
        words.with_values(repeats_previous[:-1]).sums(),
        words.lengths - distinct_terms.lengths,
    ]
    ratios = np.stack(counts, axis=1) / np.maximum(words.lengths, 1)[:, None]
    bin_mask = (ratios[:, :, None] >= _RATIO_BIN_EDGES).reshape(len(words), -1)
    row_indices, ratio_features = np.nonzero(bin_mask)
    features = np.insert(
        lexical_features, 2 * distinct_terms.offsets[row_indices], ratio_features
    )
    return Ragged.of_lengths(
        features, 2 * distinct_terms.lengths + bin_mask.sum(axis=1)
    ).distinct()


def pack_features(features: Ragged) -> pa.Array:
    """Serialize feature sets to compact binary values that Spark stores and shuffles as opaque bytes."""
    raw_bytes = (
        features.values.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :_FEATURE_BYTES]
    )
    return Ragged(raw_bytes.ravel(), features.offsets * _FEATURE_BYTES).as_binary()


def unpack_features(packed: pa.Array) -> Ragged:
    raw_bytes = Ragged.of_bytes(packed)
    padded = np.append(raw_bytes.values, np.zeros(4, np.uint8))
    strided_view = np.ndarray(
        len(raw_bytes.values) // _FEATURE_BYTES,
        "<i4",
        padded,
        strides=(_FEATURE_BYTES,),
    )
    return Ragged(
        strided_view & (_NUM_FEATURES - 1), raw_bytes.offsets // _FEATURE_BYTES
    )


def metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each column's value, including null, and add a feature cross for each adjacent column pair.

    Numeric values are bucketed by order of magnitude.
    """
    value_hashes = []
    for name, field in zip(columns, docs.select(*map(column, columns)).schema):
        value = column(name)
        if isinstance(field.dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        value_hashes.append(F.xxhash64(F.lit(name), value.cast("string")))
    cross_hashes = [
        F.xxhash64(left, right) for left, right in zip(value_hashes, value_hashes[1:])
    ]
    feature_ids = (
        F.pmod(hash_value, F.lit(_NUM_FEATURES))
        for hash_value in value_hashes + cross_hashes
    )
    return F.array_distinct(F.array(*feature_ids).cast("array<int>"))
