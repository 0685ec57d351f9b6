"""Encode text as sampled SentencePiece IDs for subword regularisation, and decode IDs back to text.

Both are narrow transformations and need no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import wrap_rows, column, text_of, unwrap_rows
from flowlens.llm.piece_lattice import LATTICE_BYTES, PieceModel
from flowlens.llm.ragged import Ragged, chunks
from flowlens.llm.resources import (
    WorkerLocalBroadcast,
    read_vocabulary,
    configure_arrow_batch_size,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    alpha: float = 0.3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, sampled from all segmentations of the text, and a ``lossless`` flag.

    An ``alpha`` of 0 samples uniformly; a large value almost always picks the most likely segmentation.
    Sampling depends only on text, key and ``seed``, so it is deterministic across retries and partitionings.
    Use a different seed per epoch to vary it. Rows with equal text and key, including nulls, get equal IDs.

    The model's normalisation is skipped and out-of-vocabulary characters use byte fallback, so decoding
    returns the exact input. ``lossless`` reports that round-trip check. Null or empty text yields no IDs.
    """
    configure_arrow_batch_size(docs.sparkSession)
    model = WorkerLocalBroadcast(
        docs.sparkSession,
        PieceModel,
        read_vocabulary(model_path, DEFAULT_MODEL_FILE),
        alpha,
    )

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        def encode_chunk(chunk: slice) -> pa.Array:
            ids = model.get().sample(texts[chunk], seeds[chunk].to_numpy())
            lossless = pc.equal(model.get().decode(ids), texts[chunk].cast(pa.binary()))
            return pa.StructArray.from_arrays(
                [ids.as_lists(), lossless], ["ids", "lossless"]
            )

        # Share the system allocator with NumPy so Arrow reuses freed memory instead of keeping its own pool.
        pa.set_memory_pool(pa.system_memory_pool())
        return pa.concat_arrays(
            [encode_chunk(chunk) for chunk in chunks(texts, LATTICE_BYTES)]
        )

    row_seed = F.xxhash64(F.lit(seed).cast("long"), column(key).cast("string"))
    encoded_df = wrap_rows(docs, drawn=encode_batch(text_of(text), row_seed))
    return unwrap_rows(
        encoded_df, piece_ids=F.col("drawn.ids"), lossless=F.col("drawn.lossless")
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, ids: str = "piece_ids"
) -> DataFrame:
    """Decode each array of piece IDs, sampled or not, into a ``text`` column.

    Null arrays and control pieces decode to an empty string. Null or unknown IDs and invalid UTF-8
    sequences become U+FFFD.
    """
    configure_arrow_batch_size(df.sparkSession)
    model = WorkerLocalBroadcast(
        df.sparkSession,
        PieceModel,
        read_vocabulary(model_path, DEFAULT_MODEL_FILE),
        0.0,
    )

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return model.get().decode(
            Ragged.of_lengths(np.asarray(id_lists.flatten().fill_null(-1)), lengths)
        )

    return df.withColumn(
        "text", F.make_valid_utf8(decode_batch(column(ids)).cast("string"))
    )
