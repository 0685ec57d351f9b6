"""Store a corpus as one ordered stream of token ids, in Simple-8b encoded shard files.

A directory holds the shards and a Parquet ``index`` with each shard's offset in the stream. A shard
is a sequence of self-contained frames of whole documents. All numbers are little-endian. Frame layout:

* a header: the magic ``S8B1``, the bytes per escape and the CRC-32 of the body (32 bits each), then
  the document, token, word and escape counts (64 bits each);
* the packed words (64 bits each), the document ids (64) and the per-document token counts (32);
* one word offset per block plus an end offset (32 bits each), then the same for the escapes;
* the escapes, then a null mask with one byte per document, set to 1 if its id is null.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.byte_pairs import BatchTokenizer
from flowlens.llm.columns import column, text_of
from flowlens.llm.ragged import Ragged, chunks
from flowlens.llm.resources import (
    WorkerLocalBroadcast,
    prepare_output_dir,
    part_file_name,
    read_vocabulary,
)
from flowlens.llm.simple8b import BLOCK_SIZE, PackedIds
from flowlens.sources.storage import Location, stage_as_parquet
from flowlens.sources.task_files import new_file, open_file

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAGIC = b"S8B1"
_HEADER_FORMAT = "<4sIIQQQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_SHARD_SCHEMA = "file string, n_documents long, n_tokens long"


class Frame(NamedTuple):
    """A batch of consecutive documents with their ids, token counts and packed tokens."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: PackedIds

    def to_bytes(self) -> bytes:
        tokens = self.tokens
        counts = len(self.lengths), tokens.count, len(tokens.words), len(tokens.escapes)
        arrays = (
            tokens.words,
            self.doc_ids.fill_null(0),
            self.lengths,
            tokens.word_offsets,
            tokens.escape_offsets,
            tokens.escapes,
            self.doc_ids.is_null(),
        )
        layout = _frame_layout(tokens.escapes.itemsize, *counts)
        body = b"".join(
            np.asarray(array).astype(dtype).tobytes()
            for array, (dtype, _) in zip(arrays, layout)
        )
        return (
            struct.pack(
                _HEADER_FORMAT,
                _MAGIC,
                tokens.escapes.itemsize,
                zlib.crc32(body),
                *counts,
            )
            + body
        )


def _frame_layout(
    escape_bytes: int, n_docs: int, n_tokens: int, n_words: int, n_escapes: int
) -> list[tuple[str, int]]:
    """Return the dtype and length of each array in a frame."""
    offsets = ("<u4", -(-n_tokens // BLOCK_SIZE) + 1)
    escapes = (f"<u{escape_bytes}", n_escapes)
    return [
        ("<u8", n_words),
        ("<i8", n_docs),
        ("<u4", n_docs),
        offsets,
        offsets,
        escapes,
        ("?", n_docs),
    ]


def read_frames(shard: BinaryIO) -> Iterator[Frame]:
    """Yield the frames of an open shard, raising ``ValueError`` on a corrupt frame."""
    while header := shard.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise ValueError("not a frame of token ids")
        _, escape_bytes, expected_crc, *counts = struct.unpack(_HEADER_FORMAT, header)
        arrays, actual_crc = [], 0
        for dtype, length in _frame_layout(escape_bytes, *counts):
            buffer = shard.read(np.dtype(dtype).itemsize * length)
            actual_crc = zlib.crc32(buffer, actual_crc)
            arrays.append(np.frombuffer(buffer, dtype, length))
        if actual_crc != expected_crc:
            raise ValueError("a frame of token ids fails its checksum")
        words, doc_ids, lengths, word_offsets, escape_offsets, escapes, null_mask = (
            arrays
        )
        tokens = PackedIds(counts[1], words, escapes, word_offsets, escape_offsets)
        yield Frame(pa.array(doc_ids, mask=null_mask), lengths, tokens)


def write_token_shards(
    docs: DataFrame,
    output_dir: Location,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    special_as_text: bool = False,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and write the shards sorted by integer key.

    Null keys sort first, ties are broken by a hash of the text, and duplicate rows are kept. A null or
    empty text produces only ``eos_id``. With ``special_as_text``, special token strings in the input
    are tokenized as plain text. Other columns are ignored, and empty input produces no shards.

    The text is shuffled once to range-partition it by key, and each task writes one shard.
    ``output_dir`` must be new, and the output is complete once the index has been written.

    Returns the index, with each shard's ``file``, ``n_documents``, ``n_tokens`` and ``start``.
    """
    tokenizer_definition = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER_FILE)
    tokenizer = WorkerLocalBroadcast(
        docs.sparkSession, BatchTokenizer, tokenizer_definition, special_as_text
    )
    output_uri = prepare_output_dir(output_dir)

    def encode_frame(batch: pa.RecordBatch) -> Frame:
        ids = tokenizer.get().encode(batch["text"])
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], eos_id)
        return Frame(batch["doc_id"], ids.lengths + 1, PackedIds.encode(ids_with_eos))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (
            encode_frame(batch[chunk])
            for batch in batches
            for chunk in chunks(batch["text"])
        )
        if (first_frame := next(frames, None)) is None:
            return
        file_name = part_file_name(".s8b")
        n_documents = 0
        n_tokens = 0
        with new_file(output_uri, file_name) as shard:
            for frame in chain([first_frame], frames):
                shard.write(frame.to_bytes())
                n_documents += len(frame.lengths)
                n_tokens += frame.tokens.count
        yield pa.record_batch(
            {"file": [file_name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    # Include the input partition id in the range key so that even identical rows cannot cause skew.
    sorted_docs = (
        docs.select(
            column(key_col).cast("long").alias("doc_id"),
            text_of(text_col).alias("text"),
        )
        .withColumns({"content": F.xxhash64("text"), "origin": F.spark_partition_id()})
        .repartitionByRange("doc_id", "content", "origin")
        .sortWithinPartitions("doc_id", "content")
    )
    shards = stage_as_parquet(
        sorted_docs.select("doc_id", "text").mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    # A single-partition window is safe here because there is only one row per shard.
    preceding_window = (
        Window.partitionBy(F.lit(0))
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    index = shards.withColumn(
        "start", F.zeroifnull(F.sum("n_tokens").over(preceding_window))
    )
    index.write.parquet((output_dir / "index").path)
    return read_shard_index(output_dir)


def read_shard_index(shard_dir: Location) -> DataFrame:
    return shard_dir.spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        (shard_dir / "index").literal
    )


def read_token_shards(shard_dir: Location, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, with ``as_bytes``, a binary value of little-endian uint32 ids. Each shard
    is decoded frame by frame in a single task. A corrupt or truncated shard fails the read.
    """
    shard_dir_uri = shard_dir.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with open_file(f"{shard_dir_uri}/{entry['file']}") as shard:
                for frame in read_frames(shard):
                    ids = Ragged.of_lengths(
                        frame.tokens.decode().astype("<u4" if as_bytes else int),
                        frame.lengths,
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": frame.doc_ids,
                            "start": start + ids.offsets[:-1],
                            "n_tokens": ids.lengths,
                            "ids": ids.as_binary() if as_bytes else ids.as_lists(),
                        }
                    )
                    start += frame.tokens.count
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} does not hold the {entry['n_tokens']} ids that the index lists"
                )

    index = read_shard_index(shard_dir)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return index.repartition(max(1, index.count())).mapInArrow(read_partition, schema)
