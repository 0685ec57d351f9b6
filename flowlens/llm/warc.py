"""Write web pages to WARC archives, and read archives back as verified records.

Tasks stream the files through PyArrow, so archives can be of any size and on any filesystem it
supports: a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlens.llm.columns import column, content_key
from flowlens.llm.ragged import CHUNK_BYTES
from flowlens.llm.resources import prepare_output_dir, part_file_name
from flowlens.llm.warc_format import (
    PAGE_ID_FIELD,
    CorruptRecordError,
    compute_warc_digest,
    encode_record,
    read_records,
)
from flowlens.operators.joins import join_lookup, join_sparse
from flowlens.sources.storage import Location, stage_as_parquet
from flowlens.sources.task_files import new_file, open_file

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, refers_to string, "
    "date string, url string, page_id long, payload_digest string, payload binary, error string"
)
WARC_SUFFIX = ".warc.gz"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_FIELD_BYTES = 1000


def write_warc(
    pages: DataFrame,
    output_dir: Location,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to a new directory, one WARC file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored
    as a response and the others as revisits of it. Rows that tie on that id are all responses, and
    null ids sort lowest. Null HTML becomes an empty payload and a null URL becomes ``about:blank``.
    Other columns are ignored, and empty input produces no archives.

    Returns the manifest (``file``, ``n_records``), saved in the ``manifest`` subdirectory on completion.
    """
    captures = pages.select(
        column("page_id").cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url"),
        F.coalesce(column("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("content", content_key(F.col("payload")))
    originals = stage_as_parquet(
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    revisit_target = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")
    )
    records = join_sparse(captures, originals, ["content"]).select(
        "page_id", "url", "payload", revisit_target.alias("original")
    )
    output_uri = prepare_output_dir(output_dir)
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        file_name = part_file_name(WARC_SUFFIX)
        n_records = 0
        with new_file(output_uri, file_name) as archive:
            for row in chain([first_row], rows):
                archive.write(_encode_page_record(**row, stamp=timestamp, level=level))
                n_records += 1
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})

    manifest_dir = output_dir / "manifest"
    schema = "file string, n_records long"
    records.mapInArrow(write_partition, schema).write.parquet(manifest_dir.path)
    return pages.sparkSession.read.schema(schema).parquet(manifest_dir.literal)


def _encode_page_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original: int | None,
    stamp: str,
    level: int,
) -> bytes:
    digest = compute_warc_digest(payload)
    is_revisit = original is not None

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{target_page_id}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": stamp,
        "WARC-Target-URI": quote(url, safe=punctuation),
        PAGE_ID_FIELD: page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload), level
    )


def read_warc(
    input_dir: Location, strict: bool = False, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under a directory; see ``RECORD_SCHEMA`` for the columns.

    Each file is decompressed sequentially by one task. A valid record fills its gzip member exactly as
    its ``Content-Length`` specifies and matches its declared block and payload digests. A record that
    is invalid or exceeds ``max_record_bytes`` fails a ``strict`` read. Otherwise it becomes a row with
    an ``error`` and no content, and reading resumes at the next member. ``payload`` is the block without
    any HTTP header, or null for a revisit; ``payload_digest`` is the payload's hex SHA-1.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            with open_file(uri) as archive:
                for record in read_records(archive, max_record_bytes):
                    if strict and "error" in record:
                        raise CorruptRecordError(
                            f"{uri} at byte {record['offset']}: {record['error']}"
                        )
                    buffer.append({"file": uri, **record})
                    buffered_bytes += _MAX_FIELD_BYTES + len(
                        record.get("payload") or b""
                    )
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files = input_dir.spark.read.load(
        input_dir.literal,
        "binaryFile",
        pathGlobFilter=f"*{WARC_SUFFIX}",
        recursiveFileLookup=True,
    )
    return files.select("_metadata.file_path").mapInArrow(read_partition, schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the given columns of the record that each revisit refers to.

    The struct is null for non-revisit records and when the original is missing. ``records`` is
    scanned several times, so materialize it first.
    """
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id"))
        .where("record_id IS NOT NULL")
        .distinct()
    )
    originals = stage_as_parquet(
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*map(column, columns))).alias("original"))
    )
    base_records = records.drop("original")
    revisits = join_lookup(
        base_records.where("refers_to IS NOT NULL"), originals, ["refers_to"], "left"
    )
    return base_records.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
