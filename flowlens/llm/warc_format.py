"""Encode and parse WARC 1.1 archives with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PAGE_ID_FIELD = "WARC-Page-ID"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate's maximum compression ratio is about 1000:1, which bounds the decompressed size of a chunk.
_READ_CHUNK_BYTES = 16 << 10
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(ValueError):
    """Raised when a record fails validation. The message gives the reason."""


def compute_warc_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the block digest and length and omitting None fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        level,
        _GZIP_WBITS,
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[dict]:
    """Decompress and verify gzip members sequentially, holding one record in memory at a time.

    A corrupt record has only ``offset``, ``length`` and ``error``, and reading continues after it.
    """
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_CHUNK_BYTES):
        try:
            content, buffer = _inflate_member(stream, buffer, max_record_bytes)
            if len(content) > max_record_bytes:
                raise CorruptRecordError(f"larger than {max_record_bytes} bytes")
            record = _parse_record(content)
        except zlib.error as exc:
            record, buffer = {"error": f"broken gzip member: {exc}"}, _seek_next_member(
                stream, offset + 1
            )
        except CorruptRecordError as exc:
            record = {"error": str(exc)}
        end = stream.tell() - len(buffer)
        yield {"offset": offset, "length": end - offset, **record}
        offset = end


def _inflate_member(
    stream: BinaryIO, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Return a member's content, truncated shortly after ``max_bytes``, and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while buffer:
        decompressed = decompressor.decompress(buffer)
        if len(content) <= max_bytes:
            content += decompressed
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        buffer = stream.read(_READ_CHUNK_BYTES)
    raise zlib.error("the file ends inside it")


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` to the next gzip header and return the buffered bytes starting at it."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(_READ_CHUNK_BYTES):
        window = window[-len(_GZIP_MAGIC) :] + chunk
        if (magic_index := window.find(_GZIP_MAGIC)) >= 0:
            return window[magic_index:]
    return b""


def _parse_record(content: bytes) -> dict:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise CorruptRecordError("not a WARC record")
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = _parse_int64(fields.get("content-length", ""))
    if length != len(body) - len(_HEADER_TERMINATOR) or not body.endswith(
        _HEADER_TERMINATOR
    ):
        raise CorruptRecordError("Content-Length does not frame the block")
    block = body[:length]
    _verify_digest("block", fields.get("warc-block-digest"), block)

    declared_digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        algorithm, digest = (
            _parse_digest(declared_digest) if declared_digest else (None, None)
        )
        payload = None
        digest = digest if algorithm == "sha1" else None
    else:
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
        _verify_digest("payload", declared_digest, payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get(PAGE_ID_FIELD.lower(), "")),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_int64(text: str) -> int | None:
    try:
        number = int(text)
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _verify_digest(part_name: str, declared_digest: str | None, content: bytes) -> None:
    if declared_digest:
        algorithm, digest = _parse_digest(declared_digest)
        if hashlib.new(algorithm, content).hexdigest() != digest:
            raise CorruptRecordError(f"the {part_name} digest does not match")


def _parse_digest(declared_digest: str) -> tuple[str, str]:
    """Parse a base16 or base32 ``algorithm:value`` digest into its algorithm and hex value."""
    algorithm, _, value = (
        declared_digest.lower().replace("sha-", "sha", 1).partition(":")
    )
    if algorithm not in _DIGEST_ALGORITHMS:
        raise CorruptRecordError("unknown digest algorithm")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, value
    try:
        return (
            algorithm,
            base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex(),
        )
    except ValueError:
        raise CorruptRecordError("unreadable digest") from None
