"""Serialize and parse WARC 1.1 records and their Zstandard archives (``.warc.zst``).

An archive may begin with a skippable frame containing the dictionary, optionally compressed.
Each record is one frame, so it can be read from its offset. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, the 16 skippable frame types, and the dictionary frame
# (one of the skippable types).
_ZSTD_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?")
_NUMBER_PATTERN = re.compile(r"[0-9]{1,18}")


class WarcError(ValueError):
    """Raised when a frame or record is invalid."""


class FileSplit(NamedTuple):
    """A byte range of frames and their dictionary's offset. An ``end`` of None means EOF."""

    start: int = 0
    end: int | None = None
    dictionary_at: int | None = None


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record, adding the ``Content-Length`` header for ``block``."""
    fields = (f"{name}: {value}" for name, value in headers.items())
    header_text = "\r\n".join([_VERSIONS[-1], *fields, f"Content-Length: {len(block)}"])
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def format_digest_header(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def build_skippable_header(size: int) -> bytes:
    """Build a frame header that tells readers to skip the next ``size`` bytes."""
    return struct.pack("<II", _SKIPPABLE_MAGIC_RANGE[0], size)


def iter_file_splits(
    stream: BinaryIO, size: int, max_record_bytes: int
) -> Iterator[FileSplit]:
    """Yield independently readable splits of about ``size`` bytes without decompressing records.

    Frames are scanned from the start because a payload may contain bytes that look like a frame.
    The last split is open-ended so that its reader reports any data that could not be scanned.
    """
    split = FileSplit()
    offset = 0
    dictionary_offset = None
    with suppress(WarcError, zstandard.ZstdError):
        while frame := _read_next_frame(stream, max_record_bytes):
            if offset - split.start >= size:
                yield split._replace(end=offset)
                split = FileSplit(offset, None, dictionary_offset)
            if _read_magic_number(frame) == _DICTIONARY_FRAME_MAGIC:
                _load_dictionary(frame, max_record_bytes)
                dictionary_offset = offset
            offset += len(frame)
    yield split


def read_archive(
    stream: BinaryIO, max_record_bytes: int, split: FileSplit = FileSplit()
) -> Iterator[dict]:
    """Yield each record with its ``offset`` and ``length``; invalid records carry an ``error``.

    Reading continues after an invalid record, but stops if the framing itself is corrupt.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = split.start
    try:
        if split.dictionary_at is not None:
            stream.seek(split.dictionary_at)
            decompressor = _load_dictionary(
                _read_next_frame(stream, max_record_bytes), max_record_bytes
            )
        stream.seek(offset)
        while offset != split.end and (
            frame := _read_next_frame(stream, max_record_bytes)
        ):
            if _read_magic_number(frame) == _ZSTD_FRAME_MAGIC:
                location = {"offset": offset, "length": len(frame)}
                yield location | _decode_frame(frame, decompressor, max_record_bytes)
            elif _read_magic_number(frame) == _DICTIONARY_FRAME_MAGIC:
                decompressor = _load_dictionary(frame, max_record_bytes)
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": f"unreadable from here on: {error}"}


def _read_magic_number(frame: bytes) -> int:
    return int.from_bytes(frame[:4], "little")


def _load_dictionary(frame: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    content = frame[8:]
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress_frame(content, zstandard.ZstdDecompressor(), max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _read_next_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read one frame using its block headers, without decompressing. Return empty bytes at EOF."""
    frame = bytearray(stream.read(4))

    def consume(size: int) -> int:
        if len(frame) + size > max_bytes:
            raise WarcError(f"a frame is longer than {max_bytes} bytes")
        data = stream.read(size)
        if len(data) < size:
            raise WarcError("the archive ends inside a frame")
        frame.extend(data)
        return int.from_bytes(data[:4], "little")

    magic = _read_magic_number(frame)
    if magic in _SKIPPABLE_MAGIC_RANGE:
        consume(consume(4))
    elif magic == _ZSTD_FRAME_MAGIC:
        has_checksum = consume(1) & 4
        consume(zstandard.frame_header_size(bytes(frame)) - len(frame))
        is_last_block = False
        while not is_last_block:
            block_header = consume(3)
            is_last_block = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            consume(1 if is_rle_block else block_header >> 3)
        consume(4 if has_checksum else 0)
    elif frame:
        raise WarcError("not a Zstandard frame")
    return bytes(frame)


def _decompress_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"a record is longer than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _decode_frame(
    frame: bytes, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> dict:
    try:
        return parse_record(_decompress_frame(frame, decompressor, max_bytes))
    except (ValueError, zstandard.ZstdError) as error:
        return {"error": str(error)}


def parse_record(record: bytes) -> dict:
    """Parse a WARC record and validate its version, mandatory headers, length and digest."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, headers = _parse_headers(raw_headers)
    if version not in _VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    if missing := [name for name in _MANDATORY_HEADERS if not headers.get(name)]:
        raise WarcError(f"missing header {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise WarcError("warc-date is not a date")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or _parse_int(headers["content-length"]) != len(block):
        raise WarcError("content-length does not lead to the end of the record")

    payload, http_headers = block, {}
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_headers(raw_http_headers)
    size = len(payload)
    digest = _parse_sha1_digest(headers.get("warc-payload-digest", ""))
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length", ""))
    else:
        expected_digest = digest
        digest = hashlib.sha1(payload).hexdigest()
        # Writers disagree on what the digest of a chunked or truncated payload covers.
        can_verify_digest = (
            "transfer-encoding" not in http_headers and "warc-truncated" not in headers
        )
        if can_verify_digest and expected_digest not in (None, digest):
            raise WarcError("the payload does not match its digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the headers keyed by lowercase name, joining folded lines."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}


def _parse_int(text: str) -> int | None:
    return int(text) if _NUMBER_PATTERN.fullmatch(text) else None


def _parse_sha1_digest(header: str) -> str | None:
    algorithm, _, value = header.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )
