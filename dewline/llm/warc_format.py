"""Encode WARC 1.1 records as individual gzip members, and find record boundaries from any byte offset."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
# A stored (uncompressed) deflate block holds at most 65,535 bytes before the next block header.
_STORED_BLOCK_BYTES = 65_535
_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]+\r\n")
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's headers, keyed by lowercase name, and its content block."""

    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, without the status line and headers if it is an HTTP message."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def sha1_base32(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, as it appears after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a single gzip member. Header values must not contain line breaks."""
    header_lines = "".join(
        f"{name}: {value}\r\n"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    return zlib.compress(
        f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _BLANK_LINE,
        compression_level,
        _GZIP_WINDOW,
    )


class MemberScanner:
    """Reads the records that start in a byte range of an archive, without an index of record offsets."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[tuple[int, Record | None]]:
        """Yield ``(offset, record)`` pairs. A None record marks corrupt data up to the next verified record boundary.

        Adjacent ranges yield every record exactly once: each range starts at its first verified boundary and
        reads past its end until it reaches another.
        """
        offset = self._next_safe_start(start, end) if start else 0
        while (
            offset is not None
            and offset < self._size
            and (offset < end or not self._is_safe_start(offset))
        ):
            record, next_offset = self._member(offset)
            yield offset, record
            offset = next_offset if record else self._next_safe_start(offset + 1, end)

    def _next_safe_start(self, offset: int, end: int) -> int | None:
        while offset < end:
            magic_index = self._read(
                offset, _INFLATE_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if (
                magic_index >= 0
                and offset + magic_index < end
                and self._is_safe_start(offset + magic_index)
            ):
                return offset + magic_index
            offset += _INFLATE_BYTES if magic_index < 0 else magic_index + 1
        return None

    def _is_safe_start(self, offset: int) -> bool:
        """Check that consecutive valid records extend far enough to rule out an archive nested in a payload."""
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end:
            record, offset = self._member(offset)
            if record is None:
                return False
        return True

    def _member(self, offset: int) -> tuple[Record | None, int]:
        """Return the record at ``offset`` (None if its checksum or headers are invalid) and the next offset."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None, offset
            if not chunk or not b"WARC/".startswith(content[:5]):
                return None, offset
            offset += len(chunk) - len(decompressor.unused_data)
        return _parse_record(bytes(content)), offset

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._buffer_start or min(
            offset + length, self._size
        ) > self._buffer_start + len(self._buffer):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, min(offset, self._size)),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + length
        ]


def _parse_record(content: bytes) -> Record | None:
    raw_headers, _, body = content.partition(_BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    block = body.removesuffix(_BLANK_LINE)
    length_matches = headers.get("content-length", "?").lstrip("0") == str(
        len(block)
    ).lstrip("0")
    return (
        Record(headers, block)
        if _VERSION_LINE.match(content) and "warc-type" in headers and length_matches
        else None
    )
