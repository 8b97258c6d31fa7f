"""Parse a single WARC file into records, resuming after any corrupt data."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
# Deflate compresses by at most about 1000:1, so this also bounds a chunk's decompressed size.
_READ_CHUNK_BYTES = 1 << 14
# Placeholder for a gzip member that fails to decompress: a line that cannot parse as a record.
_CORRUPTION_SENTINEL = b"\0\n"
# Maximum size of a single column value.
_MAX_BLOCK_BYTES = 2**31 - 1

_PADDING = re.compile(rb"\0*")
_VERSION = re.compile(rb"WARC/\d+\.\d+\s*\Z")
_LENGTH = re.compile(r"0*([0-9]{1,10})")
_END_OF_LINE = re.compile(rb"\n")
# Some servers use bare LF line endings, and archives store responses verbatim.
_END_OF_HEAD = re.compile(rb"\n\r?\n")
_RECORD_TRAILER = re.compile(rb"\r?\n\r?\n|[\r\n]*(?:WARC/|\Z)")
_TRAILER_LOOKAHEAD_BYTES = 16


class Record(NamedTuple):
    """A WARC record, or the start of a corrupt byte range, at `offset` in the decompressed `file`."""

    file: str
    offset: int
    type: str | None = "damaged"
    record_id: str | None = None
    concurrent_to: tuple[str, ...] = ()
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    declared_digest: str | None = None
    http_head: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


def parse_file(path: str, content: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file, plus one `damaged` record per corrupt range."""
    stream = _PeekableStream(
        _decompress_members(content)
        if content.startswith(_GZIP_MAGIC)
        else _iter_chunks(content)
    )
    in_corrupt_range = False
    while line := stream.through(_END_OF_LINE):
        version_match = _VERSION.search(line)
        record = None
        size = version_match.start() if version_match else len(line)
        if not size:
            record, size = _read_next_record(stream, path) or (None, len(line))
        if record or (line[:size].strip() and not in_corrupt_range):
            yield record or Record(path, stream.offset)
            in_corrupt_range = not record
        stream.skip(size)


class _PeekableStream:
    """A buffered byte stream over `chunks` that supports lookahead without consuming input."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = chunks
        self._held = bytearray()
        self.offset = 0

    def holds(self, size: int) -> bool:
        """Return whether at least `size` bytes remain, filling the buffer as needed."""
        while (
            len(self._held) < size and (chunk := next(self._chunks, None)) is not None
        ):
            self._held += chunk
        return len(self._held) >= size

    def peek(self, start: int, size: int) -> bytes:
        """Return up to `size` bytes, beginning `start` bytes past the current position."""
        self.holds(start + size)
        return bytes(self._held[start : start + size])

    def through(self, delimiter: re.Pattern[bytes]) -> bytes:
        """Peek up to and including the first `delimiter`, or to the end if there is no match."""
        has_more = True
        while not (match := delimiter.search(self._held)) and has_more:
            has_more = self.holds(2 * len(self._held) + 1)
        return bytes(self._held[: match and match.end()])

    def skip(self, size: int) -> None:
        """Consume `size` bytes, which must already be buffered."""
        del self._held[:size]
        self.offset += size


def _iter_chunks(content: bytes, start: int = 0) -> Iterator[bytes]:
    offsets = range(start, len(content), _READ_CHUNK_BYTES)
    return (content[offset : offset + _READ_CHUNK_BYTES] for offset in offsets)


def _decompress_members(content: bytes) -> Iterator[bytes]:
    """Decompress all gzip members, resuming at the next gzip magic number after a corrupt one."""
    start = 0
    while 0 <= start < len(content):
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        read_offset = start
        for chunk in _iter_chunks(content, start):
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                break
            read_offset += len(chunk)
            if decompressor.eof:
                break
        if decompressor.eof:
            start = _PADDING.match(
                content, read_offset - len(decompressor.unused_data)
            ).end()
        else:
            yield _CORRUPTION_SENTINEL
            start = content.find(_GZIP_MAGIC, start + 1)


def _read_next_record(stream: _PeekableStream, path: str) -> tuple[Record, int] | None:
    """The record that comes next and its bytes, if it ends where its `Content-Length` says."""
    header = stream.through(_END_OF_HEAD)
    fields, concurrent_ids = {}, []
    unfolded_header = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    for field in unfolded_header.split("\n"):
        key, _, value = field.partition(":")
        key = key.lower()
        fields[key] = value.strip()
        if key == "warc-concurrent-to":
            concurrent_ids.append(fields[key])

    length_match = _LENGTH.fullmatch(fields.get("content-length", ""))
    if (
        not length_match
        or (content_length := int(length_match[1])) > _MAX_BLOCK_BYTES
        or b"\nWARC/" in header
    ):
        return None
    size = len(header) + content_length
    if not stream.holds(size) or not _RECORD_TRAILER.match(
        stream.peek(size, _TRAILER_LOOKAHEAD_BYTES)
    ):
        return None

    http_head = None
    payload = stream.peek(len(header), content_length)
    if fields.get("content-type", "").startswith("application/http"):
        raw_head, *body = _END_OF_HEAD.split(payload, maxsplit=1)
        http_head = raw_head.removesuffix(b"\r").decode(errors="replace")
        payload = b"".join(body)
    record = Record(
        path,
        stream.offset,
        fields.get("warc-type"),
        fields.get("warc-record-id"),
        tuple(concurrent_ids),
        fields.get("warc-refers-to"),
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-payload-digest"),
        http_head,
        payload,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    )
    return record, size
