"""Serialize and parse a single WARC record (ISO 28500), uncompressed or as its own gzip member."""

import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_FIELD_PATTERN = re.compile(
    r"^([^:\s]+):[ \t]*([^\r]*(?:\r\n[ \t][^\r]*)*)", re.MULTILINE
)
_INITIAL_READ_BYTES = 4096
_MAX_HEADER_BYTES = 16 << 20


class Record(NamedTuple):
    """A parsed record: ``fields`` by lowercase name, its ``block`` and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    def payload(self) -> bytes:
        """Return the content block with any HTTP headers stripped."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def format_record(
    fields: Mapping[str, str | None], block: bytes, compress: bool
) -> bytes:
    """Serialize a record, omitting ``fields`` set to None. Values must not contain line breaks."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    record = header.encode() + block + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def read_record(stream: BinaryIO, offset: int, file_size: int) -> Record | None:
    """Return the record at ``offset``, or None if no complete, well-formed record starts there."""
    stream.seek(offset)
    is_gzip = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(offset)
    try:
        return (
            _read_gzip_record(stream)
            if is_gzip
            else _read_plain_record(stream, offset, file_size)
        )
    except zlib.error:
        return None


def _read_plain_record(stream: BinaryIO, offset: int, file_size: int) -> Record | None:
    header = _read_header(stream)
    if header is None or offset + header.record_bytes > file_size:
        return None
    stream.seek(offset + header.block.stop)
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    stream.seek(offset + header.block.start)
    block = stream.read(header.block.stop - header.block.start)
    return Record(header.fields, block, offset + header.record_bytes)


def _read_gzip_record(stream: BinaryIO) -> Record | None:
    member = _GzipMember(stream)
    if (header := _read_header(member)) is None:
        return None
    record = header.read_so_far + member.read(
        header.record_bytes + 1 - len(header.read_so_far)
    )
    if (
        len(record) != header.record_bytes
        or not record.endswith(_BLANK_LINE)
        or not member.end()
    ):
        return None
    return Record(header.fields, record[header.block], member.end())


class _GzipMember:
    """Reader for one gzip member that, unlike the standard reader, exposes its end offset."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def read(self, size: int) -> bytes:
        chunks = []
        while size > 0 and not self._inflater.eof:
            if not (
                compressed := self._inflater.unconsumed_tail
                or self._stream.read(_INITIAL_READ_BYTES)
            ):
                break
            chunks.append(self._inflater.decompress(compressed, size))
            size -= len(chunks[-1])
        return b"".join(chunks)

    def end(self) -> int | None:
        return (
            self._stream.tell() - len(self._inflater.unused_data)
            if self._inflater.eof
            else None
        )


class _Header(NamedTuple):
    fields: dict[str, str]
    block: slice
    record_bytes: int
    read_so_far: bytes


def _read_header(stream: BinaryIO | _GzipMember) -> _Header | None:
    data = stream.read(_INITIAL_READ_BYTES)
    if not data.startswith(PLAIN_MAGIC) or data[8:10] != b"\r\n":
        return None
    while _BLANK_LINE not in data and len(data) < _MAX_HEADER_BYTES:
        if not (chunk := stream.read(len(data))):
            break
        data += chunk
    if not (match := _HEADER_PATTERN.match(data)):
        return None
    lines = match[1].decode(errors="replace")
    fields = {
        name.lower(): value.replace("\r\n", "")
        for name, value in _FIELD_PATTERN.findall(lines)
    }
    if not re.fullmatch(r"[0-9]{1,18} *", length := fields.get("content-length", "")):
        return None
    block = slice(match.end(), match.end() + int(length))
    return _Header(fields, block, block.stop + len(_BLANK_LINE), data)
