"""Streaming zip decompression. Unlike ``zipfile``, this never seeks and needs no local file."""

import codecs
import io
import struct
import zlib
from collections.abc import Iterable, Iterator
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile

# Signatures, flags and the local file header layout, from the zip format specification.
_MEMBER = b"PK\x03\x04"
_DESCRIPTOR = b"PK\x07\x08"
_DIRECTORY = (b"PK\x01\x02", b"PK\x05\x06")
_ENCRYPTED = 0x1
_SIZES_FOLLOW = 0x8
_UTF8_NAME = 0x800
_LOCAL_HEADER_FORMAT = "<2xHH4xII4xHH"
_WIDE_SIZES, _TOO_LARGE = 1, 0xFFFFFFFF

_READ_CHUNK_BYTES = 2**17
# Repeated lines can expand up to 1000x, so the output of each decompression call needs its own limit.
_MAX_INFLATED_BYTES = 2**20


class _ChunkedByteReader:
    """Sequential reader over byte chunks of arbitrary size."""

    def __init__(self, chunks: Iterable[bytes]):
        self._pieces = iter(chunks)
        self._piece = b""
        self._at = 0

    def up_to(self, size: int) -> bytes:
        if self._at == len(self._piece):
            self._piece, self._at = next(self._pieces, b""), 0
        if not (data := self._piece[self._at : self._at + size]):
            raise BadZipFile("the file ends too early")
        self._at += len(data)
        return data

    def parts_of(self, size: int) -> Iterator[bytes]:
        while size:
            yield (chunk := self.up_to(min(size, _READ_CHUNK_BYTES)))
            size -= len(chunk)

    def exactly(self, size: int) -> bytes:
        return b"".join(self.parts_of(size))

    def inflated(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
        while not decompressor.eof:
            yield decompressor.decompress(
                self.up_to(_READ_CHUNK_BYTES), _MAX_INFLATED_BYTES
            )
            self._at -= len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )


def _find_zip64_sizes(extra: bytes) -> bytes | None:
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _WIDE_SIZES:
            return extra[4 : 4 + size]
        extra = extra[4 + size :]
    return None


def _iter_member_bytes(
    reader: _ChunkedByteReader,
    flags: int,
    method: int,
    expected_crc: int,
    size: int,
    zip64_sizes: bytes | None,
) -> Iterator[bytes]:
    """Yield a member's uncompressed bytes, then verify its CRC-32 checksum."""
    if flags & _ENCRYPTED or not (
        method == ZIP_DEFLATED or method == ZIP_STORED and not flags & _SIZES_FOLLOW
    ):
        raise BadZipFile(
            "only deflated members, and stored ones of a known size, can be read"
        )
    size = (
        int.from_bytes(zip64_sizes[8:16], "little")
        if zip64_sizes and size == _TOO_LARGE
        else size
    )
    actual_crc = length = 0
    for chunk in reader.inflated() if method == ZIP_DEFLATED else reader.parts_of(size):
        actual_crc = zlib.crc32(chunk, actual_crc)
        length = length + len(chunk)
        yield chunk
    if flags & _SIZES_FOLLOW:
        signature_or_crc = reader.exactly(4)
        expected_crc = int.from_bytes(
            reader.exactly(4) if signature_or_crc == _DESCRIPTOR else signature_or_crc,
            "little",
        )
        reader.exactly(16 if zip64_sizes or length >= _TOO_LARGE else 8)
    if actual_crc != expected_crc:
        raise BadZipFile("a member fails its checksum")


def _iter_line_batches(chunks: Iterable[bytes]) -> Iterator[list[str]]:
    decoder = io.IncrementalNewlineDecoder(
        codecs.getincrementaldecoder("utf-8-sig")("replace"), translate=True
    )
    remainder = ""
    for chunk in chunks:
        *lines, remainder = (remainder + decoder.decode(chunk)).split("\n")
        yield lines
    if remainder := remainder + decoder.decode(b"", final=True):
        yield remainder.removesuffix("\n").split("\n")


def unzip_lines(chunks: Iterable[bytes]) -> Iterator[tuple[int, str, int, list[str]]]:
    """Yield batches of lines as (member number, file name, line offset within the member, lines) tuples."""
    reader, member_no = _ChunkedByteReader(chunks), 0
    while (signature := reader.exactly(4)) == _MEMBER:
        header = reader.exactly(struct.calcsize(_LOCAL_HEADER_FORMAT))
        flags, method, crc, size, name_size, extra_size = struct.unpack(
            _LOCAL_HEADER_FORMAT, header
        )
        file_name = reader.exactly(name_size).decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        line_offset = 0
        for lines in _iter_line_batches(
            _iter_member_bytes(
                reader,
                flags,
                method,
                crc,
                size,
                _find_zip64_sizes(reader.exactly(extra_size)),
            )
        ):
            yield member_no, file_name, line_offset, lines
            line_offset += len(lines)
        member_no += 1
    if signature not in _DIRECTORY:
        raise BadZipFile("a member does not start where it should")
