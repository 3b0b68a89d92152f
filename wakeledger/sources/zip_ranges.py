"""What a task needs to read a part of a zip archive, which ``zipfile`` can only open as a whole.

An archive is its members, one after another, then a *directory* with an entry for each, then an end
record that says where the directory lies. Files are anything with PyArrow's ``read_at``.
"""

import bz2
import struct
import sys
import zlib
from collections.abc import Iterator
from lzma import LZMAError
from typing import NamedTuple
from zipfile import (
    ZIP_BZIP2,
    ZIP_DEFLATED,
    ZIP_LZMA,
    ZIP_STORED,
    BadZipFile,
    LZMADecompressor,
)

import pyarrow as pa
from pyspark import cloudpickle

# This code travels with the tasks, so executors need not have the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Record:
    def __init__(self, signature: bytes, layout: str):
        self._signature = signature
        self._layout = layout
        self.size = struct.calcsize(layout)

    def at(self, data: bytes, at: int) -> tuple[int, ...] | None:
        """The fields of such a record that begins there, if a whole one does."""
        if 0 <= at <= len(data) - self.size and data.startswith(self._signature, at):
            return struct.unpack_from(self._layout, data, at)
        return None

    def places(self, data: bytes, limit: int) -> Iterator[int]:
        at = -1
        while 0 <= (at := data.find(self._signature, at + 1)) < limit:
            yield at


# The signatures and the needed fields of the format's records, and two of an entry's flags.
_END = _Record(b"PK\5\6", "<4xH6x2LH")
_END64 = _Record(b"PK\6\6", "<40x2Q20x")
_ENTRY = _Record(b"PK\1\2", "<8x2H4x3L3H8xL")
_HEADER = _Record(b"PK\3\4", "<26x2H")
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800

# A name, an extra field and a comment have 16-bit lengths. A full 32-bit field has overflowed.
_LONGEST_FIELD, _OVERFLOWED = 0xFFFF, 0xFFFFFFFF

# The most bytes that the end records with their comment, an entry and a member's header can take.
MAX_TAIL_BYTES = _END64.size + _END.size + _LONGEST_FIELD
MAX_ENTRY_BYTES = _ENTRY.size + 3 * _LONGEST_FIELD
MAX_HEADER_BYTES = _HEADER.size + 2 * _LONGEST_FIELD

READ_AHEAD_BYTES = 512 << 10
MAX_MEMBER_BYTES = (1 << 31) - 1024

_DECOMPRESSORS = {
    ZIP_STORED: lambda data, most: data,
    ZIP_DEFLATED: lambda data, most: zlib.decompressobj(-zlib.MAX_WBITS).decompress(
        data, most
    ),
    ZIP_BZIP2: lambda data, most: bz2.BZ2Decompressor().decompress(data, most),
    ZIP_LZMA: lambda data, most: LZMADecompressor().decompress(data),
}


class CentralDirectory(NamedTuple):
    """Where a directory lies. Its offsets count from ``origin``, behind any bytes put in front."""

    start: int
    end: int
    origin: int


class Member(NamedTuple):
    """A member, whose directory entry lies from ``entry`` to ``next_entry``."""

    path: str
    entry: int
    next_entry: int
    offset: int
    packed_size: int
    size: int
    crc: int
    method: int
    flags: int


def find_central_directory(file: pa.NativeFile) -> CentralDirectory:
    """Read the end record, which only a comment may follow."""
    tail_start = max(file.size() - MAX_TAIL_BYTES, 0)
    tail = file.read_at(file.size() - tail_start, tail_start)
    last = len(tail) - _END.size
    records = {at: _END.at(tail, at) for at in _END.places(tail, last + 1)}
    if not records:
        raise BadZipFile("no end record: it is cut off, or no zip archive")
    at = next(
        (at for at, fields in records.items() if at + fields[-1] == last), max(records)
    )
    volume, size, offset, _ = records[at]
    if wide := _END64.at(tail, at - _END64.size):
        at, (size, offset) = at - _END64.size, wide
    end = tail_start + at
    if size + offset > end or volume not in (0, _LONGEST_FIELD):
        raise BadZipFile("the directory lies outside the file")
    return CentralDirectory(end - size, end, end - size - offset)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace the sizes and the offset that overflowed by those of the Zip64 extra field."""
    n_wide = values.count(_OVERFLOWED)
    while n_wide and len(extra) >= 4 + 8 * n_wide:
        tag, length = struct.unpack_from("<2H", extra)
        if tag == 1:
            wide = iter(struct.unpack_from(f"<{n_wide}Q", extra, 4))
            return [next(wide) if value == _OVERFLOWED else value for value in values]
        extra = extra[4 + length :]
    return values


def _parse_consecutive_entries(
    data: bytes, at: int, limit: int, start: int, origin: int
) -> list[Member] | None:
    """The entries that follow each other from ``at`` past the limit; None if they break off."""
    members = []
    while at < limit:
        if not (fields := _ENTRY.at(data, at)):
            return None
        flags, method, crc, packed, size, *lengths, offset = fields
        name_at = at + _ENTRY.size
        extra_at = name_at + lengths[0]
        following = name_at + sum(lengths)
        if following > len(data):
            return None
        path = data[name_at:extra_at].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        extra = data[extra_at : extra_at + lengths[1]]
        size, packed, offset = _apply_zip64_extra([size, packed, offset], extra)
        places = start + at, start + following, origin + offset
        members.append(Member(path, *places, packed, size, crc, method, flags))
        at = following
    return members


def read_central_directory_block(
    file: pa.NativeFile, directory: CentralDirectory, start: int, length: int
) -> list[Member]:
    """The members whose entries begin within a block of the directory.

    Entries vary in length, so the block's first one is a guess: the first signature from which they
    chain on to the end. The guesses were right if the entries of all blocks join up without a gap.
    """
    limit = min(length, directory.end - start)
    data = file.read_at(min(limit + MAX_ENTRY_BYTES, directory.end - start), start)
    chains = (
        _parse_consecutive_entries(data, at, limit, start, directory.origin)
        for at in _ENTRY.places(data, limit)
    )
    return next(filter(None, chains), [])


def walk_directory(file: pa.NativeFile, length: int) -> Iterator[list[Member]]:
    """All members without a guess, a block of the directory at a time."""
    directory = find_central_directory(file)
    at = directory.start
    while at < directory.end:
        members = read_central_directory_block(file, directory, at, length)
        if not members or members[0].entry != at:
            raise BadZipFile(f"the directory is damaged behind byte {at}")
        yield members
        at = members[-1].next_entry


class ZipMemberReader:
    """Unpacks members, with one request to the file system for many that lie close together."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._start, self._data = file, 0, b""

    def _read(self, at: int, length: int) -> bytes:
        if not self._start <= at <= self._start + len(self._data) - length:
            if at + length > self._file.size():
                raise BadZipFile("it lies outside the archive")
            self._start, self._data = at, self._file.read_at(
                max(length, READ_AHEAD_BYTES), at
            )
        return self._data[at - self._start : at - self._start + length]

    def content(self, member: Member) -> bytes:
        """Raises ``BadZipFile`` for a member that cannot be unpacked, or fails its checksum."""
        if member.flags & _ENCRYPTED or member.method not in _DECOMPRESSORS:
            raise BadZipFile("it is encrypted, or packed by an unknown method")
        if member.size > MAX_MEMBER_BYTES:
            raise BadZipFile("it is larger than a row can be")
        if not (lengths := _HEADER.at(self._read(member.offset, _HEADER.size), 0)):
            raise BadZipFile("its header is damaged")
        packed = self._read(
            member.offset + _HEADER.size + sum(lengths), member.packed_size
        )
        try:
            content = _DECOMPRESSORS[member.method](packed, member.size + 1)
        except (zlib.error, OSError, LZMAError) as error:
            raise BadZipFile("its content is damaged") from error
        if len(content) != member.size or zlib.crc32(content) != member.crc:
            raise BadZipFile("its content is damaged")
        return content
