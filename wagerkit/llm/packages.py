"""ZIP-packaged web archives: read records by range, without extracting anything.

A package is a ZIP file that holds WARC files as stored (uncompressed) members, so every
record keeps a fixed place in the package. This module parses the end-of-directory record, its
ZIP64 form and the central directory, finds the archive and index members, and turns the index
into absolute byte ranges. It works on any random-access file object.
"""

from __future__ import annotations

import gzip
import json
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

_END, _END64, _LOCATOR64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_ENTRY, _LOCAL = b"PK\x01\x02", b"PK\x03\x04"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF
_STORED, _DEFLATED = 0, 8
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Endings of archive members and of index members.
ARCHIVES, INDEXES = (".warc.gz", ".warc"), (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")


class Member(NamedTuple):
    """A file inside a ZIP package: its name, method, sizes and the place of its local header."""

    name: str
    method: int
    packed: int
    size: int
    header: int


class Place(NamedTuple):
    """Where one compressed record lies in a package."""

    start: int
    length: int


def _read(file: BinaryIO, start: int, length: int) -> bytes:
    file.seek(start)
    data = file.read(length)
    if len(data) < length:
        raise ValueError(f"package ends before byte {start + length}")
    return data


def directory(file: BinaryIO) -> list[Member]:
    """Members of a ZIP package from its central directory, in its order."""
    file.seek(0, 2)
    total = file.tell()
    tail_start = max(0, total - (1 << 16) - 22)
    tail = _read(file, tail_start, total - tail_start)
    at = tail.rfind(_END)
    if at < 0:
        raise ValueError("no end of central directory: not a ZIP package")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if _FULL16 == count or _FULL32 in (length, start):
        locator = _read(file, tail_start + at - 20, 20)
        if locator[:4] != _LOCATOR64:
            raise ValueError("the package needs a ZIP64 directory but has none")
        record = _read(file, struct.unpack_from("<Q", locator, 8)[0], 56)
        if record[:4] != _END64:
            raise ValueError("damaged ZIP64 directory")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    entries, at, members = _read(file, start, length), 0, []
    for _ in range(count):
        if entries[at : at + 4] != _ENTRY:
            raise ValueError("damaged central directory")
        method = struct.unpack_from("<H", entries, at + 10)[0]
        packed, size, name, extra, comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header = struct.unpack_from("<I", entries, at + 42)[0]
        fields = entries[at + 46 + name : at + 46 + name + extra]
        size, packed, header = _wide(fields, size, packed, header)
        members.append(Member(entries[at + 46 : at + 46 + name].decode("utf-8"), method, packed, size, header))
        at += 46 + name + extra + comment
    return members


def _wide(fields: bytes, *values: int) -> Iterator[int]:
    """Replace values that do not fit 32 bits by those in the ZIP64 extra field."""
    at, wide = 0, b""
    while at + 4 <= len(fields):
        kind, length = struct.unpack_from("<HH", fields, at)
        if kind == 1:
            wide = fields[at + 4 : at + 4 + length]
        at += 4 + length
    numbers = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[: len(wide) // 8 * 8]))
    return (next(numbers) if value == _FULL32 else value for value in values)


def content_start(file: BinaryIO, member: Member) -> int:
    """Where a member's bytes begin, after its local header."""
    header = _read(file, member.header, 30)
    if header[:4] != _LOCAL:
        raise ValueError(f"damaged local header of {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<HH", header, 26))


def _content(file: BinaryIO, member: Member) -> bytes:
    """A whole member, unpacked from the ZIP package and, if it is a gzip file, from that too."""
    data = _read(file, content_start(file, member), member.packed)
    if member.method == _DEFLATED:
        data = zlib.decompress(data, -15)
    elif member.method != _STORED:
        raise ValueError(f"{member.name} is packed by an unknown method")
    return gzip.decompress(data) if member.name.endswith(".gz") else data


def _index_entries(index: bytes) -> Iterator[tuple[str, int, int]]:
    """File name, offset and length of each record that an index lists.

    A line ends with a JSON object, or holds plain columns that the index's first line names by
    letters: ``g`` is the file, ``V`` the offset and ``S`` the length.
    """
    columns = None
    for line in index.splitlines():
        if line.startswith(b" CDX "):
            columns = line.decode().split()[1:]
        elif columns:
            entry = dict(zip(columns, line.decode("utf-8", "replace").split(" ")))
            yield entry["g"], int(entry["V"]), int(entry["S"])
        elif line.strip() and not line.startswith(b"!"):
            entry = json.loads(line[line.find(b" {") + 1 :])
            yield entry["filename"], int(entry["offset"]), int(entry["length"])


def record_places(file: BinaryIO) -> Iterator[Place]:
    """Byte ranges of all indexed records in a package, each once.

    Archive members lie in ``archive/`` and must be stored; index members lie in ``indexes/``
    and may be compressed. Archives without any index are an error, as is an index that names
    an archive that the package lacks; a package without archives has no records.
    """
    members = directory(file)
    archives = {}
    for member in members:
        if member.name.startswith("archive/") and member.name.endswith(ARCHIVES):
            if member.method != _STORED:
                raise ValueError(f"{member.name} is compressed again and cannot be read by range")
            archives[member.name.removeprefix("archive/")] = content_start(file, member)
    indexes = [m for m in members if m.name.startswith("indexes/") and m.name.endswith(INDEXES)]
    if archives and not indexes:
        raise ValueError("the package has archives but no index of their records")
    places = set()
    for member in indexes:
        for name, offset, length in _index_entries(_content(file, member)):
            start = archives.get(name.removeprefix("archive/"))
            if start is None:
                raise ValueError(f"{member.name} names {name}, which the package lacks")
            places.add(Place(start + offset, length))
    yield from places


def stretches(places: Iterable[Place], most: int) -> Iterator[list[Place]]:
    """Group neighbouring records so that one read of at most about ``most`` bytes covers them."""
    group: list[Place] = []
    for place in sorted(places):
        if group and (place.start + place.length - group[0].start > most or place.start != sum(group[-1])):
            yield group
            group = []
        group.append(place)
    if group:
        yield group


class PackageWriter:
    """Writes records one after another into a new package; the index follows at the end."""

    def __init__(self, file: BinaryIO):
        self._zip = zipfile.ZipFile(file, "w", zipfile.ZIP_STORED)
        self._archive = self._zip.open(ARCHIVE, "w", force_zip64=True)
        self._index: list[str] = []
        self.size = 0

    def add(self, key: str, record: bytes) -> None:
        """Append one record (compressed on its own), indexed under ``key``."""
        packed = zlib.compressobj(1, zlib.DEFLATED, 31)
        data = packed.compress(record) + packed.flush()
        self._archive.write(data)
        entry = {"filename": ARCHIVE.rpartition("/")[2], "offset": self.size, "length": len(data)}
        self._index.append(f"{key} {json.dumps(entry)}\n")
        self.size += len(data)

    def close(self) -> None:
        self._archive.close()
        self._zip.writestr(INDEX, "".join(sorted(self._index)), zipfile.ZIP_DEFLATED)
        self._zip.close()
