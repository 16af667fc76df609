"""ZIP directories of stored members: writing them piece by piece, and finding members without extraction.

Archives may be larger than 4 GB and hold more than 65,535 members (ZIP64).
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import unquote

SMALL = 0xFFFFFFFF
_LOCAL = "<4s5H3I2H"
_CENTRAL = "<4s6H3I5H2I"
_END = "<4s4H2IH"
_END64 = "<4sQ2H2I4Q"
_LOCATOR = "<4sIQI"
_NEW_YEAR_1980 = 0x21  # the earliest date a ZIP entry can carry


@dataclass
class Member:
    """A member of an archive: ``start`` is where its data begins."""

    name: str
    method: int
    start: int
    size: int


class ZipWriter:
    """Turns members into the bytes of an archive; ``gap`` bytes follow whatever the caller writes."""

    def __init__(self, gap: int = 0, small: int = SMALL):
        self.at, self.gap, self.small, self.directory = 0, gap, small, []

    def member(self, name: str, data: bytes) -> tuple[bytes, int]:
        """The member's bytes with its header, and where its data will begin."""
        raw, check = name.encode(), zlib.crc32(data)
        head = struct.pack(_LOCAL, b"PK\3\4", 20, 0x800, 0, 0, _NEW_YEAR_1980, check, len(data), len(data), len(raw), 0) + raw
        far = self.at >= self.small
        extra = struct.pack("<2HQ", 1, 8, self.at) if far else b""
        self.directory.append(struct.pack(_CENTRAL, b"PK\1\2", 45, 45 if far else 20, 0x800, 0, 0, _NEW_YEAR_1980, check, len(data),
                                            len(data), len(raw), len(extra), 0, 0, 0, 0, SMALL if far else self.at) + raw + extra)
        start = self.at + len(head)
        self.at = start + len(data) + self.gap
        return head + data, start

    def end(self) -> bytes:
        """The central directory and its end records; the last gap becomes the archive's comment."""
        entries, body = len(self.directory), b"".join(self.directory)
        if entries >= 0xFFFF or self.at >= self.small or len(body) >= self.small:
            body += struct.pack(_END64, b"PK\6\6", 44, 45, 45, 0, 0, entries, entries, len(body), self.at)
            body += struct.pack(_LOCATOR, b"PK\6\7", 0, self.at + len(body) - struct.calcsize(_END64), 1)
            return body + struct.pack(_END, b"PK\5\6", 0, 0, 0xFFFF, 0xFFFF, SMALL, SMALL, self.gap)
        return body + struct.pack(_END, b"PK\5\6", 0, 0, entries, entries, len(body), self.at, self.gap)


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def _directory(file: BinaryIO, length: int) -> tuple[int, int]:
    """Offset and size of the central directory."""
    tail_at = max(0, length - struct.calcsize(_END) - 0xFFFF)
    tail = _read(file, tail_at, length - tail_at)
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and (len(tail) - at < struct.calcsize(_END) or at + struct.calcsize(_END) + struct.unpack_from(_END, tail, at)[-1] != len(tail)):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("no end of a central directory: not a ZIP archive")
    *_, entries, size, offset, _ = struct.unpack_from(_END, tail, at)
    if entries == 0xFFFF or SMALL in (size, offset):
        mark, _, end64, _ = struct.unpack(_LOCATOR, _read(file, tail_at + at - struct.calcsize(_LOCATOR), struct.calcsize(_LOCATOR)))
        if mark == b"PK\6\7":
            *_, size, offset = struct.unpack(_END64, _read(file, end64, struct.calcsize(_END64)))
    return offset, size


def read_directory(file: BinaryIO, length: int) -> list[Member]:
    """All members of an archive, from its central directory; only headers are read."""
    offset, size = _directory(file, length)
    body, at, members = _read(file, offset, size), 0, []
    while at + struct.calcsize(_CENTRAL) <= len(body) and body[at:at + 4] == b"PK\1\2":
        head = struct.unpack_from(_CENTRAL, body, at)
        method, packed, full, name_size, extra_size, comment_size, start = head[4], *head[8:13], head[-1]
        at += struct.calcsize(_CENTRAL)
        name = body[at:at + name_size].decode("utf-8", "replace")
        extra = body[at + name_size:at + name_size + extra_size]
        at += name_size + extra_size + comment_size
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # the 64-bit values stand for the fields that are full, in this order
                values = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = values.pop(0) if full == SMALL else full
                packed = values.pop(0) if packed == SMALL else packed
                start = values.pop(0) if start == SMALL else start
            extra = extra[4 + n:]
        local = struct.unpack(_LOCAL, _read(file, start, struct.calcsize(_LOCAL)))
        members.append(Member(name, method, start + struct.calcsize(_LOCAL) + local[-2] + local[-1], packed))
    return members


def open_ranged(uri: str) -> BinaryIO:
    """A seekable file in any store that Arrow reaches: mounted folders, HDFS, S3, GCS."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem().open_input_file("/" + unquote(uri[5:]).lstrip("/"))
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
