"""The header of dBase III tables."""

from __future__ import annotations

import struct

ENCODING = "cp850"


def read_header(content: bytes) -> tuple[list[dict], int, int]:
    """(fields, row count, row size) of a dBase table from the bytes of its header.

    Field names end at the first NUL and are trimmed; the descriptor list ends
    at the 0x0D terminator.
    """
    if len(content) < 32:
        raise ValueError("header too short")
    n_rows, header_size, row_size = struct.unpack("<IHH", content[4:12])
    fields, pos, offset = [], 32, 1
    while pos + 32 <= len(content) and content[pos] != 0x0D:
        d = content[pos:pos + 32]
        name = d[:11].split(b"\x00", 1)[0].decode(ENCODING).strip()
        ftype = d[11:12].decode(ENCODING)
        length, decimals = d[16], d[17]
        fields.append({"name": name, "type": ftype, "length": length, "decimals": decimals,
                       "offset": offset})
        offset += length
        pos += 32
    if pos >= len(content) or content[pos] != 0x0D:
        raise ValueError("field descriptors are not terminated")
    if row_size < 1 or header_size < pos + 1:
        raise ValueError("invalid header sizes")
    return fields, n_rows, row_size
