"""Directories of ZIP files, read by byte ranges: plain and ZIP64."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import pyarrow.fs


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder that all executors reach."""
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = f"file://{uri[5:]}"
    return pyarrow.fs.FileSystem.from_uri(uri)


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file: where its bytes begin in the file, and how many they are."""

    name: str
    start: int
    size: int


def read_directory(file) -> list[Member]:
    """The stored (uncompressed) members of a seekable ZIP file.

    The end record lies within the last 64 KiB. Where a count, size or offset doesn't fit
    it, the ZIP64 end record before it holds, and an entry's own ZIP64 field. Only the
    directory and the 30 bytes of each member's header are read. ValueError if the
    file is no ZIP file or has a compressed member.
    """
    file.seek(0, 2)
    length = file.tell()
    tail_start = max(0, length - 22 - 65535 - 20)
    file.seek(tail_start)
    tail = file.read(length - tail_start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no end record: not a ZIP file")
    count, size, start = struct.unpack("<HII", tail[end + 10: end + 20])
    if end >= 20 and tail[end - 20: end - 16] == b"PK\6\7":
        file.seek(struct.unpack("<Q", tail[end - 12: end - 4])[0])
        record = file.read(56)
        if record[:4] != b"PK\6\6":
            raise ValueError("the ZIP64 end record isn't where its locator says")
        count, size, start = struct.unpack("<QQQ", record[32:56])
    file.seek(start)
    directory, at, found = file.read(size), 0, []
    for _ in range(count):
        if directory[at: at + 4] != b"PK\1\2":
            raise ValueError("the directory is damaged")
        method, = struct.unpack("<H", directory[at + 10: at + 12])
        packed, full, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20: at + 34])
        header, = struct.unpack("<I", directory[at + 42: at + 46])
        name = directory[at + 46: at + 46 + n_name].decode()
        if method:
            raise ValueError(f"{name} is compressed, not stored")
        extra = directory[at + 46 + n_name: at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                # holds only what doesn't fit the entry, in this order
                wide = list(struct.unpack(f"<{n // 8}Q", extra[4: 4 + n // 8 * 8]))
                full = wide.pop(0) if full == 0xFFFFFFFF else full
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            extra = extra[4 + n:]
        file.seek(header)
        own_name, own_extra = struct.unpack("<HH", file.read(30)[26:])
        found.append(Member(name, header + 30 + own_name + own_extra, packed))
        at += 46 + n_name + n_extra + n_comment
    return found
