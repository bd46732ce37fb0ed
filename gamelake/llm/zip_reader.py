"""Reading stored members of a ZIP file in place, by byte ranges.

The end record, the ZIP64 records and the central directory say where each
member's bytes lie; nothing is extracted.
"""

from __future__ import annotations

import struct
from typing import NamedTuple

from gamelake.llm.storage import file_system

# Mark and fields after it: end record, ZIP64 locator, ZIP64 end record, central entry.
END = b"PK\5\6", "<4HLLH"
LOCATOR = b"PK\6\7", "<LQL"
END64 = b"PK\6\6", "<QHHLLQQQQ"
ENTRY = b"PK\1\2", "<6H3L5HLL"
LOCAL = b"PK\3\4", "<5H3LHH"
FULL = 0xFFFFFFFF  # a 32-bit field whose value stands in a ZIP64 record


class Member(NamedTuple):
    method: int   # 0: stored
    size: int     # as it lies in the archive
    header: int   # offset of its local header


def _fields(kind: tuple[bytes, str], data: bytes, at: int) -> tuple:
    mark, layout = kind
    if data[at:at + 4] != mark:
        raise ValueError("damaged ZIP file")
    return struct.unpack_from(layout, data, at + 4)


class ZipReader:
    def __init__(self, uri: str):
        fs, path = file_system(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        begin = max(0, size - (1 << 16) - 42)
        tail = self.file.read_at(size - begin, begin)
        end = tail.rfind(END[0])
        if end < 0:
            raise ValueError(f"{uri} is no ZIP file")
        _, _, _, count, length, start, _ = _fields(END, tail, end)
        if end >= 20 and tail[end - 20:end - 16] == LOCATOR[0]:
            at = _fields(LOCATOR, tail, end - 20)[1]
            *_, count, length, start = _fields(END64, self.file.read_at(56, at), 0)
        self.members = self._directory(self.file.read_at(length, start), count)

    @staticmethod
    def _directory(data: bytes, count: int) -> dict[str, Member]:
        members, at = {}, 0
        for _ in range(count):
            _, _, flags, method, _, _, _, packed, whole, n_name, n_extra, n_note, _, _, _, header = _fields(ENTRY, data, at)
            name = data[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
            extra = data[at + 46 + n_name:at + 46 + n_name + n_extra]
            while len(extra) >= 4:
                kind, n = struct.unpack_from("<HH", extra)
                if kind == 1:  # 64-bit values of the fields that are full, in this order
                    wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                    if whole == FULL:
                        next(wide)
                    packed = next(wide) if packed == FULL else packed
                    header = next(wide) if header == FULL else header
                extra = extra[4 + n:]
            members[name] = Member(method, packed, header)
            at += 46 + n_name + n_extra + n_note
        return members

    def locate(self, name: str) -> tuple[int, int]:
        """Offset and size of a stored member's bytes in the archive."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed in its archive")
        *_, n_name, n_extra = _fields(LOCAL, self.file.read_at(30, member.header), 0)
        return member.header + 30 + n_name + n_extra, member.size

    def read(self, offset: int, size: int) -> bytes:
        return self.file.read_at(size, offset)
