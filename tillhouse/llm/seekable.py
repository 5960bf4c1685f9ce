"""The Zstandard seekable format: independent frames followed by a seek table of their sizes in a skippable frame.

Any Zstandard tool can decompress the whole file. Readers that support the seek table can decompress individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The format's magic numbers and little-endian layouts.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class FrameWriter:
    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add(self, content: bytes) -> int:
        """Append ``content`` as a compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        file.seek(-_FOOTER_BYTES, 2)
        self.frames, flags, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("The file doesn't end in a plain seek table")
        file.seek(-_FOOTER_BYTES - self.frames * _ENTRY_BYTES, 2)
        entries = struct.iter_unpack(_ENTRY, file.read(self.frames * _ENTRY_BYTES))
        self._starts = list(accumulate((size for size, _ in entries), initial=0))

    def read(self, frame_index: int) -> bytes:
        self._file.seek(self._starts[frame_index])
        return zstandard.decompress(
            self._file.read(self._starts[frame_index + 1] - self._starts[frame_index])
        )
