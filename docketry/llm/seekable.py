"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the file as a single stream. A format-aware reader loads the
table of frame sizes from the end of the file and then fetches only the frames it needs.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers for the skippable frame and its footer, and the footer's checksum flag.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_TABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_ENTRY_WITH_CHECKSUM = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Appends frames to a stream. ``finish`` must be called after the last frame."""

    def __init__(self, stream: pa.NativeFile, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def add_frame(self, content: bytes) -> int:
        """Write ``content`` as an independently compressed frame and return the frame index."""
        compressed = self._compressor.compress(content)
        self._stream.write(compressed)
        self._entries.append(_ENTRY.pack(len(compressed), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        table = b"".join(
            [*self._entries, _FOOTER.pack(len(self._entries), 0, _SEEKABLE_MAGIC)]
        )
        self._stream.write(_TABLE_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, file: pa.NativeFile):
        table_end = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, table_end)
            if table_end > 0
            else bytes(_FOOTER.size)
        )
        self.n_frames, flags, magic = _FOOTER.unpack(footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("The file does not end in a seek table")
        entry_struct = _ENTRY_WITH_CHECKSUM if flags & _HAS_CHECKSUMS else _ENTRY
        table_bytes = self.n_frames * entry_struct.size
        entries = entry_struct.iter_unpack(
            file.read_at(table_bytes, table_end - table_bytes)
        )
        self._starts = list(accumulate((entry[0] for entry in entries), initial=0))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def frame(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        start = self._starts[frame_index]
        end = self._starts[frame_index + 1]
        return self._decompressor.decompressobj().decompress(
            self._file.read_at(end - start, start)
        )
