"""Read and write the Zstandard seekable format: independent frames, then a skippable frame listing their sizes.

Any Zstandard decoder can read these files sequentially. The seek table in the footer also lets a reader
fetch a single frame with one range read.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# The magic numbers and little-endian layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_TABLE_HEADER = "<II"  # magic, seek table size in bytes
_ENTRY = "<II"  # compressed size, decompressed size
_FOOTER = "<IBI"  # frame count, flags, magic


class FrameWriter:
    """Appends compressed frames to a stream, followed by the seek table on :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, level: int) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._entries: list[bytes] = []

    @property
    def n_bytes(self) -> int:
        """Number of compressed bytes written so far."""
        return self._stream.tell()

    def write(self, content: bytes) -> int:
        """Append a frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Append the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._stream.write(
            struct.pack(_TABLE_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class FrameReader:
    """Reads individual frames from a file finalised by :class:`FrameWriter`. Raises on corrupt data."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_bytes = struct.calcsize(_FOOTER)
        footer_start = max(file.size() - footer_bytes, 0)
        n_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_bytes, footer_start).ljust(footer_bytes)
        )
        if (flags, magic) != (0, _SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table")
        table_bytes = n_frames * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_start - table_bytes)
        )
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, frame_idx: int) -> bytes:
        """Decompress a frame, verify its checksum and return its content."""
        start, stop = self._starts[frame_idx : frame_idx + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))
