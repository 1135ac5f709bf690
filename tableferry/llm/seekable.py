"""Seekable Zstandard format: independent frames followed by a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Magic numbers and struct layouts. An entry holds a frame's compressed size, decompressed size and
# the low 32 bits of its XXH64; the footer holds the frame count, flags and magic number.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    """Append compressed frames to a stream. Call :meth:`finish` to write the seek table."""

    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def append(self, content: bytes) -> None:
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        n_frames = len(self._table) // struct.calcsize(_ENTRY)
        table = self._table + struct.pack(
            _FOOTER, n_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Read individual frames from a file. ``starts`` holds each frame's decompressed offset."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        table_end = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, table_end).ljust(footer_size)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = n_frames * struct.calcsize(_ENTRY)
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _HAS_CHECKSUMS,
        ) or table_size > table_end:
            raise ValueError("the file does not end in a seek table with checksums")
        table = np.frombuffer(file.read_at(table_size, table_end - table_size), "<u4")
        self._entries = table.reshape(-1, 3).astype(np.int64)
        sizes = self._entries[:, :2]
        self._offsets, self.starts = (np.cumsum(sizes, axis=0) - sizes).T

    def read(self, frame_index: int) -> bytes:
        compressed_size, decompressed_size, checksum = self._entries[
            frame_index
        ].tolist()
        compressed = self._file.read_at(compressed_size, self._offsets[frame_index])
        try:
            content = self._decompressor.decompress(compressed)
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {frame_index} is damaged: {error}") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(
                f"frame {frame_index} is damaged: it does not match its checksum"
            )
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
