"""Read and write files in the Zstandard seekable format, with one frame per document.

A file contains the document frames, a skippable frame with the document ids, and the seek table, which is also a
skippable frame. A plain ``zstd -d`` therefore outputs the concatenated token ids of all documents.
"""

from __future__ import annotations

import json
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers, checksum flag and struct layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(OSError):
    """Raised when a file is truncated, malformed or fails checksum validation."""


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()
        self._doc_ids: list[int | None] = []

    def add(self, doc_id: int | None, content: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._write(self._compressor.compress(content), content)

    def finish(self) -> None:
        self._write(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC,
                _compress_with_checksum(json.dumps(self._doc_ids).encode()),
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _HAS_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads the seek table and document ids on open, then reads frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = file.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(
            self._bytes(footer_offset, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._bytes(
            footer_offset - n_frames * _ENTRY.size, n_frames * _ENTRY.size
        )
        self._sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).astype(np.int64).T
        )
        self._offsets = np.cumsum(self._sizes) - self._sizes
        self.content_offsets = np.cumsum(content_sizes) - content_sizes
        self.doc_ids = json.loads(
            self._decompress(self._frame(n_frames - 1)[_SKIPPABLE_HEADER.size :])
        )

    def read(self, frame_index: int) -> bytes:
        content = self._decompress(self._frame(frame_index))
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return content

    def _frame(self, frame_index: int) -> bytes:
        return self._bytes(
            int(self._offsets[frame_index]), int(self._sizes[frame_index])
        )

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is cut short")
        self._file.seek(offset)
        return self._file.read(size)

    def _decompress(self, frame: bytes) -> bytes:
        try:
            return self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(str(error)) from error


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _compress_with_checksum(content: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content
