"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class FrameWriter:
    """Buffers records into frames of about ``frame_bytes`` uncompressed bytes. A record never spans frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int) -> None:
        self.file = file
        self.frame_bytes = frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.pending = bytearray()
        self.entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        position = len(self.entries), len(self.pending)
        self.pending += record
        if len(self.pending) >= self.frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Flush the last frame and append the seek table."""
        if self.pending:
            self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            _FOOTER, len(self.entries), 0, _SEEKABLE_MAGIC
        )
        self.file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self.compressor.compress(self.pending)
        self.file.write(frame)
        self.entries.append(struct.pack(_ENTRY, len(frame), len(self.pending)))
        self.pending = bytearray()


class FrameReader:
    """Provides random access to frames using the seek table at the end of the file."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        self.decompressor = zstandard.ZstdDecompressor()
        file.seek(-_FOOTER_BYTES, 2)
        num_frames, descriptor, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file doesn't end in a plain seek table")
        file.seek(-_FOOTER_BYTES - num_frames * _ENTRY_BYTES, 2)
        compressed_sizes = (
            size
            for size, _ in struct.iter_unpack(
                _ENTRY, file.read(num_frames * _ENTRY_BYTES)
            )
        )
        self.starts = list(accumulate(compressed_sizes, initial=0))

    def frame(self, index: int) -> bytes:
        self.file.seek(self.starts[index])
        return self.decompressor.decompress(
            self.file.read(self.starts[index + 1] - self.starts[index])
        )
