"""The Zstandard seekable format: independent frames followed by a seek table of frame sizes and checksums.

Application metadata (`note`) is stored in a skippable frame before the seek table. Any Zstandard tool can decompress
the file, producing the concatenated contents of its frames.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from rowtally.llm.arrays import sizes_to_offsets, run_offsets

# Magic numbers and struct layouts. A seek table entry holds a frame's compressed size, content size and checksum.
NOTE_MAGIC = 0x184D2A50
TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"
# Reads of adjacent frames are coalesced into requests of about this many bytes.
_READ_BYTES = 4 << 20


class FrameWriter:
    def __init__(self, stream: pa.NativeFile, level: int):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level)

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        self._write(_skippable_frame(NOTE_MAGIC, metadata), b"")
        footer = struct.pack(
            _FOOTER,
            len(self._table) // struct.calcsize(_ENTRY),
            HAS_CHECKSUMS,
            FOOTER_MAGIC,
        )
        self._stream.write(_skippable_frame(TABLE_MAGIC, bytes(self._table) + footer))

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads the seek table and metadata on open, and reads frames lazily. Raises `ValueError` on corrupt data."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        header_bytes, entry_bytes, footer_bytes = map(
            struct.calcsize, (_SKIPPABLE_HEADER, _ENTRY, _FOOTER)
        )
        end = file.size() - footer_bytes
        num_frames, flags, magic = (
            struct.unpack(_FOOTER, file.read_at(footer_bytes, end))
            if end > 0
            else (0, 0, 0)
        )
        start = end - num_frames * entry_bytes
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not 0 < start < end:
            raise ValueError(f"{name} does not end in a seek table")
        seek_table = np.frombuffer(file.read_at(end - start, start), "<u4").reshape(
            num_frames, 3
        )
        self._offsets = sizes_to_offsets(seek_table[:, 0])
        self._checksums = seek_table[:, 2]
        if self._offsets[-1] + header_bytes != start:
            raise ValueError(f"The seek table of {name} does not fit the file")
        self.content_sizes = seek_table[:-1, 1].astype(np.int64)
        self.note = file.read_at(
            int(seek_table[-1, 0]) - header_bytes, self._offsets[-2] + header_bytes
        )

    def read(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the decompressed, checksum-verified frames at `indices`, which must be in ascending order."""
        run_bounds = run_offsets(indices - np.arange(len(indices)))
        for start, stop in pairwise(
            np.union1d(run_bounds, run_offsets(self._offsets[indices] // _READ_BYTES))
        ):
            offsets = self._offsets[indices[start] : indices[stop - 1] + 2]
            data = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
            decompressor = zstandard.ZstdDecompressor()
            for index, (begin, end) in zip(
                indices[start:stop],
                pairwise((offsets - offsets[0]).tolist()),
                strict=True,
            ):
                try:
                    content = decompressor.decompress(data[begin:end])
                except zstandard.ZstdError as error:
                    raise ValueError(
                        f"Frame {index} of {self._name} is damaged"
                    ) from error
                if _checksum(content) != self._checksums[index]:
                    raise ValueError(
                        f"Frame {index} of {self._name} is damaged: its checksum differs"
                    )
                yield content


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
