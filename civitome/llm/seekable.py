"""Read and write token id files in the seekable Zstandard format.

    frame of document 1 | ... | frame of document n | directory | seek table

Each document frame stores token ids as two- or four-byte little-endian integers. The directory stores that
width and the document ids. The seek table stores each frame's compressed and decompressed sizes and the
low 32 bits of its content's XXH64. Both are skippable frames, so ``zstd -d`` outputs the raw token id stream.
"""

import struct
from array import array
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from civitome.llm.arrays import lengths_to_offsets
from civitome.llm.tokens import TOKEN_ID_DTYPE

# Magic numbers and layouts of the seekable format.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")  # magic, size
_ENTRY = struct.Struct("<III")  # compressed size, decompressed size, checksum
_FOOTER = struct.Struct("<IBI")  # frame count, flags, magic

_DIRECTORY_HEADER = struct.Struct(
    "<BI"
)  # bytes per token id, number of documents with a null id
_CHECKSUM = struct.Struct("<I")


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class SeekableWriter:
    """Writes documents to a stream. Append those with null ids first, and call ``finish`` to produce a valid file."""

    def __init__(self, sink: BinaryIO, id_bytes: int, level: int = 3):
        self.doc_ids = array("q")
        self.n_documents = self.n_tokens = 0
        self._sink = sink
        self._stored_id = np.dtype(f"<u{id_bytes}")
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries = bytearray()

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Write one document as a frame."""
        content = token_ids.astype(self._stored_id).tobytes()
        self._write_frame(self._compressor.compress(content), content)
        if doc_id is not None:
            self.doc_ids.append(doc_id)
        self.n_documents += 1
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        """Write the directory and the seek table."""
        header = _DIRECTORY_HEADER.pack(
            self._stored_id.itemsize, self.n_documents - len(self.doc_ids)
        )
        directory = header + np.array(self.doc_ids, "<i8").tobytes()
        self._write_frame(
            _encode_skippable_frame(
                _SKIPPABLE_MAGIC, _CHECKSUM.pack(_checksum(directory)) + directory
            ),
            b"",
        )
        footer = _FOOTER.pack(self.n_documents + 1, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _encode_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Provides random access to the documents in an open file. Only the trailing metadata is read eagerly."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, self._sizes, self._checksums = (
            self._read_seek_table().T.astype(np.int64)
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        id_bytes, self._n_null_ids, self._doc_ids = self._read_directory()
        self._stored_id = np.dtype(f"<u{id_bytes}")
        self.token_offsets = lengths_to_offsets(self._sizes[:-1] // id_bytes)

    def __len__(self) -> int:
        return len(self._sizes) - 1

    def doc_id(self, frame_index: int) -> int | None:
        """Return the id of the document in a frame."""
        return (
            None
            if frame_index < self._n_null_ids
            else int(self._doc_ids[frame_index - self._n_null_ids])
        )

    def frames_of(self, doc_ids: Sequence[int]) -> np.ndarray:
        """Return the frame indices of the given documents, in file order."""
        return self._n_null_ids + np.flatnonzero(np.isin(self._doc_ids, doc_ids))

    def read(self, frame_index: int) -> np.ndarray:
        """Decompress a frame, validate its checksum and return its token ids."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (
            len(content) != self._sizes[frame_index]
            or _checksum(content) != self._checksums[frame_index]
        ):
            raise CorruptTokenFileError(
                f"frame {frame_index} does not match its checksum"
            )
        return np.frombuffer(content, self._stored_id).astype(TOKEN_ID_DTYPE)

    def _read_seek_table(self) -> np.ndarray:
        footer_start = self._source.seek(0, 2) - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(self._bytes(footer_start, _FOOTER.size))
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS:
            raise CorruptTokenFileError("the file does not end in a seek table")
        size = n_frames * _ENTRY.size
        return np.frombuffer(self._bytes(footer_start - size, size), "<u4").reshape(
            n_frames, 3
        )

    def _read_directory(self) -> tuple[int, int, np.ndarray]:
        body = self._frame(len(self))[_FRAME_HEADER.size :]
        directory = body[_CHECKSUM.size :]
        if body[: _CHECKSUM.size] != _CHECKSUM.pack(_checksum(directory)):
            raise CorruptTokenFileError("the directory does not match its checksum")
        return *_DIRECTORY_HEADER.unpack_from(directory), np.frombuffer(
            directory[_DIRECTORY_HEADER.size :], "<i8"
        )

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._bytes(start, end - start)

    def _bytes(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptTokenFileError("the file is cut short")
        self._source.seek(start)
        return self._source.read(size)


def _encode_skippable_frame(magic: int, body: bytes) -> bytes:
    return _FRAME_HEADER.pack(magic, len(body)) + body


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
