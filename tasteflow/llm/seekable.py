"""Token files in the Zstandard seekable format, with one frame per document.

File layout:

1. an independent zstd frame per document, containing its token ids as 2- or 4-byte little-endian integers;
2. a skippable frame with the token id width and the document ids in ascending order;
3. the seek table: a skippable frame with the compressed size, decompressed size and checksum of each frame above,
   followed by a footer.

Any zstd decoder can decompress a file into a flat array of token ids. The seek table, located through the footer,
allows random access to individual documents.
"""

import struct
from array import array
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tasteflow.llm.batches import (
    MEGABYTE,
    balanced_slices,
    sizes_to_offsets,
    run_offsets,
)

# Magic numbers and layouts of the Zstandard seekable format. The document id frame uses an unassigned skippable magic.
DOC_IDS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
HEADER, HEADER_BYTES = "<II", 8
ENTRY, ENTRY_BYTES = "<III", 12
FOOTER, FOOTER_BYTES = "<IBI", 9

READ_BYTES = 4 * MEGABYTE


class CorruptTokenFileError(ValueError):
    """A token file is cut short, or does not match its checksums."""


def checksum(plain: bytes) -> int:
    """Compute the seek table checksum: the low 32 bits of the uncompressed data's XXH64 hash."""
    return xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(HEADER, magic, len(payload)) + payload


class SeekableWriter:
    """Appends compressed documents to a stream, keeping only their ids and seek table entries in memory."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self.stream, self.id_bytes = stream, id_bytes
        self.doc_ids = array("q")
        self.n_tokens = 0
        self._entries = bytearray()

    def append(
        self, doc_id: int, frame: bytes, n_tokens: int, content_checksum: int
    ) -> None:
        """Append a document. Documents must arrive in non-decreasing ``doc_id`` order."""
        self.stream.write(frame)
        self.doc_ids.append(doc_id)
        self.n_tokens += n_tokens
        self._entries += struct.pack(
            ENTRY, len(frame), n_tokens * self.id_bytes, content_checksum
        )

    def finish(self) -> None:
        """Write the document ids and the seek table."""
        ids_frame = _build_skippable_frame(
            DOC_IDS_MAGIC,
            np.append(self.id_bytes, self.doc_ids).astype("<i8").tobytes(),
        )
        entries = bytes(self._entries) + struct.pack(
            ENTRY, len(ids_frame), 0, checksum(b"")
        )
        footer = struct.pack(FOOTER, len(self.doc_ids) + 1, HAS_CHECKSUMS, FOOTER_MAGIC)
        self.stream.write(
            ids_frame + _build_skippable_frame(SEEK_TABLE_MAGIC, entries + footer)
        )


class SeekableReader:
    """Random-access document reader. Loads ``doc_ids`` and ``token_offsets`` from the file's trailing metadata."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - FOOTER_BYTES
        footer = (
            file.read_at(FOOTER_BYTES, footer_offset)
            if footer_offset > 0
            else bytes(FOOTER_BYTES)
        )
        n_frames, flags, magic = struct.unpack(FOOTER, footer)
        table_bytes = n_frames * ENTRY_BYTES
        if (flags, magic) != (
            HAS_CHECKSUMS,
            FOOTER_MAGIC,
        ) or not 0 < table_bytes < footer_offset:
            raise CorruptTokenFileError("The file does not end in a seek table.")
        entries = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), "<u4"
        ).reshape(-1, 3)
        compressed_sizes, decompressed_sizes, self._checksums = entries.T
        self._frame_offsets = sizes_to_offsets(compressed_sizes)
        if self._frame_offsets[-1] + HEADER_BYTES + table_bytes != footer_offset:
            raise CorruptTokenFileError(
                "The frames of the seek table do not add up to the file."
            )
        (ids_frame,) = self._frames(n_frames - 1, n_frames)
        metadata = np.frombuffer(ids_frame, "<i8", offset=HEADER_BYTES)
        self.id_bytes = int(metadata[0])
        self.doc_ids = metadata[1:]
        self.token_offsets = sizes_to_offsets(decompressed_sizes[:-1]) // self.id_bytes

    def read(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ascending ``rows`` in chunks of a few megabytes, each with its concatenated 32-bit token ids."""
        for chunk in balanced_slices(
            np.diff(self.token_offsets)[rows] * self.id_bytes, READ_BYTES
        ):
            decompressed = b"".join(self._decompress(rows[chunk]))
            yield rows[chunk], np.frombuffer(decompressed, f"<u{self.id_bytes}").astype(
                "<u4"
            )

    def _decompress(self, rows: np.ndarray) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        for contiguous_rows in np.split(
            rows, run_offsets(rows - np.arange(len(rows)))[1:-1]
        ):
            for row, frame in zip(
                contiguous_rows,
                self._frames(contiguous_rows[0], contiguous_rows[-1] + 1),
            ):
                try:
                    decompressed = decompressor.decompress(frame)
                except zstandard.ZstdError as error:
                    raise CorruptTokenFileError(
                        f"Document {self.doc_ids[row]} cannot be decompressed."
                    ) from error
                if checksum(decompressed) != self._checksums[row]:
                    raise CorruptTokenFileError(
                        f"Document {self.doc_ids[row]} does not match its checksum."
                    )
                yield decompressed

    def _frames(self, start: int, end: int) -> list[np.ndarray]:
        """Fetch the contiguous frames ``[start, end)`` in a single read."""
        offsets = self._frame_offsets[start : end + 1]
        buffer = self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0]))
        return np.split(np.frombuffer(buffer, np.uint8), offsets[1:-1] - offsets[0])
