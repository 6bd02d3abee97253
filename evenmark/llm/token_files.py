"""Token ID files with random access to individual documents.

Files follow the published Zstandard seekable format, so any Zstandard decoder can decompress a whole file into a flat
array of little-endian token IDs. The layout is:

1. One independent frame per document.
2. The catalogue: a skippable frame containing a compressed JSON object with ``id_bytes`` (the width of a token ID)
   and ``doc_ids`` (one per preceding frame).
3. The seek table: a skippable frame with the sizes and checksum of every preceding frame, followed by a footer.
"""

import json
import os
import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from evenmark.llm.arrays import lengths_to_offsets

# Magic numbers, checksum flag and binary layouts defined by the seekable format.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
SEEK_ENTRY = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")

# The first magic number that Zstandard reserves for application-defined skippable frames.
CATALOGUE_MAGIC = 0x184D2A50

COMPRESSION_LEVEL = 3


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or corrupted."""


class TokenFileWriter:
    """Streams documents to a token file, buffering only document IDs and seek entries until :meth:`finish`."""

    def __init__(self, stream: BinaryIO, id_bytes: int):
        self.doc_ids: list[int | None] = []
        self.tokens = 0
        self._stream, self._id_bytes = stream, id_bytes
        self._entries: list[tuple[int, int, int]] = []
        self._compress = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, write_checksum=True
        ).compress

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        """Append a document as an independent frame."""
        if int(token_ids.max(initial=0)).bit_length() > 8 * self._id_bytes:
            raise ValueError(
                f"the id {token_ids.max()} does not fit into {self._id_bytes} bytes"
            )
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._append(self._compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Append the catalogue and the seek table."""
        catalogue = json.dumps(
            {"id_bytes": self._id_bytes, "doc_ids": self.doc_ids}
        ).encode()
        self._append(
            _encode_skippable_frame(CATALOGUE_MAGIC, self._compress(catalogue)), b""
        )
        footer = FOOTER.pack(len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        self._stream.write(
            _encode_skippable_frame(
                SEEK_TABLE_MAGIC, np.array(self._entries, SEEK_ENTRY).tobytes() + footer
            )
        )

    def _append(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Reads documents by index. Construction reads the trailing metadata, and each lookup reads one frame.

    ``doc_ids`` holds the document IDs, and ``starts`` holds each document's token offset within the file.
    """

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._entries = self._seek_table()
        self._offsets = lengths_to_offsets(self._entries["stored"])
        catalogue = json.loads(
            self._decompress(
                _decode_skippable_frame(
                    CATALOGUE_MAGIC, self._frame(len(self._entries) - 1)
                )
            )
        )
        self.doc_ids: list[int | None] = catalogue["doc_ids"]
        self.starts = (
            lengths_to_offsets(self._entries["plain"])[: len(self)]
            // catalogue["id_bytes"]
        )
        self._id_type = np.dtype(f"<u{catalogue['id_bytes']}")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        uncompressed = self._decompress(self._frame(index))
        entry = self._entries[index]
        if (
            len(uncompressed) != entry["plain"]
            or _checksum(uncompressed) != entry["checksum"]
        ):
            raise CorruptFileError(
                f"the frame of document {self.doc_ids[index]} differs from the seek table"
            )
        return np.frombuffer(uncompressed, self._id_type)

    def _seek_table(self) -> np.ndarray:
        file_size = self._file.seek(0, os.SEEK_END)
        num_frames, flags, magic = FOOTER.unpack(
            self._read(file_size - FOOTER.size, FOOTER.size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC):
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        length = SKIPPABLE_HEADER.size + num_frames * SEEK_ENTRY.itemsize + FOOTER.size
        entries = np.frombuffer(
            _decode_skippable_frame(
                SEEK_TABLE_MAGIC, self._read(file_size - length, length)
            ),
            SEEK_ENTRY,
            num_frames,
        )
        if entries["stored"].sum(dtype=np.int64) + length != file_size:
            raise CorruptFileError(
                "the frames in the seek table do not add up to the file"
            )
        return entries

    def _frame(self, index: int) -> bytes:
        return self._read(
            int(self._offsets[index]), int(self._entries["stored"][index])
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(offset)
        return self._file.read(length)

    def _decompress(self, frame: bytes) -> bytes:
        decoder = self._decompressor.decompressobj()
        try:
            uncompressed = decoder.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"a frame cannot be read: {error}") from error
        if not decoder.eof:
            raise CorruptFileError("a frame is cut short")
        return uncompressed


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _encode_skippable_frame(magic: int, payload: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(payload)) + payload


def _decode_skippable_frame(magic: int, frame: bytes) -> bytes:
    payload = frame[SKIPPABLE_HEADER.size :]
    if frame != _encode_skippable_frame(magic, payload):
        raise CorruptFileError("the catalogue or the seek table has a wrong header")
    return payload
