"""SentencePiece vocabulary loading and segmentation lattice construction."""

from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from evenmark.llm.arrays import (
    RaggedArray,
    code_points,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# SentencePiece's whitespace symbol, and its penalty for an unknown character relative to the lowest piece score.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
UNKNOWN_PENALTY = 10

# Rank-based scores are rounded to multiples of this step so that their sums are exact in single precision.
RANK_SCORE_STEP = 1 / 16

# Number of distinct segments per lattice, chosen so that the lattice arrays fit in the CPU cache.
SEGMENT_BATCH_SIZE = 1 << 13


class LatticeLevel(NamedTuple):
    """The ``chars`` at the same offset within their segments, and the incoming ``edges`` of each."""

    chars: np.ndarray
    edges: RaggedArray


class Lattice(NamedTuple):
    """All piece matches in a batch of concatenated text segments.

    Edges are sorted by end character, longest first. ``previous`` is the index of the character before an edge, or -1
    at the start of a segment. An out-of-vocabulary character gets an edge with the unknown id.
    """

    chars: RaggedArray
    edge_offsets: np.ndarray
    pieces: np.ndarray
    previous: np.ndarray

    def levels(self) -> Iterator[LatticeLevel]:
        """Iterate over all segments in lockstep, yielding one level per character offset."""
        lengths = self.chars.lengths
        in_degrees = np.diff(self.edge_offsets)
        level_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        starts_by_length = self.chars.offsets[np.argsort(-lengths, kind="stable")]
        chars = starts_by_length[concat_ranges(0, level_sizes)] + np.repeat(
            np.arange(len(level_sizes)), level_sizes
        )
        edges = concat_ranges(self.edge_offsets[chars], in_degrees[chars])
        offsets = lengths_to_offsets(in_degrees[chars])
        for start, end in pairwise(lengths_to_offsets(level_sizes).tolist()):
            level_offsets = offsets[start : end + 1]
            yield LatticeLevel(
                chars[start:end],
                RaggedArray(
                    edges[level_offsets[0] : level_offsets[-1]],
                    level_offsets - level_offsets[0],
                ),
            )


class PieceVocabulary:
    """The pieces of a SentencePiece model file and their log probabilities.

    A unigram model provides its own scores. A BPE model only defines a merge order, so its probabilities are derived
    from piece ranks using Zipf's law. No training is performed.
    """

    def __init__(self, path: str | Path):
        self.processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        self.unknown_id = processor.unk_id()
        ids = range(processor.get_piece_size())
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_texts = {
            piece_id: processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        }
        byte_values = {
            piece_id: int(processor.id_to_piece(piece_id)[1:-1], 16)
            for piece_id in ids
            if processor.is_byte(piece_id)
        }
        self.byte_ids = np.array(sorted(byte_values, key=byte_values.get), np.int32)
        piece_bytes = {
            piece_id: text.encode() for piece_id, text in piece_texts.items()
        }
        piece_bytes |= {
            piece_id: bytes([value]) for piece_id, value in byte_values.items()
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in ids], pa.large_binary()
        )

        self.scores = np.zeros(len(ids), np.float32)
        self.scores[list(piece_texts)] = self._log_probabilities(list(piece_texts))
        self.scores[self.unknown_id] = (
            self.scores[list(piece_texts)].min() - UNKNOWN_PENALTY
        )

        self._lengths = np.array(
            [len(piece_texts.get(piece_id, "?")) for piece_id in ids]
        )
        self._matcher = ahocorasick.Automaton()
        # Never split between two bytes that are adjacent in any piece, or before a UTF-8 continuation byte.
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for piece_id, text in piece_texts.items():
            self._matcher.add_word(text, piece_id)
            for byte_pair in pairwise(piece_bytes[piece_id]):
                self._may_cut[byte_pair] = False
        self._matcher.make_automaton()

    @property
    def has_byte_fallback(self) -> bool:
        return len(self.byte_ids) == 256

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Split non-null texts into segments at boundaries that no piece can span.

        Segments can be tokenized independently. Returns the distinct segments, and each text as indices into them.
        """
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        text_bytes = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(text_bytes) + 1, bool)
        is_boundary[1:-1] = self._may_cut.ravel()[
            text_bytes[:-1].astype(np.uint16) << 8 | text_bytes[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(text_bytes)
        )
        encoded = segments.dictionary_encode()
        return encoded.dictionary, RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)
        )

    def lattices(self, segments: pa.Array) -> Iterator[Lattice]:
        """Yield one lattice per batch of segments. Empty input still yields one lattice."""
        for start in range(0, max(len(segments), 1), SEGMENT_BATCH_SIZE):
            yield self._lattice(
                segments[start : start + SEGMENT_BATCH_SIZE].to_pylist()
            )

    def _lattice(self, segments: list[str]) -> Lattice:
        joined = "".join(segments)
        lengths = np.fromiter(map(len, segments), np.int64)
        char_positions = concat_ranges(0, lengths)
        # The automaton reports matches in order of end position, longest first.
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._matcher.iter(joined)), np.int64)
            .reshape(-1, 2)
            .T
        )
        within_segment = self._lengths[piece_ids] <= char_positions[ends] + 1
        ends = ends[within_segment]
        piece_ids = piece_ids[within_segment]

        in_vocabulary = np.zeros(len(joined), bool)
        in_vocabulary[ends[self._lengths[piece_ids] == 1]] = True
        unknown_indices = np.flatnonzero(~in_vocabulary)
        insert_at = np.searchsorted(ends, unknown_indices, side="right")
        ends = np.insert(ends, insert_at, unknown_indices)
        piece_ids = np.insert(piece_ids, insert_at, self.unknown_id)
        piece_lengths = self._lengths[piece_ids]
        previous = np.where(
            piece_lengths > char_positions[ends], -1, ends - piece_lengths
        )
        return Lattice(
            RaggedArray(code_points(joined), lengths_to_offsets(lengths)),
            run_offsets(ends),
            piece_ids,
            previous,
        )

    def _log_probabilities(self, piece_ids: list[int]) -> np.ndarray:
        try:
            # Detect the model type: only unigram models support n-best encoding.
            self.processor.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
            return (
                np.round(np.log(zipf_weights / zipf_weights.sum()) / RANK_SCORE_STEP)
                * RANK_SCORE_STEP
            )
        return np.array([self.processor.get_score(piece_id) for piece_id in piece_ids])


def utf8_lengths(chars: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return np.searchsorted([0, 0x80, 0x800, 0x10000], chars, side="right")
