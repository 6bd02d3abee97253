"""Sampled SentencePiece segmentations (Kudo, "Subword Regularization", 2018) and their lossless decoding.

Forward filtering sums the weights of all lattice paths to each character. Backward sampling then draws pieces from
last to first, which selects a full segmentation exactly in proportion to its probability raised to the power
``alpha``. Random numbers are hashes of the seed, the row key and the position in the text, so a row's result is
deterministic across partitions, batches and task retries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName
from evenmark.llm.arrays import (
    SPLITMIX_GAMMA,
    RaggedArray,
    extend_hash,
    mix64,
    lengths_to_offsets,
    iter_text_slices,
)
from evenmark.llm.pieces import Lattice, PieceVocabulary, utf8_lengths
from evenmark.llm.tasks import MEGABYTE, prepare_session, use_system_memory_pool

ALPHA = 0.5

# Probabilities are quantized to multiples of 2 ** -31, so their cumulative sums do not depend on the rest of the batch.
_PROBABILITY_BITS = 31

_SLICE_BYTES = 4 * MEGABYTE
_SAMPLE_BATCH_SIZE = 1 << 16
_DECODE_BATCH_SIZE = 256


class _SamplingTable(NamedTuple):
    """Concatenated forward-filtered lattices. A draw selects a character's first edge whose CDF limit exceeds it."""

    last_chars: np.ndarray
    chars: np.ndarray
    first_edges: np.ndarray
    limits: np.ndarray
    pieces: np.ndarray
    previous: np.ndarray


def sampled_pieces(
    vocabulary: PieceVocabulary,
    text: ColumnOrName = "text",
    key: ColumnOrName = "doc_id",
    *,
    alpha: float = ALPHA,
    seed: int = 0,
    verify: bool = False,
) -> Column:
    """Return the piece ids of a sampled segmentation of the full text: null for null text, empty for empty text.

    An ``alpha`` of 0 samples segmentations uniformly, and a large value gives the most probable one. Rows with the
    same text and key, including null keys, get the same ids; change ``seed`` for each epoch. To keep the encoding
    lossless, the text is not normalized beyond the usual leading space, and out-of-vocabulary characters fall back to
    byte pieces. As a column expression, this supports texts of any length in a DataFrame of any schema or row count.

    With ``verify``, return a struct of ``ids`` and ``lossless``, which is true if the ids decode to the input text.
    """
    if not vocabulary.has_byte_fallback:
        raise ValueError("lossless encoding needs a model with byte fallback")
    spark = SparkSession.active()
    prepare_session(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(
        "struct<ids: array<int>, lossless: boolean>" if verify else "array<int>"
    )
    def sample(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        use_system_memory_pool()
        for texts, keys in batches:
            for row_slice in iter_text_slices(texts, _SLICE_BYTES):
                ids = sample_ids(
                    broadcast_vocab.value,
                    texts[row_slice],
                    keys[row_slice].to_numpy().view(np.uint64),
                    alpha,
                )
                yield (
                    _verify_round_trip(
                        broadcast_vocab.value.spellings, ids, texts[row_slice]
                    )
                    if verify
                    else ids
                )

    return sample(F.make_valid_utf8(text), F.xxhash64(F.lit(seed), key))


def decoded_text(vocabulary: PieceVocabulary, ids: ColumnOrName = "ids") -> Column:
    """Decode piece ids to text. Null input gives null, control ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    prepare_session(SparkSession.active())
    piece_bytes = vocabulary.spellings
    decode_udf = F.arrow_udf(lambda id_lists: _decode(piece_bytes, id_lists), "binary")
    return F.make_valid_utf8(decode_udf(ids).cast("string"))


def sample_ids(
    vocabulary: PieceVocabulary, texts: pa.Array, keys: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample piece ids like :func:`sampled_pieces` for in-memory texts, each with an unsigned 64-bit key."""
    non_null_texts = texts.fill_null("")
    prefixed_texts = pc.if_else(
        pc.equal(non_null_texts, ""),
        non_null_texts,
        pc.binary_replace_slice(non_null_texts, 0, 0, " "),
    )
    segments, text_segments = vocabulary.stretches(prefixed_texts)
    sampling_table = _filter_forward(vocabulary, vocabulary.lattices(segments), alpha)

    ids = [np.zeros(0, np.int32)]
    counts = np.zeros(len(texts), np.int64)
    for start in range(0, len(text_segments.values), _SAMPLE_BATCH_SIZE):
        segment_ids = text_segments.values[start : start + _SAMPLE_BATCH_SIZE]
        batch_offsets = np.clip(text_segments.offsets - start, 0, len(segment_ids))
        row_indices = RaggedArray(segment_ids, batch_offsets).owners
        positions = (
            np.arange(start, start + len(segment_ids))
            - text_segments.offsets[row_indices]
        )
        sampled = _sample_backward(
            vocabulary,
            sampling_table,
            segment_ids,
            extend_hash(mix64(keys)[row_indices], positions.view(np.uint64)),
        )
        ids.append(sampled.values)
        counts += np.diff(sampled.offsets[batch_offsets])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts), np.concatenate(ids), mask=texts.is_null()
    )


def _filter_forward(
    vocabulary: PieceVocabulary, lattices: Iterator[Lattice], alpha: float
) -> _SamplingTable:
    tables, char_offset, edge_offset = [], 0, 0
    for lattice in lattices:
        log_weights = alpha * vocabulary.scores[lattice.pieces].astype(np.float64)
        # The extra last element is a sentinel that stays 0; index -1 reads it at the start of a segment.
        forward_scores = np.zeros(len(lattice.chars.values) + 1)
        for chars, edges in lattice.levels():
            incoming_scores = (
                forward_scores[lattice.previous[edges.values]]
                + log_weights[edges.values]
            )
            forward_scores[chars] = np.logaddexp.reduceat(
                incoming_scores, edges.offsets[:-1]
            )

        first_edges = lattice.edge_offsets[:-1]
        in_degrees = np.diff(lattice.edge_offsets)
        edge_probs = np.exp(
            forward_scores[lattice.previous]
            + log_weights
            - np.repeat(forward_scores[:-1], in_degrees)
        )
        cumulative_probs = lengths_to_offsets(
            (edge_probs * 2**_PROBABILITY_BITS).astype(np.int64)
        )
        limits = cumulative_probs[1:] - np.repeat(
            cumulative_probs[first_edges], in_degrees
        )
        limits[lattice.edge_offsets[1:] - 1] = 2**_PROBABILITY_BITS
        tables.append(
            _SamplingTable(
                last_chars=lattice.chars.offsets[1:] - 1 + char_offset,
                chars=lattice.chars.values,
                first_edges=(first_edges + edge_offset).astype(np.int32),
                limits=limits.astype(np.uint32),
                pieces=lattice.pieces.astype(np.int32),
                previous=np.where(
                    lattice.previous < 0, -1, lattice.previous + char_offset
                ).astype(np.int32),
            )
        )
        char_offset = char_offset + len(first_edges)
        edge_offset = edge_offset + len(limits)
    return _SamplingTable(*map(np.concatenate, zip(*tables)))


def _sample_backward(
    vocabulary: PieceVocabulary,
    sampling_table: _SamplingTable,
    segment_ids: np.ndarray,
    rng_states: np.ndarray,
) -> RaggedArray:
    """Sample piece ids for each segment, using a SplitMix64 generator seeded with its entry in ``rng_states``."""
    steps = []
    counts = np.zeros(len(segment_ids), np.int64)
    active_paths = np.arange(len(segment_ids))
    char_indices = sampling_table.last_chars[segment_ids]
    while len(active_paths):
        draws = (mix64(rng_states) >> (64 - _PROBABILITY_BITS)).astype(np.uint32)
        edges = sampling_table.first_edges[char_indices].astype(np.int64)
        unresolved = np.flatnonzero(draws >= sampling_table.limits[edges])
        while len(unresolved):
            edges[unresolved] += 1
            unresolved = unresolved[
                draws[unresolved] >= sampling_table.limits[edges[unresolved]]
            ]
        steps.append((active_paths, sampling_table.pieces[edges], char_indices))
        counts[active_paths] = len(steps)
        char_indices = sampling_table.previous[edges]
        unfinished = np.flatnonzero(char_indices >= 0)
        active_paths = active_paths[unfinished]
        char_indices = char_indices[unfinished]
        rng_states = rng_states[unfinished] + SPLITMIX_GAMMA

    offsets = lengths_to_offsets(counts)
    piece_ids = np.empty(offsets[-1], np.int32)
    last_chars = np.empty(offsets[-1], np.int32)
    for step, (active_paths, sampled_ids, char_indices) in enumerate(steps, start=1):
        positions = offsets[active_paths + 1] - step
        piece_ids[positions], last_chars[positions] = sampled_ids, char_indices
    unknown_chars = sampling_table.chars[last_chars[piece_ids == vocabulary.unknown_id]]
    return _apply_byte_fallback(
        vocabulary, RaggedArray(piece_ids, offsets), unknown_chars
    )


def _apply_byte_fallback(
    vocabulary: PieceVocabulary, piece_ids: RaggedArray, unknown_chars: np.ndarray
) -> RaggedArray:
    """Replace each unknown id with the byte piece ids of the corresponding character in ``unknown_chars``."""
    repeats = np.ones(len(piece_ids.values), np.int64)
    repeats[piece_ids.values == vocabulary.unknown_id] = utf8_lengths(unknown_chars)
    ids = np.repeat(piece_ids.values, repeats)
    utf8_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids[ids == vocabulary.unknown_id] = vocabulary.byte_ids[utf8_bytes]
    return RaggedArray(ids, lengths_to_offsets(repeats)[piece_ids.offsets])


def _verify_round_trip(
    piece_bytes: pa.Array, ids: pa.ListArray, texts: pa.Array
) -> pa.StructArray:
    decoded = _decode(piece_bytes, ids)
    lossless = pc.coalesce(
        pc.equal(decoded, texts.cast(pa.binary())),
        pc.and_(decoded.is_null(), texts.is_null()),
    )
    return pa.StructArray.from_arrays([ids, lossless], ["ids", "lossless"])


def _decode(piece_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
    return pa.concat_arrays(
        [
            _decode_batch(piece_bytes, id_lists[start : start + _DECODE_BATCH_SIZE])
            for start in starts
        ]
    )


def _decode_batch(piece_bytes: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    parts = pa.LargeListArray.from_arrays(
        offsets, piece_bytes.take(id_lists.flatten()), mask=id_lists.is_null()
    )
    joined = pc.binary_join(parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )
