"""Count the tokens in a text's most probable segmentation without materializing it.

Aho-Corasick finds the vocabulary matches, and the Viterbi pass tracks only the best score and its token count.
This mirrors SentencePiece's unigram encoder: scores accumulate in single precision, and ties between paths to a
character are broken in favor of the longest last piece. Scores reset at every boundary that no piece spans, so a
word has the same token count wherever it appears in a text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from evenmark.functions import ColumnOrName
from evenmark.llm.arrays import RaggedArray
from evenmark.llm.pieces import SPACE_MARKER, Lattice, PieceVocabulary, utf8_lengths
from evenmark.llm.tasks import MEGABYTE, apply_text_udf


def token_count(vocabulary: PieceVocabulary, text: ColumnOrName = "text") -> Column:
    """Return the token count of the full text after the model's normalization, or 0 if it is null or empty.

    An unknown character counts as one token per UTF-8 byte. Without byte fallback, consecutive unknown characters
    count as one token. Each row is counted independently, regardless of text length, duplicates or other columns.
    """
    vocabulary_bc = SparkSession.active().sparkContext.broadcast(vocabulary)
    return apply_text_udf(
        text,
        lambda texts: pa.array(count_pieces(vocabulary_bc.value, texts)),
        "long",
        8 * MEGABYTE,
    )


def count_pieces(vocabulary: PieceVocabulary, texts: pa.Array) -> np.ndarray:
    """Count tokens like :func:`token_count`, for an in-memory array of texts."""
    normalize = vocabulary.processor.normalize
    normalized = (
        normalize(text.as_py() or "").replace(SPACE_MARKER, " ") for text in texts
    )
    segments, text_segments = vocabulary.stretches(
        pa.array(normalized, pa.large_string(), size=len(texts))
    )
    lattices = vocabulary.lattices(segments)
    counts, starts_unk, ends_unk = map(
        np.concatenate, zip(*(_viterbi(vocabulary, lattice) for lattice in lattices))
    )

    indices = text_segments.values
    token_counts = counts[indices]
    if not vocabulary.has_byte_fallback:
        token_counts[1:] -= (
            ends_unk[indices[:-1]]
            & starts_unk[indices[1:]]
            & (np.diff(text_segments.owners) == 0)
        )
    return RaggedArray(token_counts, text_segments.offsets).sums()


def _viterbi(
    vocabulary: PieceVocabulary, lattice: Lattice
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's token count, and flags for whether its first and last characters are unknown."""
    shortest_edges = lattice.edge_offsets[1:] - 1
    # These arrays end with a sentinel element, which index -1 selects at the start of a segment.
    is_unknown = np.append(
        lattice.pieces[shortest_edges] == vocabulary.unknown_id, False
    )
    best_scores = np.zeros(len(is_unknown), np.float32)
    counts = np.zeros(len(is_unknown), np.int64)

    unknown_edges = shortest_edges[is_unknown[:-1]]
    tokens_per_edge = np.ones(len(lattice.pieces), np.int64)
    if vocabulary.has_byte_fallback:
        tokens_per_edge[unknown_edges] = utf8_lengths(
            lattice.chars.values[is_unknown[:-1]]
        )
    else:
        tokens_per_edge[unknown_edges] = ~is_unknown[lattice.previous[unknown_edges]]

    for chars, edges in lattice.levels():
        previous = lattice.previous[edges.values]
        starts = edges.offsets[:-1]
        scores = best_scores[previous] + vocabulary.scores[lattice.pieces[edges.values]]
        best_scores[chars] = max_scores = np.maximum.reduceat(scores, starts)
        tied = np.flatnonzero(scores == np.repeat(max_scores, edges.lengths))
        longest = tied[np.searchsorted(tied, starts)]
        counts[chars] = (
            counts[previous[longest]] + tokens_per_edge[edges.values[longest]]
        )
    first_chars = lattice.chars.offsets[:-1]
    last_chars = lattice.chars.offsets[1:] - 1
    return counts[last_chars], is_unknown[first_chars], is_unknown[last_chars]
