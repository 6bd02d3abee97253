"""Tokenise batches of texts into words, splitting on ASCII whitespace (space, and tab through carriage return)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenmark.llm.arrays import RaggedArray, extend_hash, lengths_to_offsets

# Words up to this many bytes are hashed with vectorised operations, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash for each word of each text, after lowercasing ASCII letters. A null text has no words."""
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    _, offsets, data = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(""), empty, space
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.append(
        np.frombuffer(data, np.uint8, offsets[-1]), np.full(8, ord(" "), np.uint8)
    )
    data += ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(ord("a") - ord("A"))

    boundaries = np.flatnonzero(
        np.diff(
            (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r"))),
            prepend=True,
        )
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = extend_hash(
        lengths.astype(np.uint64),
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        next_chunk = (
            uint64_view[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = extend_hash(hashes[pending], next_chunk)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct words and each text as indices into them, so that each word is processed only once.

    A blank text yields a single empty word, and a null text yields no words.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    lengths = pc.list_value_length(words).fill_null(0).to_numpy()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )
