"""Encode batches of texts to token IDs using a Hugging Face ``tokenizers`` file."""

import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from evenmark.llm.arrays import RaggedArray
from evenmark.llm.words import dictionary_encode_words

# Size limit of each worker's cache of words and their token IDs, enough for about a million words.
CACHE_BYTES = 32 << 20

# Latin letters, no two of which combine under Unicode normalization, and common trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_TRAILING_PUNCTUATION = ".,;:!?"

# A fast path is enabled only if it produces the same token IDs as the full tokenizer on this text.
_PROBE_TEXT = " It's  a\ttest,\n\n12 of\r\nthem . \v(Done)\f Éléphant. camelCase! STRAẞE; große? Aa:"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same token IDs as running the tokenizer on the full text, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case, each distinct word is encoded
    once and cached for later batches, which is several times faster than encoding full texts.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token IDs as uint32 values. A null text produces no tokens."""
        if self._word_encoder:
            words, (word_indices, text_offsets) = dictionary_encode_words(texts)
            encoded = self._encode_words(words.cast(pa.string())).take(word_indices)
        else:
            encoded = pa.array(
                [self._encode_text(text or "") for text in texts.to_pylist()],
                pa.binary(),
            )
            text_offsets = np.arange(len(texts) + 1)
        _, byte_offsets, data = encoded.buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int32, len(encoded) + 1)[text_offsets] // 4
        )
        return RaggedArray(np.frombuffer(data, np.uint32, offsets[-1]), offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Probe the batch with the cached words, so the hash table is built only from the words in the batch.
        batch_indices = pc.index_in(self._known_words, words)
        hits = batch_indices.drop_null().to_numpy()
        cached_ids = self._known_ids.filter(batch_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = pa.array(
            map(self._word_encoder, new_words.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        if self._known_words.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hits, misses]))
        )

    def _encode_text(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so the library's threads would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_encoder(self) -> Callable[[str], bytes] | None:
        """The fastest per-word encoder that is compatible with this tokenizer, or None if there is none."""
        added_token_probes = (
            f" a{token.content}a."
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = _PROBE_TEXT + "".join(added_token_probes)
        encoders = (self._plain_word_encoder(), self._encode_text)
        return next(
            (
                fn
                for fn in encoders
                if b"".join(map(fn, probe.split())) == self._encode_text(probe)
            ),
            None,
        )

    def _plain_word_encoder(self) -> Callable[[str], bytes]:
        """Build an encoder that passes words of plain Latin letters directly to the tokenizer's model.

        Normalization and pre-tokenization dominate the library's runtime, and for these words they reduce to a
        per-character mapping.
        """
        tokenizer, char_map = self._tokenizer, {}
        for letter in _LETTERS if tokenizer.pre_tokenizer else "":
            word = (
                tokenizer.normalizer.normalize_str(f"a{letter}a")
                if tokenizer.normalizer
                else f"a{letter}a"
            )
            parts = [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(word)]
            if len(parts) == 1 and parts[0][0] == parts[0][-1] == "a":
                char_map[letter] = parts[0][1:-1]
        match_plain_word = re.compile(
            f"([a{''.join(char_map)}]+)([{_TRAILING_PUNCTUATION}]?)"
        ).fullmatch
        table = str.maketrans(char_map)
        tokenize = tokenizer.model.tokenize
        suffix_ids = {
            suffix: self._encode_text(suffix) for suffix in ("", *_TRAILING_PUNCTUATION)
        }

        def encode(word: str) -> bytes:
            if not (match := match_plain_word(word)):
                return self._encode_text(word)
            return (
                array(
                    "I", [token.id for token in tokenize(match[1].translate(table))]
                ).tobytes()
                + suffix_ids[match[2]]
            )

        return encode
