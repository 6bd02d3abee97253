"""Test sequence packing against the reference tokenizer and a naive first-fit implementation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenmark.llm.packing import (
    SEQUENCE_TOKENS,
    assemble_sequences,
    split_into_pieces,
    first_fit,
    pack_pieces,
)
from evenmark.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    packing_plan,
    plan_sequences,
)
from evenmark.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.helpers import sort_rows, simulate_executor_loss, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_words,
    load_sample_texts,
)


def reference_token_ids(texts, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [t or "" for t in texts], add_special_tokens=False
        )
    ]


def assert_valid_packing(plan_df, rows) -> float:
    """Validate a packing plan against the input documents and return its padding ratio."""
    expected = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = np.array([*ids, END_OF_DOCUMENT_ID], "<u4")
        for start in range(0, len(ids), SEQUENCE_TOKENS):
            piece = ids[start : start + SEQUENCE_TOKENS]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    packed_pieces = plan_df.collect()
    assert plan_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    assert sort_rows(piece[:5] for piece in packed_pieces) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= SEQUENCE_TOKENS
    return 1 - sum(sequence_lengths.values()) / len(sequence_lengths) / SEQUENCE_TOKENS


def test_packs_every_token_exactly_once_with_low_padding(spark, sample_dir):
    plan_df = packing_plan(spark, sample_dir)
    plan_df.collect()
    simulate_executor_loss(spark)
    assert (
        assert_valid_packing(plan_df, list(load_sample_texts(sample_dir).items()))
        < 0.01
    )


def test_plan_handles_edge_case_rows_and_empty_input(spark):
    boundary_texts = [
        "a " * count
        for count in (SEQUENCE_TOKENS - 1, SEQUENCE_TOKENS, 50 * SEQUENCE_TOKENS)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts]),
        (None, "no id"),
        (4, "one"),
    ]
    assert_valid_packing(
        plan_sequences(with_conflicting_columns(make_documents_df(spark, rows))), rows
    )
    assert collect_sorted(plan_sequences(make_documents_df(spark, []))) == []


def test_multi_group_packing_is_lossless_and_deterministic(spark):
    rng = random.Random(4)
    texts = [" ".join(generate_words(rng, rng.randrange(50))) for _ in range(400)]
    pieces_df = split_into_pieces(
        make_documents_df(spark, enumerate(texts)),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        2,
        64,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 64, group_pieces=100)
    assert collect_sorted(packed_df) == collect_sorted(
        pack_pieces(
            with_conflicting_columns(pieces_df).repartition(3), 64, group_pieces=100
        )
    )

    sequences, ids_by_piece = (
        assemble_sequences(packed_df, pad_id=70_000, sequence_tokens=64).collect(),
        {},
    )
    assert len({sequence.sequence_id >> 32 for sequence in sequences}) > 4
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.tokens :] == [70_000] * (64 - sequence.tokens)
        ids_by_piece |= {
            (piece.doc_id, piece.start): ids[piece.offset : piece.offset + piece.length]
            for piece in sequence.pieces
        }
    expected = [token for ids in reference_token_ids(texts) for token in (*ids, 2)]
    assert [
        token for key in sorted(ids_by_piece) for token in ids_by_piece[key]
    ] == expected


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_skewed_doc_id_does_not_create_oversized_groups(spark, hot_id):
    doc_id_expr = f"IF(id % 3 = 0, {hot_id}, id) AS doc_id"
    pieces_df = spark.range(3000).selectExpr(
        doc_id_expr, "0L AS start", "8L AS length", "id"
    )
    packed_pieces = pack_pieces(
        with_conflicting_columns(pieces_df), 64, group_pieces=200
    ).collect()
    assert sorted(piece.id for piece in packed_pieces) == list(range(3000))
    assert len({(piece.sequence_id, piece.offset) for piece in packed_pieces}) == 3000
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in packed_pieces).values()) < 300
    )
    assert set(
        pack_pieces(
            with_conflicting_columns(pieces_df).repartition(3), 64, group_pieces=200
        ).collect()
    ) == set(packed_pieces)


def test_assembly_handles_edge_case_rows_and_empty_input(spark):
    packed_df = plan_sequences(
        make_documents_df(spark, [(None, None), (1, "a"), (1, "a")]), with_ids=True
    )
    (sequence,) = assemble_sequences(
        with_conflicting_columns(packed_df), pad_id=0
    ).collect()
    assert (
        np.frombuffer(sequence.ids, "<u4").tolist()
        == [*reference_token_ids(["a"])[0], 2] * 2 + [2] + [0] * 4091
    )
    assert [piece.doc_id for piece in sequence.pieces] == [1, 1, None]
    assert assemble_sequences(packed_df.limit(0), pad_id=0).collect() == []


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    encoder = TextEncoder(resolve_tokenizer_path(name))
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x200)), *"aest'.,!\N{COMBINING CARON}  " * 20]
    random_texts = ["".join(rng.choices(alphabet, k=300)) for _ in range(300)]
    for texts in (EDGE_CASE_TEXTS, random_texts, EDGE_CASE_TEXTS[::-1], [None]):
        encoded = encoder.encode(pa.array(texts, pa.string()))
        assert [
            encoded.at(row).tolist() for row in range(len(texts))
        ] == reference_token_ids(texts, name)


@settings(database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=70))
def test_tournament_tree_first_fit_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + length <= 20
        )
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 20))) == expected


def test_rejects_piece_longer_than_sequence():
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([21], 20)
