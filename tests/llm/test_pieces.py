"""Test token counts against the SentencePiece encoder, and segmentation sampling against exhaustive enumeration."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from evenmark.llm.piece_sampling import decoded_text, sample_ids, sampled_pieces
from evenmark.llm.pieces import SPACE_MARKER, PieceVocabulary
from evenmark.llm.queries import (
    PIECE_MODEL,
    document_token_counts,
    sampled_segmentations,
)
from evenmark.llm.token_counts import count_pieces, token_count
from evenmark.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_words,
    load_sample_texts,
    save,
)

VERY_LONG_TEXT = " ".join(generate_words(random.Random(1), 300_000))
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT]),
    (None, "no id"),
    (4, "one"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def unigram_encoder(vocabulary):
    """The reference SentencePiece Viterbi encoder, built with the same pieces and scores as `vocabulary`."""
    model = ModelProto.FromString(resolve_tokenizer_path(PIECE_MODEL).read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def make_tiny_vocabulary(model_dir, scores: dict[str, float]) -> PieceVocabulary:
    """A unigram model without byte fallback that squeezes spaces."""
    model = ModelProto(
        trainer_spec={"model_type": TrainerSpec.UNIGRAM},
        normalizer_spec={"name": "identity"},
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece.replace(" ", SPACE_MARKER), score=score)
    (model_dir / "tiny.model").write_bytes(model.SerializeToString())
    return PieceVocabulary(model_dir / "tiny.model")


def test_token_counts_match_unigram_encoder(spark, sample_dir, unigram_encoder):
    expected = [
        (doc_id, len(unigram_encoder.encode(text)))
        for doc_id, text in load_sample_texts(sample_dir).items()
    ]
    assert collect_sorted(document_token_counts(spark, sample_dir)) == sorted(expected)


def test_token_count_handles_edge_case_rows(spark, vocabulary, unigram_encoder):
    rows = (
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))
        .select("text", token_count(vocabulary))
        .collect()
    )
    assert [count for _, count in rows] == [
        len(unigram_encoder.encode(text or "")) for text, _ in rows
    ]
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert count_pieces(vocabulary, pa.array([None, ""], pa.string())).tolist() == [
        0,
        0,
    ]
    assert (
        collect_sorted(make_documents_df(spark, []).select(token_count(vocabulary)))
        == []
    )


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_sentencepiece_for_score_ties_and_consecutive_unknowns(
    tmp_path, seed
):
    rng = random.Random(seed)
    pieces = {
        "a",
        "b",
        "c",
        " ",
        *("".join(rng.choices("abc ", k=rng.randint(2, 4))) for _ in range(40)),
    }
    tiny_vocabulary = make_tiny_vocabulary(
        tmp_path,
        {piece: -len(piece) - (rng.random() < 0.2) for piece in sorted(pieces)},
    )
    texts = [
        "".join(rng.choices("aabbcc  é語", k=rng.randrange(30))) for _ in range(500)
    ]
    assert count_pieces(tiny_vocabulary, pa.array(texts)).tolist() == [
        len(tiny_vocabulary.processor.encode(text)) for text in texts
    ]


def test_sampled_segmentations_round_trip(spark, sample_dir, vocabulary):
    texts = load_sample_texts(sample_dir)
    rows = sampled_segmentations(spark, sample_dir).collect()
    assert {row.doc_id: vocabulary.processor.decode(row.ids) for row in rows} == texts
    assert all(row.lossless and row.n_pieces == len(row.ids) for row in rows)


def test_edge_case_rows_round_trip(spark, vocabulary, tmp_path):
    encoded_df = make_documents_df(spark, EDGE_CASE_ROWS).select(
        "doc_id", sampled_pieces(vocabulary).alias("ids")
    )
    assert collect_sorted(
        encoded_df.select("doc_id", decoded_text(vocabulary))
    ) == collect_sorted(make_documents_df(spark, EDGE_CASE_ROWS))
    sampled_df = sampled_segmentations(
        spark,
        save(
            tmp_path,
            documents=with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_ROWS)
            ),
        ),
    )
    assert collect_sorted(sampled_df, "lossless") == [(True,)] * len(EDGE_CASE_ROWS)
    assert collect_sorted(sampled_df.filter("doc_id < 2")) == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]
    assert (
        collect_sorted(
            sampled_segmentations(
                spark, save(tmp_path, documents=make_documents_df(spark, []))
            )
        )
        == []
    )


def test_decoding_skips_control_tokens_and_replaces_invalid_utf8(spark, vocabulary):
    rows = [
        ([1, *vocabulary.processor.encode("hello there"), 2],),
        ([int(vocabulary.byte_ids[0xFF])],),
    ]
    decoded_df = make_df(spark, rows, "ids array<int>").select(decoded_text(vocabulary))
    assert collect_sorted(decoded_df) == [
        ("hello there",),
        ("\N{REPLACEMENT CHARACTER}",),
    ]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, vocabulary):
    docs = make_documents_df(spark, ((n, VERY_LONG_TEXT[:40_000]) for n in range(20)))

    def collect_samples(df, seed=0):
        return collect_sorted(
            df.select("doc_id", sampled_pieces(vocabulary, seed=seed))
        )

    single_partition_samples = collect_samples(docs.coalesce(1))
    assert collect_samples(docs.repartition(5)) == single_partition_samples
    assert (
        len(
            {
                tuple(ids)
                for _, ids in single_partition_samples + collect_samples(docs, seed=1)
            }
        )
        == 40
    )


@pytest.mark.parametrize("alpha", [0.0, 0.2, 0.5])
def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary, alpha):
    def enumerate_segmentations(text):
        splits = (
            (vocabulary.processor.piece_to_id(text[:end]), text[end:])
            for end in range(1, len(text) + 1)
        )
        return (
            [
                (head, *tail)
                for head, suffix in splits
                if head
                for tail in enumerate_segmentations(suffix)
            ]
            if text
            else [()]
        )

    segmentations = enumerate_segmentations(" into it.".replace(" ", SPACE_MARKER))
    weights = np.exp(
        [alpha * float(vocabulary.scores[list(ids)].sum()) for ids in segmentations]
    )
    n_samples = 60_000
    ids = sample_ids(
        vocabulary,
        pa.array(["into it."] * n_samples),
        np.arange(n_samples, dtype=np.uint64),
        alpha,
    )
    observed = Counter(map(tuple, ids.to_pylist()))
    expected = n_samples * weights / weights.sum()
    assert set(observed) <= set(segmentations)
    assert (
        np.abs([observed[ids] for ids in segmentations] - expected)
        <= 4 * np.sqrt(expected) + 2
    ).all()


def test_large_alpha_matches_viterbi_score(vocabulary, unigram_encoder):
    text = VERY_LONG_TEXT[:3000]
    (ids,) = sample_ids(
        vocabulary, pa.array([text]), np.zeros(1, np.uint64), alpha=1000
    ).to_pylist()
    assert (
        vocabulary.scores[ids].sum()
        == vocabulary.scores[unigram_encoder.encode(text)].sum()
    )


def test_sampling_rejects_lossy_model(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        sampled_pieces(make_tiny_vocabulary(tmp_path, {"a": -1.0}))
