"""Test the pipeline on a corpus with one injected case per stage. The toxic text and the secret key are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.helpers import make_df, simulate_executor_loss, collect_sorted
from tests.llm.corpora import (
    with_conflicting_columns,
    replace_random_words,
    generate_words,
    save,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = random.Random(7)
    texts = {
        n: " ".join(generate_words(rng, 80) + ["blockhead"] * 2 * (n < 40))
        for n in range(160)
    }
    texts |= {
        200: texts[50],
        201: replace_random_words(rng, texts[51].split(), 1),
        202: replace_random_words(rng, texts[52].split(), 9),
    }
    texts |= {
        203: "token = 9f3b61c07ae4d2580bc19e7f4a63d085",
        204: None,
        205: "",
        206: "long " * 20_000,
        None: "no id",
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in [*texts.items(), (60, texts[60])]
    ]
    labels = make_df(spark, [(n, int(n < 40)) for n in range(10, 150)], LABEL_SCHEMA)
    return save(
        tmp_path_factory.mktemp("planted"),
        documents=with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA)),
        labels=labels,
    )


def test_each_stage_processes_previous_stage_output(spark, planted, monkeypatch):
    stage_inputs = []

    def instrument_stage(stage):
        def run_after_executor_loss(session, docs, data_dir):
            stage_inputs.append(
                (docs.dtypes, collect_sorted(docs, "doc_id", "text", "n_chars"))
            )
            simulate_executor_loss(session)
            return stage(session, docs, data_dir)

        return run_after_executor_loss

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, instrument_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, planted)

    schemas, tables = zip(*stage_inputs)
    assert all(schema == schemas[0] for schema in schemas)
    _, non_toxic_ids, exact_dedup_ids, near_dedup_ids, redacted_ids = (
        [row[0] for row in rows] for rows in tables
    )
    assert non_toxic_ids == [*range(40, 61), *range(60, 160), *range(200, 207), None]
    assert exact_dedup_ids == [
        n for n in dict.fromkeys(non_toxic_ids) if n not in (50, 204)
    ]
    assert near_dedup_ids == redacted_ids == [n for n in exact_dedup_ids if n != 201]
    assert set(tables[4]) - set(tables[3]) == {(203, "token = [REDACTED]", 18)}
    assert [
        doc_id for (doc_id,) in collect_sorted(packed_df.filter("start = 0"), "doc_id")
    ] == redacted_ids
    assert packed_df.filter("doc_id = 206").count() == 5
    assert packed_df.filter(
        "length(ids) != 4 * length OR crc32(ids) != ids_crc32"
    ).isEmpty()


def test_failed_run_resumes_from_last_checkpoint(spark, planted, tmp_path, monkeypatch):
    executed_filters = []

    def make_filter_stage(condition):
        return lambda session, docs, data_dir: executed_filters.append(
            condition
        ) or docs.filter(condition)

    def run_pipeline(second_condition):
        stages = [
            ("first", make_filter_stage("doc_id < 9")),
            ("second", make_filter_stage(second_condition)),
            ("third", make_filter_stage("doc_id != 7")),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        executed_filters.clear()
        return dict(corpus_pipeline.run_with_checkpoints(spark, planted, str(tmp_path)))

    with pytest.raises(Exception, match="stopped"):
        run_pipeline("isnull(assert_true(doc_id < 5, 'stopped'))")
    paths = run_pipeline("doc_id > 5")
    assert executed_filters == ["doc_id > 5", "doc_id != 7"]
    assert collect_sorted(spark.read.parquet(paths["third"]), "doc_id") == [(6,), (8,)]
    assert run_pipeline("doc_id > 5") == paths and not executed_filters


def test_cli_writes_padded_sequences_without_duplicate_documents(spark, tmp_path):
    texts = [
        "token = 9f3b61c07ae4d2580bc19e7f",
        "token = 4a63d0859f3b61c07ae4d258",
        "long " * 5000,
    ]
    docs = make_df(
        spark,
        [(n, text, None, None, len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    data_dir = save(tmp_path, documents=docs, labels=make_df(spark, [], LABEL_SCHEMA))
    corpus_pipeline.main([data_dir, f"{data_dir}/out", "--pad-id", "9"])

    sequences = (
        spark.read.parquet(f"{data_dir}/out/sequences/v000001")
        .orderBy("tokens")
        .collect()
    )
    assert [[piece.doc_id for piece in sequence.pieces] for sequence in sequences] == [
        [2, 1],
        [2],
    ]
    assert all(
        sequence.ids[4 * sequence.tokens :] == b"\t\0\0\0" * (4096 - sequence.tokens)
        for sequence in sequences
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    data_dir = save(
        tmp_path,
        documents=make_df(spark, [], DOCUMENT_SCHEMA),
        labels=make_df(spark, [], LABEL_SCHEMA),
    )
    assert collect_sorted(corpus_pipeline.run(spark, data_dir)) == []
