"""Turn raw documents into packed training sequences in five stages.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve the input
schema. Every result is materialized as Parquet in the shared directory and read back, so that losing an executor
never recomputes an earlier stage.
"""

import argparse
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from evenmark.llm.exact_duplicates import drop_exact_duplicates
from evenmark.llm.near_duplicates import drop_near_duplicates
from evenmark.llm.packing import assemble_sequences
from evenmark.llm.queries import plan_sequences, toxicity_model
from evenmark.llm.secret_scan import redact_without_new_copies
from evenmark.llm.toxicity import drop_toxic
from evenmark.operators.skew import repartition_if_small
from evenmark.session import build_session
from evenmark.sources.tables import read_table
from evenmark.workspace import (
    find_latest_complete_version,
    next_version_path,
    release_tables,
    materialize_step,
)

PAD_ID = 0


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Every row, including duplicates, is scored on its full text. Null text is treated as empty, and a score of exactly
    0.5 counts as toxic. Extra columns pass through, and empty input gives empty output.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id.

    Texts are compared in full, and null text equals empty text. Identical rows collapse to one. Extra columns pass
    through, and empty input gives empty output.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by a five-word shingle similarity of 0.8 or more.

    Texts are compared in full. Rows with null or blank text or a null id are kept. Rows that share an id are kept or
    dropped together. Extra columns pass through, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, and deduplicate texts that become identical as a result.

    Texts are scanned in full. Rows without secrets are unchanged, including duplicates and rows with null text. Extra
    columns pass through, and empty input gives empty output.
    """
    return redact_without_new_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's chunks, with their token ``ids``, to positions in training sequences.

    Long texts are split into several chunks, and null or empty text yields only the end token. Duplicate rows and rows
    with a null id are all packed. Extra columns are dropped, and empty input gives empty output.
    """
    return plan_sequences(docs, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(stage, spark, docs, sf_dir)
        release_tables(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, out_dir: str
) -> Iterator[tuple[str, str]]:
    """Like :func:`run`, but checkpoint each stage under ``out_dir`` and yield its name and path on completion.

    Rerunning after an interruption resumes after the last completed stage. New input requires a new ``out_dir``.
    """
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    resuming = True
    for name, stage in STAGES:
        if resuming and (
            path := find_latest_complete_version(spark, f"{out_dir}/{name}")
        ):
            docs = spark.read.parquet(path)
        else:
            path = next_version_path(spark, f"{out_dir}/{name}")
            resuming = False
            docs = materialize_step(stage, spark, docs, sf_dir, path=path)
        yield name, path


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, print each stage's row count, and write the padded ``sequences``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the tables documents and labels")
    parser.add_argument(
        "out",
        help="folder for the result of each stage; name it again to carry on after a stop",
    )
    parser.add_argument(
        "--pad-id",
        type=int,
        default=PAD_ID,
        help="token id that fills up the sequences",
    )
    args = parser.parse_args(argv)
    spark, results = build_session(), {}
    for name, path in run_with_checkpoints(spark, args.data, args.out):
        results[name] = spark.read.parquet(path)
        print(f"{name}: {results[name].count():,} rows in {path}", flush=True)
    path = next_version_path(spark, f"{args.out}/sequences")
    sequences = materialize_step(
        assemble_sequences, results["packing"], args.pad_id, path=path
    )
    print(f"sequences: {sequences.count():,} rows in {path}")


if __name__ == "__main__":
    main()
