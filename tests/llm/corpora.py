"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.plain_sql import get_sql
from tests.helpers import make_df

SYLLABLES = (
    "an",
    "ble",
    "cor",
    "de",
    "en",
    "ing",
    "ka",
    "lo",
    "mé",
    "or",
    "re",
    "sch",
    "th",
    "ü",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "  Two  WORDS\n",
    "naïve ÉCOLE 日本語のテキスト 😀😀 ＡＢ ﬁ İ ΟΔΟΣ",
    "no\N{NO-BREAK SPACE}break and\N{IDEOGRAPHIC SPACE}wide\x1fspaces e\N{COMBINING ACUTE ACCENT}",
    "a\x00b \N{LOWER ONE EIGHTH BLOCK}marked <s> <unk> <0x41> <|endoftext|> it's",
    "a" * 3000,
    "again " * 2000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "word",
    "bits",
    "count",
    "length",
    "score",
    "kept",
    "label",
    "toxic",
    "spans",
    "ids",
    "start",
    "shard",
    "family",
    "keep_id",
    "component_id",
    "full_hash",
    "prefix_hash",
    "sequence_id",
    "odd.name",
    "group",
    "piece",
    "position",
    "text_hash",
    "key",
    "part",
    "mask",
    "member",
    "range",
    "origin",
    "file",
    "good",
    "vector",
    "owner",
    "code",
    "error",
    "x",
)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def replace_random_words(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> str:
    """Join the words into a text, replacing ``num_edits`` of them with unique random tokens."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.getrandbits(40):o}"
    return " ".join(edited_words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy column for each name that could collide with an operator's internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def save(data_dir: Path, **tables: DataFrame) -> str:
    """Write the tables to a data directory as Parquet and return its path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def run_reference_sql(data_dir: str, query_name: str) -> list[tuple]:
    """Run the named reference SQL query in DuckDB against a data directory and return its rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(get_sql(query_name)).fetchall()


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
