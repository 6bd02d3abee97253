"""Test token files against the reference tokenizer and Zstandard decoder. All texts and corruption are synthetic."""

import io
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from evenmark.llm.queries import PACKING_TOKENIZER, stored_token_ids
from evenmark.llm.token_files import CorruptFileError, TokenFileReader, TokenFileWriter
from evenmark.llm.token_store import read_tokens, write_tokens
from evenmark.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import make_df, sort_rows, simulate_executor_loss, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_words,
    load_sample_texts,
)

SMALL_FILE_DOCS = [(-4, [1]), (7, [5, 65_535, 1]), (7, [9] * 500), (None, [])]


class ByteCountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        content = super().read(size)
        self.bytes_read += len(content)
        return content


def encode_token_file(docs: list[tuple], id_bytes: int = 2) -> bytes:
    writer = TokenFileWriter(stream := io.BytesIO(), id_bytes)
    for doc_id, ids in docs:
        writer.add(doc_id, np.array(ids, np.uint32))
    writer.finish()
    return stream.getvalue()


def reference_decode(content: bytes, id_type: str = "<u2") -> list[int]:
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .readall()
    )
    return np.frombuffer(decompressed, id_type).tolist()


def encoded(
    texts: list[str | None], end_id: int, tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def read_stored_tokens(spark, store_dir: Path, doc_ids_df=None) -> list[tuple]:
    rows = sorted(
        read_tokens(spark, str(store_dir), doc_ids_df).collect(),
        key=lambda row: row.start,
    )
    assert all(len(row.ids) == 4 * row.n_tokens for row in rows)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def test_file_conforms_to_zstd_seekable_format():
    content = encode_token_file(SMALL_FILE_DOCS)
    assert reference_decode(content) == [
        token for _, ids in SMALL_FILE_DOCS for token in ids
    ]
    assert content[-9:] == struct.pack("<IB", 5, 0x80) + bytes.fromhex("b1ea928f")
    seek_table = content[-(8 + 5 * 12 + 9) :]
    assert seek_table[:8] == bytes.fromhex("5e2a4d18") + struct.pack("<I", 5 * 12 + 9)
    offset = 0
    for (compressed_size, decompressed_size, checksum), (_, ids) in zip(
        struct.iter_unpack("<III", seek_table[8:-9]), SMALL_FILE_DOCS
    ):
        decompressed = zstandard.decompress(content[offset : offset + compressed_size])
        assert (decompressed, decompressed_size) == (
            np.array(ids, "<u2").tobytes(),
            2 * len(ids),
        )
        assert checksum == xxhash.xxh64(decompressed).intdigest() % 2**32
        offset += compressed_size


def test_random_access_reads_only_requested_document():
    rng = np.random.default_rng(1)
    docs = [(doc_id, rng.integers(0, 50_000, 2000).tolist()) for doc_id in range(300)]
    counting_file = ByteCountingFile(encode_token_file(docs))
    reader = TokenFileReader(counting_file)
    assert (reader[123].tolist(), reader.starts[123], reader.doc_ids[123]) == (
        docs[123][1],
        123 * 2000,
        123,
    )
    assert counting_file.bytes_read < len(counting_file.getvalue()) / 100


def test_corrupted_or_truncated_file_never_returns_wrong_ids():
    content = encode_token_file(SMALL_FILE_DOCS)
    bit_flipped = [
        content[:offset] + bytes([content[offset] ^ 0x21]) + content[offset + 1 :]
        for offset in range(len(content))
    ]
    n_detected = 0
    for corrupted in [
        *bit_flipped,
        *(content[:length] for length in range(len(content))),
    ]:
        try:
            reader = TokenFileReader(io.BytesIO(corrupted))
            assert [
                (doc_id, ids.tolist()) for doc_id, ids in zip(reader.doc_ids, reader)
            ] == SMALL_FILE_DOCS
        except CorruptFileError:
            n_detected += 1
    # The catalog frame's decompressed size and checksum (8 bytes of the seek table) cover no IDs, so may go unchecked.
    assert n_detected >= 2 * len(content) - 8


def test_rejects_token_id_overflow():
    with pytest.raises(ValueError, match="does not fit"):
        encode_token_file([(1, [65_536])])


@pytest.mark.parametrize(
    ("session", "name", "end_id", "id_type"),
    [
        ("spark", PACKING_TOKENIZER, 1, "<u2"),
        ("crowded", "byte_bpe_50k.json", 70_000, "<u4"),
    ],
)
def test_edge_case_rows_round_trip_in_doc_id_order(
    request, tmp_path, session, name, end_id, id_type
):
    spark = request.getfixturevalue(session)
    rng = random.Random(12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, count)) for count in (*range(60), 60_000)),
    ]
    rows = list(zip(rng.sample(range(-40, 200), len(texts)), texts))
    rows += [
        (None, "no id"),
        (None, None),
        (2**62, "last"),
        (rows[4][0], "another text"),
        *[(3000, "again")] * 40,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).repartition(5)
    manifest = write_tokens(
        docs, str(tmp_path), resolve_tokenizer_path(name), end_id, file_tokens=500
    )
    simulate_executor_loss(spark)
    doc_ids, starts, ids = zip(*read_stored_tokens(spark, tmp_path))

    input_doc_ids, input_texts = zip(*rows)
    assert sort_rows(zip(doc_ids, ids)) == sort_rows(
        zip(input_doc_ids, encoded(input_texts, end_id, name))
    )
    assert list(zip(doc_ids)) == sort_rows(zip(doc_ids))
    assert list(starts) == list(accumulate(map(len, ids[:-1]), initial=0))
    files = sorted(tmp_path.glob("*/tokens/*"))
    all_tokens = reference_decode(
        b"".join(file.read_bytes() for file in files), id_type
    )
    assert all_tokens == [token for doc_tokens in ids for token in doc_tokens]
    assert (
        collect_sorted(manifest, "file") == [(file.name,) for file in files]
        and len(files) > 4
    )


def test_only_requested_frames_are_decompressed(spark, tmp_path):
    docs = make_documents_df(
        spark, [(doc_id, f"text number {doc_id} " * 20) for doc_id in range(40)]
    )
    write_tokens(docs, str(tmp_path), resolve_tokenizer_path(PACKING_TOKENIZER), 1)
    all_rows = read_stored_tokens(spark, tmp_path)
    first_file, *_, last_file = sorted(tmp_path.glob("*/tokens/*"))
    first_file.write_bytes(
        first_file.read_bytes()[:12] + b"\xff\xff" + first_file.read_bytes()[14:]
    )
    last_file.write_bytes(b"")

    doc_ids_df = make_df(spark, [(1,), (1,), (17,), (None,), (999,)], "doc_id int")
    assert read_stored_tokens(spark, tmp_path, doc_ids_df) == [
        all_rows[1],
        all_rows[17],
    ]
    with pytest.raises(Exception, match=f"{first_file.name}: a frame cannot be read"):
        read_stored_tokens(spark, tmp_path, make_df(spark, [(0,)], "doc_id long"))


def test_store_overwrite_is_atomic(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        make_documents_df(spark, [(5, None)]), str(tmp_path), tokenizer_path, 1
    )
    failing_df = make_documents_df(spark, [(6, "x")]).selectExpr(
        "doc_id", "string(raise_error(text)) AS text"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        write_tokens(failing_df, str(tmp_path), tokenizer_path, 1)
    assert read_stored_tokens(spark, tmp_path) == [(5, 0, [1])]
    write_tokens(make_documents_df(spark, []), str(tmp_path), tokenizer_path, 1)
    assert read_stored_tokens(spark, tmp_path) == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(*sorted(load_sample_texts(sample_dir).items()))
    ids = encoded(texts, 1)
    checksums = (
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in ids
    )
    expected = zip(
        doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert collect_sorted(stored_token_ids(spark, sample_dir)) == list(expected)
