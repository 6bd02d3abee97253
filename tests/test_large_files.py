"""Tests for CSV files split across tasks and for source row order. All files are synthetic, some randomly generated."""

import csv
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from evenmark.jobs import JOBS
from evenmark.operators.appearance import index_by_first_appearance
from evenmark.plans.exports.single_export import load_single_export
from evenmark.sources import csv_text, single_file
from evenmark.sources.csv_chunks import read_lines, split_records
from evenmark.sources.positions import with_source_position
from evenmark.sources.raw_exports import unpack_exports
from evenmark.sources.single_file import write_single_csv
from evenmark.sources.stored import read_stored_table
from evenmark.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    export_file,
    make_df,
    simulate_executor_loss,
    collect_sorted,
    make_session_with_split_size,
    write_table,
)

BOM = "\N{BYTE ORDER MARK}"
SCORE_COLUMN = "assignments_application_scoring_score_0"

EDGE_CASE_FILES = [
    f'{BOM}\r\n"cas_id","two\nlines"\r\n\r\n1,"a\r\n\r\n\n""b"""\r\n2,\r',
    'cas_id,a\n1,5" tall\n2,6" tall\n3,"never closed\n4,""\n4,fine',
    'cas_id,a\n1,"\n2,looks like a record\n3,""so does this""\n"\n4,  "padded\n" \n',
    *(
        f"{start}cas_id\n1{end}"
        for start in ("", BOM)
        for end in ("", "\n", "\r\n", "\n\r", "\n\n")
    ),
    *(None, "", BOM, f"{BOM}\n", "\r", "\n\r\n", "cas_id", "a,A,cas_id\n1,2,3"),
]


@pytest.fixture
def mounted(spark, tmp_path) -> str:
    """Return a ViewFS URI for tmp_path that resolves only through the session's Hadoop configuration."""
    mount_table = f"mount{abs(hash(tmp_path))}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/out"


@pytest.mark.parametrize("split_bytes", [11, 1 << 20])
def test_chunked_parsing_matches_whole_file_parsing(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n1,", "\r\n", "\r", " ", "7", "é😀"]
    fuzzed_files = [
        "cas_id,a\n" + "".join(rng.choices(tokens, k=30)) for _ in range(40)
    ]
    data_dir = write_table(
        tmp_path,
        "export_files",
        [export_file(*file) for file in enumerate(EDGE_CASE_FILES + fuzzed_files)],
    )
    whole_files_df = csv_text.with_headers(read_table(spark, data_dir, "export_files"))
    chunked_exports = unpack_exports(
        read_table(
            make_session_with_split_size(spark, split_bytes), data_dir, "export_files"
        ),
        f"{data_dir}/raw files+",
    )
    simulate_executor_loss(spark)

    file_columns = ("file_id", "header", "header_fault")
    assert collect_sorted(chunked_exports.files, *file_columns) == collect_sorted(
        whole_files_df, *file_columns
    )
    record_columns = (
        "file_id",
        "record_no",
        "record_text",
        "fields",
        "cas_id",
        "status",
    )
    expected_df = csv_text.parse_records(whole_files_df.filter(csv_text.IS_READABLE))
    assert collect_sorted(chunked_exports.records(), *record_columns) == collect_sorted(
        expected_df, *record_columns
    )


def test_records_have_correct_line_numbers_and_byte_ranges(spark, tmp_path):
    for index, text in enumerate(EDGE_CASE_FILES):
        (tmp_path / f"{index}.csv").write_bytes((text or "").encode())
    records = split_records(
        read_lines(make_session_with_split_size(spark, 7), str(tmp_path))
    ).collect()
    assert len(records) == 38
    for record in records:
        content = (tmp_path / Path(record.file_path).name).read_bytes()
        source_text = content[record.byte_offset :][: record.byte_length].decode()
        assert source_text in (record.record_text + end for end in ("", "\n", "\r\n"))
        assert source_text.endswith(
            "\n"
        ) or record.byte_offset + record.byte_length == len(content)
        assert record.first_line == 1 + content[: record.byte_offset].count(b"\n")


def test_single_export_loads_all_records_across_splits(spark, awkward_dir, tmp_path):
    result_df = JOBS["single_export_load"](
        make_session_with_split_size(spark, 5000), awkward_dir, str(tmp_path)
    )
    assert_matches_sql(result_df, "single_export_load", awkward_dir)
    (output_file,) = (tmp_path / "single_export" / "v000001").iterdir()
    assert output_file.stat().st_size > 100 * 5000

    export_df = (
        read_table(spark, awkward_dir, "app_exports_votes").distinct().fillna("")
    )
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/export_records"), *export_df.columns
    ) == collect_sorted(export_df)


def test_single_export_quarantines_malformed_records_with_source_position(
    spark, tmp_path
):
    (path := tmp_path / "export.csv").write_text(
        'Cas_Id,cohort_id,record_no\n1,2," é\n"\n3,4\nx,5,NA\n6,7, NA \n'
    )
    result_df = load_single_export(spark, str(path), str(tmp_path))
    assert collect_sorted(result_df) == [
        (1, 2, 1, 27, 11, 2, 1, 2),
        (4, 7, 6, 49, 9, 6, 0, 0),
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/export_records"), "record_no_"
    ) == [(" NA ",), (" é\n",)]
    rejected_df = read_stored_table(spark, f"{tmp_path}/export_rejected_records")
    assert collect_sorted(rejected_df) == [
        (2, 38, 4, 4, "ragged", "3,4"),
        (3, 42, 7, 5, "bad_id", "x,5,NA"),
    ]

    path.write_text("cas_id,name\n1,Kim\n")
    with pytest.raises(ValueError, match="cohort_id and cas_id"):
        load_single_export(spark, str(path), str(tmp_path))


@pytest.mark.parametrize("way", ["blocks", "stream", "linked"])
def test_write_single_csv_matches_stdlib_csv_writer(
    spark, tmp_path, mounted, monkeypatch, way
):
    rows = [
        (n, ['a "b"', "x\r\ny", None, " é😀\\", "c,d", "e\rf"][n % 6])
        for n in range(300)
    ]
    df = (
        make_df(spark, rows, "id long, `a,b` string")
        .repartitionByRange(5, "id")
        .sortWithinPartitions("id")
    )
    if way != "blocks":
        monkeypatch.setattr(single_file, "resolved", lambda *_: "remote://store")
    if way == "linked":
        monkeypatch.setattr(single_file, "locate", with_linking)
    path = f"{mounted if way == 'stream' else tmp_path}/one file.csv"
    write_single_csv(df, path, block_bytes=1000)

    expected = [io.StringIO() for _ in range(301)]
    for buffer, record in zip(expected, [df.columns, *rows]):
        csv.writer(buffer).writerow(record)
    assert (tmp_path / "one file.csv").read_bytes().decode() == "".join(
        f"{buf.getvalue()[:-2]}\n" for buf in expected
    )
    assert not list(tmp_path.glob(".parts*"))
    with pytest.raises(FileExistsError):
        write_single_csv(df, path)


def with_linking(spark, path: str) -> tuple:
    """Return the raw local file system (no checksums), which can concatenate files like HDFS, and the Hadoop path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getRawFileSystem(),
        hadoop_path,
    )


def test_folder_load_writes_to_viewfs_mount_and_rejects_unsupported_file_system(
    spark, tmp_path, mounted
):
    data_dir = write_table(
        tmp_path, "export_files", [export_file(1, "cas_id,gpa\n1,3.5")]
    )
    profile_df = JOBS["export_folder_load"](spark, data_dir, mounted)
    assert collect_sorted(profile_df, "column_name", "filled") == [
        ("cas_id", 1),
        ("gpa", 1),
    ]
    assert [path.read_text() for path in tmp_path.rglob("1.csv")] == [
        "cas_id,gpa\n1,3.5"
    ]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        ValueError, match="only Spark can open"
    ):
        patch.setattr(
            "evenmark.sources.task_files.resolved", lambda *_: "remote://store/out"
        )
        JOBS["export_folder_load"](spark, data_dir, data_dir)


@pytest.mark.parametrize("split_bytes", [600, 1 << 20])
@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_levels_follow_file_order_for_any_split_size(
    spark, tmp_path, file_format, split_bytes
):
    rng = random.Random(7)
    schools = [f"school {rng.randrange(400)}" for _ in range(1500)]
    (tmp_path / "csv").write_text("\n".join(schools))
    pq.write_table(
        pa.table({"school": schools}), tmp_path / "parquet", row_group_size=100
    )
    source_df = make_session_with_split_size(spark, split_bytes).read.load(
        str(tmp_path / file_format), file_format, "school string"
    )
    assert (source_df.rdd.getNumPartitions() > 1) == (split_bytes == 600)

    shuffled_df = with_source_position(source_df).repartition(5, "school")
    first_seen = list(dict.fromkeys(schools))
    for reverse in (False, True):
        levels_df = index_by_first_appearance(
            shuffled_df, ["file_path"], "school", "position", reverse=reverse
        )
        assert collect_sorted(levels_df, "level", "school") == list(
            enumerate(first_seen[:: -1 if reverse else 1], start=1)
        )


def test_tie_at_cutoff_resolves_differently_by_id_and_file_order(spark, tmp_path):
    records = [
        "x,Lost,Lost,45",
        *(f"{cas_id},Oak,Ash,40" for cas_id in range(100, 127)),
    ]
    records += ["9,elm,,30", "9,Copy,,45", "", "2,Elm,,30", "1,NA,Yew,"]
    text = "\n".join(
        [f"cas_id,pharmacy_school,other_pharmacy_school,{SCORE_COLUMN}", *records]
    )
    data_dir = write_table(
        tmp_path,
        "export_files",
        [export_file(1, text, day=2), export_file(2, "cas_id\n5", day=1)],
    )
    audit_df = JOBS["file_order_audit"](
        make_session_with_split_size(spark, 50), data_dir, data_dir
    )
    assert collect_sorted(audit_df.filter("cas_id < 101").drop("cohort_id")) == [
        (1, 32, None, 30, 30, False, None, None),
        (2, 31, 30.0, 29, 28, True, "Elm", 3),
        (9, 29, 30.0, 28, 29, True, "elm", 2),
        (100, 2, 40.0, 1, 1, False, "Oak", 1),
    ]
    levels_df = read_stored_table(spark, f"{data_dir}/school_levels")
    assert collect_sorted(levels_df, "school_level", "school", "rows") == [
        (1, "Oak", 27),
        (2, "elm", 1),
        (3, "Elm", 1),
    ]
    sheet_df = JOBS["export_sheet_run"](
        spark, data_dir, data_dir, ties_in_file_order=True
    )
    assert collect_sorted(sheet_df, "cas_id", "sheet_rank") == collect_sorted(
        audit_df, "cas_id", "file_rank"
    )
