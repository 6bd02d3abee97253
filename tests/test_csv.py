"""Tests for reading CSV from table rows and from disk. All files are synthetic, and some are deliberately malformed."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenmark.plans.interviews.sheets import phase_two_interview_sheet
from evenmark.plans.screening.records import review_comments
from evenmark.sources import csv_files, csv_text
from evenmark.sources.csv_layouts import read_exports
from evenmark.sources.stored import read_stored_table
from evenmark.sources.tables import read_table
from tests.helpers import make_df, collect_sorted

BOM = "\N{BYTE ORDER MARK}"
FIELD_STRATEGY = st.lists(
    st.sampled_from(["a", "1", " ", ",", '"', "\n", "\r\n", "\\", "é😀"]), max_size=5
).map("".join)
FILE_STRATEGY = st.tuples(
    st.lists(st.lists(FIELD_STRATEGY, min_size=1, max_size=4), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
)


def parse_csv_texts(spark, texts):
    files_df = make_df(spark, list(enumerate(texts)), "file_id long, csv_text string")
    return csv_text.parse_records(csv_text.with_headers(files_df))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(FILE_STRATEGY, min_size=15, max_size=30))
def test_round_trips_csv_writer_output(spark, files):
    texts, expected = [], []
    for file_id, (records, line_terminator) in enumerate(files):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_terminator).writerows(
            [["cas_id", "x"], *records]
        )
        texts.append(buffer.getvalue())
        expected += [
            (file_id, record_no, fields)
            for record_no, fields in enumerate(records, start=1)
        ]
    assert (
        collect_sorted(
            parse_csv_texts(spark, texts).filter("record_no > 0"),
            "file_id",
            "record_no",
            "fields",
        )
        == expected
    )


def test_records_get_first_matching_status(spark):
    text = (
        f'{BOM}"X", CAS_ID \r\n\r\n7\na,7\n\nb,007\nc, 8 \nd,8x\ne,{"9" * 19}\nf,9,\n'
    )
    assert collect_sorted(
        parse_csv_texts(spark, [text]), "record_no", "status", "cas_id"
    ) == [
        (1, "ragged", None),
        (2, "accepted", 7),
        (3, "duplicate", 7),
        (4, "accepted", 8),
        (5, "bad_id", None),
        (6, "bad_id", None),
        (7, "ragged", None),
    ]


def test_files_without_valid_records_yield_one_placeholder_row(spark):
    texts = [None, "", BOM, "\n\r\n", "id\n1", "cas_id,a,A\n1,2,3", "cas_id\n"]
    header_errors = ["empty"] * 4 + ["no_id_column", "repeated_column", None]
    actual = collect_sorted(
        parse_csv_texts(spark, texts), "file_id", "header_fault", "record_no"
    )
    assert actual == [
        (file_id, error, None) for file_id, error in enumerate(header_errors)
    ]


def test_unbalanced_quotes_do_not_consume_later_records(spark):
    text = 'cas_id,a\n1,5" tall\n2,6" tall\n3,"never closed\n4,fine\n'
    actual = collect_sorted(
        parse_csv_texts(spark, [text]).selectExpr("cas_id", "fields[1]")
    )
    assert actual == [(1, '5" tall'), (2, '6" tall'), (3, '"never closed'), (4, "fine")]


def test_ignores_spaces_around_quoted_fields(spark):
    assert parse_csv_texts(
        spark, [' "cas_id" ,a,b\n1,  "x,\n""y""" ,z']
    ).first().fields == ["1", 'x,\n"y"', "z"]


def test_read_export_quarantines_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'cas_id,a,b\n1, "x,y" ,z\nabc,x,y\n3,x\n4,x,y,z\n 5 ,NA,\n'
    )
    with pytest.warns(UserWarning, match="3 records"):
        export_df = csv_files.read_export(
            spark, str(tmp_path / "a.csv"), 9, rejects_dir=str(tmp_path / "rejects")
        )
    assert collect_sorted(export_df) == [(9, 1, "x,y", "z"), (9, 5, None, None)]
    assert export_df.count() == 2
    rejects = collect_sorted(
        read_stored_table(spark, str(tmp_path / "rejects")), "cas_id", "reject_reason"
    )
    assert rejects == [("3", "ragged"), ("4", "ragged"), ("abc", "bad_id")]


def test_long_field_is_not_truncated(spark):
    field = 'a "b",\n' * 100_000
    text = 'cas_id,a\n1,"' + field.replace('"', '""') + '"\n'
    assert parse_csv_texts(spark, [text]).first().fields == ["1", field]


def test_unions_portal_exports_with_different_schemas(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{BOM}CAS_ID,assignment_application_scoring_score_0\r\n1,30\r\n".encode()
    )
    header = "cas_id,interview_case_-_uti_score_0,assignments_application_scoring_phase_ii_question_yes_score_1"
    (tmp_path / "b.csv").write_text(
        f"{header},assignments_application_scoring_score_0\n2,NA,1,31\n"
    )
    combined_df = read_exports(
        spark, {5: str(tmp_path / "a.csv"), 6: str(tmp_path / "b.csv")}
    )
    assert combined_df.columns[2:] == [
        "assignments_application_scoring_score_0",
        "interview_case_uti_score_0",
        "phase_ii_vote_yes_score_1",
    ]
    assert collect_sorted(combined_df) == [
        (5, 1, "30", None, None),
        (6, 2, "31", None, "1"),
    ]


def test_standardises_site_specific_column_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "cas_id,interview_webcam_interview_score_0,custom_field_st-elm_rec,surname\n"
    )
    export_df = csv_files.read_export(
        spark, str(tmp_path / "a.csv"), 1, rewrites={"^surname$": "last_name"}
    )
    assert export_df.columns[2:] == [
        "interview_video_score_0",
        "custom_field_in_house_rec",
        "last_name",
    ]


def test_job_runs_directly_on_portal_export(spark, tmp_path):
    partition_dir = tmp_path / "app_exports_votes.csv" / "cohort_id=4"
    partition_dir.mkdir(parents=True)
    header = "cas_id,assignments_application_scoring_score_0,assignments_application_scoring_question_no_comments_0"
    (partition_dir / "export.csv").write_text(
        f'{header}\n1,30,"two\nlines, ""quoted"""\n'
    )
    assert collect_sorted(review_comments(spark, str(tmp_path))) == [
        (4, 1, 0, None, 'two\nlines, "quoted"', None, None)
    ]


def test_workbook_csv_is_read_by_column_name(spark, tmp_path):
    text = "mmi_1,leadership_1,designation,row_id,cohort_id,gpa\n4,30,PGY 1 - Phase II,1,9,Pass\n"
    (tmp_path / "phase_two_scores.csv").write_text(text)
    sheet_df = phase_two_interview_sheet(spark, str(tmp_path))
    assert collect_sorted(
        sheet_df, "row_id", "interview_score", "gpa", "median_fit"
    ) == [(1, 34, None, None)]


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="contacts.parquet"):
        read_table(spark, str(tmp_path), "contacts")


def test_write_csv_follows_rfc_4180_and_round_trips(spark, tmp_path):
    texts = ['a "b"', "back\\", " padded ", "x\r\ny\nz\rw", "#1", "é😀", "", None]
    df = make_df(spark, list(enumerate(texts)), "id long, text string").coalesce(1)
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert collect_sorted(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == list(enumerate(texts))
    with next((tmp_path / "out").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["text"] for row in csv.DictReader(file)] == [*texts[:-1], "NA"]
