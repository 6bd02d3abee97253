"""End-to-end tests from raw inputs to committee tables, with hand-computed results. All people are fictional."""

from pathlib import Path

from evenmark.jobs import JOBS
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    assert_rows_equal,
    make_entry,
    export_file,
    read_sheet,
    collect_sorted,
    stopped_before,
    write_table,
)

SLOT_PREFIX = "assignments_application_scoring_"

STATIONS_CSV = f"""cas_id,last_name,cumulative_gpa,{SLOT_PREFIX}score_0,{SLOT_PREFIX}score_1,interview_leadership_score_0,\
interview_case_-_uti_score_0,interview_leadership_remarks_0,interview_case_-_uti_remarks_0
1,Oak,3.5,30,35,23,20,Leadership: 7 - Great Fit,Case - UTI: 2 - Poor Fit
2,Elm,Pass,NA,,23,,6,
3,Ash,3.9,40,40,,26,,
4,Fir,,,,n/a,,undecided,
x,Yew,,,,1,1,,
"""


def read_output_columns(output_dir: Path, *columns: str) -> list[list[str]]:
    return [[row[column] for column in columns] for row in read_sheet(output_dir)]


def test_interview_ranking_uses_cycle_year_rules(spark, tmp_path):
    files = [
        export_file(n, STATIONS_CSV, cohort_id=n, kind="interview") for n in (1, 2)
    ]
    data_dir = write_table(
        tmp_path, "export_files", [*files, export_file(3, "", kind="interview")]
    )
    write_table(tmp_path, "cohorts", [{"cohort_id": 2, "cycle_year": 2023}])
    job = JOBS["export_interview_sheet"]
    sheets_dir = tmp_path / "interview_export_sheets"
    job(spark, data_dir, data_dir, cohorts=[1])
    first_run_files = list((sheets_dir / "cohort_id=1").iterdir())
    with stopped_before("interview_sheet_ledger"):
        job(spark, data_dir, data_dir)

    # The latest rules weight a case score of 20 to 23, so fit breaks the tie. The 2023 rules list everyone, unweighted.
    assert_rows_equal(
        collect_sorted(job(spark, data_dir, data_dir)),
        [
            (1, 2, 1, 1, 23.0, 23.0, 1, 6.0, 0, None),
            (1, 1, 1, 2, 23.0, 46.0, 2, 4.5, 1, 32.5),
            (1, 4, 1, 3, None, None, None, None, 0, None),
            (2, 3, 2, 1, 26.0, 26.0, 1, None, None, 40.0),
            (2, 2, 2, 2, 23.0, 23.0, 1, 6.0, 0, None),
            (2, 1, 2, 3, 21.5, 43.0, 2, 4.5, 1, 32.5),
            (2, 4, 2, 4, None, None, None, None, None, None),
        ],
    )
    assert list((sheets_dir / "cohort_id=1").iterdir()) == first_run_files
    assert read_output_columns(
        sheets_dir / "cohort_id=1", "last_name", "gpa", "leadership"
    )[1] == ["Oak", "3.5", "NA"]
    assert read_output_columns(
        sheets_dir / "cohort_id=2", "last_name", "gpa", "leadership"
    )[2] == ["Oak", "3.5", "23.0"]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/interview_unreadable_files"), "file_id"
    ) == [(3,)]
    assert (
        collect_sorted(
            read_stored_table(spark, f"{data_dir}/interview_rejected_records"), "status"
        )
        == [("bad_id",)] * 2
    )

    write_table(tmp_path, "cohorts", [{"cohort_id": 2, "cycle_year": 2024}])
    job(spark, data_dir, data_dir)
    assert read_output_columns(
        sheets_dir / "cohort_id=2", "cas_id", "interview_median"
    ) == [["2", "23.0"], ["1", "21.5"], ["4", "NA"]]


def test_dossier_fills_missing_values_from_interview_file_and_reports_conflicts(
    spark, tmp_path
):
    application_csv = (
        f"cas_id,last_name,pharmacy_school_name_0,pharmacy_school_gpa_0,custom_field_interest_1,{SLOT_PREFIX}score_0,"
        f"{SLOT_PREFIX}score_1,{SLOT_PREFIX}question_yes_score_0,{SLOT_PREFIX}question_yes_score_1\n"
        "1,Oak,ELM,Pass,Not Specified,30,20,1,2\n2,Ash,,3.1,,25,,0,1\n3,Fir,,,,,,1,1\n"
    )
    interview_csv = (
        "cas_id,pharmacy_school_name,gpa,custom_field_interest_1,custom_field_in-house_rec,"
        f"{SLOT_PREFIX}score_0,{SLOT_PREFIX}score_1\n"
        "1,OTHER,3.7,Oncology,Y,20,30.0\n2,YEW,4,Oncology,y,26,\n4,,,,,,\n"
    )
    files = [
        export_file(1, application_csv),
        export_file(2, interview_csv, kind="interview"),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    assert collect_sorted(
        JOBS["export_candidate_dossier"](spark, data_dir, data_dir)
    ) == [
        (1, 1, "both", "ELM", 3.7, "", None, None, True, 2, None, None, True),
        (1, 2, "both", "YEW", 3.1, "Oncology", None, None, False, 0, None, None, False),
        (1, 3, "application", *[None] * 10),
        (1, 4, "interview", *[None] * 10),
    ]
    conflicts_dir = tmp_path / "dossier_conflicts" / "cohort_id=1"
    assert read_output_columns(
        tmp_path / "candidate_dossiers" / "cohort_id=1", "last_name"
    ) == [["Oak"], ["Ash"], ["Fir"], ["NA"]]
    assert read_output_columns(conflicts_dir, "cas_id", "application_file_scores") == [
        ["2", "25.0"],
        ["4", "NA"],
    ]
    JOBS["export_sheet_run"](spark, data_dir, data_dir)
    assert read_output_columns(
        tmp_path / "export_sheets" / "cohort_id=1", "school", "onsite_yes"
    )[0] == ["ELM", "2"]

    write_table(
        tmp_path,
        "export_files",
        [*files, export_file(3, application_csv, kind="interview")],
    )
    JOBS["export_candidate_dossier"](spark, data_dir, data_dir)
    assert read_output_columns(conflicts_dir) == []


def test_folder_load_builds_typed_tables_from_malformed_files(spark, tmp_path):
    malformed_csv = (
        '\N{BYTE ORDER MARK}CAS_ID,gpa,note\r\n1,3.5, "é,😀" \r\n2,Pass,NA\r\n3'
    )
    contents = [malformed_csv, "file_id,cas_id,,a.b\nx,7,y,z", None]
    files = [
        *map(export_file, (1, 2, 3), contents),
        export_file(4, "cas_id,x_score_0\n", kind="on site/é"),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    profile_df = JOBS["export_folder_load"](spark, data_dir, data_dir)
    assert collect_sorted(profile_df.filter("file_id != 2")) == [
        (1, "cas_id", "bigint", 2, 0, 0, None, None, None),
        (1, "gpa", "double", 1, 1, 0, 3.5, 3.5, None),
        (1, "note", "string", 1, 0, 1, None, None, 3),
        (4, "cas_id", "bigint", 0, 0, 0, None, None, None),
        (4, "x_score_0", "double", 0, 0, 0, None, None, None),
    ]
    raw_dir = tmp_path / "raw_exports" / "v000001" / "kind=application" / "cohort_id=1"
    assert [path.read_bytes() for path in sorted(raw_dir.iterdir())] == [
        (text or "").encode() for text in contents
    ]
    wide_df = read_stored_table(spark, f"{data_dir}/wide_exports/application")
    assert wide_df.columns == [
        "file_id",
        "cas_id",
        "_",
        "a.b",
        "file_id_",
        "gpa",
        "note",
    ]
    assert collect_sorted(wide_df) == [
        (1, 1, *[None] * 3, 3.5, "é,😀"),
        (1, 2, *[None] * 5),
        (2, 7, "y", "z", "x", None, None),
    ]
    assert collect_sorted(read_stored_table(spark, f"{data_dir}/unparsed_cells")) == [
        (1, 2, "gpa", "Pass")
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/folder_unreadable_files"),
        "file_id",
        "header_fault",
    ) == [(3, "empty")]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/folder_rejected_records"),
        "status",
        "record_text",
    ) == [("ragged", "3")]


def test_feed_report_includes_only_interviewed_candidates(spark, tmp_path):
    entries = [
        make_entry(1, stage="mmi", score=10.0, fit=6),
        make_entry(2, stage="mmi", cas_id=2, score=13.0, reviewer_id=2),
        make_entry(3, stage="residents", score=20.0, fit=3),
        make_entry(4, stage="residents", slot=1, score=1.0, reviewer_id=None),
        make_entry(5, "assign", stage="leadership", cas_id=3),
        *(
            make_entry(10 + cas_id, cas_id=cas_id, score=score)
            for cas_id, score in {1: 30.0, 3: 40.0, 4: 0.0}.items()
        ),
    ]
    write_table(tmp_path, "cohorts", [{"cohort_id": 1, "cycle_year": 2025}])
    person = {"first_name": "Kim", "last_name": "Oak", "pharmacy_school_name_0": "ELM"}
    write_table(
        tmp_path,
        "contacts",
        [{"cas_id": n, "cycle_year": 2024 + n, **person} for n in (1, 1, 2)],
    )
    data_dir = write_table(tmp_path, "score_entries", entries)

    # Both interviewers are 1.5 points from the panel median of 11.5, so each is adjusted by 0.75.
    assert collect_sorted(JOBS["feed_panel_report"](spark, data_dir, data_dir)) == [
        (1, 1, 1, 30.75, 4.5, None, None, 10.75, 20.0, 30.0, 32.5, 35.0, 37.5),
        (1, 2, 2, 12.25, None, None, None, 12.25, None, None, 32.5, 35.0, 37.5),
        (1, 3, 3, None, None, None, None, None, None, 40.0, 32.5, 35.0, 37.5),
    ]
    report_dir = tmp_path / "feed_panel_report" / "cohort_id=1"
    assert read_output_columns(report_dir, "total", "full_name", "school")[:2] == [
        ["30.8", "Oak, Kim", "ELM"],
        ["12.2", "NA", "NA"],
    ]
    chart_df = read_stored_table(spark, f"{data_dir}/feed_panel_chart")
    assert all(
        name.startswith("bullet_") == dtype.startswith("array")
        for name, dtype in chart_df.dtypes
    )
    assert collect_sorted(
        chart_df.filter("cas_id = 1"), "bullet_total", "bullet_app"
    ) == [([21.5, 30.75, 112], [35, 30, 45])]

    JOBS["feed_panel_report"](
        spark, write_table(tmp_path, "score_entries", entries[-1:]), data_dir
    )
    assert (
        read_output_columns(report_dir)
        == collect_sorted(read_stored_table(spark, f"{data_dir}/feed_panel_chart"))
        == []
    )


def test_season_close_reads_each_cohort_from_its_configured_source(spark, tmp_path):
    def make_row(cohort_id: int, cas_id: int, designation: str | None = None) -> dict:
        cells = {
            f"{SLOT_PREFIX}score_0": "10",
            "phase_ii_score_0": "44",
            "designation_1": designation,
        }
        return {"cohort_id": cohort_id, "cas_id": cas_id, **cells}

    def run_season_close(*cohorts: tuple) -> list[tuple]:
        columns = ("cohort_id", "cycle_year", "delivery", "phase")
        write_table(
            tmp_path, "cohorts", [dict(zip(columns, cohort)) for cohort in cohorts]
        )
        return collect_sorted(JOBS["season_close"](spark, str(tmp_path), str(tmp_path)))

    write_table(tmp_path, "app_exports_video", [make_row(1, 1), make_row(1, 1)])
    write_table(tmp_path, "app_exports_votes", [make_row(9, 1)])
    write_table(
        tmp_path,
        "app_exports_phased",
        [make_row(2, 1, "PGY 1 - Phase II"), make_row(2, 2, "PGY 1")],
    )
    write_table(
        tmp_path,
        "export_files",
        [export_file(1, f"cas_id,{SLOT_PREFIX}score_0\n1,20\n2,21\n", cohort_id=3)],
    )
    write_table(tmp_path, "score_entries", [make_entry(1, score=33.0)])
    assert run_season_close(
        (1, 2025, "table", 1),
        (2, 2025, "table", 2),
        (3, 2026, "file", 1),
        (4, 2026, "feed", 1),
    ) == [
        (1, 1, 2025, "table", 1, 10.0, 1, 2),
        (2, 1, 2025, "table", 1, 44.0, 1, 2),
        (3, 1, 2026, "file", 1, 20.0, 2, 1),
        (3, 2, 2026, "file", 1, 21.0, 1, 1),
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/cohorts_without_reviews"), "cohort_id"
    ) == [(4,)]
    unused_rows = collect_sorted(read_stored_table(spark, f"{tmp_path}/unused_data"))
    assert unused_rows == [
        (1, "score_entries", 1, "wrong_source"),
        (9, "app_exports_votes", 1, "unknown_cohort"),
    ]

    assert run_season_close((1, 2026, "feed", 1)) == [
        (1, 1, 2026, "feed", 1, 33.0, 1, 1)
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/season_reviews"), "score"
    ) == [(33.0,)]


def test_workbook_linkage_requires_unique_best_match(spark, tmp_path):
    people = [
        ("Kim", "Oak", "ELM"),
        ("Kim", "Oak", None),
        ("Lee", "Ash", "ELM"),
        ("Lee", "Ash", "YEW"),
    ]
    columns = ("first_name", "last_name", "pharmacy_school_name_0")
    contacts = [
        {"cas_id": n, "cycle_year": 2019, **dict(zip(columns, person))}
        for n, person in enumerate(people)
    ]
    workbook_values = [
        (" Kim ", "Oak", "ELM"),
        ("Kim", "Oak", "FIR"),
        ("Lee", "Ash", "NA"),
        (None, "Oak", "ELM"),
        ("kim", "Oak", "ELM"),
        (None, "Oak", None),
    ]
    columns = ("first_name", "last_name", "pharmacy_school")
    rows = [
        {"row_id": n, "cohort_id": 1, **dict(zip(columns, row))}
        for n, row in enumerate(workbook_values)
    ]
    write_table(
        tmp_path,
        "contacts",
        [*contacts, contacts[0], contacts[0] | {"cas_id": 9, "cycle_year": 2020}],
    )
    write_table(tmp_path, "cohorts", [{"cohort_id": 1, "cycle_year": 2019}])
    rows += [
        rows[0] | {"row_id": 6, "cohort_id": 2},
        rows[0] | {"row_id": 7, "pharmacy_school": None},
    ]
    data_dir = write_table(tmp_path, "phase_two_scores", rows)
    assert collect_sorted(
        JOBS["workbook_person_linkage"](spark, data_dir, data_dir)
    ) == [
        (0, 1, 0, 1, 3, None),
        (1, 1, 1, 1, 2, None),
        (2, 1, None, 2, 2, None),
        (3, 1, 0, 1, 2, 0),
        *((row_id, 1 + row_id // 6, None, 0, None, None) for row_id in (4, 5, 6)),
        (7, 1, None, 2, 2, None),
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/linked_workbook_rows"), "row_id", "cas_id"
    ) == [(0, 0), (1, 1), (3, 0)]
    reasons = collect_sorted(
        read_stored_table(spark, f"{data_dir}/unlinked_workbook_rows"), "reason"
    )
    assert reasons == [("ambiguous",)] * 2 + [("unmatched",)] * 3
