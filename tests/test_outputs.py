"""Tests for job outputs: per-cohort sheets, side tables, and overwrite behaviour on reruns."""

import pytest

from evenmark.jobs import JOBS
from evenmark.sources import sheets
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    make_entry,
    make_df,
    read_sheet,
    collect_sorted,
    run_sql,
    write_table,
)

SHEET_SCHEMA = "cohort_id long, sheet_rank long, name string"


def test_large_sheet_is_split_into_files_in_rank_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sheets, "ROWS_PER_FILE", 10)
    rows = [(1, rank, "x") for rank in range(95, 0, -1)] + [
        (2, rank, "y") for rank in range(1, 11)
    ]
    sheets.write_sheet(make_df(spark, rows, SHEET_SCHEMA), str(tmp_path))
    assert [
        int(row["sheet_rank"]) for row in read_sheet(tmp_path / "cohort_id=1")
    ] == list(range(1, 96))
    assert (
        len({file.name[:10] for file in (tmp_path / "cohort_id=1").glob("part-*")}) > 1
    )
    assert len(list((tmp_path / "cohort_id=2").glob("part-*"))) == 1


def test_rerun_overwrites_only_covered_cohort_partitions(spark, tmp_path):
    path = tmp_path / "sheet"
    initial_df = make_df(
        spark, [(1, 1, "a"), (1, 2, "b"), (2, 1, "c"), (3, 1, "d")], SHEET_SCHEMA
    )
    sheets.write_sheet(initial_df, str(path), covering=initial_df)
    covered_df = make_df(spark, [(1,), (3,), (4,)], "cohort_id long")
    sheets.write_sheet(
        make_df(spark, [(1, 1, None)], SHEET_SCHEMA), str(path), covering=covered_df
    )
    written = {
        folder.name: [row["name"] for row in read_sheet(folder)]
        for folder in path.glob("cohort_id=*")
    }
    assert written == {"cohort_id=1": ["NA"], "cohort_id=2": ["c"], "cohort_id=3": []}


@pytest.mark.parametrize(
    ("job", "folder", "added"),
    [
        ("application_sheet", "cycle_year=2025/track=*/cohort_id=1", []),
        ("phase_two_application_sheet", "cohort_id=1", []),
        ("application_vote_sheet", "cohort_id=1", []),
        (
            "applicant_summary_board",
            "cohort_id=1",
            ["app_name", "gpa", "interest_1", "fits", "school_abbrev"],
        ),
        (
            "panel_interview_sheet",
            "cohort_id=1",
            ["school_abbrev", "gpa", "interest_3", "in_house_rec"],
        ),
        (
            "station_interview_sheet",
            "cohort_id=1",
            ["first_name", "last_name", "school", "gpa"],
        ),
        (
            "phase_two_interview_sheet",
            "cohort_id=1",
            ["leadership_1", "residents_fit_2"],
        ),
        ("panel_report", "cohort_id=1", []),
        (
            "interview_summary_board",
            "cohort_id=1",
            ["full_name", "gpa", "interests", "school_abbrev"],
        ),
    ],
)
def test_written_sheet_matches_result_in_rank_order(
    spark, awkward_dir, tmp_path, job, folder, added
):
    result_df = (
        JOBS[job](spark, awkward_dir, str(tmp_path))
        .filter("cohort_id = 1")
        .drop("cohort_id")
    )
    written = read_sheet(next((tmp_path / job).glob(folder)))
    key = result_df.columns[0]
    assert [
        (int(row["sheet_rank"]), int(row[key])) for row in written
    ] == collect_sorted(result_df, "sheet_rank", key)
    assert list(written[0])[: len(result_df.columns)] == result_df.columns
    assert set(added) <= set(written[0]) and "designation" not in written[0]


def make_video_row(cas_id: int, **cells: str) -> dict:
    profile_columns = [
        "first_name",
        "last_name",
        "pharmacy_school_name_0",
        "pharmacy_school_gpa_0",
    ]
    return {"cohort_id": 1, "cas_id": cas_id, **dict.fromkeys(profile_columns), **cells}


def test_video_sheet_writes_details_and_side_tables(spark, tmp_path):
    cells = {
        "pharmacy_school_name_0": "ELM UNIVERSITY",
        "custom_field_interest_2": "Oncology",
        "assignment_application_scoring_score_0": "10",
        "assignment_application_scoring_score_2": "20",
        "assignment_application_scoring_remark_2": "Fit: 6",
        "interview_video_score_1": "5",
    }
    rule = {
        "rule_set": "school",
        "step_no": 1,
        "find_regex": "ERSITY",
        "replacement": "",
    }
    write_table(tmp_path, "label_rules", [rule])
    data_dir = write_table(tmp_path, "app_exports_video", [make_video_row(7, **cells)])
    JOBS["application_video_sheet"](spark, data_dir, str(tmp_path))

    def read_output(table: str, *columns: str) -> list[list[str]]:
        return [
            [row[column] for column in columns]
            for row in read_sheet(tmp_path / table / "cohort_id=1")
        ]

    sheet = "application_video_sheet"
    assert read_output(sheet, "school_abbrev", "score", "app_p25", "app_adj_p75") == [
        ["ELM UNIV", "20.0", "12.5", "17.5"]
    ]
    assert read_output(
        sheet, "app_score_2", "app_fit_0", "app_fit_2", "vid_score_1"
    ) == [["20.0", "NA", "6.0", "5.0"]]
    assert read_output("application_scores", "slot", "score") == [
        ["0", "10.0"],
        ["2", "20.0"],
    ]
    assert read_output("video_scores", "slot", "score") == [["1", "5.0"]]
    assert read_output("applicant_interests", "interest", "preference") == [
        ["Oncology", "2"]
    ]


def test_video_sheet_fails_before_writing_on_conflicting_candidate_rows(
    spark, tmp_path
):
    write_table(tmp_path, "label_rules", [])
    rows = [
        make_video_row(7, interview_video_score_0="5"),
        make_video_row(7, interview_video_score_0="6"),
    ]
    with pytest.raises(ValueError, match="two different rows"):
        JOBS["application_video_sheet"](
            spark,
            write_table(tmp_path, "app_exports_video", rows),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("application_sheet", "app_exports_phased"),
        ("station_interview_sheet", "station_exports"),
    ],
)
def test_job_fails_on_ambiguous_school_column(spark, tmp_path, job, table):
    columns = [
        "first_name",
        "last_name",
        "custom_questions_pharmacy_school",
        "custom_questions_other_pharmacy_school",
    ]
    row = {
        "cohort_id": 1,
        "cas_id": 1,
        **dict.fromkeys([*columns, "gpa", "interview_leadership_score_0"]),
    }
    write_table(tmp_path, "cohorts", [])
    with pytest.raises(ValueError, match="exactly one column for the school"):
        JOBS[job](spark, write_table(tmp_path, table, [row]))


def test_stack_cohorts_overwrites_one_year_and_preserves_others(spark, tmp_path):
    def run_stack_cohorts(scores: dict[int, str]) -> list[tuple]:
        for table in ("app_exports_video", "app_exports_votes", "app_exports_phased"):
            rows = [
                {
                    "cohort_id": cohort,
                    "cas_id": 1,
                    "assignments_application_scoring_score_0": score,
                }
                for cohort, score in scores.items()
            ]
            write_table(tmp_path, table, rows)
        stacked_df = JOBS["stack_cohorts"](spark, str(tmp_path), str(tmp_path))
        return collect_sorted(
            stacked_df.filter("layout = 'votes'"), "cycle_year", "score"
        )

    write_table(
        tmp_path,
        "cohorts",
        [{"cohort_id": 1, "cycle_year": 2021}, {"cohort_id": 2, "cycle_year": 2022}],
    )
    assert run_stack_cohorts({1: "10", 2: "20"}) == [(2021, 10), (2022, 20)]
    assert run_stack_cohorts({2: "25"}) == [(2021, 10), (2022, 25)]
    assert run_stack_cohorts({3: "30", 4: "40"}) == [
        (2021, 10),
        (2022, 25),
        (None, 30),
        (None, 40),
    ]

    write_table(
        tmp_path,
        "cohorts",
        [{"cohort_id": cohort, "cycle_year": 2021 + cohort} for cohort in (2, 3, 4)],
    )
    assert run_stack_cohorts({2: "25", 3: "30"}) == [
        (2021, 10),
        (2023, 25),
        (2024, 30),
        (None, 40),
    ]
    assert run_stack_cohorts({4: "40"}) == [
        (2021, 10),
        (2023, 25),
        (2024, 30),
        (2025, 40),
    ]


def test_changing_cohort_track_year_or_phase_leaves_no_stale_sheet(spark, tmp_path):
    cells = dict.fromkeys(
        ["first_name", "last_name", "custom_questions_pharmacy_school"]
    )
    write_table(
        tmp_path,
        "app_exports_phased",
        [{"cohort_id": n, "cas_id": 1, **cells} for n in range(4)],
    )

    def run_and_list_partitions(*overrides: dict) -> list[str]:
        defaults = {"cycle_year": 2025, "track": "01", "phase": 1}
        write_table(
            tmp_path,
            "cohorts",
            [
                {"cohort_id": n, **defaults, **override}
                for n, override in enumerate(overrides)
            ],
        )
        JOBS["application_sheet"](spark, str(tmp_path), str(tmp_path))
        folders = (
            folder
            for folder in tmp_path.glob("application_sheet/*/*/*")
            if read_sheet(folder)
        )
        return sorted(
            " ".join(part.split("=")[1] for part in folder.parts[:-4:-1])
            for folder in folders
        )

    assert run_and_list_partitions({}, {}, {}, {}) == [f"{n} 01 2025" for n in range(4)]
    partitions = run_and_list_partitions(
        {}, {"track": "b"}, {"cycle_year": 2026}, {"phase": 2}
    )
    assert partitions == ["0 01 2025", "1 b 2025", "2 01 2026"]


def test_chart_jobs_publish_side_tables(spark, awkward_dir, tmp_path):
    JOBS["applicant_score_boxes"](spark, awkward_dir, str(tmp_path))
    board_df = JOBS["applicant_summary_board"](spark, awkward_dir)
    totals = collect_sorted(
        read_stored_table(spark, f"{tmp_path}/applicant_totals"),
        "cohort_id",
        "sheet_rank",
        "total_median",
    )
    assert totals == collect_sorted(
        board_df.selectExpr("cohort_id", "sheet_rank", "score_bullet[0]")
    )
    assert {"reviewer_median", "cohort_median"} < set(
        read_stored_table(spark, f"{tmp_path}/reviewer_medians").columns
    )

    JOBS["applicant_origin_map"](spark, awkward_dir, str(tmp_path))
    for table, job in {
        "school_counts": "school_frequency",
        "graduation_counts": "graduation_frequency",
    }.items():
        assert collect_sorted(
            read_stored_table(spark, f"{tmp_path}/{table}")
        ) == collect_sorted(JOBS[job](spark, awkward_dir))


def test_clean_and_quarantined_entries_reconcile_with_feed(
    spark, awkward_dir, tmp_path
):
    invalid_df = JOBS["entry_validation"](spark, awkward_dir, str(tmp_path))
    clean_df, quarantined_df = (
        read_stored_table(spark, f"{tmp_path}/{name}_entries")
        for name in ("clean", "quarantined")
    )
    _, distinct_entries = run_sql(
        awkward_dir,
        "SELECT DISTINCT entry_id, note FROM score_entries ORDER BY entry_id",
    )
    assert (
        collect_sorted(
            clean_df.unionByName(quarantined_df.drop("reasons")), "entry_id", "note"
        )
        == distinct_entries
    )
    reasons = [
        reason
        for (text,) in collect_sorted(invalid_df, "reasons")
        for reason in text.split(",")
    ]
    counts = collect_sorted(read_stored_table(spark, f"{tmp_path}/entry_fault_counts"))
    assert (
        counts == [(reason, reasons.count(reason)) for reason in sorted(set(reasons))]
        and len(counts) == 8
    )


def test_conflicting_slots_are_written_to_side_table(spark, tmp_path):
    entries = [
        make_entry(1, reviewer_id=1),
        make_entry(2, reviewer_id=2),
        make_entry(2, reviewer_id=2),
        make_entry(3, slot=1, score=9.0),
    ]
    wide_df = JOBS["entries_to_wide"](
        spark, write_table(tmp_path, "score_entries", entries), str(tmp_path)
    )
    assert collect_sorted(wide_df, "reviewer_0", "score_1", "conflicts") == [
        (None, 9, 1)
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/conflicting_entries"), "entry_id"
    ) == [(1,), (2,)]
