"""Tests for incremental jobs that are interrupted, rerun, or given new input rows. All files are synthetic."""

from datetime import date, datetime

import pytest

from evenmark.__main__ import main
from evenmark.plans.exports.loading import ExportMerge, export_ingest, export_merge
from evenmark.plans.exports.sheet_run import export_sheet_run
from evenmark.plans.feed.entries import entry_merge
from evenmark.plans.feed.rankings import SheetRefresh, incremental_sheet_refresh
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    assert_matches_sql,
    make_entry,
    export_file,
    read_sheet,
    collect_sorted,
    stopped_before,
    write_table,
)

SCORES_HEADER = "cas_id,assignments_application_scoring_score_0\n"


def test_ingest_loads_each_file_exactly_once(spark, tmp_path):
    files = [
        export_file(1, "cas_id,a,b\n1, x ,NA\n1,y,\n"),
        export_file(2, "no id\n"),
        export_file(3, "cas_id\n"),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    out_dir = str(tmp_path / "out")
    with stopped_before("export_cells"):
        export_ingest(spark, data_dir, out_dir)
    write_table(tmp_path, "export_files", [*files, export_file(4, "cas_id\n5\n")])
    export_ingest(spark, data_dir, out_dir)

    assert_matches_sql(
        export_ingest(spark, data_dir, out_dir), "export_ingest", data_dir
    )
    cells = collect_sorted(
        read_stored_table(spark, f"{out_dir}/export_cells"),
        "file_id",
        "column_name",
        "cell",
    )
    assert cells == [(1, "a", "x"), (1, "cas_id", "1"), (4, "cas_id", "5")]
    quarantined = collect_sorted(
        read_stored_table(spark, f"{out_dir}/export_quarantine"),
        "file_id",
        "reason",
        "rejected_text",
    )
    assert quarantined == [(1, "duplicate", "1,y,"), (2, "no_id_column", "no id\n")]


def test_late_arriving_export_does_not_overwrite_newer_cells(spark, tmp_path):
    files = [
        export_file(1, "cas_id,a\n1,first\n2,same\n", day=1),
        export_file(2, "a,cas_id,b\nfirst,1,NA\n", day=9),
        export_file(3, "cas_id,a\n1,between\n2, same\n", day=5),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    out_dir = str(tmp_path / "out")
    with stopped_before("export_candidates", write=2):
        export_merge(spark, data_dir, out_dir)
    merged = collect_sorted(
        export_merge(spark, data_dir, out_dir),
        "cas_id",
        "first_file_id",
        "last_file_id",
        "updates",
        "withdrawn",
    )
    assert merged == [(1, 1, 2, 2, False), (2, 1, 3, 0, True)]
    candidates_df = ExportMerge(spark, out_dir).candidates.read()
    assert collect_sorted(
        candidates_df.selectExpr("cas_id", "get_json_object(cells, '$.a')")
    ) == [(1, "first"), (2, "same")]


def test_restart_with_different_load_count_writes_no_duplicates(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "export_files",
        [export_file(n, f"cas_id,a\n1,{n}\n") for n in range(4)],
    )
    with stopped_before("export_candidates"):
        export_merge(spark, data_dir, str(tmp_path), loads=2)
    assert collect_sorted(
        export_merge(spark, data_dir, str(tmp_path), loads=1), "updates"
    ) == [(3,)]
    assert read_stored_table(spark, f"{tmp_path}/export_versions").count() == 4


def test_sheet_run_resumes_and_skips_completed_cohorts(spark, tmp_path):
    files = [
        export_file(1, SCORES_HEADER + "1,10\n2,30\nx,5\n"),
        export_file(2, SCORES_HEADER + "3,20\n", cohort_id=2),
        export_file(3, "", cohort_id=2),
    ]
    data_dir = write_table(tmp_path, "export_files", files)
    out_dir = tmp_path / "out"
    assert collect_sorted(
        export_sheet_run(spark, data_dir, str(out_dir), cohorts=[1]),
        "sheet_rank",
        "cas_id",
    ) == [(1, 2), (2, 1)]
    completed_files = list((out_dir / "export_sheets" / "cohort_id=1").iterdir())
    with stopped_before("sheet_ledger"):
        export_sheet_run(spark, data_dir, str(out_dir))

    assert_matches_sql(
        export_sheet_run(spark, data_dir, str(out_dir)), "export_sheet_run", data_dir
    )
    assert (
        list((out_dir / "export_sheets" / "cohort_id=1").iterdir()) == completed_files
    )
    assert [
        row["file_id"] for row in read_sheet(out_dir / "export_sheets" / "cohort_id=2")
    ] == ["2"]
    assert collect_sorted(
        read_stored_table(spark, f"{out_dir}/unreadable_files"),
        "file_id",
        "header_fault",
    ) == [(3, "empty")]
    assert collect_sorted(
        read_stored_table(spark, f"{out_dir}/rejected_records"), "status", "record_text"
    ) == [("bad_id", "x,5")]

    write_table(
        tmp_path, "export_files", [*files, export_file(4, SCORES_HEADER, cohort_id=2)]
    )
    assert collect_sorted(
        export_sheet_run(spark, data_dir, str(out_dir)), "cohort_id"
    ) == [(1,), (1,)]
    assert read_sheet(out_dir / "export_sheets" / "cohort_id=2") == []


def test_cli_runs_on_directory_of_raw_files(spark, tmp_path, capsys):
    for cohort_id in (1, 2):
        folder = (
            tmp_path / "export_files" / f"cohort_id={cohort_id}" / "kind=application"
        )
        folder.mkdir(parents=True)
        (folder / "scores.csv").write_text(SCORES_HEADER + "1,10\n2,30\n")
    out_dir = tmp_path / "out"
    main(
        [
            "export_sheet_run",
            "--data",
            str(tmp_path),
            "--out",
            str(out_dir),
            "--cohorts",
            "2",
            "--format",
            "csv",
        ]
    )
    result_dir = out_dir / "results" / "export_sheet_run" / "v000001"
    assert capsys.readouterr().out.strip() == str(result_dir)
    assert len(read_sheet(result_dir)) == 2
    assert [
        folder.name for folder in (out_dir / "export_sheets").glob("cohort_id=*")
    ] == ["cohort_id=2"]
    assert [
        row["cas_id"] for row in read_sheet(out_dir / "export_sheets" / "cohort_id=2")
    ] == ["2", "1"]


def test_late_arriving_entry_does_not_overwrite_newer_or_restore_retracted_scores(
    spark, tmp_path
):
    early = [
        make_entry(1, score=10.0),
        make_entry(2, "retract"),
        make_entry(3, slot=1, score=20.0),
        make_entry(4, slot=1),
    ]
    late = [
        make_entry(
            5 + slot, minute=0, slot=slot, score=30.0, received_at=datetime(2025, 2, 1)
        )
        for slot in range(3)
    ]
    data_dir = write_table(tmp_path, "score_entries", early)
    out_dir = str(tmp_path / "out")
    with stopped_before("current_scores", write=2):
        entry_merge(spark, data_dir, out_dir)
    write_table(tmp_path, "score_entries", early + late + late)
    for _ in range(2):
        assert collect_sorted(
            entry_merge(spark, data_dir, out_dir), "slot", "entry_id", "score"
        ) == [(1, 4, None), (2, 7, 30)]


def test_refresh_recomputes_only_affected_cohorts_and_removes_withdrawn_candidates(
    spark, tmp_path
):
    february = datetime(2025, 2, 3)
    entries = [
        make_entry(n, cohort_id=cohort, cas_id=n, score=10.0 * n)
        for n, cohort in {1: 1, 2: 1, 3: 2, 4: 3}.items()
    ]
    entries += [make_entry(5, "retract", cas_id=2, received_at=february)]
    entries += [make_entry(6, "retract", cohort_id=3, cas_id=4, received_at=february)]
    data_dir = write_table(tmp_path, "score_entries", entries)
    out_dir = str(tmp_path / "out")
    with stopped_before("refreshed_sheets", write=2):
        incremental_sheet_refresh(spark, data_dir, out_dir)
    sheets_table = SheetRefresh(spark, out_dir).sheets
    january_load = sheets_table.last_load
    assert sheets_table.read().count() == 4

    refreshed = collect_sorted(
        incremental_sheet_refresh(spark, data_dir, out_dir),
        "cas_id",
        "sheet_rank",
        "refreshed_month",
    )
    assert refreshed == [(1, 1, date(2025, 2, 1)), (3, 1, date(2025, 1, 1))]
    assert collect_sorted(sheets_table.read(after=january_load), "cohort_id") == [(1,)]


@pytest.mark.parametrize("job", [entry_merge, incremental_sheet_refresh])
def test_new_entries_with_tied_or_earlier_timestamps_are_processed(
    spark, tmp_path, job
):
    january = datetime(2025, 1, 9)
    march = datetime(2025, 3, 9)
    initial = [make_entry(1, score=10.0, received_at=march)]
    tied = [
        make_entry(2, "retract", received_at=march),
        make_entry(3, cas_id=2, score=20.0, received_at=march),
    ]
    earlier = [make_entry(0, cas_id=3, score=30.0, received_at=january)]
    for entries in ([], initial, initial + tied, initial + tied + earlier):
        data_dir = write_table(tmp_path, "score_entries", entries)
        incremental_df = job(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(incremental_df, job.__name__, data_dir)
    assert collect_sorted(incremental_df, "cas_id") == [(2,), (3,)]
    assert collect_sorted(incremental_df) == collect_sorted(job(spark, data_dir))


def test_new_files_with_tied_or_earlier_timestamps_are_processed(spark, tmp_path):
    initial = export_file(1, "cas_id\n1\n")
    tied = export_file(2, "cas_id\n2\n", received_at=initial["received_at"])
    for files in ([initial], [initial, tied, export_file(0, "cas_id\n3\n")]):
        data_dir = write_table(tmp_path, "export_files", files)
        incremental_df = export_merge(spark, data_dir, str(tmp_path / "out"))
    assert collect_sorted(incremental_df, "cas_id", "withdrawn") == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert collect_sorted(incremental_df) == collect_sorted(
        export_merge(spark, data_dir)
    )
