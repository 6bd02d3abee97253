"""Tests for streaming jobs under mid-batch failures, late data and duplicate input."""

import os
from datetime import timedelta

import pytest

from evenmark.jobs import JOBS
from evenmark.operators.skew import repartition_unless_skewed
from evenmark.sources.stored import StoredTable, read_stored_table
from evenmark.streaming import history
from evenmark.streaming.exports import InterviewSummaries
from evenmark.streaming.standings import (
    CandidateStanding,
    LowFitAlerts,
    ReviewerAdjustments,
)
from evenmark.streaming.workload import (
    DailyProgress,
    ReviewTurnaround,
    ReviewerSessions,
)
from evenmark.workspace import list_names, get_shared_dir
from tests.helpers import (
    SEASON_START,
    assert_matches_sql,
    make_entry,
    export_file,
    collect_sorted,
    make_session,
    stopped_before,
    write_table,
)

TWO_WEEKS_IN_MINUTES = 14 * 24 * 60


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("stream_export_sheets", "summaries"),
        ("stream_candidate_standing", "standings"),
        ("stream_reviewer_adjustments", "adjustments"),
        ("stream_low_fit_alerts", "alerts"),
        ("stream_daily_progress", "counts"),
        ("stream_review_turnaround", "assignments"),
        ("stream_reviewer_sittings", "sittings"),
    ],
)
def test_interrupted_stream_resumes_without_loss_or_double_counting(
    spark, awkward_dir, tmp_path, job, table
):
    with stopped_before(table, write=2):
        JOBS[job](spark, awkward_dir, str(tmp_path))
    assert_matches_sql(JOBS[job](spark, awkward_dir, str(tmp_path)), job, awkward_dir)
    assert_matches_sql(
        read_stored_table(spark, str(next(tmp_path.glob(f"*/{table}")))),
        job,
        awkward_dir,
    )
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3


def test_batch_written_but_not_checkpointed_is_counted_once(
    spark, awkward_dir, tmp_path
):
    class FailsAfterWrite(DailyProgress):
        def update(self, batch_df, batch_id):
            super().update(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        FailsAfterWrite(spark, str(tmp_path)).replay(awkward_dir)
    assert_matches_sql(
        DailyProgress(spark, str(tmp_path)).replay(awkward_dir),
        "stream_daily_progress",
        awkward_dir,
    )


def test_long_replay_with_compaction_matches_batch_result(spark, awkward_dir, tmp_path):
    standings_df = CandidateStanding(spark, str(tmp_path)).replay(
        awkward_dir, batches=40
    )
    assert_matches_sql(standings_df, "stream_candidate_standing", awkward_dir)
    assert len(list(tmp_path.glob("*/slots/*_folds_1_*"))) == 5


@pytest.mark.parametrize(
    "job_class",
    [
        CandidateStanding,
        ReviewerAdjustments,
        LowFitAlerts,
        ReviewTurnaround,
        ReviewerSessions,
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, job_class
):
    # The second and fourth batches each update 20 existing cohorts, spread across all IDs and buckets.
    batches = [
        range(0, 2000, 50),
        range(0, 2000, 100),
        [n for n in range(2000) if n % 50],
        range(50, 2000, 100),
    ]
    for batch_id, cohort_ids in enumerate(batches):
        entries = [
            make_entry(
                2000 * batch_id + n, cohort_id=n, reviewer_id=n, score=9.0, fit=1
            )
            for n in cohort_ids
        ]
        write_table(
            tmp_path / "landing", "score_entries", entries, file_name=str(batch_id)
        )
        os.utime(tmp_path / "landing" / f"{batch_id}.parquet", (batch_id, batch_id))
    row_counts, original_tabled = [], history.tabled

    def record_row_count(df):
        row_counts.append((history_df := original_tabled(df)).count())
        return history_df

    monkeypatch.setattr(history, "tabled", record_row_count)
    monkeypatch.delattr(StoredTable, "read")
    job = job_class(spark, str(tmp_path))
    job.start(
        job.watch(str(tmp_path / "landing"), files_per_batch=1)
    ).awaitTermination()
    assert row_counts == [40, 40, 1960, 40]


def count_states_after_one_batch(spark, base_dir, job_class) -> int:
    """Return the number of state store rows after one batch of 2,000 candidates, each with a distinct reviewer."""
    entries = [make_entry(n, cas_id=n, reviewer_id=n, score=9.0) for n in range(2000)]
    job = job_class(spark, str(base_dir))
    query = job.start(
        job.watch(
            write_table(base_dir / "landing", "score_entries", entries),
            files_per_batch=1,
        )
    )
    query.awaitTermination()
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_turnaround_does_not_keep_a_state_row_per_candidate(spark, tmp_path):
    assert count_states_after_one_batch(spark, tmp_path, ReviewTurnaround) <= 128


def test_standing_does_not_keep_a_state_row_per_candidate(spark, tmp_path):
    assert count_states_after_one_batch(spark, tmp_path, CandidateStanding) <= 128


def test_sessions_do_not_keep_a_state_row_per_reviewer(spark, tmp_path):
    assert count_states_after_one_batch(spark, tmp_path, ReviewerSessions) <= 128


def capture_batch_plans(spark, base_dir, monkeypatch, job_class) -> dict[str, str]:
    """Run one batch that is read by four tasks and spans all four buckets, and return each table's physical plan."""
    plans, original_add = {}, StoredTable.add

    def add_and_capture_plan(table, load_id, df):
        plans[os.path.basename(table.path)] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        original_add(table, load_id, df)

    monkeypatch.setattr(StoredTable, "add", add_and_capture_plan)
    entries = [
        make_entry(n, cohort_id=n, reviewer_id=n, score=9.0) for n in range(2000)
    ]
    landing_dir = write_table(base_dir / "landing", "score_entries", entries)
    job = job_class(
        make_session(spark, {"spark.sql.files.minPartitionNum": 4}), str(base_dir)
    )
    job.start(job.watch(landing_dir, files_per_batch=1)).awaitTermination()
    assert job.result().count() == 2000
    return plans


def test_standing_writes_one_file_per_bucket_and_shuffles_batch_once(
    spark, tmp_path, monkeypatch
):
    plans = capture_batch_plans(spark, tmp_path, monkeypatch, CandidateStanding)
    files = list(tmp_path.glob("*/slots/*/_bucket=[0-9]/*.parquet"))
    assert (len(files), plans["standings"].count("Exchange ")) == (4, 1)


def test_sessions_write_one_file_per_bucket_and_shuffle_submits_once(
    spark, tmp_path, monkeypatch
):
    plans = capture_batch_plans(spark, tmp_path, monkeypatch, ReviewerSessions)
    files = list(tmp_path.glob("*/submits/*/_bucket=[0-9]/*.parquet"))
    # The second shuffle contains only the IDs of the reviewers whose sessions are replaced.
    assert (len(files), plans["sittings"].count("Exchange ")) == (4, 2)


def test_repartitions_by_key_only_when_no_key_is_skewed(crowded):
    def count_key_partition_pairs(key_expr: str) -> int:
        df = repartition_unless_skewed(
            crowded.range(8, numPartitions=4).selectExpr(f"{key_expr} AS k"), ["k"]
        )
        return df.selectExpr("k", "spark_partition_id()").distinct().count()

    files_before = set(list_names(crowded, get_shared_dir(crowded)))
    assert count_key_partition_pairs("id % 4") == 4
    assert set(list_names(crowded, get_shared_dir(crowded))) <= files_before
    assert count_key_partition_pairs("id % 2") == 8


def test_hot_keys_and_state_shard_overflow_lose_no_entries(
    spark, tmp_path, monkeypatch
):
    # In the second and third batches, one candidate exceeds the per-key state limit and some state shards overflow.
    monkeypatch.setattr(history, "HELD_ENTRIES", 6)
    monkeypatch.setattr(history, "SHELF_ENTRIES", 12)
    entries = [
        make_entry(
            2**62 + n,
            "submit" if n >= 400 else "assign",
            minute=n / 7,
            cas_id=2**60 + (n % 400 if n % 100 else 0),
        )
        for n in range(1200)
    ]
    data_dir = write_table(tmp_path, "score_entries", entries + entries[::9])
    assert_matches_sql(
        ReviewTurnaround(spark, data_dir).replay(data_dir),
        "stream_review_turnaround",
        data_dir,
    )


def test_repeated_replay_adds_only_new_source_rows(spark, tmp_path):
    for entries, submitted in [
        ([make_entry(5)], 1),
        ([make_entry(5), make_entry(2)], 2),
        ([make_entry(5), make_entry(2)], 2),
    ]:
        data_dir = write_table(tmp_path, "score_entries", entries)
        assert collect_sorted(
            DailyProgress(spark, str(tmp_path)).replay(data_dir, batches=1), "submitted"
        ) == [(submitted,)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new landing file, runs a job on all available input and returns its result."""
    landing_dir = tmp_path / "landing"

    def write_and_process(job_class, rows):
        write_table(
            landing_dir,
            job_class.source,
            rows,
            file_name=f"delivery-{len(list(landing_dir.glob('*')))}",
        )
        job = job_class(spark, str(tmp_path))
        job.start(job.watch(str(landing_dir), files_per_batch=1)).awaitTermination()
        return job.result()

    return write_and_process


def test_deduplicates_entries_across_batches(deliver):
    late_entry = make_entry(2, received_at=SEASON_START + timedelta(days=30))
    deliver(DailyProgress, [make_entry(1), make_entry(1)])
    assert collect_sorted(
        deliver(DailyProgress, [make_entry(1), late_entry]),
        "assigned",
        "submitted",
        "late_entries",
    ) == [(0, 2, 1)]


def test_late_entry_merges_two_sessions(deliver):
    assert (
        deliver(
            ReviewerSessions,
            [make_entry(1, minute=0), make_entry(2, minute=60, cas_id=2)],
        ).count()
        == 2
    )
    assert collect_sorted(
        deliver(ReviewerSessions, [make_entry(3, minute=30)]), "submits", "candidates"
    ) == [(3, 2)]


def test_submit_can_arrive_before_its_assignment(deliver):
    deliver(ReviewTurnaround, [make_entry(3, minute=TWO_WEEKS_IN_MINUTES)])
    assignments_df = deliver(
        ReviewTurnaround,
        [make_entry(1, "assign", minute=0), make_entry(2, "assign", minute=-0.001)],
    )
    actual = collect_sorted(
        assignments_df, "assign_id", "submit_id", "turnaround_seconds", "overdue"
    )
    assert actual == [(1, 3, TWO_WEEKS_IN_MINUTES * 60, False), (2, None, None, True)]


def test_late_low_fit_rating_updates_alert(deliver):
    assert deliver(
        LowFitAlerts,
        [
            make_entry(2, fit=1),
            make_entry(3, fit=2),
            make_entry(4, fit=3, reviewer_id=2),
        ],
    ).isEmpty()
    alerts_df = deliver(
        LowFitAlerts,
        [make_entry(1, fit=0, reviewer_id=7), make_entry(5, fit=2, reviewer_id=2)],
    )
    assert collect_sorted(
        alerts_df, "first_reviewer", "second_reviewer", "low_reviewers"
    ) == [(7, 1, 3)]


def test_reviewer_is_removed_when_all_reviews_are_retracted(deliver):
    initial_df = deliver(
        ReviewerAdjustments,
        [
            make_entry(1, score=10.0),
            make_entry(2, slot=1, score=30.0, reviewer_id=None),
        ],
    )
    assert collect_sorted(initial_df, "reviewer_id", "adjustment") == [
        (1, 5),
        (None, -5),
    ]
    assert collect_sorted(
        deliver(ReviewerAdjustments, [make_entry(3, "retract")]),
        "reviewer_id",
        "adjustment",
    ) == [(None, 0)]


def test_only_newer_readable_export_overwrites_cohort(spark, tmp_path, deliver):
    def make_snapshot(file_id: int, records: str, day: int) -> dict:
        return export_file(
            file_id,
            f"cas_id,interview_mmi_1-2_score_0\n{records}",
            day,
            kind="interview",
        )

    deliver(InterviewSummaries, [make_snapshot(1, "1,10\n2,12\n", day=5)])
    ignored_files = [
        make_snapshot(2, "3,9\n", day=1),
        export_file(3, None, day=8, kind="interview"),
    ]
    assert collect_sorted(
        deliver(InterviewSummaries, ignored_files), "cas_id", "file_id"
    ) == [(1, 1), (2, 1)]
    assert collect_sorted(
        read_stored_table(spark, f"{tmp_path}/interview_summaries/unreadable_files"),
        "file_id",
    ) == [(3,)]
    assert deliver(InterviewSummaries, [make_snapshot(4, "", day=6)]).isEmpty()
