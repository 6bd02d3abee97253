"""Tests for physical plans: column pruning, predicate pushdown, shuffle counts, and no Python UDFs."""

import re

import pytest

from evenmark.jobs import JOBS
from evenmark.sources import sheets


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(scope="module")
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.mark.parametrize(
    "name",
    [
        "slot_matrix",
        "interviewer_adjustments",
        "panel_reliability",
        "adjustment_sensitivity",
        "export_demographics",
    ],
)
def test_input_is_scanned_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_executed_plan(JOBS[name](spark, awkward_dir))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_wide_export_scan_prunes_unused_columns(verbose, awkward_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(JOBS["interviewer_adjustments"](verbose, awkward_dir)),
    )[1]
    fields = {
        re.sub(r"interview_.*_([a-z]+)_[0-9]", r"\1", column.split(":")[0])
        for column in read_schema.split(",")
    }
    assert fields == {"cohort_id", "cas_id", "interviewer", "score"}


def test_stage_filter_is_pushed_down_to_feed_scan(verbose, awkward_dir):
    plan = get_executed_plan(JOBS["adjustment_sensitivity"](verbose, awkward_dir))
    assert "EqualTo(stage,application)" in plan and "note" not in plan


@pytest.mark.parametrize(
    ("name", "most"), [("application_sheet", 9), ("panel_report", 9)]
)
def test_sheet_shuffle_count_is_bounded_without_auto_broadcast(
    spark, awkward_dir, monkeypatch, name, most
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    captured_dfs = []
    monkeypatch.setattr(
        sheets,
        "lay_out",
        lambda sheet_df: captured_dfs.append(sheet_df) or sheet_df.limit(0),
    )
    JOBS[name](session, awkward_dir)
    assert len(re.findall(r"- Exchange ", get_executed_plan(*captured_dfs))) <= most
