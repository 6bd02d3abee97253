"""Tests for dynamic pivots and for tables bucketed by join key. All people are fictional."""

import pytest

from evenmark.jobs import JOBS
from evenmark.operators.pivot import pivot_top_keys, get_pivot_columns, unpivot_top_keys
from evenmark.plans.applicants.journey import join_journeys
from evenmark.sources.bucketed import read_bucketed, write_bucketed
from evenmark.sources.stored import publish, read_stored_table
from tests.helpers import (
    make_entry,
    make_df,
    sort_rows,
    collect_sorted,
    make_session,
    write_table,
)

LONG_FORMAT_SCHEMA = "id int, key string, value int"
SCORE_COLUMN = "assignments_application_scoring_score_0"


@pytest.mark.parametrize("max_columns", [0, 3, 50])
def test_pivot_round_trip_is_lossless_for_any_keys_and_column_limit(
    spark, tmp_path, max_columns
):
    keys = ["a", "A", "a_", "id", "others", "", "x.y`z", "it's", "é 😀"]
    rows = [
        (group_id, key, index)
        for index, key in enumerate(keys)
        for group_id in [None, *range(9 - index)]
    ]
    wide_df, report_df = pivot_top_keys(
        make_df(spark, rows, LONG_FORMAT_SCHEMA), ["id"], "key", "value", max_columns
    )
    stored_df = publish(wide_df, str(tmp_path))

    column_by_key = dict(
        list(zip(keys, ["a", "A_", "a__", "id_", "others_", "_", *keys[6:]]))[
            :max_columns
        ]
    )
    assert get_pivot_columns(stored_df) == column_by_key and stored_df.columns == [
        "id",
        *column_by_key.values(),
        "others",
    ]
    assert collect_sorted(
        unpivot_top_keys(
            read_stored_table(spark, str(tmp_path)), ["id"], "key", "value"
        )
    ) == sort_rows(rows)
    assert collect_sorted(report_df) == sort_rows(
        (key, 10 - index, column_by_key.get(key)) for index, key in enumerate(keys)
    )


def test_pivot_rejects_duplicate_keys_and_too_many_columns(spark):
    duplicates_df = make_df(spark, [(1, None, 1), (1, None, 2)], LONG_FORMAT_SCHEMA)
    with pytest.raises(Exception, match="two rows for one key"):
        pivot_top_keys(duplicates_df, ["id"], "key", "value", 5).wide.collect()
    with pytest.raises(ValueError, match="1000 columns"):
        pivot_top_keys(duplicates_df, ["id"], "key", "value", 1001)


def test_score_grid_includes_unknown_stage(spark, tmp_path):
    slot_keys = [
        ("mmi", 1, 0),
        ("mmi", 2, 0),
        ("Case study", 1, 0),
        ("Case study", 1, 10),
        ("Case study", 1, 2),
    ]
    entries = [
        make_entry(n, score=n, **dict(zip(["stage", "cas_id", "slot"], key)))
        for n, key in enumerate(slot_keys)
    ]
    entries += [
        make_entry(7, stage="gone", score=1.0),
        make_entry(8, "retract", stage="gone"),
        make_entry(9, cas_id=3, score=46.0),
    ]
    data_dir = write_table(tmp_path, "score_entries", entries)

    assert collect_sorted(
        JOBS["feed_score_grid"](spark, data_dir, data_dir, columns=2)
    ) == [
        (
            1,
            1,
            ["mmi_0", "Case study_0"],
            [0, 2],
            ["Case study_10", "Case study_2"],
            [3, 4],
        ),
        (1, 2, ["mmi_0", "Case study_0"], [1, None], [], []),
    ]
    assert read_stored_table(spark, f"{data_dir}/score_grid").columns[2:] == [
        "mmi_0",
        "Case study_0",
        "others",
    ]
    assert (
        collect_sorted(
            read_stored_table(spark, f"{data_dir}/score_grid_labels"),
            "scores",
            "column_name",
        )[1:3]
        == [(1, None)] * 2
    )
    assert collect_sorted(
        JOBS["feed_stage_grid"](spark, data_dir), "column_scores"
    ) == [([0, 3],), ([1, None],)]


def test_bucketed_candidate_tables_join_without_shuffle_in_new_session(
    spark, awkward_dir, tmp_path
):
    journeys_df = JOBS["candidate_journey"](spark, awkward_dir, str(tmp_path))
    new_session = make_session(spark, {"spark.sql.shuffle.partitions": 17})
    joined_df = join_journeys(
        read_bucketed(new_session, f"{tmp_path}/candidate_tables")
    )
    assert len(joined_df.collect()) == journeys_df.count()
    plan = (
        joined_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        "Exchange" not in plan
        and plan.count("SortMergeJoin") == 2
        and plan.count("Bucketed: true") == 3
    )
    assert len(list(tmp_path.glob("candidate_tables/*/profiles/part-*"))) == 4


def test_bucketed_tables_are_replaced_atomically(spark, tmp_path):
    output_dir = str(tmp_path / "it's here")
    with pytest.raises(FileNotFoundError):
        read_bucketed(spark, output_dir)
    write_bucketed({"a": spark.range(3), "b": spark.range(2)}, output_dir, ["id"])
    with pytest.raises(Exception, match="stopped"):
        write_bucketed(
            {
                "a": spark.range(1),
                "b": spark.range(1).filter("raise_error('stopped') = id"),
            },
            output_dir,
            ["id"],
        )
    assert {
        name: df.count() for name, df in read_bucketed(spark, output_dir).items()
    } == {"a": 3, "b": 2}
    new_tables = write_bucketed(
        {"a": spark.range(7, 8), "b": spark.range(0)}, output_dir, ["id"], buckets=2
    )
    assert {name: collect_sorted(df) for name, df in new_tables.items()} == {
        "a": [(7,)],
        "b": [],
    }


def test_rank_change_is_computed_among_candidates_with_both_scores(spark, tmp_path):
    def make_rows(
        column: str, values_by_cas_id: dict[int, str], **shared_fields: object
    ) -> list[dict]:
        return [
            {"cohort_id": 1, "cas_id": cas_id, column: value, **shared_fields}
            for cas_id, value in values_by_cas_id.items()
        ]

    phase_two_rows = make_rows(
        "designation_0",
        {1: "Phase II", 2: "PGY 1"},
        cohort_id=2,
        phase_ii_score_0="9",
        **{SCORE_COLUMN: "1"},
    )
    person = {"cas_id": 1, "last_name": "Oak", "pharmacy_school_name_0": "ELM"}
    station_rows = make_rows(
        "interview_leadership_score_0",
        {2: "NA", 3: "20", 5: "30"},
        interview_soap_score_0="20",
    )
    tables = {
        "cohorts": [
            {"cohort_id": n, "cycle_year": 2024 + n, "phase": n} for n in (1, 2)
        ],
        "contacts": [person | {"cycle_year": 2025}] * 2,
        "app_exports_video": make_rows(SCORE_COLUMN, {1: "40", 5: "n/a"}),
        "app_exports_votes": make_rows(SCORE_COLUMN, {2: "35", 3: "30"})
        + make_rows(SCORE_COLUMN, {1: "1"}, cohort_id=99),
        "app_exports_phased": make_rows(SCORE_COLUMN, {3: "20"}) + phase_two_rows,
        "panel_exports": make_rows("interview_mmi_1_2_score_0", {1: "21", 8: "10"}),
        "station_exports": station_rows,
    }
    for name, rows in tables.items():
        data_dir = write_table(tmp_path, name, rows)
    assert collect_sorted(JOBS["candidate_journey"](spark, data_dir, data_dir)) == [
        (1, 1, 2025, "ELM", 40, 1, 21, 3, -1),
        (1, 2, 2025, None, 35, 2, None, None, None),
        (1, 3, 2025, None, 25, 3, 21.5, 2, 1),
        (1, 5, 2025, None, None, None, 26.5, 1, None),
        (2, 1, 2026, None, 9, 1, None, None, None),
    ]
    assert collect_sorted(
        read_stored_table(spark, f"{data_dir}/interviews_without_application"), "cas_id"
    ) == [(8,)]
    assert collect_sorted(
        read_bucketed(spark, f"{data_dir}/candidate_tables")["profiles"], "last_name"
    )[0] == ("Oak",)
