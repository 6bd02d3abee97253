"""Tests for column selection, reshaping between wide and long formats, and deduplication."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StringType

from evenmark.functions import cells
from evenmark.layouts import APPLICATION, ON_SITE, PHASE_TWO, VIDEO, find_slots
from evenmark.operators import columns, dedupe, reshape
from evenmark.operators.reviews import tidy_reviews
from tests.helpers import make_df, collect_sorted


@pytest.fixture(scope="module")
def wide(spark):
    person_schema = "cas_id long, first_name string, last_name string"
    school_schema = "`Pharmacy_School-Name` string, pharmacy_school_gpa string"
    return make_df(
        spark, [(1, " Kim", "NA", "Elm ", "3.5")], f"{person_schema}, {school_schema}"
    )


def test_selectors_ignore_case(wide):
    assert columns.between(wide, "CAS_ID", "last_name") == [
        "cas_id",
        "first_name",
        "last_name",
    ]
    assert columns.columns_starting_with(wide, "pharmacy") == [
        "Pharmacy_School-Name",
        "pharmacy_school_gpa",
    ]
    assert columns.columns_containing(wide, "school", without="GPA") == [
        "Pharmacy_School-Name"
    ]


@pytest.mark.parametrize("part", ["school", "city"])
def test_require_single_column_rejects_ambiguous_or_missing_match(wide, part):
    with pytest.raises(ValueError, match="exactly one column"):
        columns.require_single_column(columns.columns_containing(wide, part), part)


def test_reordering_and_renaming(wide):
    assert columns.move_columns_first(wide, ["last_name"]).columns[:3] == [
        "last_name",
        "cas_id",
        "first_name",
    ]
    assert columns.rename_columns_by_regex(
        wide, {"pharmacy_": "", "school.": ""}
    ).columns[3:] == ["Name", "gpa"]
    prefixed_df = columns.rename_columns(
        wide, columns.columns_of_type(wide, StringType), "raw_{}".format
    )
    assert prefixed_df.columns[:2] == ["cas_id", "raw_first_name"]
    with pytest.raises(ValueError, match="several columns"):
        columns.rename_columns_by_regex(wide, {"first_|last_": ""})


def test_map_columns_overwrites_or_adds(wide):
    column_names = ["last_name", "Pharmacy_School-Name"]
    assert collect_sorted(columns.map_columns(wide, column_names, cells.text)) == [
        (1, " Kim", None, "Elm", "3.5")
    ]
    assert collect_sorted(
        columns.map_columns(wide, column_names, cells.text, "{}_1")
    ) == [(*wide.first(), None, "Elm")]


def test_slots_are_parsed_from_column_names():
    column_names = [
        *(
            "interview_mmi_1_2_score_10",
            "interview_group_activity_remarks_0",
            "interview_video_score_1",
        ),
        *(
            "interview_preceptor_interviewer",
            "vote_yes_score_2",
            "phase_ii_vote_interview_1_yes_0_no_score_0",
        ),
    ]
    slots = find_slots(column_names, ON_SITE, VIDEO, APPLICATION, PHASE_TWO)
    assert [(kind, number, *fields) for kind, number, fields in slots] == [
        ("group_activity", 0, "remark"),
        ("mmi", 10, "score"),
        ("video", 1, "score"),
        ("application", 2, "vote_yes"),
        ("phase_ii", 0, "vote_yes"),
    ]


def test_rejects_two_columns_mapped_to_same_field():
    with pytest.raises(ValueError, match="both give the remark"):
        VIDEO.slots(["interview_video_remark_0", "interview_video_remarks_0"])


def test_tidy_reviews_keeps_slot_gaps_nulls_missing_fields_and_shuffles_only_to_deduplicate(
    spark,
):
    fields = ["score_0", "score_4", "reviewer_0"]
    review_schema = ", ".join(
        f"assignment_application_scoring_{field} string" for field in fields
    )
    export_df = make_df(
        spark,
        [(1, 1, "5", None, "r1"), (1, 2, "7", "8", " r1")],
        f"cohort_id long, cas_id long, {review_schema}",
    )
    reviews_df = tidy_reviews(export_df.union(export_df))
    assert collect_sorted(reviews_df, "cas_id", "slot", "score", "reviewer", "fit") == [
        (1, 0, 5, "r1", None),
        (2, 0, 7, "r1", None),
        (2, 4, 8, None, None),
    ]
    assert (
        reviews_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert tidy_reviews(export_df, [VIDEO]).collect() == []


def test_pivot_includes_empty_slots_and_rejects_duplicates(spark):
    records_df = make_df(spark, [(1, 0, 5), (1, 2, 7)], "id int, slot int, score int")
    pivot_exprs = reshape.pivot_slot_columns({"s": "score"}, range(3))
    assert records_df.groupBy("id").agg(*pivot_exprs).first().asDict() == {
        "id": 1,
        "s_0": 5,
        "s_1": None,
        "s_2": 7,
    }
    with pytest.raises(PySparkException, match="two records in slot 0"):
        records_df.union(records_df).groupBy("id").agg(*pivot_exprs).collect()


def test_union_fills_missing_columns_with_null(spark):
    tables = {"a": spark.sql("SELECT 1 AS x, 2 AS y"), "b": spark.sql("SELECT 3 AS y")}
    assert collect_sorted(reshape.union_with_source_label(tables, "source")) == [
        ("a", 1, 2),
        ("b", None, 3),
    ]


def test_removes_exact_duplicates_and_rejects_conflicting_rows(spark):
    schema = "id int, a string, b string"
    duplicates_df = make_df(
        spark, [(1, "x", None), (1, "x", None), (2, None, None)], schema
    )
    dedupe.require_exact_duplicates(duplicates_df, ["id"])
    assert collect_sorted(dedupe.deduplicate_by_key(duplicates_df, ["id"])) == [
        (1, "x", None),
        (2, None, None),
    ]
    conflicting_df = duplicates_df.union(make_df(spark, [(1, None, "x")], schema))
    with pytest.raises(ValueError, match="two different rows for {'id': 1}"):
        dedupe.require_exact_duplicates(conflicting_df, ["id"])


def test_get_latest_records_preserves_null_keys_and_values(spark):
    df = make_df(
        spark,
        [("old", 1, 1), (None, 1, 2), ("only", None, 1)],
        "v string, id int, at int",
    )
    assert collect_sorted(dedupe.get_latest_records(df, ["id"], ["at"])) == [
        ("only", None, 1),
        (None, 1, 2),
    ]
