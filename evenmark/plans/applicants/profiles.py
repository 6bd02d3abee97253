"""Candidate profile and interest reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.profiles import (
    INTEREST_COLUMNS,
    INTEREST_ABBREVIATION_SPEC,
    clean_profiles,
    concat_interests,
    mark_invited,
    explode_weighted_interests,
)
from evenmark.operators.reshape import union_by_name, union_with_source_label
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, INTEREST_WEIGHTS
from evenmark.sources.tables import WIDE_EXPORTS, read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir


def candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cleaned, typed profiles from every export layout that includes them."""
    profiles_by_layout = {
        layout: _read_profiles(spark, data_dir, layout)
        for layout in ("video", "votes", "panel")
    }
    return union_with_source_label(profiles_by_layout, "layout").distinct()


def ranked_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stated interest, weighted 3, 2 or 1 for a first, second or third choice."""
    return explode_weighted_interests(_read_interests(spark, data_dir, "votes"))


def preference_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each invited candidate's abbreviated interests into one string, such as ``Card, Onc``."""
    rules = read_table(spark, data_dir, "label_rules")
    profiles = with_abbreviations(
        _read_profiles(spark, data_dir, "panel"), rules, INTEREST_ABBREVIATION_SPEC
    )
    return (
        profiles.select(*CANDIDATE_KEY, concat_interests().alias("interests"))
        .filter("interests IS NOT NULL")
        .distinct()
    )


def interest_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted demand per interest and year, for all candidates and for invited candidates."""
    candidates = union_by_name(
        _read_interests(spark, data_dir, layout) for layout in ("video", "votes")
    )
    candidates = mark_invited(candidates, read_table(spark, data_dir, "panel_exports"))
    candidates = null_safe_join(
        candidates, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY, "inner"
    )
    demand = (
        explode_weighted_interests(candidates, ["cycle_year", "invited"])
        .groupBy("cycle_year", "interest")
        .agg(
            F.expr("sum(preference) AS points"),
            F.expr(f"count_if(preference = {INTEREST_WEIGHTS[0]}) AS first_choices"),
            F.expr("sum(IF(invited, preference, 0)) AS invited_points"),
        )
    )
    demand = with_group_aggregates(
        checkpoint_to_shared_dir(demand),
        ["cycle_year"],
        F.expr("sum(points) AS year_points"),
    )
    return demand.selectExpr(
        "* EXCEPT (year_points)", "points / year_points AS point_share"
    )


def _read_profiles(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return clean_profiles(read_table(spark, data_dir, WIDE_EXPORTS[layout]))


def _read_interests(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    return (
        _read_profiles(spark, data_dir, layout)
        .select(*CANDIDATE_KEY, *INTEREST_COLUMNS)
        .distinct()
    )
