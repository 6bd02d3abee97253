"""Applicant movement through the selection funnel, across programmes, and across years."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.rowwise import array_count
from evenmark.layouts import APPLICATION, ON_SITE, PHASE_TWO, ColumnBlock, find_slots
from evenmark.operators.dedupe import deduplicate_by_key
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.overlap import find_similar_programmes
from evenmark.operators.reshape import slot_values_array, union_by_name
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.sources.tables import (
    APPLICATION_EXPORTS,
    INTERVIEW_EXPORTS,
    read_cohorts,
    read_table,
)
from evenmark.workspace import checkpoint_to_shared_dir

MAX_RIVALS = 5


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates who applied, were reviewed and were interviewed, across all export layouts.

    Returns one row per year and programme, a subtotal per year and a grand total; rollup rows have null keys.
    """

    def read_scored_flags(table: str, *blocks: ColumnBlock) -> DataFrame:
        return _select_scores(read_table(spark, data_dir, table), *blocks).select(
            *CANDIDATE_KEY, (array_count("scores") > 0).alias("scored")
        )

    applications = union_by_name(
        read_scored_flags(table, APPLICATION, PHASE_TWO)
        for table in APPLICATION_EXPORTS.values()
    )
    interviews = union_by_name(
        read_scored_flags(table, ON_SITE) for table in INTERVIEW_EXPORTS.values()
    )
    step_flags = union_by_name(
        [
            applications.selectExpr(
                *CANDIDATE_KEY, "true AS applied", "scored AS reviewed"
            ),
            interviews.selectExpr(*CANDIDATE_KEY, "scored AS interviewed"),
        ]
    )
    # A single aggregation both deduplicates rows and joins all five exports.
    step_aggs = (
        F.expr(f"bool_or({step}) AS {step}")
        for step in ("applied", "reviewed", "interviewed")
    )
    candidates = step_flags.groupBy(*CANDIDATE_KEY).agg(*step_aggs).filter("applied")
    return (
        _join_programmes(spark, data_dir, candidates)
        .rollup("cycle_year", "program_id")
        .agg(
            F.expr("count(*) AS applied"),
            F.expr("count(DISTINCT cas_id) AS people"),
            F.expr("count_if(reviewed) AS reviewed"),
            F.expr("count_if(interviewed) AS interviewed"),
            F.expr("count_if(interviewed) / count(*) AS interview_rate"),
        )
    )


def returning_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who reapplied in a later year, with the change in their scores and programme choices."""
    applications = union_by_name(
        deduplicate_by_key(
            _select_scores(read_table(spark, data_dir, table), APPLICATION, PHASE_TWO),
            CANDIDATE_KEY,
        )
        for table in APPLICATION_EXPORTS.values()
    )
    applications = checkpoint_to_shared_dir(
        _join_programmes(spark, data_dir, applications)
    )
    person_year_key = ["cas_id", "cycle_year"]
    scores = applications.selectExpr(*person_year_key, "explode(scores) AS score")
    medians = scores.groupBy(*person_year_key).agg(
        F.expr("median(score) AS score_median")
    )

    # Count programmes by the year the person last applied to them. Repeats are those last applied to in the
    # person's previous application year, which is the latest value `last_try` can take, so the max is enough.
    programme_years = applications.groupBy("cas_id", "program_id").agg(
        F.expr("sort_array(collect_set(cycle_year)) AS years")
    )
    programme_years = programme_years.selectExpr(
        "cas_id", "years", "posexplode(years) AS (index, cycle_year)"
    )
    counts_by_prior_year = programme_years.groupBy(
        *person_year_key, F.expr("get(years, index - 1) AS last_try")
    ).count()
    applications = counts_by_prior_year.groupBy(*person_year_key).agg(
        F.expr("sum(count) AS programs"),
        F.expr("max(last_try) AS last_try"),
        F.expr("max_by(count, last_try) AS tried_then"),
    )

    person_window = Window.partitionBy("cas_id").orderBy("cycle_year")
    person_years = star_join(applications, [medians], person_year_key).withColumns(
        {
            "previous_year": F.lag("cycle_year").over(person_window),
            "previous_median": F.lag("score_median").over(person_window),
        }
    )
    return person_years.filter("previous_year IS NOT NULL").selectExpr(
        *person_year_key,
        "previous_year",
        "programs",
        "IF(last_try = previous_year, tried_then, 0) AS repeat_programs",
        "score_median",
        "score_median - previous_median AS score_change",
    )


def program_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar programmes for each programme and year, by share of common applicants."""
    applications = _join_programmes(
        spark, data_dir, read_table(spark, data_dir, "app_exports_phased")
    )
    return find_similar_programmes(applications, MAX_RIVALS)


def _select_scores(export: DataFrame, *blocks: ColumnBlock) -> DataFrame:
    scores = slot_values_array(
        find_slots(export.columns, *blocks), "score", cells.number
    )
    return export.select(*CANDIDATE_KEY, scores.alias("scores"))


def _join_programmes(
    spark: SparkSession, data_dir: str, candidates: DataFrame
) -> DataFrame:
    return null_safe_join(
        candidates,
        read_cohorts(spark, data_dir, "cycle_year", "program_id"),
        COHORT_KEY,
        "inner",
    )
