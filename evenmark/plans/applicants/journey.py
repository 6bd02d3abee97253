"""Track each candidate from application to interview, across all years and export layouts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.rowwise import array_count, array_median
from evenmark.layouts import APPLICATION, ON_SITE, PHASE_TWO, ColumnBlock
from evenmark.operators import profiles
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.ordered import RunningTotal, with_window_columns
from evenmark.operators.ranking import ranking_order
from evenmark.operators.reshape import slot_values_array, union_by_name
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.skew import broadcast_if_small
from evenmark.operators.summaries import weighted_station_scores
from evenmark.policy import (
    CANDIDATE_KEY,
    COHORT_KEY,
    STATION_WEIGHT,
    STATION_WEIGHT_START_YEAR,
)
from evenmark.sources.bucketed import write_bucketed
from evenmark.sources.stored import publish
from evenmark.sources.tables import APPLICATION_EXPORTS, read_cohorts, read_table
from evenmark.workspace import resolve_output_dir, release_tables, tabled


def candidate_journey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report how the interviews changed each candidate's rank, using tables bucketed by candidate key.

    Each run overwrites ``profiles``, ``applications`` and ``interviews`` in the bucketed store ``candidate_tables``; see
    :func:`evenmark.sources.bucketed.read_bucketed`. Candidates with interview scores but no application in a known
    cohort are written to ``interviews_without_application``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cohorts = broadcast_if_small(read_cohorts(spark, data_dir, "cycle_year", "phase"))
    applications = _read_eligible_applications(spark, data_dir, cohorts)
    reviews = tabled(
        union_by_name(
            tidy_reviews(export, [block], fields=[]) for export, block in applications
        )
    )
    reviews_by_candidate = adjust_scores(reviews).groupBy(*CANDIDATE_KEY)
    tables = {
        "profiles": _build_profiles(
            [export for export, _ in applications],
            read_table(spark, data_dir, "contacts"),
        ),
        "applications": reviews_by_candidate.agg(
            F.expr("count(*) AS reviews"), F.expr("median(score_adj) AS app_score")
        ),
        "interviews": _summarise_interviews(spark, data_dir, cohorts),
    }
    bucketed_tables = write_bucketed(
        tables, f"{output_dir}/candidate_tables", CANDIDATE_KEY
    )
    release_tables(reviews)
    unmatched_interviews = bucketed_tables["interviews"].join(
        bucketed_tables["profiles"].hint("merge"), list(CANDIDATE_KEY), "left_anti"
    )
    publish(unmatched_interviews, f"{output_dir}/interviews_without_application")
    return rank_journeys(bucketed_tables)


def join_journeys(bucketed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join each profile to its application and interview results. The tables are co-bucketed, so there is no shuffle."""
    return star_join(
        bucketed_tables["profiles"],
        [bucketed_tables["applications"], bucketed_tables["interviews"]],
        CANDIDATE_KEY,
    )


def rank_journeys(bucketed_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rank each cohort by application and by interview score. ``places_gained`` is the change among those with both."""
    journeys = join_journeys(bucketed_tables)
    has_both_scores = "app_score IS NOT NULL AND interview_score IS NOT NULL"
    for stage in ("app", "interview"):
        # Round so that floating-point noise from the weights does not break ties.
        order = ranking_order(F.round(f"{stage}_score", 6))
        ranks = {
            f"{stage}_rank": RunningTotal("1"),
            f"{stage}_among_both": RunningTotal(f"int({has_both_scores})"),
        }
        journeys = with_window_columns(
            journeys, COHORT_KEY, order, ranks, sized_by=bucketed_tables["profiles"]
        )
    return journeys.selectExpr(
        *CANDIDATE_KEY,
        "cycle_year",
        "school",
        "app_score",
        "nvl2(app_score, app_rank, NULL) AS app_rank",
        "interview_score",
        "nvl2(interview_score, interview_rank, NULL) AS interview_rank",
        f"IF({has_both_scores}, app_among_both - interview_among_both, NULL) AS places_gained",
    )


def _read_eligible_applications(
    spark: SparkSession, data_dir: str, cohorts: DataFrame
) -> list[tuple[DataFrame, ColumnBlock]]:
    """Return the eligible rows of each export and phase, paired with the column block that holds their reviews."""
    eligible = []
    for table_name in APPLICATION_EXPORTS.values():
        export = null_safe_join(
            read_table(spark, data_dir, table_name), cohorts, COHORT_KEY, "inner"
        )
        eligible.append((export.filter("phase != 2"), APPLICATION))
        eligible.append(
            (profiles.filter_by_designation(export.filter("phase = 2")), PHASE_TWO)
        )
    return eligible


def _build_profiles(exports: list[DataFrame], contacts: DataFrame) -> DataFrame:
    person_key = ["cas_id", "cycle_year"]
    people = contacts.select(
        *person_key,
        *profiles.names(),
        cells.text("pharmacy_school_name_0").alias("school"),
    )
    candidates = union_by_name(
        export.select(*CANDIDATE_KEY, "cycle_year") for export in exports
    ).distinct()
    return null_safe_join(candidates, people.distinct(), person_key)


def _summarise_interviews(
    spark: SparkSession, data_dir: str, cohorts: DataFrame
) -> DataFrame:
    panels, stations = (
        read_table(spark, data_dir, table_name)
        for table_name in ("panel_exports", "station_exports")
    )
    stations = null_safe_join(
        stations.filter(F.isnotnull(cells.text("interview_leadership_score_0"))),
        cohorts,
        COHORT_KEY,
    )
    weight = F.expr(
        f"IF(cycle_year < {STATION_WEIGHT_START_YEAR}, 1D, {STATION_WEIGHT}D)"
    )
    sources = [
        (
            panels,
            slot_values_array(ON_SITE.slots(panels.columns), "score", cells.number),
        ),
        (stations, weighted_station_scores(ON_SITE.slots(stations.columns), weight)),
    ]
    score_arrays = union_by_name(
        export.select(*CANDIDATE_KEY, scores.alias("scores")).distinct()
        for export, scores in sources
    )
    candidate_scores = score_arrays.groupBy(*CANDIDATE_KEY).agg(
        F.expr("flatten(collect_list(scores)) AS scores")
    )
    summary_cols = (
        array_count("scores").alias("interview_scores"),
        array_median("scores").alias("interview_score"),
    )
    return candidate_scores.select(*CANDIDATE_KEY, *summary_cols).filter(
        "interview_scores > 0"
    )
