"""The committee's panel report for cohorts whose scores arrive through the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from evenmark.functions.aggregates import quartiles
from evenmark.operators import columns
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.reviews import IS_VALID_REVIEW, get_latest_entries
from evenmark.operators.summaries import add_panel_totals
from evenmark.plans.applicants.origins import read_contacts
from evenmark.plans.interviews.reports import (
    BULLET_LIMITS,
    with_bullet_chart_values,
    bullet_targets,
    full_name,
)
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, CORE_PANELS
from evenmark.session import run_concurrently
from evenmark.sources.sheets import lay_out, write_per_cohort
from evenmark.sources.stored import GroupedTable
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir, tabled

APPLICATION_QUARTILE_COLUMNS = ("app_p25", "app_p50", "app_p75")
SCORE_COLUMNS = (
    "total",
    "fit",
    *CORE_PANELS,
    "app_score",
    *APPLICATION_QUARTILE_COLUMNS,
)
RANK_COLUMNS = (*CANDIDATE_KEY, "sheet_rank")


def feed_panel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the feed's interviewed candidates by the total of their interviewer-adjusted panel medians, then by fit.

    Only candidates with a panel entry are included, even in the application medians and their quartiles. Writes the
    report, rounded for display and with name and school added, to ``feed_panel_report``, and stores each measure's
    ``[cohort median, value, limit]`` in the ``feed_panel_chart`` table.
    """
    entries = read_table(spark, data_dir, "score_entries")
    slots = tabled(
        get_latest_entries(
            entries.filter(F.col("stage").isin("application", *CORE_PANELS))
        )
    )
    candidates = (
        slots.filter("stage != 'application'").select(*CANDIDATE_KEY).distinct()
    )
    reviews = slots.filter(
        f"{IS_VALID_REVIEW} AND (reviewer_id IS NOT NULL OR stage = 'application')"
    )
    reviews = null_safe_join(
        reviews, candidates, CANDIDATE_KEY, "left_semi"
    ).withColumnRenamed("stage", "kind")
    totals = add_panel_totals(
        candidates,
        adjust_scores(tabled(reviews), ["cohort_id", "kind"], "reviewer_id"),
        CORE_PANELS,
    )
    totals = checkpoint_to_shared_dir(
        totals.selectExpr("* EXCEPT (fit_values)", "app_score AS app")
    )

    report = with_group_aggregates(
        totals,
        COHORT_KEY,
        *bullet_targets(),
        *quartiles("app_score", names=APPLICATION_QUARTILE_COLUMNS),
    )
    with_year = null_safe_join(
        report, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY
    )
    with_contacts = null_safe_join(
        with_year,
        read_contacts(spark, data_dir, "first_name", "last_name", "school"),
        ["cas_id", "cycle_year"],
    )
    ranked = lay_out(
        add_rank(
            with_contacts, ranking_order(F.round("total", 6), "fit"), sized_by=slots
        )
    )

    name_column = F.when(
        F.coalesce("first_name", "last_name").isNotNull(), full_name()
    ).alias("full_name")
    formatted = columns.map_columns(
        ranked.select(*RANK_COLUMNS, *SCORE_COLUMNS, name_column, "school"),
        SCORE_COLUMNS,
        lambda name: F.bround(name, 1),
    )
    chart = with_bullet_chart_values(ranked).select(*RANK_COLUMNS, *BULLET_LIMITS)
    chart = columns.rename_columns(
        chart, columns.columns_of_type(chart, ArrayType), "bullet_{}".format
    )

    output_dir = resolve_output_dir(spark, out_dir)
    cohorts = entries.select(*COHORT_KEY).distinct()
    chart_table = GroupedTable(spark, f"{output_dir}/feed_panel_chart", COHORT_KEY)
    run_concurrently(
        spark,
        lambda: write_per_cohort(
            formatted, f"{output_dir}/feed_panel_report", covering=cohorts
        ),
        lambda: chart_table.replace(chart_table.next_load, cohorts, chart),
    )
    return ranked.select(*RANK_COLUMNS, *SCORE_COLUMNS)
