"""The committee's panel interview report, chart, dashboard and benchmarks.

Scores are adjusted for interviewer bias within each cohort and panel, since each panel has its own scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions.labels import level_position, concat_columns
from evenmark.functions.rowwise import bullet_chart_values
from evenmark.operators import columns, profiles
from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.dedupe import deduplicate_by_key
from evenmark.operators.joins import with_group_aggregates
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.reviews import tidy_panel_reviews
from evenmark.operators.selection import QUARTILES, score_quartiles
from evenmark.operators.summaries import repartition_by_candidate, add_panel_totals
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, CORE_PANELS, PANELS, MAX_SCORES
from evenmark.sources.sheets import write_sheet
from evenmark.sources.tables import read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir

MEASURES = ("total", "fit", *PANELS)

# Measures shown as bullet charts on the dashboards, mapped to their maximum scores.
_PANEL_LIMITS = {panel: MAX_SCORES[panel] for panel in CORE_PANELS}
BULLET_LIMITS = {
    "total": sum(_PANEL_LIMITS.values()),
    **_PANEL_LIMITS,
    "app": MAX_SCORES["application"],
}


def panel_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank candidates by the total of their interviewer-adjusted panel medians, then by fit.

    Values are rounded for display after ranking. Writes the report tables to ``panel_report``.
    """
    export = read_table(spark, data_dir, "panel_exports")
    candidates = _build_candidate_details(spark, data_dir, export, "school")
    report = _rank_by_total_and_fit(
        add_adjusted_panel_totals(candidates, export, with_application=True), export
    )
    report = columns.map_columns(
        report, [*MEASURES, "app_score"], lambda name: F.bround(name, 1)
    ).selectExpr(
        *CANDIDATE_KEY,
        "sheet_rank",
        "full_name",
        "school_abbrev",
        *MEASURES,
        "app_score",
        "bround(gpa, 2) AS gpa",
        "interests",
    )
    return write_sheet(report, f"{resolve_output_dir(spark, out_dir)}/panel_report")


def panel_report_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long-format bar chart data, with one row per candidate and measure and the measure's cohort median.

    ``name_position`` starts at the bottom of the axis, so the top-ranked candidate has the highest value.
    """
    export = read_table(spark, data_dir, "panel_exports")
    candidates = profiles.clean_profiles(export).select(*CANDIDATE_KEY, full_name())
    report = _rank_by_total_and_fit(
        add_adjusted_panel_totals(candidates, export), export
    )
    report = checkpoint_to_shared_dir(
        report.selectExpr(*CANDIDATE_KEY, "full_name", "sheet_rank", *MEASURES)
    )
    medians = F.array(*map(F.median, MEASURES)).alias("medians")
    report = with_group_aggregates(
        report, COHORT_KEY, medians, F.expr("count(*) AS cohort_size")
    )
    id_columns = [name for name in report.columns if name not in MEASURES]
    bars = report.unpivot(id_columns, list(MEASURES), "measure", "bar_value")
    return bars.withColumn(
        "measure_position", level_position("measure", MEASURES)
    ).selectExpr(
        *CANDIDATE_KEY,
        "measure",
        "measure_position",
        "full_name",
        "cohort_size + 1 - sheet_rank AS name_position",
        "bar_value",
        "element_at(medians, measure_position) AS median_line",
    )


def panel_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-cohort quartiles of candidates' adjusted panel scores and totals, plus the median fit."""
    export = read_table(spark, data_dir, "panel_exports")
    totals = add_adjusted_panel_totals(export.select(*CANDIDATE_KEY), export)
    measure_values = totals.unpivot("cohort_id", list(MEASURES), "measure", "value")
    benchmarks = score_quartiles(
        measure_values, ["cohort_id", "measure"], "value", names=list(QUARTILES)
    )
    return columns.map_columns(
        benchmarks,
        ["p25", "p75"],
        lambda name: F.expr(f"IF(measure = 'fit', NULL, {name})"),
    )


def interview_summary_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the interview dashboard, with bullet charts comparing each score to the cohort median and maximum score.

    The admin panel is excluded. Writes the table, with name, abbreviated school name, GPA, interests and the
    scalar scores added, to ``interview_summary_board``.
    """
    export = read_table(spark, data_dir, "panel_exports")
    candidates = _build_candidate_details(spark, data_dir, export, "school_short")
    totals = add_adjusted_panel_totals(
        candidates, export, CORE_PANELS, with_application=True
    )
    totals = checkpoint_to_shared_dir(totals.withColumnRenamed("app_score", "app"))

    output_columns = (
        *CANDIDATE_KEY,
        "sheet_rank",
        "fit",
        "fit_values",
        *(f"bullet_{name}" for name in BULLET_LIMITS),
    )
    dashboard = with_bullet_chart_values(
        _rank_by_total_and_fit(
            with_group_aggregates(totals, COHORT_KEY, *bullet_targets()), export
        ),
        naming="bullet_{}",
    )
    dashboard = dashboard.selectExpr(
        *output_columns,
        "full_name",
        "school_abbrev",
        "gpa",
        "interests",
        *BULLET_LIMITS,
    )
    return write_sheet(
        dashboard, f"{resolve_output_dir(spark, out_dir)}/interview_summary_board"
    ).selectExpr(*output_columns)


def bullet_targets() -> list[Column]:
    """Return the median aggregates used as bullet chart targets."""
    return [F.expr(f"median({name}) AS {name}_median") for name in BULLET_LIMITS]


def with_bullet_chart_values(totals: DataFrame, naming: str = "{}") -> DataFrame:
    """Convert each measure to ``[median, value, limit]``, in place or in a column named by the ``naming`` template."""
    bullet_columns = {
        naming.format(name): bullet_chart_values(f"{name}_median", name, limit)
        for name, limit in BULLET_LIMITS.items()
    }
    return totals.withColumns(bullet_columns)


def add_adjusted_panel_totals(
    candidates: DataFrame,
    export: DataFrame,
    panels: Sequence[str] = PANELS,
    *,
    with_application: bool = False,
) -> DataFrame:
    """Deduplicate ``candidates`` and add the adjusted panel scores, total and fit computed from the wide export."""
    reviews = tidy_panel_reviews(export, panels, with_application=with_application)
    adjusted = repartition_by_candidate(adjust_scores(reviews, ["cohort_id", "kind"]))
    return add_panel_totals(
        deduplicate_by_key(candidates, CANDIDATE_KEY), adjusted, panels
    )


def _rank_by_total_and_fit(totals: DataFrame, export: DataFrame) -> DataFrame:
    return add_rank(totals, ranking_order("total", "fit"), sized_by=export)


def full_name() -> Column:
    """Format a candidate's name as ``last_name, first_name`` for the reports."""
    return concat_columns(["last_name", "first_name"], ", ", missing="NA").alias(
        "full_name"
    )


def _build_candidate_details(
    spark: SparkSession, data_dir: str, export: DataFrame, school_style: str
) -> DataFrame:
    abbreviation_spec = {
        "school_abbrev": ("school", school_style),
        **profiles.INTEREST_ABBREVIATION_SPEC,
    }
    candidates = with_abbreviations(
        profiles.clean_profiles(export),
        read_table(spark, data_dir, "label_rules"),
        abbreviation_spec,
    )
    return candidates.select(
        *CANDIDATE_KEY,
        full_name(),
        "school_abbrev",
        "gpa",
        profiles.concat_interests().alias("interests"),
    )
