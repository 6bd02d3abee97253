"""Ranked sheets for the interview stage. Scores are not adjusted, so summaries are computed row-wise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from evenmark.functions import cells
from evenmark.functions.rowwise import array_count, row_median, row_sum
from evenmark.layouts import APPLICATION, ON_SITE
from evenmark.operators import columns, profiles, summaries
from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.reshape import slot_values_array
from evenmark.operators.skew import repartition_if_small
from evenmark.policy import (
    CANDIDATE_KEY,
    COHORT_KEY,
    CORE_PANELS,
    PANELS,
    PHASE_TWO_DESIGNATION,
    STATION_WEIGHT,
    STATION_WEIGHT_START_YEAR,
)
from evenmark.sources.sheets import write_sheet
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import resolve_output_dir

INTERVIEW_SUMMARY_COLUMNS = (
    "interview_median",
    "interview_total",
    "num_interview_scores",
    "fit_median",
    "num_low_fit",
)
PANEL_SHEET_COLUMNS = (
    *CANDIDATE_KEY,
    "sheet_rank",
    "first_name",
    "last_name",
    *INTERVIEW_SUMMARY_COLUMNS,
    *PANELS,
    "application_median",
)
STATION_SHEET_COLUMNS = (
    *CANDIDATE_KEY,
    "sheet_rank",
    *INTERVIEW_SUMMARY_COLUMNS,
    "application_median",
)
WORKBOOK_SHEET_COLUMNS = (
    "row_id",
    "cohort_id",
    "sheet_rank",
    "last_name",
    "first_name",
    "pharmacy_school",
    "gpa",
    "interview_score",
    "median_fit",
    "fit_max",
    "fit_min",
    "application_score",
    "application_fit",
)


def panel_interview_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank invited candidates by their median panel score, then by median fit.

    Writes the sheets, with the cleaned profile added, to ``panel_interview_sheet``.
    """
    export = read_table(spark, data_dir, "panel_exports")
    slots = ON_SITE.slots(export.columns)
    parsed = profiles.clean_profiles(
        repartition_if_small(export),
        slot_values_array(slots, "score", cells.number).alias("scores"),
        slot_values_array(
            slots,
            "remark",
            lambda remark: cells.parse_fit_score(remark, cells.PANEL_LABEL_PATTERN),
        ).alias("fits"),
        *summaries.raw_panel_medians(slots),
        summaries.raw_median(APPLICATION.slots(export.columns)).alias(
            "application_median"
        ),
    )
    sheet = (
        with_abbreviations(
            parsed,
            read_table(spark, data_dir, "label_rules"),
            profiles.SCHOOL_ABBREVIATION_SPEC,
        )
        .select(
            "*",
            *summaries.interview_summary("scores"),
            *summaries.fit_summary("fits", rated=array_count("fits") > 0),
        )
        .drop("scores", "fits")
    )
    sheet = add_rank(
        sheet.distinct(),
        ranking_order("interview_median", "fit_median"),
        sized_by=export,
    )
    path = f"{resolve_output_dir(spark, out_dir)}/panel_interview_sheet"
    return write_sheet(
        columns.move_columns_first(sheet, PANEL_SHEET_COLUMNS), path
    ).selectExpr(*PANEL_SHEET_COLUMNS)


def station_interview_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank interviewed candidates by their median station score, then by median fit.

    The export includes all candidates; a non-empty first leadership score identifies those interviewed. Case and
    note-writing stations use a smaller scale and are upweighted, except before ``STATION_WEIGHT_START_YEAR``.
    Writes the sheets, with names, school and GPA added, to ``station_interview_sheet``.
    """
    export = read_table(spark, data_dir, "station_exports")
    slots = ON_SITE.slots(export.columns)
    interviewed = export.filter(F.isnotnull(cells.text("interview_leadership_score_0")))
    cohort_years = read_cohorts(spark, data_dir, "cycle_year")
    weight = F.expr(
        f"IF(cycle_year < {STATION_WEIGHT_START_YEAR}, 1D, {STATION_WEIGHT}D)"
    )
    parsed = null_safe_join(
        repartition_if_small(interviewed), cohort_years, COHORT_KEY
    ).select(
        *CANDIDATE_KEY,
        *profiles.names(),
        *profiles.school_and_gpa_columns(export),
        summaries.weighted_station_scores(slots, weight).alias("scores"),
        slot_values_array(
            slots,
            "remark",
            lambda remark: cells.parse_fit_score(remark, cells.STATION_LABEL_PATTERN),
        ).alias("fits"),
        slot_values_array(slots, "remark", cells.text).alias("remarks"),
        summaries.raw_median(APPLICATION.slots(export.columns)).alias(
            "application_median"
        ),
    )
    sheet = parsed.select(
        "*",
        *summaries.interview_summary("scores"),
        *summaries.fit_summary("fits", rated=array_count("remarks") > 0),
    ).drop("scores", "fits", "remarks")
    # Round the sort key so that floating-point error from the weighting does not break ties.
    sheet = add_rank(
        sheet.distinct(),
        ranking_order(F.round("interview_median", 6), "fit_median"),
        sized_by=export,
    )
    path = f"{resolve_output_dir(spark, out_dir)}/station_interview_sheet"
    return write_sheet(
        columns.move_columns_first(sheet, STATION_SHEET_COLUMNS), path, covering=export
    ).selectExpr(*STATION_SHEET_COLUMNS)


def phase_two_interview_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the scores in each row of the manually maintained phase-two workbooks, and rank by median fit, then by score.

    The workbooks have no person ID, so candidates are not deduplicated. Writes the sheets, with the summary
    columns followed by all panel columns, to ``phase_two_interview_sheet``.
    """
    workbook = read_table(spark, data_dir, "phase_two_scores")
    double_columns = columns.columns_of_type(workbook, DoubleType)
    cleaned = columns.map_columns(
        workbook, double_columns, lambda name: F.expr(f"nanvl({name}, NULL)")
    )
    cleaned = cleaned.filter(
        f"designation = '{PHASE_TWO_DESIGNATION}' AND leadership_1 IS NOT NULL"
    ).drop("designation")
    score_columns = [f"{panel}_{n}" for panel in CORE_PANELS for n in (1, 2)]
    fit_columns = [f"{panel}_fit_{n}" for panel in CORE_PANELS for n in (1, 2)]
    sheet = cleaned.withColumns(
        {
            "interview_score": row_sum(score_columns),
            "median_fit": row_median(fit_columns),
            "fit_max": F.greatest(*fit_columns),
            "fit_min": F.least(*fit_columns),
        }
    )
    sheet = add_rank(
        sheet,
        ranking_order("median_fit", "interview_score", tie_break="row_id"),
        sized_by=workbook,
    )
    path = f"{resolve_output_dir(spark, out_dir)}/phase_two_interview_sheet"
    sheet = write_sheet(
        columns.move_columns_first(sheet, WORKBOOK_SHEET_COLUMNS),
        path,
        covering=workbook,
    )
    return sheet.selectExpr(*WORKBOOK_SHEET_COLUMNS)
