"""Restartable pipeline that builds a ranked sheet for each cohort from raw files with varying schemas."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.rowwise import array_count, array_median
from evenmark.operators.joins import anti_join, null_safe_join
from evenmark.operators.profiles import INTEREST_COLUMNS
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.summaries import fit_summary, interview_summary
from evenmark.plans.interviews.sheets import INTERVIEW_SUMMARY_COLUMNS
from evenmark.plans.screening.sheets import rank_by_adjusted_median
from evenmark.policy import (
    CANDIDATE_KEY,
    COHORT_KEY,
    PANELS,
    STATIONS_START_YEAR,
    STATION_WEIGHT,
    STATION_WEIGHT_START_YEAR,
    WEIGHTED_STATION_PATTERN,
)
from evenmark.session import run_concurrently
from evenmark.sources import csv_text, record_fields
from evenmark.sources.csv_text import IS_ACCEPTED, IS_READABLE
from evenmark.sources.record_fields import (
    NAME_COLUMNS,
    PROFILE_COLUMNS,
    VOTE_QUESTIONS,
    read_all,
)
from evenmark.sources.sheets import lay_out, write_per_cohort
from evenmark.sources.stored import GroupedTable, KeyedTable
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir

RANK_COLUMNS = (*CANDIDATE_KEY, "file_id", "sheet_rank")
SHEET_COLUMNS = (
    *RANK_COLUMNS,
    "reviews",
    "score_adj_median",
    "score_median",
    "fit_median",
)
INTERVIEW_SHEET_COLUMNS = (
    *RANK_COLUMNS,
    *INTERVIEW_SUMMARY_COLUMNS,
    "application_median",
)

# Column name patterns for each group of columns in an interview file.
_INTERVIEW_COLUMN_PATTERNS = {
    "plain_at": rf"(?s)\Ainterview_(?!.*(?:{WEIGHTED_STATION_PATTERN})).+_score_[0-9]+\z",
    "weighted_at": rf"(?s)\Ainterview_.*(?:{WEIGHTED_STATION_PATTERN}).*_score_[0-9]+\z",
    "remarks_at": r"(?s)\Ainterview_.+_remarks_[0-9]+\z",
    "application_at": "application_scoring_score",
    **{
        f"{panel}_at": rf"\Ainterview_{panel}(?:_1-2)?_score_[0-9]+\z"
        for panel in PANELS
    },
}


class _StageSpec(NamedTuple):
    """Configuration for building sheets from the files of one export kind.

    ``read`` parses files into records, and ``rank`` receives those where ``listed`` is true. A sheet is rebuilt when
    any of the ``depends_on`` columns changes. The stage's output names start with ``prefix``.
    """

    kind: str
    prefix: str
    depends_on: tuple[str, ...]
    read: Callable[[DataFrame], DataFrame]
    rank: Callable[[DataFrame], DataFrame]


def export_sheet_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cohorts: Sequence[int] | None = None,
    ties_in_file_order: bool = False,
) -> DataFrame:
    """Refresh the ranked sheet of every cohort, or of the given cohorts, from its latest application file.

    Sheets, including names, profile and votes, are written to ``export_sheets`` and become visible only when complete.
    Errors are reported in ``unreadable_files`` and ``rejected_records``. ``sheet_ledger`` is written last and records
    each sheet with its source file; later runs skip cohorts whose latest file has already been processed.

    With ``ties_in_file_order``, ties are broken by file order and output names are prefixed with ``file_order_``.
    """
    prefix, tie_break = (
        ("file_order_", "record_no") if ties_in_file_order else ("", "cas_id")
    )
    stage = _StageSpec(
        "application",
        prefix,
        ("file_id",),
        _read_screening,
        partial(_rank_screening, tie_break),
    )
    files = read_table(spark, data_dir, "export_files")
    return _run_stage(
        stage, files, resolve_output_dir(spark, out_dir), cohorts
    ).selectExpr(*SHEET_COLUMNS)


def export_interview_sheet(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cohorts: Sequence[int] | None = None,
) -> DataFrame:
    """Refresh the final ranking of every cohort, or of the given cohorts, from its latest interview file.

    Candidates are ranked by median interview score, then by median fit. Station files list all candidates, so only
    those with a first leadership score are ranked. Case and note-writing stations get a higher weight from
    ``STATION_WEIGHT_START_YEAR`` onwards. A cohort with an unknown year uses the latest rules. The job restarts like
    :func:`export_sheet_run` and uses the same output names, prefixed with ``interview_``. Sheets include names, school
    and GPA; in panel years they also include the rest of the profile and each panel's median.
    """
    stage = _StageSpec(
        "interview",
        "interview_",
        ("file_id", "cycle_year"),
        _read_interviews,
        _rank_interviews,
    )
    cohort_years = read_cohorts(spark, data_dir, "cycle_year")
    files = read_table(spark, data_dir, "export_files")
    return _run_stage(
        stage, files, resolve_output_dir(spark, out_dir), cohorts, cohort_years
    ).selectExpr(*INTERVIEW_SHEET_COLUMNS)


def report_file_errors(files: DataFrame) -> DataFrame:
    """Return an error report of unreadable files. Expects ``files`` to have parsed headers."""
    return files.filter(f"NOT ({IS_READABLE})").select(
        "file_id", "cohort_id", "file_path", "header_fault"
    )


def report_record_errors(records: DataFrame) -> DataFrame:
    """Return an error report of rejected records."""
    return records.filter(f"NOT {IS_ACCEPTED}").select(
        "cohort_id", "file_id", "record_no", "status", "record_text"
    )


def record_lineage_columns() -> list[Column | str]:
    """Return the columns that trace a record to its source. Raw text is retained only for rejected records."""
    return [
        *CANDIDATE_KEY,
        "file_id",
        "record_no",
        "status",
        F.expr(f"IF({IS_ACCEPTED}, NULL, record_text) AS record_text"),
    ]


def _run_stage(
    stage: _StageSpec,
    files: DataFrame,
    output_dir: str,
    cohorts: Sequence[int] | None,
    cohort_details: DataFrame | None = None,
) -> DataFrame:
    spark = files.sparkSession
    path_prefix = f"{output_dir}/{stage.prefix}"
    ledger = GroupedTable(spark, f"{path_prefix}sheet_ledger", COHORT_KEY)
    cohort_filter = (
        F.lit(True) if cohorts is None else F.col("cohort_id").isin(*cohorts)
    )
    files = csv_text.with_headers(
        files.filter(F.col("kind") == stage.kind).filter(cohort_filter)
    )
    unreadable_table = KeyedTable(spark, f"{path_prefix}unreadable_files", ["file_id"])
    unreadable_table.add(unreadable_table.next_load, report_file_errors(files))

    pending_files = csv_text.get_latest_files(files)
    if cohort_details is not None:
        pending_files = null_safe_join(pending_files, cohort_details, COHORT_KEY)
    if ledger.last_load is not None:
        pending_files = anti_join(pending_files, ledger.groups())
    records = checkpoint_to_shared_dir(
        stage.read(record_fields.with_column_positions(pending_files))
    )
    if ledger.last_load is None or not records.isEmpty():
        sources = records.select(*COHORT_KEY, *stage.depends_on).distinct()
        sheet = lay_out(stage.rank(records.filter("listed")))
        rejected_table = GroupedTable(
            spark, f"{path_prefix}rejected_records", COHORT_KEY
        )
        run_concurrently(
            spark,
            lambda: write_per_cohort(
                sheet, f"{path_prefix}export_sheets", covering=sources
            ),
            lambda: rejected_table.replace(
                rejected_table.next_load, sources, report_record_errors(records)
            ),
        )
        ledger.replace(ledger.next_load, sources, sheet)
    return ledger.read().filter(cohort_filter)


def _read_screening(files: DataFrame) -> DataFrame:
    in_phase = ~F.col("has_second_phase") | record_fields.applied_for_second_phase()
    return (
        csv_text.parse_records(files)
        .withColumn("reviews", record_fields.extract_reviews())
        .select(
            *record_lineage_columns(),
            (F.expr(IS_ACCEPTED) & in_phase).alias("listed"),
            *record_fields.values(*NAME_COLUMNS, *PROFILE_COLUMNS),
            *record_fields.count_votes(),
            "reviews",
        )
    )


def _rank_screening(tie_break: str, records: DataFrame) -> DataFrame:
    detail_columns = (*NAME_COLUMNS, *PROFILE_COLUMNS, *VOTE_QUESTIONS)
    candidates = records.select(*CANDIDATE_KEY, "file_id", "record_no", *detail_columns)
    reviews = records.selectExpr(*CANDIDATE_KEY, "inline(reviews)")
    sheet = rank_by_adjusted_median(
        candidates, reviews, sized_by=records, tie_break=tie_break
    )
    return sheet.fillna({"reviews": 0}).select(
        *SHEET_COLUMNS, "low_fit", *detail_columns
    )


def _read_interviews(files: DataFrame) -> DataFrame:
    files = files.withColumns(
        {
            name: csv_text.find_column_positions(pattern)
            for name, pattern in _INTERVIEW_COLUMN_PATTERNS.items()
        }
    )
    is_panel_year = (F.col("cycle_year") < STATIONS_START_YEAR).eqNullSafe(True)
    weight = F.expr(
        f"IF(cycle_year < {STATION_WEIGHT_START_YEAR}, 1D, {STATION_WEIGHT}D)"
    )
    weighted_scores = read_all("weighted_at", lambda cell: cells.number(cell) * weight)
    records = csv_text.parse_records(files).withColumns(
        {
            "scores": F.concat(read_all("plain_at", cells.number), weighted_scores),
            "fits": read_all(
                "remarks_at",
                lambda remark: cells.parse_fit_score(
                    remark, cells.INTERVIEW_LABEL_PATTERN
                ),
            ),
        }
    )
    was_interviewed = csv_text.cell_at(
        csv_text.position_of("interview_leadership_score_0")
    ).isNotNull()
    rating_count = F.when(is_panel_year, array_count("fits")).otherwise(
        array_count(read_all("remarks_at", cells.text))
    )
    panel_details = F.struct(
        *record_fields.values(*INTEREST_COLUMNS, "school_score", "in_house_rec"),
        *(
            array_median(read_all(f"{panel}_at", cells.number)).alias(panel)
            for panel in PANELS
        ),
    )
    return records.select(
        *record_lineage_columns(),
        "cycle_year",
        (F.expr(IS_ACCEPTED) & (is_panel_year | was_interviewed)).alias("listed"),
        *interview_summary("scores"),
        *fit_summary("fits", rated=rating_count > 0),
        array_median(read_all("application_at", cells.number)).alias(
            "application_median"
        ),
        *record_fields.values(*NAME_COLUMNS, "school", "gpa"),
        F.when(is_panel_year, panel_details).alias("panel_details"),
    )


def _rank_interviews(records: DataFrame) -> DataFrame:
    # Round so that floating-point error from the weighting does not break genuine ties.
    sheet = add_rank(
        records, ranking_order(F.round("interview_median", 6), "fit_median")
    )
    return sheet.select(
        *INTERVIEW_SHEET_COLUMNS, *NAME_COLUMNS, "school", "gpa", "panel_details.*"
    )
