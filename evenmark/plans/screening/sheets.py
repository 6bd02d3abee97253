"""Ranked sheets that a committee uses to select candidates for interview."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.aggregates import QUARTILE_NAMES
from evenmark.functions.labels import concat_columns
from evenmark.functions.rowwise import array_quartiles
from evenmark.layouts import APPLICATION, PHASE_TWO, VIDEO, VOTE_FIELDS
from evenmark.operators import columns, profiles, summaries
from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.dedupe import deduplicate_by_key, require_exact_duplicates
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.skew import broadcast_if_small
from evenmark.policy import CANDIDATE_KEY
from evenmark.session import run_concurrently
from evenmark.sources.sheets import lay_out, write_per_cohort, write_sheet
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import resolve_output_dir

SCORE_SHEET_COLUMNS = (
    *CANDIDATE_KEY,
    "sheet_rank",
    "first_name",
    "last_name",
    "score_adj_median",
    "score_median",
    "fit_median",
    "low_fit",
)
VIDEO_SHEET_COLUMNS = (
    *CANDIDATE_KEY,
    "sheet_rank",
    "app_name",
    "score",
    "score_adj",
    "app_median",
    "vid_median",
    "app_adj_median",
    "vid_adj_median",
    "remarks",
    "low_remarks",
)


def rank_by_adjusted_median(
    applicants: DataFrame,
    reviews: DataFrame,
    *extra_aggs: Column,
    sized_by: DataFrame,
    tie_break: str = "cas_id",
) -> DataFrame:
    """Summarise and rank each cohort's candidates. Candidates without reviews are kept and ranked last."""
    summary = summaries.summarise_candidates(
        summaries.repartition_by_candidate(adjust_scores(reviews)), *extra_aggs
    )
    sheet = star_join(
        deduplicate_by_key(applicants, CANDIDATE_KEY), [summary], CANDIDATE_KEY
    )
    return add_rank(
        sheet, ranking_order("score_adj_median", tie_break=tie_break), sized_by=sized_by
    )


def add_application_and_video_totals(
    applicants: DataFrame, reviews: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add totals of application and video scores, applying reviewer adjustments separately for each kind."""
    adjusted = summaries.repartition_by_candidate(
        adjust_scores(reviews, ["cohort_id", "kind"])
    )
    return summaries.add_applicant_totals(
        deduplicate_by_key(applicants, CANDIDATE_KEY), adjusted, *extra_aggs
    )


def rank_by_total(totals: DataFrame, export: DataFrame) -> DataFrame:
    """Rank by adjusted total, breaking ties by the adjusted application median, then the adjusted video median."""
    return add_rank(
        totals,
        ranking_order("score_adj", "app_adj_median", "vid_adj_median"),
        sized_by=export,
    )


def collect_reviews() -> Column:
    """Return an aggregate that collects a candidate's reviews, at most one per slot, into a ``reviews`` array."""
    return F.expr(
        "collect_list(struct(kind, slot, reviewer, score, score_adj, fit)) AS reviews"
    )


def application_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the first-phase candidates of every cohort by their median reviewer-adjusted score.

    Writes the sheets to ``application_sheet``, partitioned by year, track and cohort.
    """
    export = read_table(spark, data_dir, "app_exports_phased")
    first_phase_cohorts = read_cohorts(spark, data_dir, "cycle_year", "track", phase=1)
    candidates = null_safe_join(
        export, broadcast_if_small(first_phase_cohorts), ["cohort_id"], "inner"
    )
    applicants = _select_names_and_school(candidates, "cycle_year", "track")
    sheet = rank_by_adjusted_median(
        applicants, tidy_reviews(candidates), sized_by=export
    )
    return write_sheet(
        sheet.selectExpr(*SCORE_SHEET_COLUMNS, "school", "cycle_year", "track"),
        f"{resolve_output_dir(spark, out_dir)}/application_sheet",
        folders=["cycle_year", "track", "cohort_id"],
        covering=export,
    ).drop("cycle_year", "track")


def phase_two_application_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank second-phase applicants by their reviewer-adjusted second-phase scores.

    The export also lists first-phase candidates, who are filtered out before any median is computed. Writes the
    sheets to ``phase_two_application_sheet``.
    """
    export = read_table(spark, data_dir, "app_exports_phased")
    candidates = profiles.filter_by_designation(export)
    reviews = tidy_reviews(candidates, [PHASE_TWO])
    sheet = rank_by_adjusted_median(
        _select_names_and_school(candidates), reviews, sized_by=export
    )
    path = f"{resolve_output_dir(spark, out_dir)}/phase_two_application_sheet"
    return write_sheet(
        sheet.selectExpr(*SCORE_SHEET_COLUMNS, "school"), path, covering=export
    )


def application_vote_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank candidates by their median adjusted score and include the vote counts for an on-site interview.

    Writes the sheets to ``application_vote_sheet``.
    """
    export = read_table(spark, data_dir, "app_exports_votes")
    applicants = profiles.clean_profiles(export)
    reviews = tidy_reviews(export, fields=["fit", *VOTE_FIELDS])
    sheet = rank_by_adjusted_median(
        applicants, reviews, *summaries.recommendation_counts(), sized_by=export
    ).selectExpr(
        *SCORE_SHEET_COLUMNS,
        "onsite_yes",
        "onsite_no",
        "video_first",
        "school",
        "gpa",
        *profiles.INTEREST_COLUMNS,
        "in_house_rec",
    )
    return write_sheet(
        sheet, f"{resolve_output_dir(spark, out_dir)}/application_vote_sheet"
    )


def application_video_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank candidates by the sum of their adjusted application and video interview medians.

    Writes the full sheets, with profile, quartiles and every slot, to ``application_video_sheet``, and the
    long-format tables ``application_scores``, ``video_scores`` and ``applicant_interests``. Fails before writing
    anything if the export has conflicting rows for the same candidate.
    """
    export = read_table(spark, data_dir, "app_exports_video")
    rules = read_table(spark, data_dir, "label_rules")
    require_exact_duplicates(export, CANDIDATE_KEY)
    applicants = profiles.clean_profiles(export)
    applicants = applicants.withColumn(
        "app_name", concat_columns(["last_name", "first_name"], ", ", missing="null")
    )
    applicants = with_abbreviations(
        applicants, rules, profiles.SCHOOL_ABBREVIATION_SPEC
    )
    reviews = tidy_reviews(export, [APPLICATION, VIDEO])
    totals = add_application_and_video_totals(
        applicants, reviews, *summaries.remark_aggregates(";"), collect_reviews()
    )
    sheet = lay_out(
        columns.move_columns_first(rank_by_total(totals, export), VIDEO_SHEET_COLUMNS)
    )

    scores = sheet.selectExpr(*CANDIDATE_KEY, "inline(reviews)")
    tables = {
        "application_video_sheet": (
            _with_quartiles_and_slots(sheet, export),
            ["sheet_rank"],
        ),
        "application_scores": (
            scores.filter("kind = 'application'").drop("kind"),
            ["cas_id", "slot"],
        ),
        "video_scores": (
            scores.filter("kind = 'video'").drop("kind"),
            ["cas_id", "slot"],
        ),
        "applicant_interests": (
            profiles.explode_weighted_interests(sheet),
            ["cas_id", F.desc("preference")],
        ),
    }
    output_dir = resolve_output_dir(spark, out_dir)
    write_tasks = [
        partial(
            write_per_cohort,
            df,
            f"{output_dir}/{name}",
            order=sort_order,
            covering=sheet,
        )
        for name, (df, sort_order) in tables.items()
    ]
    run_concurrently(spark, *write_tasks)
    return sheet.selectExpr(*VIDEO_SHEET_COLUMNS)


def _select_names_and_school(export: DataFrame, *extra_columns: str) -> DataFrame:
    school_column = columns.require_single_column(
        columns.columns_starting_with(export, "custom_questions"), "school"
    )
    return export.select(
        *CANDIDATE_KEY,
        *profiles.names(),
        cells.text(school_column).alias("school"),
        *extra_columns,
    )


def _with_quartiles_and_slots(sheet: DataFrame, export: DataFrame) -> DataFrame:
    """Expand each candidate's ``reviews`` array into quartile and per-slot columns."""
    quartile_arrays, detail_exprs = {}, []
    for prefix, block in {"app": APPLICATION, "vid": VIDEO}.items():
        block_reviews = f"filter(reviews, review -> review.kind = '{block.name}')"
        for infix, field in {"": "score", "adj_": "score_adj", "fit_": "fit"}.items():
            quartile_arrays[stem := f"{prefix}_{infix}"] = array_quartiles(
                F.expr(f"{block_reviews}.{field}")
            )
            quartile_indices = (
                i for i in range(3) if field == "fit" or QUARTILE_NAMES[i] != "median"
            )
            detail_exprs += (
                f"{stem}[{i}] AS {stem}{QUARTILE_NAMES[i]}" for i in quartile_indices
            )
        for name, field in {"score": "score_adj", "fit": "fit"}.items():
            detail_exprs += (
                f"get(filter({block_reviews}, review -> review.slot = {slot_number}), 0).{field} AS {prefix}_{name}_{slot_number}"
                for _, slot_number, _ in block.slots(export.columns)
            )
    return sheet.withColumns(quartile_arrays).selectExpr(
        *sheet.drop("reviews").columns, *detail_exprs
    )
