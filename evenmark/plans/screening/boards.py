"""Data for the dashboards and charts of the application stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions.aggregates import collect_ordered
from evenmark.functions.labels import concat_columns
from evenmark.functions.rowwise import bullet_chart_values
from evenmark.layouts import APPLICATION, VIDEO
from evenmark.operators import profiles
from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.adjustment import adjust_scores, compute_reviewer_adjustments
from evenmark.operators.box_plots import compute_box_plots
from evenmark.operators.joins import null_safe_join, star_join
from evenmark.operators.ranking import top_n_with_ties
from evenmark.operators.reshape import union_by_name
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.selection import QUARTILES, score_quartiles
from evenmark.operators.summaries import (
    add_applicant_totals,
    summarise_distribution,
    remark_aggregates,
)
from evenmark.plans.screening.sheets import (
    rank_by_total,
    collect_reviews,
    add_application_and_video_totals,
)
from evenmark.policy import (
    APPLICANT_TOTAL_LIMIT,
    CANDIDATE_KEY,
    COHORT_KEY,
    INTERVIEW_PLACES,
    SHORTLIST_SIZE,
)
from evenmark.session import run_concurrently
from evenmark.sources.sheets import write_sheet
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir, tabled

BOARD_COLUMNS = (
    *CANDIDATE_KEY,
    "sheet_rank",
    "score_adj",
    "score_bullet",
    "low_remarks",
    "app_adj_median",
    "app_scores",
    "vid_adj_median",
    "vid_scores",
)


def applicant_summary_board(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dashboard table of non-excluded candidates, with rank, adjusted scores and a bullet chart.

    The bullet chart compares the adjusted total with the median and quartiles of the cohort's raw totals. Writes
    the table, with names, school, GPA, interests and fits added, to ``applicant_summary_board``.
    """
    export, candidates = _read_export_with_exclusions(spark, data_dir)
    rules = read_table(spark, data_dir, "label_rules")
    applicants = with_abbreviations(
        profiles.clean_profiles(candidates), rules, profiles.SCHOOL_ABBREVIATION_SPEC
    ).select(
        *CANDIDATE_KEY,
        concat_columns(["last_name", "first_name"], ", ", missing="null").alias(
            "app_name"
        ),
        "school_abbrev",
        "gpa",
        *profiles.INTEREST_COLUMNS,
    )
    score_list_aggs = [
        collect_ordered(
            F.expr(f"IF(kind = '{kind}', score_adj, NULL)"), ["slot"]
        ).alias(name)
        for name, kind in {"app_scores": "application", "vid_scores": "video"}.items()
    ]
    reviews = tidy_reviews(candidates, [APPLICATION, VIDEO])
    totals = checkpoint_to_shared_dir(
        add_application_and_video_totals(
            applicants, reviews, *score_list_aggs, *remark_aggregates(",")
        )
    )
    board = _with_total_quartiles(totals).withColumns(
        {
            "score_bullet": bullet_chart_values(
                "total_median",
                "score_adj",
                APPLICANT_TOTAL_LIMIT,
                "total_p75",
                "total_p25",
            ),
            "app_scores": F.expr("IF(size(app_scores) > 0, app_scores, NULL)"),
            "vid_scores": F.expr("IF(size(vid_scores) > 0, vid_scores, NULL)"),
        }
    )
    board = rank_by_total(board, export).selectExpr(
        *BOARD_COLUMNS,
        "app_name",
        "school_abbrev",
        "gpa",
        *profiles.INTEREST_COLUMNS,
        "remarks AS fits",
    )
    path = f"{resolve_output_dir(spark, out_dir)}/applicant_summary_board"
    return write_sheet(board, path, covering=export).selectExpr(*BOARD_COLUMNS)


def applicant_score_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute box-plot data for each candidate's adjusted application scores, adjusted video scores and fits.

    Each box includes the quartiles of the cohort's unadjusted values as reference lines. Also publishes data for two
    related charts: ``applicant_totals`` in rank order, and ``reviewer_medians`` from strictest to most lenient.
    """
    export, candidates = _read_export_with_exclusions(spark, data_dir)
    candidate_keys = candidates.select(*CANDIDATE_KEY)
    totals = add_application_and_video_totals(
        candidate_keys,
        tidy_reviews(candidates, [APPLICATION, VIDEO]),
        collect_reviews(),
    )
    totals = checkpoint_to_shared_dir(rank_by_total(totals, export))
    reviews = totals.selectExpr(*CANDIDATE_KEY, "sheet_rank", "inline(reviews)")

    applicant_totals = _with_total_quartiles(totals.drop("reviews"))
    reviewer_medians = compute_reviewer_adjustments(reviews, ["cohort_id", "kind"])
    reviewer_medians = reviewer_medians.withColumnRenamed(
        "overall_median", "cohort_median"
    )
    output_dir = resolve_output_dir(spark, out_dir)
    run_concurrently(
        spark,
        lambda: publish(
            applicant_totals.orderBy("cohort_id", "sheet_rank"),
            f"{output_dir}/applicant_totals",
        ),
        lambda: publish(
            reviewer_medians.orderBy(
                "cohort_id", "kind", "reviewer_median", F.asc_nulls_last("reviewer")
            ),
            f"{output_dir}/reviewer_medians",
        ),
    )

    unpivot_expr = (
        "stack(2, kind, score, score_adj, 'fit', fit, fit) AS (measure, raw, shown)"
    )
    values = reviews.selectExpr(*CANDIDATE_KEY, "sheet_rank", unpivot_expr).filter(
        "shown IS NOT NULL"
    )
    cohort_quartiles = score_quartiles(
        values, ["cohort_id", "measure"], "raw", "line_"
    ).drop("n")
    boxes = summarise_distribution(
        values, [*CANDIDATE_KEY, "measure", "sheet_rank"], "shown"
    )
    return null_safe_join(boxes, cohort_quartiles, ["cohort_id", "measure"])


def applicant_score_whiskers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the whiskers and outliers for the box plots in :func:`applicant_score_boxes`."""
    _, candidates = _read_export_with_exclusions(spark, data_dir)
    adjusted = adjust_scores(
        tidy_reviews(candidates, [APPLICATION, VIDEO]), ["cohort_id", "kind"]
    )
    values = tabled(
        adjusted.selectExpr(
            *CANDIDATE_KEY, "stack(2, kind, score_adj, 'fit', fit) AS (measure, value)"
        )
    )
    group_keys = [*CANDIDATE_KEY, "measure"]
    boxes, outliers = compute_box_plots(values, group_keys, "value")
    outlier_lists = outliers.groupBy(*group_keys).agg(
        F.expr("sort_array(collect_list(value)) AS outliers")
    )
    return star_join(boxes, [outlier_lists], group_keys).selectExpr(
        *group_keys,
        "n",
        "whisker_low",
        "p25",
        "p50",
        "p75",
        "whisker_high",
        "coalesce(outliers, array()) AS outliers",
    )


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top candidates by adjusted total, including ties, and flag those with an interview place."""
    export = read_table(spark, data_dir, "app_exports_video")
    reviews = tidy_reviews(export, [APPLICATION, VIDEO], fields=[])
    totals = add_application_and_video_totals(export.select(*CANDIDATE_KEY), reviews)
    totals = checkpoint_to_shared_dir(totals.select(*CANDIDATE_KEY, "score_adj"))
    return top_n_with_ties(totals, COHORT_KEY, "score_adj", SHORTLIST_SIZE).selectExpr(
        *CANDIDATE_KEY,
        "score_adj",
        "above + 1 AS score_rank",
        f"above < {INTERVIEW_PLACES} AS in_shortlist",
        "total AS cohort_size",
    )


def score_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles of raw scores, fits and candidate totals, per cohort and overall (null ``cohort_id``)."""
    export = read_table(spark, data_dir, "app_exports_video")
    reviews = tidy_reviews(export, [APPLICATION, VIDEO])
    totals = add_applicant_totals(
        export.select(*CANDIDATE_KEY).distinct(),
        reviews.selectExpr("*", "score AS score_adj"),
    )
    values = union_by_name(
        [
            reviews.selectExpr(
                "cohort_id", "stack(2, kind, score, 'fit', fit) AS (measure, value)"
            ),
            totals.selectExpr("cohort_id", "'total' AS measure", "score AS value"),
        ]
    ).filter("value IS NOT NULL")
    rollup_values = values.withColumn(
        "cohort_id", F.expr("explode(array(cohort_id, NULL))")
    )
    return score_quartiles(
        rollup_values, ["cohort_id", "measure"], "value", names=list(QUARTILES)
    )


def _with_total_quartiles(totals: DataFrame) -> DataFrame:
    return null_safe_join(
        totals,
        score_quartiles(totals, COHORT_KEY, "score", "total_").drop("n"),
        COHORT_KEY,
    )


def _read_export_with_exclusions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    export = read_table(spark, data_dir, "app_exports_video")
    return export, profiles.drop_excluded_candidates(
        export, read_table(spark, data_dir, "cohorts")
    )
