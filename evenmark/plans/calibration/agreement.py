"""Inter-rater agreement, and correlation between application and interview scores."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.functions.aggregates import correlation
from evenmark.layouts import APPLICATION, ON_SITE
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.operators.ranking import compute_rank_counts
from evenmark.operators.reviews import get_current_reviews, tidy_reviews
from evenmark.operators.selection import score_quartiles
from evenmark.operators.skew import get_max_group_rows, split_skewed_groups, task_count
from evenmark.operators.summaries import count_by, raw_median, raw_panel_medians
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, PANELS, STAGE_KEY
from evenmark.sources.tables import read_table
from evenmark.workspace import tabled

_PANEL_KEY = (*COHORT_KEY, "panel")


def reviewer_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement for each pair of reviewers over the candidates both scored in a stage.

    The self-join is per candidate, never across a whole cohort. To limit skew, the reviewers of a candidate with very
    many are hashed into blocks, and each task joins one pair of blocks.
    """
    reviews = get_current_reviews(read_table(spark, data_dir, "score_entries")).filter(
        "reviewer_id IS NOT NULL"
    )
    candidate_stage_key = [*CANDIDATE_KEY, "stage"]
    mean_scores = reviews.groupBy(*candidate_stage_key, "reviewer_id").agg(
        F.expr("struct(reviewer_id, avg(score) AS mark) AS given")
    )
    num_blocks = F.ceil(F.count("*") / math.isqrt(get_max_group_rows(spark))).alias(
        "blocks"
    )
    bucketed = with_group_aggregates(
        tabled(mean_scores), candidate_stage_key, num_blocks
    ).selectExpr("*", "pmod(xxhash64(reviewer_id), blocks) AS block")

    join_key = [*candidate_stage_key, "low", "high"]
    left = bucketed.selectExpr(
        *candidate_stage_key,
        "given AS one",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
    )
    right = bucketed.selectExpr(
        *candidate_stage_key,
        "given AS other",
        "block AS high",
        "explode(sequence(0, block)) AS low",
    )
    # The self-join multiplies rows, so fix the partition count to keep parallelism even when the input is small.
    joined = left.repartition(task_count(mean_scores), *join_key).join(
        right.repartition(task_count(mean_scores), *join_key), join_key
    )
    ordered_pairs = joined.filter(
        "low < high OR one.reviewer_id < other.reviewer_id"
    ).selectExpr(*STAGE_KEY, "least(one, other) AS a", "greatest(one, other) AS b")
    pairs = ordered_pairs.select(*STAGE_KEY, "a.*", "b.*").toDF(
        *STAGE_KEY, "reviewer_a", "mark_a", "reviewer_b", "mark_b"
    )
    return pairs.groupBy(*STAGE_KEY, "reviewer_a", "reviewer_b").agg(
        F.expr("count(*) AS shared"),
        F.expr("avg(mark_a - mark_b) AS mean_diff"),
        F.expr("avg(abs(mark_a - mark_b)) AS mean_abs_diff"),
        correlation("mark_a", "mark_b").alias("correlation"),
    )


def panel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Krippendorff's interval alpha per cohort and stage, before and after reviewer adjustment.

    An alpha of 1 means perfect agreement among a candidate's reviewers, and 0 means no better than chance.
    Candidates with a single review carry no information about agreement and are excluded.
    """
    reviews = get_current_reviews(read_table(spark, data_dir, "score_entries"))
    adjusted = adjust_scores(reviews, STAGE_KEY, "reviewer_id", keep=["overall_median"])
    # Centre on the median to avoid precision loss in the sums of squares.
    scores = adjusted.selectExpr(
        *CANDIDATE_KEY,
        "stage",
        "score - overall_median AS raw",
        "score_adj - overall_median AS adjusted",
    )
    moments_template = "struct(sum({0}) AS total, sum({0} * {0}) AS squares, min({0}) AS least, max({0}) AS most) AS {0}"
    candidates = scores.groupBy(*CANDIDATE_KEY, "stage").agg(
        F.expr("count(*) AS n"),
        F.expr(moments_template.format("raw")),
        F.expr(moments_template.format("adjusted")),
    )
    return (
        candidates.filter("n >= 2")
        .groupBy(*STAGE_KEY)
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("sum(n) AS reviews"),
            _krippendorff_alpha("raw"),
            _krippendorff_alpha("adjusted"),
        )
    )


def _krippendorff_alpha(moments_col: str) -> Column:
    within_variance = f"sum((n * {moments_col}.squares - pow({moments_col}.total, 2)) / (n - 1)) / sum(n)"
    total_variance = f"(sum({moments_col}.squares) - pow(sum({moments_col}.total), 2) / sum(n)) / (sum(n) - 1)"
    has_variance = f"min({moments_col}.least) < max({moments_col}.most)"
    return F.expr(
        f"IF({has_variance}, 1 - try_divide({within_variance}, {total_variance}), NULL) AS alpha_{moments_col}"
    )


def discordant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidates who need another review because their reviewers disagree.

    A candidate is flagged if the range of their adjusted scores exceeds the cohort's interquartile range, or if one
    reviewer voted for an interview and another against.
    """
    reviews = tidy_reviews(
        read_table(spark, data_dir, "app_exports_votes"), fields=["vote_yes", "vote_no"]
    )
    has_split_vote = "count_if(vote_yes) > 0 AND count_if(vote_no) > 0 AND count_if(vote_yes OR vote_no) > 1"
    candidates = (
        adjust_scores(reviews)
        .groupBy(*CANDIDATE_KEY)
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("max(score_adj) - min(score_adj) AS score_spread"),
            F.expr(f"{has_split_vote} AS split_vote"),
        )
    )
    cohort_iqrs = score_quartiles(reviews, COHORT_KEY, "score").selectExpr(
        *COHORT_KEY, "p75 - p25 AS cohort_iqr"
    )
    flagged = null_safe_join(candidates, cohort_iqrs, COHORT_KEY).selectExpr(
        "* EXCEPT (split_vote)",
        "score_spread > cohort_iqr AS wide_spread",
        "split_vote",
    )
    return flagged.filter("wide_spread OR split_vote")


def application_interview_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between the application score and each panel's score."""
    export = read_table(spark, data_dir, "panel_exports")
    medians = export.select(
        *CANDIDATE_KEY,
        raw_median(APPLICATION.slots(export.columns)).alias("x"),
        *raw_panel_medians(ON_SITE.slots(export.columns)),
    ).distinct()
    panel_structs = ", ".join(
        f"struct('{panel}' AS panel, x, {panel} AS y)" for panel in PANELS
    )
    pairs = medians.selectExpr("cohort_id", f"inline(array({panel_structs}))").filter(
        "x IS NOT NULL AND y IS NOT NULL"
    )

    # Reduce each panel to counts per (x, y) pair, which stay small unless scores are not on a discrete scale.
    counts, skewed_counts = split_skewed_groups(
        count_by(pairs, [*_PANEL_KEY, "x", "y"], "n"), _PANEL_KEY
    )
    centred = _centre_in_window(counts)
    if skewed_counts is not None:
        centred = centred.unionByName(_centre_by_joins(skewed_counts))
    return centred.groupBy(*_PANEL_KEY).agg(
        F.expr("sum(n) AS candidates"),
        _weighted_correlation("x_value", "y_value").alias("pearson"),
        _weighted_correlation("x_rank", "y_rank").alias("spearman"),
    )


def _centre_in_window(counts: DataFrame) -> DataFrame:
    """Add the values and ranks of ``x`` and ``y``, mean-centred within each panel."""
    panel_window = Window.partitionBy(*_PANEL_KEY)
    centred_columns = {}
    for column in "xy":
        cumulative_asc, cumulative_desc = (
            F.sum("n").over(panel_window.orderBy(order))
            for order in (F.asc(column), F.desc(column))
        )
        mean = F.expr(f"sum(n * {column})").over(panel_window) / F.sum("n").over(
            panel_window
        )
        centred_columns |= {
            f"{column}_value": F.col(column) - mean,
            f"{column}_rank": (cumulative_asc - cumulative_desc) / 2,
        }
    return counts.withColumns(centred_columns)


def _centre_by_joins(counts: DataFrame) -> DataFrame:
    """Like :func:`_centre_in_window`, but uses joins to avoid shuffling a whole panel into one task."""
    centred = counts
    for column in "xy":
        mean = F.expr(f"sum(tied * {column}) / sum(tied) AS mean")
        deviations = with_group_aggregates(
            compute_rank_counts(counts, _PANEL_KEY, column, "n"), _PANEL_KEY, mean
        ).selectExpr(
            *_PANEL_KEY,
            column,
            f"{column} - mean AS {column}_value",
            f"(below - above) / 2 AS {column}_rank",
        )
        centred = null_safe_join(centred, tabled(deviations), [*_PANEL_KEY, column])
    return centred


def _weighted_correlation(dx: str, dy: str) -> Column:
    is_defined = "sum(n) >= 3 AND min(x) < max(x) AND min(y) < max(y)"
    sum_squares_product = f"sum(n * {dx} * {dx}) * sum(n * {dy} * {dy})"
    return F.expr(
        f"IF({is_defined}, try_divide(sum(n * {dx} * {dy}), sqrt({sum_squares_product})), NULL)"
    )
