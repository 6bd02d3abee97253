"""Aggregate reviews to one row per candidate, and values to distributions and counts."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.aggregates import (
    count_low_fits,
    collect_ordered,
    medians_by_level,
    quartiles,
    null_if_any_missing,
)
from evenmark.functions.rowwise import (
    array_count,
    array_count_low,
    array_median,
    array_sum,
    row_sum,
)
from evenmark.layouts import Slot
from evenmark.operators.joins import star_join
from evenmark.operators.reshape import slot_values_array
from evenmark.operators.skew import task_count
from evenmark.policy import CANDIDATE_KEY, PANELS, WEIGHTED_STATION_PATTERN


def repartition_by_candidate(reviews: DataFrame) -> DataFrame:
    """Repartition reviews by candidate before an aggregation with many medians.

    Use only for wide exports, whose schema limits a candidate to a few reviews. The reviewer join scatters these
    across partitions, so partial aggregation before the shuffle would merge nothing and only inflate every row.
    """
    return reviews.repartition(task_count(reviews), *CANDIDATE_KEY)


def summarise_candidates(
    adjusted_reviews: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = CANDIDATE_KEY,
    skip_missing: bool = True,
) -> DataFrame:
    """Return each candidate's ``reviews`` count, median adjusted score, raw score and fit, and ``low_fit`` count.

    If ``skip_missing`` is false, both fit columns are null when any review lacks a fit.
    """
    fit_aggs = {"fit_median": F.median("fit"), "low_fit": count_low_fits()}
    return adjusted_reviews.groupBy(*by).agg(
        F.expr("count(*) AS reviews"),
        F.expr("median(score_adj) AS score_adj_median"),
        F.expr("median(score) AS score_median"),
        *(
            (agg if skip_missing else null_if_any_missing(agg, "fit")).alias(name)
            for name, agg in fit_aggs.items()
        ),
        *extra_aggs,
    )


def recommendation_counts() -> list[Column]:
    """Return aggregates that count the votes for and against an on-site interview, and for a video call first."""
    vote_cols = {
        "onsite_yes": "vote_yes",
        "onsite_no": "vote_no",
        "video_first": "vote_video",
    }
    return [
        F.expr(f"count_if({vote_col}) AS {name}")
        for name, vote_col in vote_cols.items()
    ]


def remark_aggregates(separator: str) -> list[Column]:
    """Return the aggregates ``remarks`` (all fits concatenated, video first) and ``low_remarks`` (the low-fit count).

    Both are null if any review lacks a fit, so that an incomplete record is not mistaken for a clean one.
    """
    ordered_fits = collect_ordered(
        F.expr("string(int(fit))"), [F.expr("kind != 'video'"), "slot"]
    )
    return [
        null_if_any_missing(F.array_join(ordered_fits, separator), "fit").alias(
            "remarks"
        ),
        null_if_any_missing(count_low_fits(), "fit").alias("low_remarks"),
    ]


def add_applicant_totals(
    profiles: DataFrame, adjusted_reviews: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add raw and adjusted application and video medians, and their sums ``score`` and ``score_adj``.

    A missing median counts as 0, so a candidate with no scores has totals of 0.
    """
    medians = adjusted_reviews.groupBy(*CANDIDATE_KEY).agg(
        *medians_by_level(
            "score", "kind", {"app_median": "application", "vid_median": "video"}
        ),
        *medians_by_level(
            "score_adj",
            "kind",
            {"app_adj_median": "application", "vid_adj_median": "video"},
        ),
        *extra_aggs,
    )
    return star_join(profiles, [medians], CANDIDATE_KEY).withColumns(
        {
            "score": row_sum(["app_median", "vid_median"]),
            "score_adj": row_sum(["app_adj_median", "vid_adj_median"]),
        }
    )


def add_panel_totals(
    profiles: DataFrame, adjusted_reviews: DataFrame, panels: Sequence[str] = PANELS
) -> DataFrame:
    """Add each panel's adjusted median, their ``total``, the adjusted ``app_score`` and the panel fits.

    ``fit`` is the median fit, or null if any panel review lacks one; ``fit_values`` lists the non-null fits.
    """
    is_panel_review = F.expr("kind != 'application'")
    panel_fit = F.when(is_panel_review, F.col("fit"))
    levels = {**{panel: panel for panel in panels}, "app_score": "application"}
    medians = adjusted_reviews.groupBy(*CANDIDATE_KEY).agg(
        *medians_by_level("score_adj", "kind", levels),
        null_if_any_missing(F.median(panel_fit), "fit", among=is_panel_review).alias(
            "fit"
        ),
        F.sort_array(F.collect_list(panel_fit)).alias("fit_values"),
    )
    return star_join(profiles, [medians], CANDIDATE_KEY).withColumns(
        {
            "total": row_sum(panels, empty=None),
            "fit_values": F.expr("coalesce(fit_values, array())"),
        }
    )


def raw_median(slots: Sequence[Slot]) -> Column:
    """Return the median of the unadjusted scores in the given slots, computed directly from the wide row."""
    return array_median(slot_values_array(slots, "score", cells.number))


def raw_panel_medians(
    slots: Sequence[Slot], panels: Sequence[str] = PANELS
) -> list[Column]:
    """Return one :func:`raw_median` column per panel; null for a panel that is missing from the export."""
    return [
        raw_median([slot for slot in slots if slot.kind == panel]).alias(panel)
        for panel in panels
    ]


def weighted_station_scores(
    slots: Sequence[Slot], weight: Column, pattern: str = WEIGHTED_STATION_PATTERN
) -> Column:
    """Return all station scores of a wide row as an array, applying ``weight`` to stations that match ``pattern``."""
    weighted_slots = [slot for slot in slots if re.search(pattern, slot.kind)]
    unweighted_slots = [slot for slot in slots if slot not in weighted_slots]
    return F.concat(
        slot_values_array(unweighted_slots, "score", cells.number),
        slot_values_array(
            weighted_slots, "score", lambda cell: cells.number(cell) * weight
        ),
    )


def interview_summary(scores_col: str) -> list[Column]:
    """Return the median, sum and count of an array of interview scores; all null if it has no scores."""
    return [
        array_median(scores_col).alias("interview_median"),
        array_sum(scores_col).alias("interview_total"),
        F.nullifzero(array_count(scores_col)).alias("num_interview_scores"),
    ]


def fit_summary(fits_col: str, rated: Column) -> list[Column]:
    """Return the median and low-fit count of an array of fits. The count is null unless ``rated`` is true."""
    return [
        array_median(fits_col).alias("fit_median"),
        F.when(rated, array_count_low(fits_col)).alias("num_low_fit"),
    ]


def quartile_aggregates(value_col: str, *, accuracy: int | None = None) -> list[Column]:
    """Return the aggregates ``n``, ``p25``, ``p50`` and ``p75`` over the non-null values."""
    return [
        F.count(value_col).alias("n"),
        *quartiles(value_col, names=("p25", "p50", "p75"), accuracy=accuracy),
    ]


def summarise_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, prefix: str = "box_"
) -> DataFrame:
    """Compute box plot statistics for each group: ``n``, minimum, quartiles and maximum."""
    return df.groupBy(*by).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias(f"{prefix}min"),
        *quartiles(value_col, prefix),
        F.max(value_col).alias(f"{prefix}max"),
    )


def count_by(df: DataFrame, by: Sequence[str], output_col: str = "people") -> DataFrame:
    """Count the rows in each group. Null keys form their own group."""
    return df.groupBy(*by).agg(F.expr(f"count(*) AS {output_col}"))
