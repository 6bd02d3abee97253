"""End-of-season job that consolidates the reviews and rankings of all cohorts across delivery modes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.layouts import PHASE_TWO
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.joins import anti_join, null_safe_join, with_group_aggregates
from evenmark.operators.profiles import filter_by_designation
from evenmark.operators.ranking import add_rank, ranking_order
from evenmark.operators.reshape import union_by_name, union_with_source_label
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, INTERVIEW_PLACES
from evenmark.session import run_concurrently
from evenmark.sources import csv_text, record_fields
from evenmark.sources.csv_text import IS_ACCEPTED
from evenmark.sources.stored import publish
from evenmark.sources.tables import (
    APPLICATION_EXPORTS,
    read_application_reviews,
    read_cohorts,
    read_table,
)
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir

# Maps each input table to its delivery mode.
DELIVERY_MODES = {
    **dict.fromkeys(APPLICATION_EXPORTS.values(), "table"),
    "export_files": "file",
    "score_entries": "feed",
}

_REVIEW_COLUMNS = (*CANDIDATE_KEY, "reviewer", "score", "fit")


def season_close(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank every cohort using the source for its delivery mode, and count each person's shortlists per year.

    Someone on several shortlists can accept only one place. Publishes ``season_reviews`` and ``season_rankings``,
    and reports omitted data in ``cohorts_without_reviews`` and ``unused_data``. Each run overwrites all four.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    cohorts = read_cohorts(spark, data_dir, "cycle_year", "delivery", "phase")
    readers = {
        "table": _read_table_reviews,
        "file": _read_file_reviews,
        "feed": _read_feed_reviews,
    }
    all_reviews = union_with_source_label(
        {name: reader(spark, data_dir) for name, reader in readers.items()}, "delivery"
    )
    matched_reviews = null_safe_join(
        all_reviews, cohorts, ["cohort_id", "delivery"], "inner"
    )
    matched_reviews = matched_reviews.filter(
        "delivery = 'feed' OR second_phase = (phase = 2)"
    )
    reviews = publish(
        matched_reviews.select(*_REVIEW_COLUMNS, "cycle_year", "delivery"),
        f"{output_dir}/season_reviews",
    )

    candidate_scores = (
        adjust_scores(reviews)
        .groupBy(*CANDIDATE_KEY, "cycle_year", "delivery")
        .agg(
            F.expr("count(*) AS reviews"),
            F.expr("median(score_adj) AS score_adj_median"),
        )
    )
    ranked = checkpoint_to_shared_dir(
        add_rank(candidate_scores, ranking_order("score_adj_median"), sized_by=reviews)
    )
    shortlist_count = F.expr(
        f"count_if(sheet_rank <= {INTERVIEW_PLACES}) AS shortlists"
    )
    tables = {
        "season_rankings": with_group_aggregates(
            ranked, ["cycle_year", "cas_id"], shortlist_count
        ),
        "cohorts_without_reviews": anti_join(cohorts, reviews.select(*COHORT_KEY)),
        "unused_data": _count_unused_rows(spark, data_dir, cohorts),
    }
    rankings, *_ = run_concurrently(
        spark,
        *(partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()),
    )
    return rankings


def _read_table_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    exports = [
        read_table(spark, data_dir, table) for table in APPLICATION_EXPORTS.values()
    ]
    reviews = union_by_name(
        [
            *map(tidy_reviews, exports),
            *(
                tidy_reviews(filter_by_designation(export), [PHASE_TWO])
                for export in exports
            ),
        ]
    )
    return reviews.selectExpr(
        *_REVIEW_COLUMNS, f"kind = '{PHASE_TWO.name}' AS second_phase"
    )


def _read_file_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    files = csv_text.with_headers(
        read_table(spark, data_dir, "export_files").filter("kind = 'application'")
    )
    records = csv_text.parse_records(
        record_fields.with_column_positions(csv_text.get_latest_files(files))
    ).filter(IS_ACCEPTED)
    is_designated = record_fields.applied_for_second_phase().alias("designated")
    reviews = records.select(
        *CANDIDATE_KEY, is_designated, F.inline(record_fields.extract_reviews())
    )
    return reviews.filter("designated OR NOT second_phase").select(
        *_REVIEW_COLUMNS, "second_phase"
    )


def _read_feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_application_reviews(spark, data_dir)
    return reviews.selectExpr(
        *CANDIDATE_KEY, "string(reviewer_id) AS reviewer", "score", "double(fit) AS fit"
    )


def _count_unused_rows(
    spark: SparkSession, data_dir: str, cohorts: DataFrame
) -> DataFrame:
    """Count the ``rows`` in each ``source`` table for cohorts that are unknown or use a different delivery mode."""
    counts = union_by_name(
        count_by(read_table(spark, data_dir, table), COHORT_KEY, "rows").withColumns(
            {"source": F.lit(table), "delivered_as": F.lit(delivery_mode)}
        )
        for table, delivery_mode in DELIVERY_MODES.items()
    )
    unused = null_safe_join(counts, cohorts, COHORT_KEY).filter(
        "NOT delivered_as <=> delivery"
    )
    return unused.selectExpr(
        *COHORT_KEY,
        "source",
        "rows",
        "nvl2(delivery, 'wrong_source', 'unknown_cohort') AS reason",
    )
