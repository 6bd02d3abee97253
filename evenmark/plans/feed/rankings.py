"""Rankings by adjusted application score, built from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.adjustment import (
    adjust_scores,
    apply_adjustments,
    compute_reviewer_adjustments,
)
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank, add_rank_counts, ranking_order
from evenmark.operators.reviews import (
    ENTRY_ORDER,
    IS_VALID_REVIEW,
    SLOT_KEY,
    filter_by_stage,
    get_latest_entries,
)
from evenmark.operators.summaries import summarise_candidates
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, INTERVIEW_PLACES
from evenmark.sources.arrivals import LoadBatch, monthly, iter_pending_loads
from evenmark.sources.stored import GroupedTable, open_slot_table
from evenmark.sources.tables import read_application_reviews, read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir


class SheetRefresh:
    """Incrementally maintain the stored ranked sheets from the feed.

    A new score can shift its reviewer's median and therefore the whole cohort's ranking, so the cohort is the
    smallest unit that can be recomputed. Cohorts without new entries are neither recomputed nor rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.slots = open_slot_table(spark, f"{output_dir}/application_slots")
        self.sheets = GroupedTable(
            spark, f"{output_dir}/refreshed_sheets", COHORT_KEY, bucket_by="cohort_id"
        )

    def load(self, batch: LoadBatch) -> None:
        """Upsert one monthly batch of application entries and recompute the affected cohorts."""
        self.slots.add(batch.number, get_latest_entries(batch.rows))
        affected_cohorts = self._latest_months(batch.rows)
        reviews = checkpoint_to_shared_dir(
            self.slots.read(touching=affected_cohorts.select(*COHORT_KEY)).filter(
                IS_VALID_REVIEW
            )
        )
        candidate_scores = summarise_candidates(
            adjust_scores(reviews, reviewer="reviewer_id")
        )
        sheets = add_rank(
            candidate_scores, ranking_order("score_adj_median"), sized_by=reviews
        ).selectExpr(
            *CANDIDATE_KEY, "sheet_rank", "reviews", "score_adj_median", "score_median"
        )
        self.sheets.replace(
            batch.number,
            affected_cohorts,
            null_safe_join(sheets, affected_cohorts, COHORT_KEY),
        )

    def _latest_months(self, entries: DataFrame) -> DataFrame:
        """Return each cohort in ``entries`` with its ``refreshed_month``, which backfilled entries never decrease."""
        max_month = F.expr("max(refreshed_month) AS refreshed_month")
        received_months = entries.selectExpr(
            *COHORT_KEY, "trunc(date(received_at), 'month') AS refreshed_month"
        )
        cohort_months = checkpoint_to_shared_dir(
            received_months.groupBy(*COHORT_KEY).agg(max_month)
        )
        if self.sheets.last_load is None:
            return cohort_months
        return checkpoint_to_shared_dir(
            cohort_months.union(self.sheets.groups(cohort_months.select(*COHORT_KEY)))
            .groupBy(*COHORT_KEY)
            .agg(max_month)
        )


def incremental_sheet_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored sheets in monthly batches, recomputing only the cohorts that have new entries.

    Maintains the :class:`SheetRefresh` tables. Subsequent runs load only entries not yet recorded in ``applied_entries``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    refresh = SheetRefresh(spark, output_dir)
    entries = filter_by_stage(read_table(spark, data_dir, "score_entries"))
    for batch in iter_pending_loads(
        entries,
        "entry_id",
        f"{output_dir}/applied_entries",
        monthly,
        refresh.sheets.last_load,
    ):
        refresh.load(batch)
    return refresh.sheets.read()


def cycle_wide_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidates within each cycle year by their median adjusted score across all programmes they applied to."""
    reviews = read_application_reviews(spark, data_dir)
    adjustments = compute_reviewer_adjustments(reviews, reviewer="reviewer_id")
    adjustments = null_safe_join(
        adjustments, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY
    )
    adjusted = apply_adjustments(
        reviews, adjustments, ["cohort_id", "reviewer_id"], ["cycle_year"]
    )
    pooled_scores = (
        adjusted.filter("cycle_year IS NOT NULL")
        .groupBy("cycle_year", "cas_id")
        .agg(
            F.expr("count(DISTINCT cohort_id) AS cohort_count"),
            F.expr("count(*) AS reviews"),
            F.expr("median(score_adj) AS pooled_score"),
        )
    )
    return add_rank_counts(
        checkpoint_to_shared_dir(pooled_scores), ["cycle_year"], "pooled_score"
    ).selectExpr(
        *pooled_scores.columns, "above + 1 AS year_rank", "below / total AS share_below"
    )


def ranking_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranking as of the review deadline with the final ranking from all entries.

    ``crossed_cut`` flags candidates who have an interview place in only one of the two rankings.
    """
    entries = filter_by_stage(read_table(spark, data_dir, "score_entries"))
    with_deadline = null_safe_join(
        entries, read_cohorts(spark, data_dir, "review_deadline"), COHORT_KEY, "inner"
    )
    entry_struct = (
        f"struct({', '.join(ENTRY_ORDER)}, entry_type, reviewer_id, score, fit)"
    )
    # Compute both snapshots of each slot in a single pass, then treat `moment` as an additional grouping key.
    slots = with_deadline.groupBy(*SLOT_KEY).agg(
        F.expr(
            f"max({entry_struct}) FILTER (WHERE received_at <= review_deadline) AS deadline"
        ),
        F.expr(f"max({entry_struct}) AS final"),
    )
    snapshots = slots.unpivot(
        list(CANDIDATE_KEY), ["deadline", "final"], "moment", "entry"
    )
    reviews = snapshots.select(*CANDIDATE_KEY, "moment", "entry.*").filter(
        IS_VALID_REVIEW
    )
    group_keys = ["cohort_id", "moment"]
    candidate_scores = summarise_candidates(
        adjust_scores(reviews, group_keys, "reviewer_id"), by=[*CANDIDATE_KEY, "moment"]
    )
    ranked = add_rank(
        candidate_scores,
        ranking_order("score_adj_median"),
        group_keys,
        sized_by=entries,
    )
    return ranked.groupBy(*CANDIDATE_KEY).agg(
        *(
            F.expr(
                f"max({column}) FILTER (WHERE moment = '{snapshot}') AS {snapshot}_{suffix}"
            )
            for snapshot in ("deadline", "final")
            for suffix, column in {
                "score": "score_adj_median",
                "rank": "sheet_rank",
            }.items()
        ),
        F.expr(f"count_if(sheet_rank <= {INTERVIEW_PLACES}) = 1 AS crossed_cut"),
    )
