"""Validate, upsert and reshape score feed entries, which may be late-arriving or duplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.operators.joins import semi_join, null_safe_join
from evenmark.operators.ordered import NearestNonNull, RunningTotal, with_window_columns
from evenmark.operators.reshape import pivot_slot_columns
from evenmark.operators.reviews import (
    ENTRY_ORDER,
    SLOT_KEY,
    filter_by_stage,
    get_latest_entries,
)
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY, MAX_FIT, MAX_SCORES
from evenmark.session import run_concurrently
from evenmark.sources.arrivals import split_evenly, iter_pending_loads
from evenmark.sources.stored import publish, open_slot_table
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import checkpoint_to_shared_dir, resolve_output_dir

WIDE_SLOTS = (0, 1, 2)

# Quarantine reasons and their conditions, in reporting order. NaN compares greater than any maximum score.
ENTRY_ERROR_CONDITIONS = {
    "unknown_cohort": "known_cohort IS NULL",
    "unknown_stage": "top_score IS NULL",
    "unknown_type": "entry_type NOT IN ('assign', 'submit', 'retract')",
    "no_reviewer": "reviewer_id IS NULL",
    "no_score": "entry_type = 'submit' AND score IS NULL",
    "score_range": "entry_type = 'submit' AND top_score IS NOT NULL AND score NOT BETWEEN 0 AND top_score",
    "fit_range": f"fit NOT BETWEEN 0 AND {MAX_FIT}",
    "clock": "entered_at > received_at",
}


def entry_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid and invalid entries, and return each invalid entry with all its failure reasons.

    Publishes ``clean_entries``, ``quarantined_entries`` and ``entry_fault_counts``.
    """
    entries = read_table(spark, data_dir, "score_entries")
    known_cohorts = read_cohorts(spark, data_dir).selectExpr(
        "*", "true AS known_cohort"
    )
    max_score_cases = " ".join(
        f"WHEN '{stage}' THEN {max_score}" for stage, max_score in MAX_SCORES.items()
    )
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in ENTRY_ERROR_CONDITIONS.items()
    )
    validated = null_safe_join(
        entries.distinct(), known_cohorts, COHORT_KEY
    ).selectExpr("*", f"CASE stage {max_score_cases} END AS top_score")
    validated = checkpoint_to_shared_dir(
        validated.selectExpr(
            *entries.columns, f"concat_ws(',', {reason_exprs}) AS reasons"
        )
    )

    invalid_entries = validated.filter("reasons != ''")
    reason_counts = count_by(
        invalid_entries.selectExpr("explode(split(reasons, ',')) AS reason"),
        ["reason"],
        "entries",
    )
    output_dir = resolve_output_dir(spark, out_dir)
    quarantined, *_ = run_concurrently(
        spark,
        lambda: publish(invalid_entries, f"{output_dir}/quarantined_entries"),
        lambda: publish(
            validated.filter("reasons = ''").drop("reasons"),
            f"{output_dir}/clean_entries",
        ),
        lambda: publish(reason_counts, f"{output_dir}/entry_fault_counts"),
    )
    return quarantined.select("entry_id", "cohort_id", "reasons")


def entry_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, loads: int = 3
) -> DataFrame:
    """Upsert the feed into the ``current_scores`` table and return its non-retracted slots.

    Entries are loaded in arrival order. Subsequent runs load only entries not yet recorded in ``merged_entries``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    slot_table = open_slot_table(spark, f"{output_dir}/current_scores")
    entries = read_table(spark, data_dir, "score_entries")
    for batch in iter_pending_loads(
        entries,
        "entry_id",
        f"{output_dir}/merged_entries",
        split_evenly(loads),
        slot_table.last_load,
    ):
        slot_table.add(batch.number, get_latest_entries(batch.rows))
    return slot_table.read().filter("entry_type != 'retract'")


def entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every submitted score version with its validity interval and the entry type that ended it (SCD Type 2)."""
    feed = read_table(spark, data_dir, "score_entries")
    entries = feed.selectExpr(
        "entry_id", *SLOT_KEY, "entry_type", "reviewer_id", "score", "entered_at"
    ).distinct()
    window_columns = {
        "version_no": RunningTotal("int(entry_type = 'submit')"),
        "earlier": NearestNonNull("IF(entry_type = 'submit', struct(score), NULL)"),
        "later": NearestNonNull("struct(entered_at, entry_type)", after=True),
    }
    return (
        with_window_columns(
            entries, SLOT_KEY, ENTRY_ORDER, window_columns, sized_by=feed
        )
        .filter("entry_type = 'submit'")
        .selectExpr(
            "entry_id",
            *SLOT_KEY,
            "int(version_no) AS version_no",
            "reviewer_id",
            "score",
            "score - earlier.score AS score_change",
            "entered_at AS valid_from",
            "later.entered_at AS valid_to",
            "later.entry_type AS ended_by",
        )
    )


def entries_to_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot application scores to wide format, with one row per candidate and three slots.

    A slot with submissions from multiple reviewers is left null and counted as a conflict, and its entries
    are published as ``conflicting_entries``. ``extra_slots`` counts slots outside ``WIDE_SLOTS``.
    """
    submissions = filter_by_stage(read_table(spark, data_dir, "score_entries")).filter(
        "entry_type = 'submit'"
    )
    slots = submissions.groupBy(*SLOT_KEY).agg(
        F.expr(
            f"max(struct({', '.join(ENTRY_ORDER)}, reviewer_id AS reviewer, score, fit)) AS latest"
        ),
        F.expr("coalesce(min(reviewer_id) < max(reviewer_id), false) AS conflict"),
    )
    conflicting_entries = semi_join(
        submissions, slots.filter("conflict").select(*SLOT_KEY)
    ).distinct()
    publish(
        conflicting_entries, f"{resolve_output_dir(spark, out_dir)}/conflicting_entries"
    )

    fields = {field: f"latest.{field}" for field in ("reviewer", "score", "fit")}
    return slots.groupBy(*CANDIDATE_KEY).agg(
        *(
            column
            for slot in WIDE_SLOTS
            for column in pivot_slot_columns(fields, [slot], among="NOT conflict")
        ),
        F.expr(f"count_if(conflict AND slot IN {WIDE_SLOTS}) AS conflicts"),
        F.expr(f"count_if(slot NOT IN {WIDE_SLOTS}) AS extra_slots"),
    )
