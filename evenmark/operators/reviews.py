"""Build typed, long-format review records from wide exports and the portal's change feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from evenmark.functions import cells, literal
from evenmark.layouts import (
    APPLICATION,
    LETTERS,
    ON_SITE,
    VOTE_FIELDS,
    ColumnBlock,
    Slot,
    find_slots,
)
from evenmark.operators.dedupe import get_latest_records, filter_non_null_keys
from evenmark.operators.reshape import unpivot_slots
from evenmark.policy import CANDIDATE_KEY, PANELS, MAX_SCORES

# In the change feed, a slot is one reviewer's position within a stage. Its entries are applied in event-time order.
SLOT_KEY = (*CANDIDATE_KEY, "stage", "slot")
ENTRY_ORDER = ("entered_at", "entry_id")
SLOT_STATE_COLUMNS = (
    *SLOT_KEY,
    "entry_id",
    "entry_type",
    "reviewer_id",
    "score",
    "fit",
    "entered_at",
)
IS_VALID_REVIEW = (
    f"entry_type = 'submit' AND score BETWEEN 0 AND {max(MAX_SCORES.values())}"
)

# Parsers for slot fields. Any other field is parsed as text.
FIELD_PARSERS = {
    "score": cells.number,
    "fit": cells.first_digit,
    **dict.fromkeys(VOTE_FIELDS, cells.vote),
}


def tidy_reviews(
    export: DataFrame,
    blocks: Sequence[ColumnBlock] = (APPLICATION,),
    fields: Sequence[str] = ("fit",),
) -> DataFrame:
    """Return one row per slot with a numeric score: ``kind``, ``slot``, ``reviewer``, ``score`` and the ``fields``.

    ``fit`` is parsed from the first digit of the remark, and votes are parsed as booleans.
    """
    slots = find_slots(export.columns, *blocks)
    return _parse_slots(
        export, slots, ["reviewer", "score", *fields], "score IS NOT NULL"
    )


def tidy_panel_reviews(
    export: DataFrame,
    panels: Sequence[str] = PANELS,
    fields: Sequence[str] = ("fit",),
    *,
    with_application: bool = False,
) -> DataFrame:
    """Like :func:`tidy_reviews` for on-site panels, where scores without an interviewer are dropped.

    ``kind`` is the panel. Set ``with_application`` to read application reviews in the same pass, as kind ``application``.
    """
    slots = [slot for slot in ON_SITE.slots(export.columns) if slot.kind in panels]
    if with_application:
        slots += APPLICATION.slots(export.columns)
    condition = "score IS NOT NULL AND (reviewer IS NOT NULL OR kind = 'application')"
    return _parse_slots(
        export, slots, ["reviewer", "score", *fields], condition, fit=cells.panel_digit
    )


def tidy_station_cells(export: DataFrame) -> DataFrame:
    """Return one row per non-empty station cell: ``station``, ``slot``, ``metric``, ``raw_text`` and numeric ``parsed``."""
    slots_df = unpivot_slots(
        export, ON_SITE.slots(export.columns), ["score", "remark"], CANDIDATE_KEY
    )
    slots_df = slots_df.withColumns(
        {"score": cells.text("score"), "remark": cells.text("remark")}
    )
    non_empty_df = slots_df.filter("score IS NOT NULL OR remark IS NOT NULL").distinct()
    parsed_df = non_empty_df.withColumns(
        {
            "number": cells.number("score"),
            "fit": cells.parse_fit_score("remark", cells.STATION_LABEL_PATTERN),
        }
    )
    metrics_expr = "stack(2, 'score', score, number, 'fit', remark, fit) AS (metric, raw_text, parsed)"
    return parsed_df.selectExpr(
        *CANDIDATE_KEY, "kind AS station", "slot", metrics_expr
    ).filter("raw_text IS NOT NULL")


def tidy_letters(export: DataFrame) -> DataFrame:
    """Return one row per rated reference letter: ``slot``, ``rating`` and ``comments``."""
    letters = _parse_slots(
        export,
        LETTERS.slots(export.columns),
        ["rating", "comments"],
        "rating IS NOT NULL",
    )
    return letters.drop("kind")


def _parse_slots(
    export: DataFrame,
    slots: Sequence[Slot],
    fields: Sequence[str],
    condition: str,
    **parsers: Callable[[str], Column],
) -> DataFrame:
    """Unpivot, parse and filter slots. Deduplicate last, so cells are parsed once and only typed values are shuffled."""
    parsers = FIELD_PARSERS | parsers
    source_fields = ["remark" if field == "fit" else field for field in fields]
    raw_df = unpivot_slots(
        filter_non_null_keys(export, CANDIDATE_KEY), slots, source_fields, CANDIDATE_KEY
    ).withColumnRenamed("remark", "fit")
    return (
        raw_df.withColumns(
            {field: parsers.get(field, cells.text)(field) for field in fields}
        )
        .filter(condition)
        .distinct()
    )


def filter_by_stage(entries: DataFrame, stage: str = "application") -> DataFrame:
    """Return the change feed entries for the given stage."""
    return entries.filter(f"stage = {literal(stage)}")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each slot. Duplicate and out-of-order deliveries do not affect the result."""
    # The aggregation sorts by these keys, which is fastest with the most selective one first.
    keys = ("cas_id", "cohort_id", "stage", "slot")
    return get_latest_records(
        filter_non_null_keys(entries, keys).selectExpr(*SLOT_STATE_COLUMNS),
        keys,
        ENTRY_ORDER,
    )


def get_current_reviews(entries: DataFrame) -> DataFrame:
    """Return the slots whose latest entry is a submission with a score in the valid range."""
    return get_latest_entries(entries).filter(IS_VALID_REVIEW).drop("entry_type")
