"""Allocate each cohort's places by sheet rank, assigning each person to at most one cohort.

Implements deferred acceptance, with all cohorts proposing in parallel. In each iteration a cohort offers its free
places to its top-ranked remaining candidates. A person holding an offer is removed from every less preferred list, and
the offer becomes final once they are on no more preferred list. Both sides' preferences follow the rank, so the stable
matching is unique. Each iteration resolves the best remaining rank, which guarantees termination. Similar sheets
converge slowly, so once the remaining rows fit in a single task they are allocated sequentially in rank order.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import top_n_per_group
from evenmark.operators.reshape import union_by_name
from evenmark.operators.skew import get_max_group_rows
from evenmark.policy import COHORT_KEY
from evenmark.workspace import release_tables, tabled

# A person's preference order: best rank first, with ties broken by the lower cohort ID.
_PREFERENCE = "struct(sheet_rank, cohort_id)"

# Number of iterations after which partial results are compacted into one table and the remaining row count is checked.
_GATHERED_PASSES = 12


def stable_allocation(
    sheets: DataFrame, person: Sequence[str], places: int
) -> DataFrame:
    """Return each allocated person's ``cohort_id``, given rows of ``person``, ``cohort_id`` and ``sheet_rank``.

    The matching is stable: nobody prefers a cohort that has a free place or has admitted a lower-ranked person. Ranks
    must be unique within a cohort. Allocated people and full cohorts are removed, so each iteration has fewer rows.
    """
    lists = tabled(
        sheets.selectExpr(*person, "cohort_id", "sheet_rank", f"{places:d}L AS free")
    )
    allocations = [lists.select(*person, "cohort_id").limit(0)]
    while not lists.isEmpty():
        offers = tabled(_best_offers(lists, person, places))
        allocations.append(offers.filter("final").select(*person, "offer.cohort_id"))
        filled_counts = (
            allocations[-1].groupBy(*COHORT_KEY).agg(F.expr("count(*) AS taken"))
        )
        pending = null_safe_join(lists, offers, person).filter(
            f"offer IS NULL OR NOT final AND {_PREFERENCE} <= offer"
        )
        remaining = null_safe_join(pending, filled_counts, COHORT_KEY).withColumn(
            "free", F.expr("free - coalesce(taken, 0)")
        )
        previous_lists = lists
        lists = tabled(remaining.filter("free > 0").select(lists.columns))
        release_tables(previous_lists)
        if len(allocations) >= _GATHERED_PASSES:
            allocations = [tabled(union_by_name(allocations))]
            if lists.count() <= get_max_group_rows(sheets.sparkSession):
                allocations.append(_allocate_sequentially(lists, person))
                break
    return tabled(union_by_name(allocations))


def _best_offers(lists: DataFrame, person: Sequence[str], places: int) -> DataFrame:
    """Return the preferred ``offer`` of each person who has one, and whether it is ``final``."""
    offers = top_n_per_group(lists, COHORT_KEY, ["sheet_rank"], places).filter(
        "place <= free"
    )
    best_offers = (
        union_by_name([lists, offers])
        .groupBy(*person)
        .agg(
            F.expr(f"min({_PREFERENCE}) FILTER (WHERE place IS NOT NULL) AS offer"),
            F.expr(f"min({_PREFERENCE}) AS wish"),
        )
    )
    return best_offers.filter("offer IS NOT NULL").selectExpr(
        *person, "offer", "offer = wish AS final"
    )


def _allocate_sequentially(lists: DataFrame, person: Sequence[str]) -> DataFrame:
    def allocate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        capacity, allocated = {}, set()
        for batch in batches:
            mask = []
            for row in batch.to_pylist():
                person_key = tuple(row[name] for name in person)
                cohort_id = row["cohort_id"]
                mask.append(
                    capacity.setdefault(cohort_id, row["free"]) > 0
                    and person_key not in allocated
                )
                if mask[-1]:
                    capacity[cohort_id] -= 1
                    allocated.add(person_key)
            yield batch.filter(mask)

    sorted_df = lists.repartition(1).sortWithinPartitions(F.expr(_PREFERENCE))
    return sorted_df.mapInArrow(allocate_batches, lists.schema).select(
        *person, "cohort_id"
    )
