"""Tests for place allocation against a sequential implementation of deferred acceptance."""

import random
from collections import defaultdict
from unittest.mock import patch

from evenmark.jobs import JOBS
from evenmark.operators import allocation
from evenmark.operators.allocation import stable_allocation
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    make_entry,
    make_df,
    simulate_executor_loss,
    collect_sorted,
    write_table,
)

SHEET_SCHEMA = "cas_id long, cohort_id long, sheet_rank long"


def reference_allocation(sheets: list[tuple], places: int) -> list[tuple]:
    preferences = defaultdict(list)
    accepted = defaultdict(list)
    for candidate, cohort, rank in sorted(sheets, key=lambda row: (row[2], row[1])):
        preferences[candidate].append((rank, cohort))
    unmatched = list(preferences)
    while unmatched:
        if preferences[candidate := unmatched.pop()]:
            rank, cohort = preferences[candidate].pop(0)
            accepted[cohort] = sorted([*accepted[cohort], (rank, candidate)])
            if len(accepted[cohort]) > places:
                unmatched.append(accepted[cohort].pop()[1])
    return sorted(
        (candidate, cohort)
        for cohort, members in accepted.items()
        for _, candidate in members
    )


def test_overlapping_sheets_match_reference_allocation(crowded, monkeypatch):
    monkeypatch.setattr(allocation, "_GATHERED_PASSES", 3)
    rng, sheets = random.Random(3), []
    for cohort, size in enumerate([150, 1, *rng.choices(range(2, 40), k=25)]):
        ranked = sorted(
            {0, *rng.sample(range(150), size)},
            key=lambda candidate: candidate + rng.gauss(0, 20),
        )
        sheets += [
            (candidate, cohort, rank) for rank, candidate in enumerate(ranked, start=1)
        ]
    allocation_df = stable_allocation(
        make_df(crowded, sheets, SHEET_SCHEMA), ["cas_id"], 4
    )
    simulate_executor_loss(crowded)
    assert collect_sorted(allocation_df) == reference_allocation(sheets, 4)


def test_many_identical_sheets_converge_in_two_passes(spark, monkeypatch):
    monkeypatch.setattr(allocation, "_GATHERED_PASSES", 3)
    sheets = [
        (candidate, cohort, candidate)
        for cohort in range(100)
        for candidate in range(250)
    ]
    with patch.object(
        allocation, "_best_offers", wraps=allocation._best_offers
    ) as best_offers_spy:
        allocation_df = stable_allocation(
            make_df(spark, sheets, SHEET_SCHEMA), ["cas_id"], 2
        )
    assert (
        collect_sorted(allocation_df) == reference_allocation(sheets, 2)
        and best_offers_spy.call_count == 2
    )


def test_reassigns_declined_places_and_allocates_each_year_independently(
    spark, tmp_path
):
    sheets = {1: [1, 2, 3], 2: [1, 3, 2, 4, 5, 6], 3: [1], 99: [4]}
    scores = [
        (cohort_id, cas_id, 40.0 - rank)
        for cohort_id, cas_ids in sheets.items()
        for rank, cas_id in enumerate(cas_ids)
    ]
    entries = [
        make_entry(n, cohort_id=cohort_id, cas_id=cas_id, score=score)
        for n, (cohort_id, cas_id, score) in enumerate(scores)
    ]
    cohorts = {
        1: (2025, "feed"),
        2: (2025, "feed"),
        3: (2026, "feed"),
        4: (2026, "feed"),
        5: (2026, "file"),
    }
    rows = [
        {"cohort_id": n, "cycle_year": year, "delivery": delivery}
        for n, (year, delivery) in cohorts.items()
    ]
    write_table(tmp_path, "cohorts", rows)
    data_dir = write_table(tmp_path, "score_entries", entries)

    assert collect_sorted(
        JOBS["place_allocation"](spark, data_dir, data_dir, places=2).drop("cycle_year")
    ) == [
        (1, 1, 1, True, 1, None),
        (1, 2, 2, True, 1, None),
        (1, 3, 3, False, 2, None),
        (2, 1, 1, False, 1, None),
        (2, 2, 3, False, 1, None),
        (2, 3, 2, True, 2, None),
        (2, 4, 4, True, 2, None),
        (2, 5, 5, False, None, 1),
        (2, 6, 6, False, None, 2),
        (3, 1, 1, True, 3, None),
    ]
    unfilled_df = read_stored_table(spark, f"{data_dir}/unfilled_places")
    assert collect_sorted(unfilled_df, "cohort_id", "filled", "unfilled") == [
        (3, 1, 1),
        (4, 0, 2),
    ]
