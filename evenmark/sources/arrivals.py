"""Split a growing table into numbered loads so that an incremental job processes each row exactly once.

Arrival time is not a reliable watermark: rows may share a timestamp, or arrive late with an earlier one. Instead, a
ledger records each id's load number before that load is processed. Later runs detect new rows with an anti join
against the ledger, and replay any unfinished load with the same number and the same rows.
"""

from collections.abc import Callable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.joins import anti_join, null_safe_join
from evenmark.sources.stored import StoredTable
from evenmark.workspace import release_tables, tabled

# Takes the new rows and returns the inclusive ``received_at`` upper bound of each load.
BatchSplitter = Callable[[DataFrame], list[datetime]]


class LoadBatch(NamedTuple):
    """The number and rows of one incremental load."""

    number: int
    rows: DataFrame


def monthly(rows: DataFrame) -> list[datetime]:
    """Return the boundaries that split ``rows`` into one load per calendar month."""
    by_month = rows.groupBy(F.expr("trunc(date(received_at), 'month')"))
    return [
        month.until
        for month in by_month.agg(F.expr("max(received_at) AS until")).collect()
    ]


def split_evenly(num_loads: int) -> BatchSplitter:
    """Return a splitter that produces up to ``num_loads`` loads of roughly equal size."""

    def compute_boundaries(rows: DataFrame) -> list[datetime]:
        percentiles = [i / num_loads for i in range(1, num_loads + 1)]
        boundaries, max_received_at = rows.agg(
            F.percentile_approx("received_at", percentiles), F.max("received_at")
        ).first()
        return [*boundaries[:-1], max_received_at] if max_received_at else []

    return compute_boundaries


def iter_pending_loads(
    rows: DataFrame,
    key: str,
    ledger_path: str,
    splitter: BatchSplitter,
    last_completed: int | None,
) -> Iterator[LoadBatch]:
    """Yield the loads after ``last_completed``, including new loads for rows whose ``key`` is not yet in the ledger."""
    ledger = StoredTable(rows.sparkSession, ledger_path)
    _register_new_rows(rows.select(key, "received_at"), key, ledger, splitter)
    pending = ledger.read(after=last_completed).filter(
        f"load > {-1 if last_completed is None else last_completed:d}"
    )
    load_ranges = sorted(
        pending.groupBy("load")
        .agg(F.min("received_at"), F.max("received_at"))
        .collect()
    )
    if not load_ranges and last_completed is None:
        # Yield an empty first load so that the stored tables are still created with their schema.
        yield LoadBatch(0, rows)
    for load_number, start, end in load_ranges:
        rows_in_range = rows.filter(
            f"received_at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
        yield LoadBatch(
            load_number,
            null_safe_join(
                rows_in_range,
                pending.filter(f"load = {load_number:d}").select(key),
                [key],
                "left_semi",
            ),
        )


def _register_new_rows(
    arrivals: DataFrame, key: str, ledger: StoredTable, splitter: BatchSplitter
) -> None:
    if ledger.last_load is not None:
        arrivals = anti_join(arrivals, ledger.read().select(key))
    new_rows = tabled(arrivals.distinct())
    boundaries = sorted(set(splitter(new_rows)))
    first_load = ledger.next_load
    if boundaries or ledger.last_load is None:
        load_offset_sql = "".join(
            f" + int(received_at > TIMESTAMP_NTZ '{boundary}')"
            for boundary in boundaries[:-1]
        )
        ledger.add(
            first_load + len(boundaries[:-1]),
            new_rows.selectExpr("*", f"{first_load:d}L{load_offset_sql} AS load"),
        )
    release_tables(new_rows)
