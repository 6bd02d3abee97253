"""Smoke tests that jobs run without errors on edge-case and empty input."""

import math
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from evenmark.__main__ import build_parser
from evenmark.jobs import JOBS, JOBS_BY_AREA
from tests.helpers import TABLES


def run_jobs(spark, data_dir, job_names):
    """Run the jobs in a thread pool and map each job name to its rows or the exception it raised."""
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda name=name: JOBS[name](spark, data_dir).collect())
            for name in job_names
        }
    return {
        name: future.exception() or future.result() for name, future in futures.items()
    }


def test_models_return_finite_values_for_edge_case_rows(spark, awkward_dir):
    for name, rows in run_jobs(
        spark, awkward_dir, [job.__name__ for job in JOBS_BY_AREA["models"]]
    ).items():
        assert (
            isinstance(rows, list)
            and rows
            and all(math.isfinite(row[-1]) for row in rows)
        ), (name, rows)


def test_empty_tables_produce_empty_results(spark, awkward_dir, tmp_path):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{awkward_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert run_jobs(spark, str(tmp_path), JOBS) == {name: [] for name in JOBS}


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
