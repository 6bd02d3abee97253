"""Tests for selection-based exact quantiles and box plots, checked against NumPy and Spark's ``percentile``."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenmark.jobs import JOBS
from evenmark.operators import selection
from evenmark.operators.box_plots import compute_box_plots
from evenmark.operators.selection import (
    CONTINUOUS_SCORES_CONF,
    exact_quantiles,
    exact_quartiles_for_columns,
)
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    SEASON_START,
    assert_matches_sql,
    assert_rows_equal,
    make_entry,
    make_df,
    simulate_executor_loss,
    collect_sorted,
    make_session,
    write_table,
)

QUANTILES = {"least": 0, "tenth": 0.1, "middle": 0.5, "high": 0.999, "most": 1}


@pytest.fixture
def zone_sizes(monkeypatch) -> list[list[int]]:
    """Record the number of values remaining in each search range after every selection pass."""
    sizes, original_narrowed = [], selection._narrowed

    def narrow_and_record_sizes(*args):
        searches_df = original_narrowed(*args)
        sizes.append([size for (size,) in collect_sorted(searches_df, "_size")])
        return searches_df

    monkeypatch.setattr(selection, "_narrowed", narrow_and_record_sizes)
    return sizes


def test_high_cardinality_quantiles_match_percentile_with_bounded_search_ranges(
    spark, zone_sizes, monkeypatch
):
    monkeypatch.setattr(selection, "HELD_VALUES", 100)
    values_df = spark.range(1_000_000, numPartitions=8).selectExpr(
        "exp(id * 7919 % 1000003 / 5e4) AS value"
    )
    (actual,) = exact_quantiles(values_df, [], "value", QUANTILES).collect()
    assert list(actual) == [
        1_000_000,
        *values_df.agg(
            F.percentile("value", [*map(float, QUANTILES.values())])
        ).first()[0],
    ]
    assert (
        len(zone_sizes) == 2
        and max(zone_sizes[0]) <= 5000
        and max(zone_sizes[1]) <= 100
    )


def test_quantiles_match_numpy_with_ties_missing_values_and_null_keys(crowded):
    rng = np.random.default_rng(2)
    groups = {
        None: rng.standard_cauchy(3001),
        1: np.concatenate([np.zeros(2000), rng.normal(size=2000)]),
        2: rng.integers(0, 3, 500),
        3: np.repeat([-1e300, 1e300], 50),
        4: np.array([1, 2, 4, 10]),
        5: np.array([7]),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    df = make_df(
        crowded, [*rows, (1, None), (1, math.nan), (6, None)], "key int, value double"
    ).repartition(5)
    result_df = exact_quantiles(df, ["key"], "value", QUANTILES)
    simulate_executor_loss(crowded)
    expected = [
        (key, len(values), *map(float, np.quantile(values, list(QUANTILES.values()))))
        for key, values in groups.items()
    ]
    assert_rows_equal(collect_sorted(result_df), expected)


def test_inaccurate_sketch_adds_passes_without_changing_result(
    crowded, zone_sizes, monkeypatch
):
    original_bracketed = selection._bracketed

    def bracket_around_median(values_df, searches_df, keys):
        retargeted_df = searches_df.withColumns(
            {"true_place": F.col("_place"), "_place": F.expr("_size DIV 2")}
        )
        return (
            original_bracketed(values_df, retargeted_df, keys)
            .drop("_place")
            .withColumnRenamed("true_place", "_place")
        )

    monkeypatch.setattr(selection, "_bracketed", bracket_around_median)
    result_df = exact_quantiles(crowded.range(41), [], "id", {"low": 0.1, "high": 0.9})
    assert collect_sorted(result_df) == [(41, 4.0, 36.0)] and len(zone_sizes) > 2


def test_computes_quartiles_for_multiple_columns(spark):
    rows = [(1, 1, None), (1, 2, 5.0), (1, 4, None), (1, 10, 7.0), (2, 3, None)]
    result_df = exact_quartiles_for_columns(
        make_df(spark, rows, "g int, a int, b double"), ["g"], ["a", "b"]
    )
    assert result_df.columns == [
        "g",
        "a_p25",
        "a_median",
        "a_p75",
        "b_p25",
        "b_median",
        "b_p75",
    ]
    assert collect_sorted(result_df) == [
        (1, 1.75, 3, 5.5, 5.5, 6, 6.5),
        (2, 3, 3, 3, None, None, None),
    ]


def test_job_quartiles_match_reference_sql_with_continuous_scores_enabled(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(selection, "HELD_VALUES", 10)
    session = make_session(spark, {CONTINUOUS_SCORES_CONF: "true"})
    job_names = [
        "reviewer_severity",
        "interviewer_adjustments",
        "score_benchmarks",
        "panel_benchmarks",
    ]
    with ThreadPoolExecutor() as pool:
        for name, result_df in zip(
            job_names,
            pool.map(lambda name: JOBS[name](session, awkward_dir), job_names),
        ):
            assert_matches_sql(result_df, name, awkward_dir)


def test_whiskers_end_at_values_within_fences_and_never_inside_the_box(spark):
    groups = {
        "on the fence": [-1, 2, 3, 4, 7],
        "beyond": [-1.5, 2, 3, 4, 7.5],
        "lopsided": [0, 0, 0, 8],
        "": [None],
    }
    df = make_df(
        spark,
        [(name, value) for name, values in groups.items() for value in values],
        "g string, v double",
    )
    boxes_df, outliers_df = compute_box_plots(df, ["g"], "v")
    assert collect_sorted(boxes_df) == [
        ("beyond", 5, -1.5, 2, 2, 3, 4, 4, 7.5, 1, 1),
        ("lopsided", 4, 0, 0, 0, 0, 2, 2, 8, 0, 1),
        ("on the fence", 5, -1, -1, 2, 3, 4, 7, 7, 0, 0),
    ]
    assert collect_sorted(outliers_df) == [
        ("beyond", -1.5, "low"),
        ("beyond", 7.5, "high"),
        ("lopsided", 8, "high"),
    ]


def test_entry_can_be_global_outlier_without_being_cohort_outlier(spark, tmp_path):
    delays = {1: -5, 2: 0, 3: 0, 4: 1, 5: 2, 6: 10**12}
    entries = [
        make_entry(
            n,
            minute=0,
            cohort_id=1 + n // 6,
            received_at=SEASON_START + timedelta(microseconds=delay),
        )
        for n, delay in delays.items()
    ]
    data_dir = write_table(tmp_path, "score_entries", [*entries, entries[0]])
    assert collect_sorted(JOBS["feed_delay_boxes"](spark, data_dir, data_dir)) == [
        (1, 5, -5, 0, 0, 0, 1, 2, 2, 1, 0),
        (2, 1, *[10**12] * 7, 0, 0),
        (None, 6, -5, 0, 0, 0.5, 1.75, 2, 10**12, 1, 1),
    ]
    outliers_df = read_stored_table(spark, f"{data_dir}/delay_outliers")
    assert collect_sorted(outliers_df) == [
        (1, 1, -5, "low"),
        (None, 1, -5, "low"),
        (None, 6, 10**12, "high"),
    ]
