"""Tests that compare histogram-based medians with medians computed from the raw values."""

import random
from itertools import product
from statistics import median

import pytest

from evenmark.operators.tallies import (
    add_bootstrap_median_probability,
    add_median_excluding,
    build_histograms,
)
from tests.helpers import assert_rows_equal, make_df, collect_sorted


@pytest.fixture(scope="module")
def groups():
    """Return groups of one to five values, with many ties."""
    rng = random.Random(7)
    return [
        rng.choices([0.0, 3.0, 4.0, 5.0, 9.5], k=1 + group_id % 5)
        for group_id in range(60)
    ]


def tally_groups(spark, groups):
    rows = [
        (group_id, value) for group_id, values in enumerate(groups) for value in values
    ]
    return build_histograms(make_df(spark, rows, "g int, v double"), ["g"], "v")


def test_median_excluding_subset(spark, groups):
    excluded_df = tally_groups(spark, [values[:2] for values in groups]).selectExpr(
        "g", "tally AS part"
    )
    result_df = add_median_excluding(
        tally_groups(spark, groups).join(excluded_df, "g"), "part", "rest"
    )
    expected = [
        (g, median(values), median(values[2:]) if values[2:] else None)
        for g, values in enumerate(groups)
    ]
    assert collect_sorted(result_df, "g", "median", "rest") == expected


def test_probability_that_bootstrap_median_meets_threshold(spark, groups):
    def brute_force_probability(values):
        meets_threshold = [
            median(sample) >= 4 for sample in product(values, repeat=len(values))
        ]
        return sum(meets_threshold) / len(meets_threshold)

    result_df = add_bootstrap_median_probability(
        tally_groups(spark, groups).selectExpr("*", "4D AS mark"), "mark", "chance"
    )
    assert_rows_equal(
        collect_sorted(result_df, "g", "chance"),
        enumerate(map(brute_force_probability, groups)),
    )
