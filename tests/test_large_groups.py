"""Operators must return the same rows whether or not a group is split, and must split skewed groups."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from evenmark.operators import joins, ordered, ranking, skew
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.ordered import NearestNonNull, RunningTotal, with_window_columns
from evenmark.operators.selection import CONTINUOUS_SCORES_CONF
from tests.helpers import assert_rows_equal, make_df, sort_rows, collect_sorted

SCHEMA = "g int, id long, v double"


@pytest.fixture(scope="module")
def rows():
    """Return rows with skewed group sizes, a null group key and long runs of null values."""
    rng = random.Random(3)
    groups = [1] * 12 + [None] * 4 + [2, 3, 4]
    return [
        (
            rng.choice(groups),
            n,
            None if 40 < n < 260 else rng.choice([1.0, 2.5, 7.0, None]),
        )
        for n in range(300)
    ]


def split_by_group(rows):
    return [
        list(group_rows)
        for _, group_rows in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_window_columns_match_python_reference(either, rows):
    expected = []
    for group_rows in split_by_group(rows):
        values = [value for _, _, value in group_rows]
        for index, row in enumerate(group_rows):
            before, after = (
                next(filter(None, frame), None)
                for frame in (values[:index][::-1], values[index + 1 :])
            )
            expected.append(
                (*row, sum(filter(None, values[: index + 1])), before, after)
            )
    window_columns = {
        "total": RunningTotal("coalesce(v, 0)"),
        "before": NearestNonNull("v"),
        "after": NearestNonNull("v", after=True),
    }
    assert (
        collect_sorted(
            with_window_columns(
                make_df(either, rows, SCHEMA), ["g"], ["id"], window_columns
            )
        )
        == expected
    )


def test_rank_puts_nulls_last_and_breaks_ties(either, rows):
    expected = [
        (*row, rank)
        for group_rows in split_by_group(rows)
        for rank, row in enumerate(
            sorted(group_rows, key=lambda row: (-(row[2] or 0), row[1])), start=1
        )
    ]
    ranked_df = ranking.add_rank(
        make_df(either, rows, SCHEMA), ranking.ranking_order("v", tie_break="id"), ["g"]
    )
    assert collect_sorted(ranked_df) == sort_rows(expected)


def test_global_rank_avoids_single_partition(crowded):
    ranked_df = ranking.add_rank(crowded.range(4000), [F.desc("id")], by=[])
    assert ranked_df.filter("id + sheet_rank != 4000").isEmpty()
    assert (
        "SinglePartition"
        not in ranked_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("BroadcastExchange")[0]
    )


def test_only_skewed_group_is_split(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set(skew.MAX_GROUP_ROWS_CONF, "1000")
    df = session.range(9000).selectExpr("IF(id % 3 = 0, -1, id DIV 30) AS g", "id")
    split_dfs = []
    original_fn = ordered._walk_in_pieces
    monkeypatch.setattr(
        ordered,
        "_walk_in_pieces",
        lambda skewed_df, *args: split_dfs.append(skewed_df)
        or original_fn(skewed_df, *args),
    )
    ranked_df = ranking.add_rank(df, ["id"], ["g"])
    assert collect_sorted(ranked_df) == collect_sorted(
        df.selectExpr("*", "row_number() OVER (PARTITION BY g ORDER BY id)")
    )
    assert [
        collect_sorted(skewed_df.groupBy("g").count()) for skewed_df in split_dfs
    ] == [[(-1, 3000)]]


def test_medians_by_sorting(either, rows):
    non_null_rows = [(group, n, value + n / 7) for group, n, value in rows if value]
    expected = [
        (group_rows[0][0], statistics.median(row[2] for row in group_rows))
        for group_rows in split_by_group(non_null_rows)
    ]
    assert (
        collect_sorted(
            ranking.compute_medians_by_sorting(
                make_df(either, non_null_rows, SCHEMA), ["g"], "v"
            )
        )
        == expected
    )


def test_continuous_mode_matches_default_adjustment(crowded, rows):
    scores = [(n % 2, group, n**0.5) for group, n, _ in rows]
    reviews_df = make_df(crowded, scores, "cohort_id long, reviewer int, score double")
    assert_rows_equal(
        collect_sorted(adjust_scores(reviews_df, continuous=True)),
        collect_sorted(adjust_scores(reviews_df)),
    )

    session = crowded.newSession()
    session.conf.set(CONTINUOUS_SCORES_CONF, "true")
    adjusted_df = adjust_scores(
        make_df(session, scores, "cohort_id long, reviewer int, score double")
    )
    assert "median(" not in adjusted_df._jdf.queryExecution().analyzed().toString()


def test_top_n_and_cutoff_score(spark):
    df = make_df(
        spark,
        [(1, n, v) for n, v in enumerate([9.0, 7.0, 7.0, 7.0, 1.0])] + [(2, 9, 3.0)],
        SCHEMA,
    )
    top_df = ranking.top_n_with_ties(df, ["g"], "v", 2)
    assert collect_sorted(top_df, "id", "above") == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
        (9, 0),
    ]
    assert collect_sorted(
        ranking.top_n_per_group(df, ["g"], [F.desc("v"), "id"], 2), "id", "place"
    ) == [(0, 1), (1, 2), (9, 1)]
    assert set(
        collect_sorted(
            ranking.add_cutoff_score(df, "v", ["g"], places=3), "g", "cut_score"
        )
    ) == {(1, 7), (2, 3)}


def test_top_n_limit_is_pushed_below_shuffle(spark):
    top_df = ranking.top_n_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2), ["g"], ["id"], 3
    )
    plan_below_shuffle = (
        top_df._jdf.queryExecution().executedPlan().toString().split("Exchange")[1]
    )
    assert "WindowGroupLimit" in plan_below_shuffle


def test_split_skewed_groups_preserves_all_rows(spark, crowded):
    rows = [(1, 1, 0.0), (1, 2, 0.0), (None, 3, 0.0), (None, 4, 0.0), (None, 5, 0.0)]
    regular_df, skewed_df = skew.split_skewed_groups(
        make_df(crowded, rows, SCHEMA), ["g"]
    )
    assert (collect_sorted(regular_df), collect_sorted(skewed_df)) == (
        rows[:2],
        rows[2:],
    )
    regular_df, skewed_df = skew.split_skewed_groups(
        make_df(spark, rows, SCHEMA), ["g"]
    )
    assert (collect_sorted(regular_df), skewed_df) == (rows, None)


def test_joins_and_group_aggregates_are_null_safe(spark):
    df = make_df(spark, [(None, 1, 1.0), (None, 2, 2.0), (5, 3, 4.0)], SCHEMA)
    total = F.sum("v").alias("total")
    assert collect_sorted(
        joins.with_group_aggregates(df, ["g"], total), "id", "total"
    ) == [(1, 3), (2, 3), (3, 4)]
    assert (
        collect_sorted(joins.with_group_aggregates(df, [], total), "total")
        == [(7,)] * 3
    )
    assert collect_sorted(
        joins.semi_join(df, df.filter("id < 3").select("g")), "id"
    ) == [(1,), (2,)]
    assert collect_sorted(
        joins.anti_join(df, df.filter("id < 3").select("g")), "id"
    ) == [(3,)]


def test_hot_reviewer_key_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    reviews_df = session.range(0, 60_000, numPartitions=8).selectExpr(
        "id AS cas_id",
        "int(id % 3 > 0) AS cohort_id",
        "IF(id % 3 = 0, NULL, id % 500) AS reviewer",
        "id % 45 AS score",
    )
    medians_df = (
        adjust_scores(reviews_df)
        .groupBy("cohort_id", "cas_id")
        .agg(F.median("score_adj").alias("median"))
    )
    count_df = medians_df.agg(F.count("median"))
    assert count_df.collect() == [(60_000,)]
    assert "skew=true" in count_df._jdf.queryExecution().executedPlan().toString()
