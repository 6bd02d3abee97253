"""Reviewer pools: the connected components of reviewers linked by shared candidates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.models.per_cohort import REVIEWER_KEY, factorise, solve_per_cohort
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.sources.tables import read_application_reviews
from evenmark.workspace import release_tables, materialize_step, tabled


def reviewer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each cohort's reviewers into pools that are transitively connected by shared candidates.

    Scores from different pools cannot be calibrated against each other, so a cohort should have just one.
    """
    return find_pools(read_application_reviews(spark, data_dir))


def find_pools(reviews: DataFrame) -> DataFrame:
    """Return each non-null reviewer's pool ID (its minimum reviewer ID), pool size and cohort pool count."""
    return solve_per_cohort(
        reviews.filter("reviewer_id IS NOT NULL"),
        "reviewer_id bigint, pool_id bigint, pool_reviewers bigint, pool_candidates bigint, cohort_pools bigint",
        _find_pools_in_memory,
        _find_pools_distributed,
    )


def _find_pools_in_memory(cohort: pa.Table) -> dict:
    candidates = factorise(cohort["cas_id"])
    reviewer_ids, reviewer_idx = np.unique(
        cohort["reviewer_id"].to_numpy(), return_inverse=True
    )
    anchor_idx = np.empty(len(candidates.ids), dtype=np.int64)
    anchor_idx[candidates.index] = reviewer_idx

    parent = np.arange(len(reviewer_ids))
    while not np.array_equal(
        reviewer_root := parent[reviewer_idx],
        anchor_root := parent[anchor_idx[candidates.index]],
    ):
        np.minimum.at(
            parent,
            np.maximum(reviewer_root, anchor_root),
            np.minimum(reviewer_root, anchor_root),
        )
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
    return {
        "reviewer_id": reviewer_ids,
        "pool_id": reviewer_ids[parent],
        "pool_reviewers": np.bincount(parent)[parent],
        "pool_candidates": np.bincount(parent[anchor_idx])[parent],
        "cohort_pools": np.full(len(reviewer_ids), len(np.unique(parent))),
    }


def _find_pools_distributed(reviews: DataFrame) -> DataFrame:
    # Link each candidate's reviewers to their minimum reviewer ID to avoid enumerating all reviewer pairs.
    assignments = reviews.select(*CANDIDATE_KEY, "reviewer_id").distinct()
    assignments = tabled(
        with_group_aggregates(
            assignments, CANDIDATE_KEY, F.expr("min(reviewer_id) AS linked")
        )
    )
    components = _find_connected_components(assignments.select(*REVIEWER_KEY, "linked"))

    members = assignments.groupBy(*REVIEWER_KEY).agg(
        F.expr("count_if(reviewer_id = linked) AS anchored")
    )
    members = tabled(
        null_safe_join(members, components, REVIEWER_KEY).selectExpr(
            "*", "coalesce(linked, reviewer_id) AS pool_id"
        )
    )
    size_aggs = (
        F.expr("count(*) AS pool_reviewers"),
        F.expr("sum(anchored) AS pool_candidates"),
    )
    pools = members.groupBy("cohort_id", "pool_id").agg(*size_aggs)
    pools = with_group_aggregates(pools, COHORT_KEY, F.expr("count(*) AS cohort_pools"))
    return null_safe_join(members, pools, ["cohort_id", "pool_id"]).drop(
        "anchored", "linked"
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until each reviewer points directly to the minimum reviewer ID in their component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in few iterations even on long paths and never increase the edge count.
    """

    def normalise_edges(df: DataFrame) -> DataFrame:
        return (
            df.toDF(*REVIEWER_KEY, "linked").filter("reviewer_id != linked").distinct()
        )

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        return df.union(df.select("cohort_id", "linked", "reviewer_id"))

    def has_converged(df: DataFrame) -> bool:
        node_stats = (
            add_reverse_edges(df)
            .groupBy(*REVIEWER_KEY)
            .agg(F.expr("count(*) AS links"), min_neighbour)
        )
        return node_stats.filter("links > 1 AND smallest < reviewer_id").isEmpty()

    def apply_star_steps(df: DataFrame) -> DataFrame:
        large_star = with_group_aggregates(
            add_reverse_edges(df), REVIEWER_KEY, min_neighbour
        ).filter("linked > reviewer_id")
        small_star = with_group_aggregates(
            tabled(
                normalise_edges(large_star.select("cohort_id", "linked", "smallest"))
            ),
            REVIEWER_KEY,
            min_neighbour,
        )
        return normalise_edges(
            small_star.selectExpr(
                "cohort_id", "IF(linked = smallest, reviewer_id, linked)", "smallest"
            )
        )

    min_neighbour = F.expr("min(least(reviewer_id, linked)) AS smallest")
    edges = tabled(normalise_edges(edges))
    while not has_converged(edges):
        prev_edges = edges
        edges = materialize_step(apply_star_steps, edges)
        release_tables(prev_edges)
    return edges
