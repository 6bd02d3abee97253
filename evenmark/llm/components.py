"""Connected components over an edge list of ids, both within a task and across the cluster."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.llm.tasks import prepare_session
from evenmark.operators.joins import null_safe_join
from evenmark.workspace import release_tables, tabled

EDGE_SCHEMA = "id long, linked_id long"
EDGES_PER_TASK = 1_000_000


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return a new ``roots``, which maps each index to the smallest in its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges of ``id`` and ``linked_id``, map each id to the smallest id in its connected component.

    The smallest ids have no row of their own. Each task first reduces up to ``edges_per_task`` edges to stars, which
    are then merged by iterative hooking and shortcutting (Liu and Tarjan, "Simple Concurrent Connected Components
    Algorithms", 2022). Iterations never increase the edge count or collect a node's edges in a single task, and each
    is materialized in the shared directory.
    """
    prepare_session(edges.sparkSession)
    input_edges = tabled(edges.filter("id != linked_id"))
    coalesced_edges = input_edges.coalesce(input_edges.count() // edges_per_task + 1)
    current = tabled(
        coalesced_edges.mapInArrow(
            partial(_reduce_to_stars, at_once=edges_per_task), EDGE_SCHEMA
        )
    )
    release_tables(input_edges)
    while not _is_star_forest(current):
        previous = current
        current = tabled(_hook_and_shortcut(current))
        release_tables(previous)
    return current


def with_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in the row's component, and ``kept``, true if that is the row's own id."""
    joined = null_safe_join(
        df, connected_components(edges).toDF(id_column, "component_id"), [id_column]
    )
    labelled = joined.withColumn("component_id", F.coalesce("component_id", id_column))
    return labelled.withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )


def _reduce_to_stars(
    batches: Iterator[pa.RecordBatch], at_once: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= at_once:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    ids, (left, right) = np.unique(
        [edges["id"].to_numpy(), edges["linked_id"].to_numpy()], return_inverse=True
    )
    root_ids = ids[union_pairs(np.arange(len(ids)), left, right)]
    return pa.record_batch({"id": ids, "linked_id": root_ids}).filter(
        pa.array(ids != root_ids)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, id, true, linked_id, false) AS (node, points_on)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.expr("bool_or(points_on) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _hook_and_shortcut(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("id").agg(F.min("linked_id").alias("parent"))
    with_parents = null_safe_join(
        null_safe_join(edges, parents, ["id"]),
        parents.toDF("linked_id", "linked_parent"),
        ["linked_id"],
    )
    new_edges = with_parents.selectExpr(
        "IF(linked_id = parent, id, parent) AS a",
        "coalesce(linked_parent, linked_id) AS b",
    )
    return (
        new_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS linked_id")
        .distinct()
    )
