"""Utilities for fitting an iterative model per cohort.

Cohorts are independent, and nearly all are small. Each cohort within the size limit is solved in a single
task, so together they cost one shuffle regardless of the number of iterations. Oversized (skewed) cohorts run the
same model as Spark joins and aggregations. Their reviews are partitioned once, only the effects are shuffled, and
each iteration is checkpointed to the shared directory until the next one completes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark import models
from evenmark.operators.joins import null_safe_join
from evenmark.operators.skew import get_max_group_rows, split_skewed_groups, task_count
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.workspace import tabled

# Pickle the in-memory solvers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(models)

REVIEWER_KEY = ("cohort_id", "reviewer_id")


class FactorisedColumn(NamedTuple):
    """A dictionary-encoded column: distinct ``ids``, each row's ``index`` into them, and the group ``sizes``."""

    ids: pa.Array
    index: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each group when the rows are sorted by ``index``."""
        return np.cumsum(self.sizes) - self.sizes


def factorise(column: pa.ChunkedArray) -> FactorisedColumn:
    """Dictionary-encode a column, treating null as a regular value."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    index = encoded.indices.to_numpy().astype(np.int64)
    return FactorisedColumn(encoded.dictionary, index, np.bincount(index))


@contextmanager
def held_by(
    rows: DataFrame, key: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Partition and cache materialised rows, and yield a function that joins them to a table with one row per key.

    Keys with too many rows for one task are salted, and the matching lookup row is replicated for each salt value.
    If an executor is lost, its cached partitions are recomputed from the materialised rows.
    """
    num_salts = F.ceil(F.count("*") / get_max_group_rows(rows.sparkSession)).alias(
        "_parts"
    )
    skewed_keys = tabled(rows.groupBy(*key).agg(num_salts).filter("_parts > 1"))

    def add_salt_count(df: DataFrame) -> DataFrame:
        return null_safe_join(df, skewed_keys, key).fillna({"_parts": 1})

    salted_key = F.struct(*key, "_part").alias("_place")
    salted_df = add_salt_count(rows).withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), "_parts")
    )
    cached_df = (
        salted_df.select(*rows.columns, salted_key)
        .repartition(task_count(rows), "_place")
        .persist()
    )

    def join_lookup(lookup_df: DataFrame) -> DataFrame:
        replicated_df = add_salt_count(lookup_df).withColumn(
            "_part", F.expr("explode(sequence(0, _parts - 1))")
        )
        values_df = replicated_df.select(
            salted_key, *(name for name in lookup_df.columns if name not in key)
        )
        return cached_df.join(
            values_df.repartition(task_count(rows), "_place").hint("shuffle_hash"),
            "_place",
        ).drop("_place")

    try:
        cached_df.count()
        yield join_lookup
    finally:
        cached_df.unpersist()


def solve_per_cohort(
    reviews: DataFrame,
    schema: str,
    in_memory_solver: Callable[[pa.Table], Mapping[str, object]],
    distributed_solver: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Fit a model to each cohort's reviews. ``schema`` lists both solvers' output columns, excluding ``cohort_id``."""

    def solve_cohort(key: tuple[pa.Scalar, ...], cohort: pa.Table) -> pa.Table:
        result = pa.table(in_memory_solver(cohort))
        return result.add_column(0, "cohort_id", pa.repeat(key[0], result.num_rows))

    unskewed_df, skewed_df = split_skewed_groups(
        reviews.selectExpr(*CANDIDATE_KEY, "reviewer_id", "score"), COHORT_KEY
    )
    partitioned_df = unskewed_df.repartition(task_count(reviews), *COHORT_KEY)
    result_df = partitioned_df.groupBy(*COHORT_KEY).applyInArrow(
        solve_cohort, f"cohort_id bigint, {schema}"
    )
    return (
        result_df
        if skewed_df is None
        else result_df.unionByName(distributed_solver(skewed_df))
    )
