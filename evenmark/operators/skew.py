"""Detect skewed groups that are too large for a single task.

Most cohorts have tens or hundreds of candidates, while a national pool grows with the data. Operators that
process a group sequentially or in memory check for skew first, and split the work for any skewed group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from evenmark.operators.joins import anti_join, semi_join
from evenmark.workspace import release_tables, tabled

# Session config keys and their defaults.
MAX_GROUP_ROWS_CONF = "spark.evenmark.maxGroupRows"
SMALL_INPUT_BYTES_CONF = "spark.evenmark.smallInputBytes"
CONF_DEFAULTS = {MAX_GROUP_ROWS_CONF: 500_000, SMALL_INPUT_BYTES_CONF: 16 * 1024 * 1024}

# Conservative row size. Skew detection is skipped only if the input is within the row limit even with rows this small.
_MIN_ROW_BYTES = 10

# Expected sample size of a group at the row limit. The estimated group sizes affect only the plan, not the result.
_SAMPLED_ROWS = 200


def _get_int_conf(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(CONF_DEFAULTS[key])))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should process."""
    return _get_int_conf(spark, MAX_GROUP_ROWS_CONF)


def get_small_input_bytes(spark: SparkSession) -> int:
    """Return the maximum size of an input that a single task may hold in full."""
    return _get_int_conf(spark, SMALL_INPUT_BYTES_CONF)


def _largest_input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether every source is within ``max_bytes``, by default a fraction of a scan partition. Runs no job."""
    return _largest_input_bytes(rows) <= (
        max_bytes or get_small_input_bytes(rows.sparkSession)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table read directly from small files. Larger tables are left to be shuffled."""
    return df.hint("broadcast") if is_small(df) else df


def _may_be_skewed(rows: DataFrame) -> bool:
    spark = rows.sparkSession
    threshold_bytes = min(
        _get_int_conf(spark, SMALL_INPUT_BYTES_CONF),
        get_max_group_rows(spark) * _MIN_ROW_BYTES,
    )
    return _largest_input_bytes(rows) > threshold_bytes


def task_count(rows: DataFrame) -> int:
    """Return the partition count for compute-heavy work that Spark would coalesce into too few tasks based on size."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        if is_small(rows)
        else shuffle_partitions
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input before expensive per-row work. A large input already has enough partitions."""
    return rows.repartition(task_count(rows)) if is_small(rows) else rows


def find_skewed_keys(rows: DataFrame, by: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups estimated to exceed the per-task row limit, or ``None`` if there are none."""
    if not _may_be_skewed(rows):
        return None
    max_rows = get_max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS / max_rows)
    skewed_counts = tabled(
        rows.select(*by)
        .sample(fraction, seed=0)
        .groupBy(*by)
        .count()
        .filter(f"count > {max_rows * fraction}")
    )
    if skewed_counts.isEmpty():
        release_tables(skewed_counts)
        return None
    return skewed_counts.drop("count")


def repartition_unless_skewed(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by the group keys, so that all later per-group steps reuse a single shuffle.

    If any group is skewed, the input is returned unchanged and each step handles its own partitioning.
    """
    return rows.repartition(*by) if find_skewed_keys(rows, by) is None else rows


def split_skewed_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split the rows into non-skewed and skewed groups. The second result is ``None`` if no group is skewed."""
    if not _may_be_skewed(rows):
        return rows, None
    rows = tabled(rows)
    if (skewed_keys := find_skewed_keys(rows, by)) is None:
        return rows, None
    return anti_join(rows, skewed_keys), tabled(semi_join(rows, skewed_keys))
