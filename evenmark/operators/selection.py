"""Compute exact quantiles of continuous values for groups of any size, without a full sort.

Spark's ``percentile`` holds all distinct values of a group in one task. For a large group, each target rank is instead
bracketed by two values from a quantile sketch. Exact counts then show whether the rank lies below, on, between or above
these bounds, and only the values in that zone are kept. That leaves about 1 in 250, so a few passes reduce any group to
a list small enough to sort. Correctness depends only on the counts: a poor sketch adds passes but never changes a result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenmark.functions import literal, quoted
from evenmark.functions.aggregates import QUARTILE_NAMES, quartiles
from evenmark.operators.joins import anti_join, semi_join, null_safe_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.skew import get_max_group_rows
from evenmark.workspace import materialize_step, tabled

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Session config for scores that are not on a discrete scale, and so have as many distinct values as rows.
CONTINUOUS_SCORES_CONF = "spark.evenmark.continuousScores"

# Maximum number of values per group that a task holds in memory.
HELD_VALUES = 10_000

# Number of equal rank intervals in a sketch. Each boundary has a rank error of at most half an interval.
SKETCH_STEPS = 1000

# Zones 1 and 3 hold the values equal to the lower and upper bound of the bracket.
_ZONE_SQL = """
    CASE WHEN _value < _low THEN 0 WHEN _value = _low THEN 1
         WHEN _value < _high THEN 2 WHEN _value = _high THEN 3 ELSE 4
    END"""


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    shares: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return the count ``n`` and one quantile column per ``{name: probability}`` for each group that has values.

    Quantiles use linear interpolation, like ``percentile``. Null and NaN values are skipped, and null keys are grouped
    like any other. The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    if not by:
        # Use a dummy key shared by all values. A literal would be constant-folded, leaving the joins without a condition.
        return exact_quantiles(
            df.withColumn("_whole", F.isnan(value_col)), ["_whole"], value_col, shares
        ).drop("_whole")
    held = min(HELD_VALUES, get_max_group_rows(df.sparkSession))
    values = df.select(*by, F.col(value_col).cast("double").alias("_value")).filter(
        "nanvl(_value, NULL) IS NOT NULL"
    )
    count = F.expr("count(*) AS n")
    percentiles = F.percentile(
        "_value", F.lit([float(probability) for probability in shares.values()])
    )
    direct_aggs = [
        count,
        *(percentiles[i].alias(name) for i, name in enumerate(shares)),
    ]
    large_groups = tabled(values.groupBy(*by).agg(count).filter(f"n > {held}"))
    if large_groups.isEmpty():
        return values.groupBy(*by).agg(*direct_aggs)

    positions = {
        name: f"((n - 1) * {float(probability)}D)"
        for name, probability in shares.items()
    }
    ranks_sql = ", ".join(
        f"floor{position}, ceil{position}" for position in positions.values()
    )
    target_ranks = large_groups.selectExpr(
        "*", f"explode(array_distinct(array({ranks_sql}))) AS _rank"
    )
    order_stats = materialize_step(
        _select_order_statistics,
        semi_join(values, large_groups.drop("n")),
        target_ranks,
        by,
        held,
    )
    interpolated = order_stats.groupBy(*by, "n").agg(
        *(
            F.expr(_interpolation_sql(position)).alias(name)
            for name, position in positions.items()
        )
    )
    return (
        anti_join(values, large_groups.drop("n"))
        .groupBy(*by)
        .agg(*direct_aggs)
        .unionByName(interpolated)
    )


def exact_quartiles_for_columns(
    df: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """``<name>_p25``, ``<name>_median`` and ``<name>_p75`` of several columns, which share their passes."""
    stack_args = ", ".join(
        f"{i}, double({quoted(name)})" for i, name in enumerate(names)
    )
    long_df = df.selectExpr(
        *by, f"stack({len(names)}, {stack_args}) AS (_measure, _measured)"
    )
    quantiles_df = exact_quantiles(
        long_df,
        [*by, "_measure"],
        "_measured",
        dict(zip(QUARTILE_NAMES, QUARTILES.values())),
    )
    return quantiles_df.groupBy(*by).agg(
        *(
            F.expr(f"max({quartile}) FILTER (WHERE _measure = {i})").alias(
                f"{name}_{quartile}"
            )
            for i, name in enumerate(names)
            for quartile in QUARTILE_NAMES
        )
    )


def scores_are_continuous(df: DataFrame) -> bool:
    """Return whether ``CONTINUOUS_SCORES_CONF`` is enabled in the DataFrame's session."""
    return df.sparkSession.conf.get(CONTINUOUS_SCORES_CONF, "false") == "true"


def score_quartiles(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    prefix: str = "",
    names: Sequence[str] = QUARTILE_NAMES,
) -> DataFrame:
    """Return the score count ``n`` and exact quartiles per group, in one pass if discrete and by selection if not."""
    if not scores_are_continuous(df):
        return df.groupBy(*by).agg(
            F.count(score).alias("n"), *quartiles(score, prefix, names)
        )
    df = tabled(df.select(*by, score))
    shares = dict(zip((prefix + name for name in names), QUARTILES.values()))
    return null_safe_join(
        df.select(*by).distinct(), exact_quantiles(df, by, score, shares), by
    ).fillna({"n": 0})


def _interpolation_sql(position: str) -> str:
    lower, upper = (
        f"max(_value) FILTER (WHERE _rank = {round_fn}{position})"
        for round_fn in ("floor", "ceil")
    )
    return f"IF({lower} = {upper}, {lower}, (ceil{position} - {position}) * {lower} + ({position} - floor{position}) * {upper})"


def _select_order_statistics(
    values: DataFrame, wanted: DataFrame, by: Sequence[str], held: int
) -> DataFrame:
    """Find the ``_value`` at each zero-based ``_rank`` in ``wanted``, for groups of ``n`` values.

    Each search tracks the ``_size`` of its zone and its offset ``_place`` in it. A group's searches share the first pass.
    """
    search_keys = [*by, "n", "_rank"]
    join_keys = by
    results = []
    searches = wanted.selectExpr(*search_keys, "_rank AS _place", "n AS _size")
    while not searches.isEmpty():
        searches = tabled(
            _narrowed(
                values,
                tabled(_bracketed(values, searches, join_keys)),
                join_keys,
                search_keys,
            )
        )
        results.append(
            searches.filter("_zone IN (1, 3)").selectExpr(
                *search_keys, "IF(_zone = 1, _low, _high) AS _value"
            )
        )

        searches = searches.filter("_zone NOT IN (1, 3)")
        in_zone = null_safe_join(values, searches, join_keys, "inner").filter(
            f"_zone = {_ZONE_SQL}"
        )
        remaining = tabled(in_zone.select(*search_keys, "_place", "_size", "_value"))
        small_zones = remaining.filter(f"_size <= {held}").groupBy(
            *search_keys, "_place"
        )
        results.append(
            small_zones.agg(
                F.expr("sort_array(collect_list(_value))[_place] AS _value")
            ).drop("_place")
        )

        searches = searches.filter(f"_size > {held}").select(
            *search_keys, "_place", "_size"
        )
        values = remaining.filter(f"_size > {held}").select(*search_keys, "_value")
        join_keys = search_keys
    return union_by_name(results)


def _bracketed(
    values: DataFrame, searches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add bounds ``_low`` and ``_high``, two of the values that are expected to bracket each search's target rank."""
    probabilities = literal(
        ",".join(str(step / SKETCH_STEPS) for step in range(SKETCH_STEPS + 1))
    )
    sketch = f"percentile_approx(_value, CAST(split({probabilities}, ',') AS array<double>), {2 * SKETCH_STEPS}) AS _sketch"
    sketch_index = f"int(round(_place / _size * {SKETCH_STEPS}))"
    return null_safe_join(
        searches, values.groupBy(*keys).agg(F.expr(sketch)), keys
    ).selectExpr(
        "* EXCEPT (_sketch)",
        f"_sketch[greatest({sketch_index} - 2, 0)] AS _low",
        f"_sketch[least({sketch_index} + 2, {SKETCH_STEPS})] AS _high",
    )


def _narrowed(
    values: DataFrame, brackets: DataFrame, keys: Sequence[str], search: Sequence[str]
) -> DataFrame:
    """Narrow each search to the ``_zone`` containing its rank, with that zone's size and the offset within it."""
    zoned = null_safe_join(values, brackets, keys, "inner").withColumn(
        "_zone", F.expr(_ZONE_SQL)
    )
    zone_counts = zoned.groupBy(*search, "_place", "_low", "_high", "_zone").agg(
        F.expr("count(*) AS _size")
    )
    zone_start = F.sum("_size").over(
        Window.partitionBy(*search).orderBy("_zone")
    ) - F.col("_size")
    return zone_counts.withColumn("_place", F.col("_place") - zone_start).filter(
        "_place >= 0 AND _place < _size"
    )
