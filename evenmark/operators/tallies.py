"""What-if analysis of a group's median, computed from a histogram of its values.

The histogram (column ``tally``) is an array of the distinct values in ascending order, each with its frequency
``times``. It fits in one row regardless of group size, because a scoring scale has few distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_histograms(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's value count ``n``, its ``median`` and its histogram ``tally``."""
    counts = df.groupBy(*by, F.col(value_col).alias("value")).agg(
        F.expr("count(*) AS times")
    )
    histograms = counts.groupBy(*by).agg(
        F.expr("sum(times) AS n"),
        F.expr("sort_array(collect_list(struct(value, times))) AS tally"),
    )
    return histograms.selectExpr(
        "*", f"{_histogram_median_sql('tally', 'n')} AS median"
    )


def add_median_excluding(
    histograms: DataFrame, excluded_col: str, output_col: str
) -> DataFrame:
    """Add the median of ``tally`` after subtracting the histogram in ``excluded_col``; null if no values remain."""
    reduced_entry = f"struct(entry.value AS value, entry.times - {_histogram_count_sql(excluded_col, 'other.value = entry.value')} AS times)"
    remaining = histograms.selectExpr(
        "*", f"transform(tally, entry -> {reduced_entry}) AS _rest"
    )
    with_counts = remaining.selectExpr(
        "*", f"{_histogram_count_sql('_rest', 'true')} AS _left"
    )
    return with_counts.selectExpr(
        "* EXCEPT (_rest, _left)",
        f"{_histogram_median_sql('_rest', '_left')} AS {output_col}",
    )


def add_bootstrap_median_probability(
    histograms: DataFrame, threshold_col: str, output_col: str
) -> DataFrame:
    """Add the probability that the median of ``n`` draws with replacement is at least ``threshold_col``.

    This holds if more than half of the draws meet the threshold. For an even ``n``, it also holds if exactly half
    fall below it and the mean of the two middle draws still meets it. Terms are computed in log space, so that
    neither binomial coefficients nor powers overflow.
    """

    def proportion_sql(condition: str) -> str:
        return f"{_histogram_count_sql('tally', condition)} / n"

    prepared = histograms.selectExpr(
        "*",
        "n DIV 2 AS half",
        f"{proportion_sql(f'other.value >= {threshold_col}')} AS hit",
    ).selectExpr(
        "*",
        "aggregate(sequence(1L, half), 0D, (logs, k) -> logs + ln(n - k + 1) - ln(k)) AS log_ways_to_halve",
        "half * ln(hit) + (n - half) * ln(1 - hit) AS log_half_hit",
    )
    # Sum the binomial tail, deriving each term from the previous one.
    next_term = "so_far.term + ln((n - k + 1) / k * hit / (1 - hit))"
    majority_prob = f"""
        aggregate(sequence(half + 1, n), struct(log_ways_to_halve + log_half_hit AS term, 0D AS chance),
                  (so_far, k) -> struct({next_term} AS term, so_far.chance + exp({next_term}) AS chance)).chance"""

    def split_prob_sql(lower_condition: str) -> str:
        upper_condition = f"(other.value + best.value) / 2 >= {threshold_col}"
        return f"coalesce(exp(log_ways_to_halve + half * ln({proportion_sql(lower_condition)} * {proportion_sql(upper_condition)})), 0)"

    even_split_prob = f"""
        aggregate(filter(tally, best -> best.value < {threshold_col}), 0D, (chance, best) ->
                  chance + {split_prob_sql("other.value <= best.value")} - {split_prob_sql("other.value < best.value")})"""
    probability = f"""
        CASE WHEN hit IN (0, 1) THEN hit
             WHEN n = 2 * half THEN least(1D, {majority_prob} + {even_split_prob})
             ELSE least(1D, {majority_prob})
        END"""
    return prepared.selectExpr(*histograms.columns, f"{probability} AS {output_col}")


def _histogram_count_sql(histogram_col: str, condition: str) -> str:
    return f"aggregate({histogram_col}, 0L, (found, other) -> found + IF({condition}, other.times, 0))"


def _histogram_median_sql(histogram_col: str, n: str) -> str:
    def value_at(rank: str) -> str:
        next_value = f"IF(so_far.seen < {rank}, entry.value, so_far.value)"
        next_state = f"struct(so_far.seen + entry.times AS seen, {next_value} AS value)"
        return f"aggregate({histogram_col}, struct(0L AS seen, double(NULL) AS value), (so_far, entry) -> {next_state}).value"

    return f"({value_at(f'({n} + 1) DIV 2')} + {value_at(f'{n} DIV 2 + 1')}) / 2"
