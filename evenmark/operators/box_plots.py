"""Box plot statistics: quartiles, whiskers and outliers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.operators.joins import null_safe_join
from evenmark.operators.selection import QUARTILES, exact_quantiles
from evenmark.workspace import tabled

# Maximum whisker length, as a multiple of the interquartile range (IQR).
WHISKER_IQR_MULTIPLIER = 1.5


class BoxPlots(NamedTuple):
    """``boxes`` has one row per group; ``outliers`` has the rows beyond a whisker, with their ``side``."""

    boxes: DataFrame
    outliers: DataFrame


def compute_box_plots(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    iqr_multiplier: float = WHISKER_IQR_MULTIPLIER,
) -> BoxPlots:
    """Compute exact box plot statistics per group, at any cardinality. Null and NaN values are ignored.

    A value more than ``iqr_multiplier`` IQRs outside the box is a ``low`` or ``high`` outlier. A whisker ends at the
    most extreme non-outlier value, or at the quartile if that is further out. The input is scanned several times.
    """
    df = df.filter(f"nanvl({value_col}, NULL) IS NOT NULL")
    margin = f"{iqr_multiplier}D * (p75 - p25)"
    side = F.expr(
        f"CASE WHEN {value_col} < p25 - {margin} THEN 'low' WHEN {value_col} > p75 + {margin} THEN 'high' END"
    )
    flagged = null_safe_join(
        df, tabled(exact_quantiles(df, by, value_col)), by
    ).withColumn("side", side)
    boxes = flagged.groupBy(*by, "n", *QUARTILES).agg(
        F.expr(f"min({value_col}) AS {value_col}_min"),
        F.expr(f"max({value_col}) AS {value_col}_max"),
        F.expr(
            f"least(p25, min({value_col}) FILTER (WHERE side IS NULL)) AS whisker_low"
        ),
        F.expr(
            f"greatest(p75, max({value_col}) FILTER (WHERE side IS NULL)) AS whisker_high"
        ),
        F.expr("count_if(side = 'low') AS low_outliers"),
        F.expr("count_if(side = 'high') AS high_outliers"),
    )
    stat_cols = [
        f"{value_col}_min",
        "whisker_low",
        *QUARTILES,
        "whisker_high",
        f"{value_col}_max",
    ]
    return BoxPlots(
        boxes.select(*by, "n", *stat_cols, "low_outliers", "high_outliers"),
        flagged.filter("side IS NOT NULL").select(*df.columns, "side"),
    )
