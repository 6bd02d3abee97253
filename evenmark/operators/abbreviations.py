"""Label abbreviation using an arbitrary number of ordered rewrite rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmark.functions import literal
from evenmark.functions.labels import abbreviate
from evenmark.operators.joins import null_safe_join
from evenmark.operators.reshape import union_by_name
from evenmark.operators.rule_books import apply_rewrite_rules
from evenmark.operators.skew import broadcast_if_small, is_small
from evenmark.workspace import tabled

# Rule tables up to this size are joined to each label as an array and applied in full. Larger ones are indexed.
FOLDED_RULE_BYTES = 16_384


def with_abbreviations(
    df: DataFrame, rules: DataFrame, column_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Add or replace an abbreviated column for each ``{name: (label column, rule set)}`` in ``column_specs``.

    Labels repeat, so each distinct label is rewritten once and joined back. An empty rule set leaves labels unchanged.
    """
    stack_args = ", ".join(
        f"{literal(rule_set)}, {label_col}"
        for label_col, rule_set in column_specs.values()
    )
    labels = df.selectExpr(
        f"stack({len(column_specs)}, {stack_args}) AS (rule_set, label)"
    ).distinct()
    if is_small(rules, FOLDED_RULE_BYTES):
        abbreviations = _folded(labels, rules)
    else:
        abbreviations = union_by_name(
            _abbreviate_labels(labels, rules, rule_set)
            for rule_set in {set_name for _, set_name in column_specs.values()}
        )

    for output_col, (label_col, rule_set) in column_specs.items():
        lookup_df = abbreviations.filter(f"rule_set = {literal(rule_set)}").selectExpr(
            f"label AS {label_col}", "short AS _short"
        )
        df = (
            null_safe_join(df, broadcast_if_small(lookup_df), [label_col])
            .withColumn(output_col, F.col("_short"))
            .drop("_short")
        )
    return df


def _folded(labels: DataFrame, rules: DataFrame) -> DataFrame:
    sorted_rules = F.expr(
        "sort_array(collect_set(struct(step_no, find_regex, replacement))) AS rules"
    )
    labels_with_rules = null_safe_join(
        labels, rules.groupBy("rule_set").agg(sorted_rules), ["rule_set"]
    )
    return tabled(
        labels_with_rules.select(
            "rule_set", "label", abbreviate("label", "rules").alias("short")
        )
    )


def _abbreviate_labels(labels: DataFrame, rules: DataFrame, rule_set: str) -> DataFrame:
    in_rule_set = F.col("rule_set") == rule_set
    rewritten = apply_rewrite_rules(
        labels.filter(in_rule_set), rules.filter(in_rule_set)
    )
    return rewritten.select(
        F.lit(rule_set).alias("rule_set"), "label", F.col("text").alias("short")
    )
