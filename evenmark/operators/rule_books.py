"""Apply a large, ordered set of rewrite rules, of which only a few match any given label.

Each rule is stored in an inverted index, keyed by a short substring that all its matches contain. Labels are joined to
the index on their own substrings, and only those candidate rules are evaluated. The first one that changes the label is
applied. The rewritten text may match other rules, so it is looked up again, among the later rules only. The result is
identical to running every rule sequentially, but takes only one pass per rule that changes a given label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions.labels import replace_matches
from evenmark.functions.patterns import extract_required_literals
from evenmark.operators.dedupe import get_latest_records
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank
from evenmark.operators.reshape import union_by_name
from evenmark.workspace import release_tables, materialize_step, tabled

# Length of an index key. A required literal that is shorter than this is used whole.
KEY_LENGTH = 4

# Labels that still change after this many passes fall back to evaluating all remaining rules, in batches.
MAX_PASSES = 16
PAGE_RULES = 2000

_RULE_COLUMNS = ("step_no", "find_regex", "replacement")


class RuleIndex:
    """Inverted index of rules. Each required literal is keyed by its least frequent substring in ``texts_df``."""

    def __init__(self, rules: DataFrame, texts_df: DataFrame):
        key_counts = (
            texts_df.select(
                F.explode(_distinct_substrings("text", KEY_LENGTH)).alias("key")
            )
            .groupBy("key")
            .count()
        )
        literals = rules.select(
            *_RULE_COLUMNS,
            F.explode(extract_required_literals("find_regex")).alias("literal"),
        )
        candidate_keys = null_safe_join(
            literals.withColumn(
                "key", F.explode(_distinct_substrings("literal", KEY_LENGTH))
            ),
            key_counts,
            ["key"],
        )
        rarest_key = F.expr("min(struct(coalesce(count, 0), key)).key AS key")
        self._entries = tabled(
            candidate_keys.groupBy(*_RULE_COLUMNS, "literal").agg(rarest_key)
        )
        self._lengths = self._entries.agg(F.collect_set(F.length("key"))).first()[
            0
        ] or [KEY_LENGTH]

    def candidates(self, texts_df: DataFrame) -> DataFrame:
        """Join each row to every rule that might match its ``text``."""
        keys = F.array_distinct(
            F.concat(
                *(_distinct_substrings("text", length) for length in self._lengths)
            )
        )
        joined = null_safe_join(
            texts_df.withColumn("key", F.explode(keys)), self._entries, ["key"], "inner"
        )
        return joined.filter("contains(text, literal)").drop("key", "literal")


def apply_rewrite_rules(
    labels: DataFrame, rules: DataFrame, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each distinct ``label`` with its rewritten ``text`` and, in ``acted``, the ``step_no`` of each applied rule.

    Each rule runs once, in order of ``step_no``, which must be unique. It replaces every match of ``find_regex`` with
    the literal ``replacement``, and counts as applied only if the text changed. A null label stays null.
    """
    return materialize_step(_apply_rules, labels, rules, max_passes)


def _apply_rules(labels: DataFrame, rules: DataFrame, max_passes: int) -> DataFrame:
    rules = rules.select(*_RULE_COLUMNS).withColumn(
        "step_no", F.col("step_no").cast("long")
    )
    distinct_labels = labels.select("label").distinct()
    states = [
        tabled(
            distinct_labels.selectExpr(
                "label", "label AS text", "CAST(array() AS array<long>) AS acted"
            )
        )
    ]
    index = RuleIndex(rules, states[0])
    for _ in range(max_passes):
        states.append(tabled(_apply_next_matching_rule(states[-1], index)))
        if states[-1].isEmpty():
            break
    else:
        states.append(_apply_remaining_rules(states[-1], rules))
    return get_latest_records(union_by_name(states), ["label"], ["acted"])


def _apply_next_matching_rule(state_df: DataFrame, index: RuleIndex) -> DataFrame:
    """Apply the next rule that changes each label, and return only the labels that changed."""
    pending = index.candidates(state_df).filter(
        "size(acted) = 0 OR step_no > array_max(acted)"
    )
    evaluated = pending.withColumn(
        "outcome", replace_matches("text", "find_regex", "replacement")
    )
    first_change = F.expr(
        "min(struct(step_no, outcome)) FILTER (WHERE outcome != text) AS first"
    )
    changed = (
        evaluated.groupBy("label", "acted")
        .agg(first_change)
        .filter("first IS NOT NULL")
    )
    return changed.selectExpr(
        "label", "first.outcome AS text", "array_append(acted, first.step_no) AS acted"
    )


def _apply_remaining_rules(state_df: DataFrame, rules: DataFrame) -> DataFrame:
    def apply_rule(state: Column, rule: Column) -> Column:
        rewritten = replace_matches(
            state["text"], rule["find_regex"], rule["replacement"]
        )
        is_pending = F.coalesce(
            rule["step_no"] > F.try_element_at(state["acted"], F.lit(-1)), F.lit(True)
        )
        next_state = F.struct(
            rewritten.alias("text"),
            F.array_append(state["acted"], rule["step_no"]).alias("acted"),
        )
        return F.when(is_pending & (rewritten != state["text"]), next_state).otherwise(
            state
        )

    ranked_rules = tabled(add_rank(rules.distinct(), ["step_no"], [], "number"))
    for batch_start in range(1, ranked_rules.count() + 1, PAGE_RULES):
        batch_rules = ranked_rules.filter(
            F.col("number").between(batch_start, batch_start + PAGE_RULES - 1)
        )
        batch = batch_rules.agg(
            F.sort_array(F.collect_list(F.struct(*_RULE_COLUMNS))).alias("page")
        )
        applied = null_safe_join(state_df, batch, []).withColumn(
            "end", F.aggregate("page", F.struct("text", "acted"), apply_rule)
        )
        previous_df = state_df
        state_df = tabled(applied.select("label", "end.*"))
        if batch_start > 1:
            release_tables(previous_df)
    return state_df


def _distinct_substrings(text: str, length: int) -> Column:
    """Return the distinct substrings of the given length, or the whole text if it is shorter."""
    start_positions = f"sequence(1, greatest(length({text}) - {length} + 1, 1))"
    return F.expr(
        f"array_distinct(transform({start_positions}, start -> substr({text}, start, {length})))"
    )
