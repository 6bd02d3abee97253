"""Correct and abbreviate free-text school names using human-readable, editable rewrite rules."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank
from evenmark.operators.reshape import union_with_source_label
from evenmark.operators.rule_books import apply_rewrite_rules
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir, tabled

# Deleting a letter from a shorter word too often produces another valid word.
MIN_TYPO_WORD_LENGTH = 6


def school_rule_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fix missing-letter typos in free-text school names, then abbreviate them, using one ordered set of rewrite rules.

    Typo rules run first because an abbreviation often matches only the corrected name. Publishes the rules as
    ``school_rule_book`` and the number of candidates each rule affected as ``school_rule_use``, to reveal unused rules.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    official_names = (
        read_table(spark, data_dir, "contacts")
        .select("pharmacy_school_name_0")
        .distinct()
    )
    rules_by_purpose = {
        "typo": build_typo_rules(
            official_names.select(
                _normalise_name("pharmacy_school_name_0").alias("name")
            )
        ),
        "abbreviation": read_table(spark, data_dir, "label_rules").filter(
            "rule_set = 'school'"
        ),
    }
    sort_order = [F.asc_nulls_last("spelling"), "step_no"]
    numbered_rules = add_rank(
        tabled(union_with_source_label(rules_by_purpose, "purpose")),
        sort_order,
        [],
        "number",
    )
    rules = numbered_rules.selectExpr(
        "number AS step_no", "purpose", "find_regex", "replacement"
    )
    rules = publish(rules, f"{output_dir}/school_rule_book")

    export = read_table(spark, data_dir, "app_exports_phased")
    entered_names = tabled(
        export.select(
            *CANDIDATE_KEY,
            _normalise_name("custom_questions_pharmacy_school").alias("label"),
        ).distinct()
    )
    rewritten = null_safe_join(
        entered_names, apply_rewrite_rules(entered_names, rules), ["label"]
    )
    usage_counts = count_by(
        rewritten.selectExpr("explode(acted) AS step_no"), ["step_no"], "candidates"
    )
    publish(
        rules.join(usage_counts, "step_no", "left").fillna({"candidates": 0}),
        f"{output_dir}/school_rule_use",
    )
    return rewritten.selectExpr(
        *CANDIDATE_KEY,
        "label AS typed_name",
        "text AS school_label",
        "size(acted) AS rules_acted",
    )


def build_typo_rules(names: DataFrame) -> DataFrame:
    """Build a correction rule for each ``spelling`` formed by deleting one letter from a long word in ``name``.

    Rules match whole words only. A spelling that is itself a word in ``names`` is not treated as a typo. If a spelling
    has several possible corrections, the alphabetically first is used.
    """
    words = tabled(
        names.selectExpr(
            "explode(regexp_extract_all(name, '[A-Z]+', 0)) AS word"
        ).distinct()
    )
    deletions_expr = "explode(transform(sequence(1, length(word)), at -> overlay(word, '', at, 1))) AS spelling"
    typos = words.filter(f"length(word) >= {MIN_TYPO_WORD_LENGTH}").selectExpr(
        "word", deletions_expr
    )
    corrections = typos.groupBy("spelling").agg(F.expr("min(word) AS replacement"))
    rules = corrections.join(words.toDF("spelling"), "spelling", "left_anti")
    return rules.selectExpr(
        "*", "'(?<![A-Z])' || spelling || '(?![A-Z])' AS find_regex"
    )


def _normalise_name(column_name: str) -> Column:
    return F.regexp_replace(
        F.translate(cells.text(column_name), ascii_lowercase, ascii_uppercase),
        " {2,}",
        " ",
    )
