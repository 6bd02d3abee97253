"""Tests comparing indexed rewrite rules with applying every rule sequentially. All names and rules are synthetic."""

import random
import re
import string
from itertools import product

import pytest

from evenmark.functions.patterns import extract_required_literals
from evenmark.jobs import JOBS
from evenmark.operators import abbreviations, rule_books
from evenmark.operators.rule_books import RuleIndex, apply_rewrite_rules
from evenmark.sources.stored import read_stored_table
from tests.helpers import (
    assert_matches_sql,
    make_df,
    sort_rows,
    simulate_executor_loss,
    collect_sorted,
    write_table,
)

RULE_SCHEMA = "step_no int, find_regex string, replacement string"

LITERALS = {
    "UNIVERSITY( OF)?": ["UNIVERSITY"],
    "HEALTH SCIENCES? CENTER": ["HEALTH SCIENCE"],
    r" - PARK| \(FOREIGN\)": [" - PARK", " (FOREIGN)"],
    "(?<![A-Z])COLEGE(?![A-Z])": ["COLEGE"],
    r"^\bST\.\s+é😀[)|\]]AB{2,}?$": ["ST."],
    r"((A|B)(C|\)))DE\p{Lu}": ["DE"],
    **dict.fromkeys(
        [
            "",
            "A|",
            "A|B*",
            "(AB)",
            "(?i)ABC",
            "AB(?x) C",
            r"\QAB\E",
            r"\x41B",
            r"(A)\1B",
            "[[A]B]C",
        ],
        [""],
    ),
}


def reference_apply_rules(label: str | None, rules: list[tuple]) -> tuple:
    text, applied_steps = label, []
    for step_no, pattern, replacement in sorted(rules) if label is not None else ():
        if (rewritten := re.sub(pattern, lambda _: replacement, text)) != text:
            text = rewritten
            applied_steps = [*applied_steps, step_no]
    return label, text, applied_steps


def random_pattern(rng: random.Random) -> str:
    tokens = [
        *"ABC" * 6,
        r"\.",
        ".",
        "[AB]",
        "(A|BC)",
        "(?:C)",
        "A?",
        "B+",
        "C{2}",
        r"\b",
        "(?!A)",
        "(?<=B)",
    ]
    return "|".join(
        "".join(rng.choices(tokens, k=rng.randint(2, 6)))
        for _ in range(rng.choice([1, 1, 2]))
    )


def test_extracts_required_literals_from_known_patterns(spark):
    patterns_df = make_df(spark, zip(LITERALS), "pattern string")
    assert (
        dict(
            patterns_df.select(
                "pattern", extract_required_literals("pattern")
            ).collect()
        )
        == LITERALS
    )


def test_every_matching_text_contains_a_required_literal(spark):
    rng = random.Random(8)
    patterns_df = make_df(
        spark, [(random_pattern(rng),) for _ in range(400)], "pattern string"
    )
    texts = ["".join(letters) for letters in product("ABC.", repeat=5)]
    for pattern, literals in patterns_df.select(
        "pattern", extract_required_literals("pattern")
    ).collect():
        assert all(
            any(literal in text for literal in literals)
            for text in filter(re.compile(pattern).search, texts)
        )


@pytest.mark.parametrize("max_passes", [0, 2, 16])
def test_rewrite_rules_match_sequential_reference_for_any_max_passes(
    spark, monkeypatch, max_passes
):
    monkeypatch.setattr(rule_books, "PAGE_RULES", 25)
    rng = random.Random(9)
    patterns = (
        pattern
        for pattern in iter(lambda: random_pattern(rng), None)
        if not re.search(pattern, "B")
    )
    steps = rng.sample(range(-50, 500), 60)
    rules = [
        (step, next(patterns), rng.choice(["", "C", "AB", "$1\\", "ABCA"]))
        for step in steps
    ]
    rules += [(600, "(?i)x", "Y"), (601, "Y", "Y"), (602, "Y", "ZZZZZ")]
    rules += [(-99, "ZZZZZ", "too late"), (603, "^$", "none")]
    labels = [
        None,
        "",
        "x",
        *("".join(rng.choices("ABC.", k=rng.randrange(9))) for _ in range(300)),
    ]

    result_df = apply_rewrite_rules(
        make_df(spark, zip(labels), "label string"),
        make_df(spark, rules, RULE_SCHEMA),
        max_passes,
    )
    simulate_executor_loss(spark)
    expected = sort_rows(reference_apply_rules(label, rules) for label in set(labels))
    assert (
        collect_sorted(result_df) == expected and ("x", "ZZZZZ", [600, 602]) in expected
    )


def test_rule_index_prunes_non_matching_rules(spark):
    rng = random.Random(10)
    words = [
        "".join(rng.choices(string.ascii_uppercase, k=6)) + "OLOGY" for _ in range(5000)
    ]
    rules_df = make_df(
        spark,
        [(step, rf"\b{word}\b", word[:3]) for step, word in enumerate(words)],
        RULE_SCHEMA,
    )
    texts_df = make_df(
        spark,
        [(" OF ".join(rng.sample(words, 2)),) for _ in range(1000)],
        "text string",
    )
    assert RuleIndex(rules_df, texts_df).candidates(texts_df).count() == 2 * 1000


def test_indexed_abbreviations_match_reference_sql(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(abbreviations, "FOLDED_RULE_BYTES", 1)
    monkeypatch.delattr(abbreviations, "_folded")
    assert_matches_sql(
        JOBS["school_abbreviations"](spark, awkward_dir),
        "school_abbreviations",
        awkward_dir,
    )


def test_typo_correction_enables_abbreviation_and_unused_rules_are_reported(
    spark, tmp_path
):
    official_names = ["Oak College", "STATES", "STATE", "SLATES"]
    raw_names = ["oak  colege colege", "sates state", "COLEGES éa", " NA "]
    contacts = [
        {"cas_id": n, "cycle_year": 2025, "pharmacy_school_name_0": name}
        for n, name in enumerate(official_names)
    ]
    rows = [
        {"cohort_id": 1, "cas_id": n, "custom_questions_pharmacy_school": name}
        for n, name in enumerate(raw_names)
    ]
    rule = {
        "rule_set": "school",
        "step_no": 1,
        "find_regex": "COLLEGE",
        "replacement": "C",
    }
    write_table(tmp_path, "contacts", contacts)
    write_table(
        tmp_path, "app_exports_phased", [*rows, rows[0], rows[0] | {"cohort_id": 2}]
    )
    data_dir = write_table(
        tmp_path,
        "label_rules",
        [rule, rule | {"rule_set": "interest", "find_regex": "A"}],
    )

    assert collect_sorted(
        JOBS["school_rule_book"](spark, data_dir, data_dir)
        .filter("cohort_id = 1")
        .drop("cohort_id")
    ) == [
        (0, "OAK COLEGE COLEGE", "OAK C C", 2),
        (1, "SATES STATE", "SLATES STATE", 1),
        (2, "COLEGES éA", "COLEGES éA", 0),
        (3, None, None, 0),
    ]
    usage_df = read_stored_table(spark, f"{data_dir}/school_rule_use")
    assert collect_sorted(usage_df, "step_no") == [
        (step_no,) for step_no in range(1, 18)
    ]
    applied_rules = collect_sorted(
        usage_df.filter("candidates > 0"), "replacement", "candidates"
    )
    assert applied_rules == [("C", 2), ("COLLEGE", 2), ("SLATES", 1)]
