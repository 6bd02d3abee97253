"""Tests for fuzzy name matching and programme overlap, checked against brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict

import pytest

from evenmark.operators.matching import fuzzy_match_names
from evenmark.operators.overlap import find_similar_programmes
from evenmark.plans.applicants.schools import school_name_matching
from tests.helpers import assert_rows_equal, make_df, collect_sorted, write_table


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(second, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def misspell(rng: random.Random, name: str, alphabet: str) -> str:
    for _ in range(rng.randrange(6)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )
    return name


@pytest.mark.parametrize("max_edits", [1, 3])
def test_fuzzy_match_names_matches_brute_force(spark, max_edits):
    # Generate names from a small alphabet so that near misses and ties are common.
    rng = random.Random(max_edits)
    alphabet = "ABÉ😀 "
    official_names = {
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 5, 9, 12, 13, 20])))
        for _ in range(50)
    }
    input_names = {
        misspell(rng, name, alphabet)
        for name in sorted(official_names)
        for _ in range(10)
    }
    expected = []
    for name in input_names:
        distance, nearest = min(
            (edit_distance(name, other), other) for other in official_names
        )
        expected.append(
            (name, nearest, distance) if distance <= max_edits else (name, None, None)
        )

    input_df = make_df(spark, [(name,) for name in input_names], "typed string")
    official_df = make_df(
        spark,
        [(name,) for name in [*official_names, *official_names, None]],
        "official string",
    )
    assert_rows_equal(
        collect_sorted(
            fuzzy_match_names(input_df, "typed", official_df, "official", max_edits)
        ),
        expected,
    )


def test_school_names_are_normalised_and_counted_once_per_candidate(spark, tmp_path):
    input_names = [
        (1, " elm  university"),
        (1, " elm  university"),
        (2, "Elm University"),
        (3, "ELM UNIVRSTY"),
    ]
    input_names += [(4, "ELM U"), (5, "NA"), (6, None), (7, "ELX UNIVERSITY")]
    export_rows = [
        {"cohort_id": 1, "cas_id": cas_id, "custom_questions_pharmacy_school": name}
        for cas_id, name in input_names
    ]
    write_table(tmp_path, "app_exports_phased", export_rows)
    official_names = ["Elm   University ", "ELK UNIVERSITY", "", None]
    contacts = [
        {"cas_id": n, "cycle_year": 2020, "pharmacy_school_name_0": name}
        for n, name in enumerate(official_names)
    ]
    assert collect_sorted(
        school_name_matching(spark, write_table(tmp_path, "contacts", contacts))
    ) == [
        ("ELM U", 1, None, None),
        ("ELM UNIVERSITY", 2, "ELM UNIVERSITY", 0),
        ("ELM UNIVRSTY", 1, "ELM UNIVERSITY", 2),
        ("ELX UNIVERSITY", 1, "ELK UNIVERSITY", 1),
    ]


@pytest.mark.parametrize(
    "max_choices", [3, 100], ids=["some apply everywhere", "all are paired"]
)
def test_similar_programmes_match_exact_jaccard_ranking(spark, max_choices):
    rng = random.Random(5)
    choices = [40, 40, 22, 15, *(rng.choice([1, 1, 1, 2, 3]) for _ in range(90))]
    rows = [
        (year, program, cas_id)
        for year in (2025, 2026)
        for cas_id, count in enumerate(choices)
        for program in rng.sample(range(45), count)
    ]
    applicants = defaultdict(set)
    for year, program, cas_id in rows:
        applicants[year, program].add(cas_id)
    expected = []
    for (year, program), applicant_ids in applicants.items():
        overlap_counts = Counter(
            rival
            for other_year, rival, cas_id in rows
            if other_year == year and cas_id in applicant_ids
        )
        del overlap_counts[program]
        ranked = sorted(
            (-count / len(applicant_ids | applicants[year, rival]), rival, count)
            for rival, count in overlap_counts.items()
        )
        expected += [
            (year, program, rival, n + 1, count, -score)
            for n, (score, rival, count) in enumerate(ranked[:5])
        ]

    choices = make_df(
        spark, rows + rows[:30], "cycle_year int, program_id long, cas_id long"
    )
    assert_rows_equal(
        collect_sorted(find_similar_programmes(choices, 5, max_choices)), expected
    )
