"""Generate a small set of all input tables with dense edge-case coverage.

All names, comments and malformed files are synthetic. The data includes ties, missing values, duplicates, unknown
cohorts, unparseable numbers, late-arriving entries, and timestamps on the boundaries of the jobs' rules.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from evenmark.policy import CORE_PANELS
from tests.helpers import export_file, write_table

MISSING_VALUES = [None, "", "  ", "NA", " NA "]
SCORES = [
    *["20", "20", "31", "31.5", " 27 ", "12.25", "44", "0", "+8", "-3", "020.50", "310"]
    * 2,
    *[
        "n/a",
        "NaN",
        "1e2",
        "31,5",
        "28/40",
        "３２",
        ".5",
        "5.",
        "20\n",
        "\t20",
        "na",
        *MISSING_VALUES,
    ],
]
REMARKS = [
    *[
        "Fit: 6",
        "4",
        "2",
        "0",
        "Leadership: 7 - Great Fit",
        "MMI 1-2: 1- Poor Fit",
        "MMI 1-2: 6",
    ]
    * 3,
    *[
        "10 - Great Fit",
        "6.5",
        "Admin:3",
        "Preceptors: 5",
        "Preceptor: 2",
        "Case - UTI: 8- Great Fit",
        "-1",
    ],
    *["Group Activity: 6", "leadership: 3", "undecided", "MMI 1-2", "７", None, "NA"],
]
REVIEWERS = [
    "Ana",
    "Ana",
    "ana",
    " Ana ",
    "Bo",
    "Bo",
    "Zoé",
    "Zoe\N{COMBINING ACUTE ACCENT}",
    "Ｚ",
    "😀",
    None,
    "NA",
]
VOTES = ["0", "1", "1", "2", "1.00", "0.0", "Y", None, ""]
COMMENTS = [
    *[
        'said "fine", twice',
        "back\\slash\\",
        'quote at the end\\"',
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
    ],
    *[
        "\nleading break",
        "trailing break\r\n",
        "\ttab",
        '"NA"',
        '""',
        '"',
        "#1",
        "é😀",
        "a|b",
        "long. " * 3000,
        *MISSING_VALUES,
    ],
]
LAST_NAMES = [
    "Oak",
    "oak",
    " Oak ",
    "Elm",
    "Ash",
    "Fir",
    "Yew",
    "O'Pine, Jr.",
    None,
    "NA",
]
SCHOOLS = [
    "UNIVERSITY OF ELM",
    "UNIVERSITY  OF ELM",
    "university of elm",
    "OAK UNIVERSITY - PARK",
    "ÉCOLE",
    *MISSING_VALUES[:3],
]
GPAS = ["3.5", "3.125", "3.375", " 4 ", "Pass", None]
INTERESTS = [
    "Cardiology",
    "Oncology",
    "oncology",
    "Not Specified",
    "Not Specified Oncology",
    "Gone",
    None,
    "NA",
]
DESIGNATIONS = [
    "PGY 1 - Phase II",
    "PGY 1 - Phase II",
    "PGY 1",
    "phase ii",
    "Phase III",
    None,
]

# Cohort 99 is an orphan key: it has rows in every table but is missing from the cohorts table.
COHORT_IDS = [1, 1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 99]
COHORT_ATTRIBUTES = [
    (1, 2025, 1),
    (1, 2021, 1),
    (1, 2023, 1),
    (1, 2025, 2),
    (2, 2025, 1),
    (3, 2025, 1),
    (2, 2021, 1),
]

# Daylight saving time starts the following night in parts of the United States.
FEED_START = datetime(2025, 3, 8, 2)


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write all input tables to a directory and return its path."""
    rng = random.Random(seed)
    for name, columns in _make_wide_layouts().items():
        write_table(data_dir, name, _make_wide_rows(rng, columns))
    write_table(data_dir, "cohorts", _make_cohorts())
    write_table(data_dir, "phase_two_scores", _make_workbook(rng))
    write_table(data_dir, "score_entries", _entries(rng))
    write_table(data_dir, "export_files", _make_export_files(rng))
    write_table(data_dir, "contacts", _make_contacts(rng))
    write_table(data_dir, "state_outlines", _make_state_outlines())
    return write_table(data_dir, "label_rules", _make_rules())


def _slots(prefix: str, fields: dict[str, list], count: int) -> dict[str, list]:
    return {
        f"{prefix}{field}_{slot}": values
        for slot in range(count)
        for field, values in fields.items()
    }


def _make_wide_layouts() -> dict[str, dict[str, list]]:
    names = {"first_name": ["Kim", " Lee", None], "last_name": LAST_NAMES}
    profile = {
        **{f"custom_field_interest_{choice}": INTERESTS for choice in (1, 2, 3)},
        "custom_field_school_score": ["0", "2", "high", None],
        "custom_field_in_house_rec": ["Y", " Y", "N", "y", "Yes", None, "NA"],
    }
    legacy_columns = {
        **names,
        "pharmacy_school_name_0": SCHOOLS,
        "pharmacy_school_gpa_0": GPAS,
        **profile,
    }
    review = {"reviewer": REVIEWERS, "score": SCORES, "remark": REMARKS}
    interview = {"interviewer": REVIEWERS, "score": SCORES, "remarks": REMARKS}
    screening = _slots("assignments_application_scoring_", review, 3)
    ratings = [
        "Highly Recommend",
        " Highly Recommend",
        "highly recommend",
        "Recommend",
        *MISSING_VALUES,
    ]
    references = _slots(
        "reference_overall_", {"rating": ratings, "comments": COMMENTS}, 4
    )
    votes, panels, stations = {}, {}, {}
    for question in ("no", "yes", "video_interview_first"):
        votes |= _slots(f"vote_{question}_", {"score": VOTES, "comments": COMMENTS}, 3)
    for panel in ("leadership", "preceptor", "mmi_1_2", "residents", "admin"):
        panels |= _slots(f"interview_{panel}_", interview, 3)
    for station in (
        "leadership",
        "preceptors",
        "case_copd",
        "soap_note",
        "ice_breaker",
        "group_activity",
    ):
        stations |= _slots(
            f"interview_{station}_", {"score": SCORES, "remarks": REMARKS}, 2
        )
    vote = {"vote_interview_1_yes_0_no_score": VOTES}
    free_text_columns = {**names, "custom_questions_pharmacy_school": SCHOOLS}
    return {
        "app_exports_video": legacy_columns
        | _slots("assignment_application_scoring_", review, 3)
        | _slots("interview_video_", interview, 2)
        | {"interview_preceptor_interviewer": REVIEWERS}
        | references,
        "app_exports_votes": legacy_columns | screening | votes | references,
        "app_exports_phased": free_text_columns
        | _slots("", {"designation": DESIGNATIONS}, 2)
        | screening
        | _slots("", vote, 3)
        | _slots("phase_ii_", review | vote, 3),
        "panel_exports": {
            **names,
            "pharmacy_school_name": SCHOOLS,
            "pharmacy_school_gpa": GPAS,
        }
        | profile
        | screening
        | panels,
        "station_exports": {**free_text_columns, "cumulative_gpa": GPAS}
        | _slots("assignments_application_scoring_", {"score": SCORES}, 3)
        | stations,
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 20
    return rng.sample(rows, len(rows))


def _make_wide_rows(rng: random.Random, columns: dict[str, list]) -> list[dict]:
    rows = []
    for cohort_id, cas_id in sorted(
        {(rng.choice(COHORT_IDS), rng.randrange(-3, 70)) for _ in range(260)}
    ):
        fill_rate = rng.choice([1, 1, 1, 1, 0.5, 0.1, 0])
        cells = {
            name: rng.choice(values) if rng.random() < fill_rate else None
            for name, values in columns.items()
        }
        rows.append({"cohort_id": cohort_id, "cas_id": cas_id, **cells})
    return _shuffle_with_duplicates(
        rng, [*rows, {**dict.fromkeys(rows[0]), "cohort_id": 8, "cas_id": 2**62}]
    )


def _make_cohorts() -> list[dict]:
    excluded_names = [
        ["Oak", "Oak", None],
        None,
        [],
        ["OAK", " Elm"],
        ["NA"],
        ["Ash", "Fir"],
        None,
    ]
    return [
        {
            "cohort_id": cohort_id,
            "program_id": program,
            "cycle_year": year,
            "phase": phase,
            "track": ["general", "day/night: 50%"][cohort_id % 2],
            "delivery": "table",
            "review_deadline": FEED_START + timedelta(days=14),
            "excluded_last_names": names,
        }
        for cohort_id, ((program, year, phase), names) in enumerate(
            zip(COHORT_ATTRIBUTES, excluded_names), start=1
        )
    ]


def _make_workbook(rng: random.Random) -> list[dict]:
    numeric_columns = ["gpa", "application_score", "application_fit"]
    numeric_columns += [
        f"{panel}{suffix}_{n}"
        for panel in CORE_PANELS
        for suffix in ("", "_fit")
        for n in (1, 2)
    ]
    rows = [
        {
            "row_id": row_id,
            "cohort_id": rng.choice(COHORT_IDS),
            "designation": rng.choice([*DESIGNATIONS, "PGY 1 - Phase II "]),
            "last_name": rng.choice(LAST_NAMES),
            **{
                name: rng.choice([1.0, 2.0, 6.5, 6.5, None, float("nan")])
                for name in numeric_columns
            },
        }
        for row_id in range(120)
    ]
    return [
        *rows,
        {
            "row_id": 120,
            "cohort_id": 1,
            "designation": DESIGNATIONS[0],
            "leadership_1": 3.0,
        },
    ]


def _entries(rng: random.Random) -> list[dict]:
    epsilon = timedelta(microseconds=1)
    delays = [
        timedelta(0),
        timedelta(0),
        -epsilon,
        timedelta(days=1),
        timedelta(days=1) + epsilon,
        timedelta(days=20),
    ]
    rows = []
    for entry_id in rng.sample(range(5000), 2500):
        day = timedelta(days=rng.choice([0, 1, 14, 15]))
        entered_at = (
            FEED_START
            + day
            + timedelta(minutes=30 * rng.randrange(40))
            + rng.choice([0, 0, 0, 1]) * epsilon
        )
        cas_id = rng.choice([rng.randrange(4), rng.randrange(60), rng.randrange(60)])
        rows.append(
            {
                "entry_id": entry_id,
                "cohort_id": rng.choice(COHORT_IDS),
                "cas_id": cas_id,
                "stage": rng.choice(
                    ["application"] * 6
                    + ["Application", "mmi", "mmi", "residents", "trial"]
                ),
                "slot": rng.choice([0, 0, 1, 1, 2, 2, 3, 7, -1]),
                "entry_type": rng.choice(
                    ["submit"] * 7 + ["assign", "assign", "retract", "SUBMIT"]
                ),
                "reviewer_id": rng.choice(
                    [
                        None,
                        2**60 + 1,
                        *[cas_id // 6 + step for step in (0, 0, 0, 1, 1, 2)] * 4,
                    ]
                ),
                "score": rng.choice(
                    [0.0, 14.0, 20.0, 20.0, 27.5, 33.0, 45.0] * 3
                    + [45.5, -1.0, None, float("nan")]
                ),
                "fit": rng.choice([0, 2, 3, 5, 8, 8, 9, -1, None]),
                "note": rng.choice([None, "see\nabove"]),
                "entered_at": entered_at,
                "received_at": entered_at + rng.choice(delays),
            }
        )
    return _shuffle_with_duplicates(rng, rows)


def _make_export_files(rng: random.Random) -> list[dict]:
    review = {"reviewer": REVIEWERS, "score": SCORES, "remark": REMARKS}
    notes = [comment for comment in COMMENTS if comment != "lone\rreturn"]
    layouts = [
        {
            "pharmacy_school_name_0": SCHOOLS,
            "pharmacy_school_gpa_0": GPAS,
            "reference_overall_comments_0": notes,
        }
        | _slots(
            "assignment_application_scoring_", review | {"question_yes_score": VOTES}, 2
        ),
        {
            "custom_questions_pharmacy_school": SCHOOLS,
            "other_pharmacy_school": SCHOOLS,
            "cumulative_gpa": GPAS,
        }
        | _slots("assignments_application_scoring_", review, 11),
        _slots("", {"designation": DESIGNATIONS}, 3)
        | _slots("assignments_application_scoring_phase_ii_", review, 2),
        {
            "gpa": GPAS,
            "gpa_2": GPAS,
            "interview_x_3": ["x"],
            'odd, "name"': ["x"],
            "interview_preceptor_score": ["1"],
        }
        | _slots("interview_mmi_1-2_", {"score": SCORES, "remarks": REMARKS}, 2)
        | _slots("interview_case_-_uti_", {"score": SCORES}, 2),
        {"note": ["same", " same ", "Same"], "spare": MISSING_VALUES},
    ]
    malformed = [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        "\r\n\n",
        "id,name\n1,x\n",
        "cas_id,A, a\n1,2,3\n",
        "cas_id,a",
        " \n",
    ]
    texts = [*malformed, *(_make_csv_text(rng, rng.choice(layouts)) for _ in range(60))]
    kinds = ["application", "interview"]
    files = [
        export_file(
            file_id,
            text,
            rng.randrange(5),
            cohort_id=rng.choice(COHORT_IDS),
            kind=rng.choice(kinds),
        )
        for file_id, text in enumerate(rng.sample(texts, len(texts)))
    ]
    return [
        *files,
        *(
            export_file(
                80 + n, _make_csv_text(rng, layouts[-1]), 9 - n % 3, cohort_id=8
            )
            for n in range(5)
        ),
    ]


def _make_csv_text(rng: random.Random, layout: dict[str, list]) -> str:
    ids = [
        *map(str, range(8)),
        " 3 ",
        "007",
        "9" * 18,
        "9" * 19,
        "x1",
        "1.0",
        "-1",
        "",
        "４",
    ]
    columns = {
        name: values
        for name, values in {"last_name": LAST_NAMES, **layout}.items()
        if rng.random() < 0.93
    }
    columns = dict(rng.sample([("cas_id", ids), *columns.items()], len(columns) + 1))
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows(
        [[]] * rng.randrange(2)
        + [[rng.choice([name, f" {name.upper()} "]) for name in columns]]
    )
    for _ in range(rng.choice([0, 14, 14, 14, 14, 14])):
        record = [rng.choice(values) for values in columns.values()]
        writer.writerow(rng.choice([record] * 9 + [record[:-1], [*record, ""], []]))
    csv_text = rng.choice(["", "\N{BYTE ORDER MARK}"]) + buffer.getvalue()
    return rng.choice([csv_text, csv_text.rstrip("\r\n")])


def _make_contacts(rng: random.Random) -> list[dict]:
    rows = [
        {
            "cas_id": cas_id,
            "cycle_year": year,
            "city": rng.choice(["Ely", "ely", " Ely", None]),
            "state": rng.choice(
                [
                    "AR",
                    "ar",
                    "Arden",
                    " ARDEN ",
                    "Brel",
                    "BR",
                    "corv",
                    "Nowhere",
                    None,
                    "NA",
                ]
            ),
            "pharmacy_school_name_0": rng.choice(SCHOOLS),
            "pharmacy_school_graduation_date_0": rng.choice(
                ["2021-05-14", "5/14/2021", "TBD", *MISSING_VALUES]
            ),
        }
        for cas_id, year in sorted(
            {(rng.randrange(60), rng.choice([2021, 2023])) for _ in range(120)}
        )
    ]
    return _shuffle_with_duplicates(rng, [*rows, {"cas_id": 1, "cycle_year": 2030}])


def _make_state_outlines() -> list[dict]:
    states = [
        ("arden", "AR"),
        ("arden", "AR"),
        ("arden", None),
        ("brel", "AR"),
        ("br", "BR"),
    ]
    states += [("corv", None), ("na", "NA")]
    return [
        {
            "point_id": n,
            "state_name": name,
            "state_code": code,
            "polygon_no": 1,
            "point_no": n,
            "lon": 0.5,
            "lat": n,
        }
        for n, (name, code) in enumerate(states)
    ]


def _make_rules() -> list[dict]:
    rules = [
        ("school", 20, "UNIV( OF)?", "U$1\\"),
        ("school", 3, "UNIVERSITY", "UNIV"),
        ("school", 100, " - PARK| \\(FOREIGN\\)", ""),
        ("interest", 1, "ology", "."),
        ("interest", 2, "Gone", ""),
        ("unused", 1, ".", "x"),
    ]
    return [
        dict(zip(["rule_set", "step_no", "find_regex", "replacement"], rule))
        for rule in rules
    ]
