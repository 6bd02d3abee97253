"""Extract values from raw export records, regardless of which columns their file has or in what order.

:func:`with_column_positions` resolves column positions once per file. The other functions build expressions over the
records that :func:`evenmark.sources.csv_text.parse_records` produces from those files. Missing columns read as null.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import ColumnOrName, cells
from evenmark.layouts import APPLICATION_PREFIX, PHASE_TWO
from evenmark.operators.profiles import INTEREST_COLUMNS
from evenmark.policy import PHASE_TWO_MARKER
from evenmark.sources.csv_text import cell_at, find_column_positions

NAME_COLUMNS = ("first_name", "last_name")
PROFILE_COLUMNS = ("school", "gpa", *INTEREST_COLUMNS, "in_house_rec")
SCHOOL_COLUMN_PATTERN = r"(?s)\A(?!.*gpa).*pharmacy_school"

# Maps each scalar field to a pattern that must match exactly one column in the header.
_SINGLE_COLUMN_PATTERNS = {
    **{
        name: rf"\A{name}\z"
        for name in (*NAME_COLUMNS, "designation_0", "designation_1")
    },
    **{
        name: rf"\Acustom_field_{name}\z"
        for name in (*INTEREST_COLUMNS, "school_score")
    },
    "in_house_rec": r"\Acustom_field_in-house_rec\z",
    "school": SCHOOL_COLUMN_PATTERN,
    "gpa": "gpa",
}

# Maps each vote count to the question names that the portal has used for it.
VOTE_QUESTIONS = {
    "onsite_yes": ("yes", "interview_1_yes_0_no"),
    "onsite_no": ("no",),
    "video_first": ("video_interview_first",),
}


def with_column_positions(files: DataFrame) -> DataFrame:
    """Add profile and review slot column positions, and flags for the vote questions present. Requires ``header``."""

    def find_unique_position(pattern: str) -> Column:
        positions = find_column_positions(pattern)
        return F.when(F.size(positions) == 1, F.get(positions, 0))

    def find_slot_positions(score_name: Column) -> Column:
        def find_field_position(field: str) -> Column:
            return (
                F.array_position(
                    "slot_names", F.replace(score_name, F.lit("score"), F.lit(field))
                )
                - 1
            ).cast("int")

        positions = [
            find_field_position(field).alias(field)
            for field in ("reviewer", "score", "remark")
        ]
        for name, questions in VOTE_QUESTIONS.items():
            positions.append(
                F.array(
                    *(
                        find_field_position(f"question_{question}_score")
                        for question in questions
                    )
                ).alias(name)
            )
        return F.struct(
            score_name.startswith(PHASE_TWO.prefix).alias("second_phase"), *positions
        )

    def has_slot_column(pattern: str) -> Column:
        return F.exists("slot_names", lambda name: name.rlike(rf"\A{pattern}_[0-9]+\z"))

    # Identify slot columns by the text after the prefix, because some years spell the prefix in the singular.
    slot_names = F.transform(
        "header",
        lambda name: F.regexp_extract(name, rf"\A{APPLICATION_PREFIX}(.+)\z", 1),
    )
    phase_pattern = f"(?:{PHASE_TWO.prefix})?"
    score_names = F.array_distinct(
        F.filter(
            "slot_names", lambda name: name.rlike(rf"\A{phase_pattern}score_[0-9]+\z")
        )
    )
    question_flags = (
        has_slot_column(
            f"{phase_pattern}question_(?:{'|'.join(questions)})_score"
        ).alias(name)
        for name, questions in VOTE_QUESTIONS.items()
    )
    return files.withColumn("slot_names", slot_names).select(
        *files.columns,
        F.struct(
            *(
                find_unique_position(pattern).alias(name)
                for name, pattern in _SINGLE_COLUMN_PATTERNS.items()
            )
        ).alias("values_at"),
        F.transform(score_names, find_slot_positions).alias("slots_at"),
        F.struct(*question_flags).alias("asked"),
        has_slot_column(f"{PHASE_TWO.prefix}(?:reviewer|score|remark)").alias(
            "has_second_phase"
        ),
    )


def values(*names: str) -> list[Column]:
    """Cleaned names and profile values. One that several columns could give is null rather than guessed."""
    parsers = {
        "gpa": cells.number,
        "in_house_rec": cells.is_yes,
        **dict.fromkeys(INTEREST_COLUMNS, cells.interest),
    }
    return [
        parsers.get(name, cells.text)(F.get("fields", F.col("values_at")[name])).alias(
            name
        )
        for name in names
    ]


def applied_for_second_phase() -> Column:
    """Return whether either of the record's designations contains the phase two marker."""
    designations = F.array(*values("designation_0", "designation_1"))
    return F.exists(
        designations, lambda text: text.contains(PHASE_TWO_MARKER)
    ).eqNullSafe(True)


def extract_reviews() -> Column:
    """Return an array of slots with a numeric score: ``second_phase``, ``reviewer``, ``score``, ``fit`` and votes."""

    def parse_slot(positions: Column) -> Column:
        return F.struct(
            positions["second_phase"].alias("second_phase"),
            cell_at(positions["reviewer"]).alias("reviewer"),
            cells.number(F.get("fields", positions["score"])).alias("score"),
            cells.first_digit(F.get("fields", positions["remark"])).alias("fit"),
            *(
                F.array_contains(read_all(positions[name], cells.vote), True).alias(
                    name
                )
                for name in VOTE_QUESTIONS
            ),
        )

    return F.filter(
        F.transform("slots_at", parse_slot), lambda slot: slot["score"].isNotNull()
    )


def count_votes(reviews_column: str = "reviews") -> list[Column]:
    """Count each vote in the :func:`extract_reviews` array; null without reviews or if the file lacks the question."""
    count_template = "IF(asked.{1} AND size({0}) > 0, bigint(size(filter({0}, review -> review.{1}))), NULL) AS {1}"
    return [
        F.expr(count_template.format(reviews_column, name)) for name in VOTE_QUESTIONS
    ]


def read_all(positions: ColumnOrName, parser: Callable[[Column], Column]) -> Column:
    """Return the fields at an array of positions, with ``parser`` applied to each."""
    return F.transform(positions, lambda position: parser(F.get("fields", position)))
