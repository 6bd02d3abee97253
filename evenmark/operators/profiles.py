"""Clean candidate profiles (names, school and interests) and filter the candidates listed on a sheet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators import columns
from evenmark.operators.joins import apply_exclusion_list, star_join
from evenmark.policy import CANDIDATE_KEY, INTEREST_WEIGHTS, PHASE_TWO_MARKER

INTEREST_COLUMNS = tuple(
    f"interest_{choice}" for choice in range(1, len(INTEREST_WEIGHTS) + 1)
)

# Each spec maps an abbreviated column to its source column and abbreviation rule set.
SCHOOL_ABBREVIATION_SPEC = {"school_abbrev": ("school", "school")}
INTEREST_ABBREVIATION_SPEC = {
    f"{name}_abbrev": (name, "interest") for name in INTEREST_COLUMNS
}


def names() -> list[Column]:
    """Return the cleaned first and last name columns."""
    return [cells.text(name).alias(name) for name in ("first_name", "last_name")]


def school_and_gpa_columns(export: DataFrame) -> list[Column]:
    """Resolve ``school`` and numeric ``gpa``, whose source names vary by year. Raise if missing or ambiguous."""
    school_col = columns.require_single_column(
        columns.columns_containing(export, "pharmacy_school", without="gpa"), "school"
    )
    gpa_col = columns.require_single_column(
        columns.columns_containing(export, "gpa"), "GPA"
    )
    return [cells.text(school_col).alias("school"), cells.number(gpa_col).alias("gpa")]


def clean_interest_columns() -> list[Column]:
    """Return the cleaned ranked interest columns. Unspecified interests become empty strings."""
    return [
        cells.interest(f"custom_field_{name}").alias(name) for name in INTEREST_COLUMNS
    ]


def clean_profiles(export: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the profile columns with standardized names and types, plus any ``extra_cols``.

    Custom fields missing from the export are treated as null.
    """
    custom_fields = [
        f"custom_field_{name}"
        for name in (*INTEREST_COLUMNS, "school_score", "in_house_rec")
    ]
    return columns.add_missing_columns(export, custom_fields).select(
        *CANDIDATE_KEY,
        *names(),
        *school_and_gpa_columns(export),
        *clean_interest_columns(),
        cells.text("custom_field_school_score").alias("school_score"),
        cells.is_yes("custom_field_in_house_rec").alias("in_house_rec"),
        *extra_cols,
    )


def explode_weighted_interests(
    profiles: DataFrame, id_cols: Sequence[str] = CANDIDATE_KEY
) -> DataFrame:
    """Return one row per non-empty interest, with its column's weight as ``preference``. Blanks do not shift weights."""
    interest_structs = ", ".join(
        f"struct({weight} AS preference, {name} AS interest)"
        for name, weight in zip(INTEREST_COLUMNS, INTEREST_WEIGHTS)
    )
    return profiles.selectExpr(*id_cols, f"inline(array({interest_structs}))").filter(
        "interest != ''"
    )


def concat_interests() -> Column:
    """Concatenate the non-empty interests in ``INTEREST_ABBREVIATION_SPEC`` in preference order; null if there are none."""
    abbreviations = [
        F.expr(f"IF({name} != '', {abbrev_col}, NULL)")
        for abbrev_col, (name, _) in INTEREST_ABBREVIATION_SPEC.items()
    ]
    has_interest = F.expr(" OR ".join(f"{name} != ''" for name in INTEREST_COLUMNS))
    return F.when(has_interest, F.concat_ws(", ", *abbreviations))


def filter_by_designation(
    export: DataFrame, designation: str = PHASE_TWO_MARKER
) -> DataFrame:
    """Keep the candidates with the given substring in any designation column."""
    has_designation = F.lit(False)
    for name in columns.columns_starting_with(export, "designation"):
        has_designation |= F.contains(name, F.lit(designation))
    return export.filter(has_designation)


def get_excluded_names(cohorts: DataFrame) -> DataFrame:
    """Explode the cohorts' exclusion lists into rows of ``cohort_id`` and ``last_name``."""
    return cohorts.selectExpr(
        "cohort_id",
        "explode(array_distinct(array_compact(excluded_last_names))) AS last_name",
    )


def drop_excluded_candidates(export: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Drop candidates whose last name exactly matches an entry in their cohort's exclusion list."""
    join_keys = {"cohort_id": F.col("cohort_id"), "last_name": cells.text("last_name")}
    return apply_exclusion_list(export, get_excluded_names(cohorts), join_keys)


def mark_invited(candidates: DataFrame, interview_export: DataFrame) -> DataFrame:
    """Add an ``invited`` flag that is true if the candidate appears in the interview export."""
    invited = (
        interview_export.select(*CANDIDATE_KEY)
        .distinct()
        .selectExpr("*", "true AS invited")
    )
    return star_join(candidates, [invited], CANDIDATE_KEY).fillna({"invited": False})
