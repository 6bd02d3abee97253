"""School name standardisation and candidate outcomes by school."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.rowwise import array_count
from evenmark.layouts import LETTERS
from evenmark.operators.abbreviations import with_abbreviations
from evenmark.operators.adjustment import adjust_scores
from evenmark.operators.dedupe import deduplicate_by_key
from evenmark.operators.joins import star_join
from evenmark.operators.matching import fuzzy_match_names
from evenmark.operators.profiles import (
    SCHOOL_ABBREVIATION_SPEC,
    mark_invited,
    school_and_gpa_columns,
)
from evenmark.operators.reshape import slot_values_array
from evenmark.operators.reviews import tidy_reviews
from evenmark.operators.summaries import count_by
from evenmark.plans.applicants.origins import CONTACT_COLUMNS, read_contacts
from evenmark.policy import CANDIDATE_KEY, LETTER_RATINGS
from evenmark.sources.tables import read_table

MAX_EDIT_DISTANCE = 3


def school_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's school with its standard abbreviation and the extra-short form used in dashboards."""
    abbreviation_spec = {
        **SCHOOL_ABBREVIATION_SPEC,
        "school_short": ("school", "school_short"),
    }
    rules = read_table(spark, data_dir, "label_rules")
    return with_abbreviations(
        read_contacts(spark, data_dir, "school"), rules, abbreviation_spec
    )


def school_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate candidates' GPAs, adjusted scores, letter ratings and invitations by school."""
    export = read_table(spark, data_dir, "app_exports_votes")
    ratings = slot_values_array(LETTERS.slots(export.columns), "rating", cells.text)
    candidates = export.select(
        *CANDIDATE_KEY,
        *school_and_gpa_columns(export),
        array_count(ratings).alias("ratings"),
        F.size(F.filter(ratings, lambda rating: rating == LETTER_RATINGS[0])).alias(
            "top_ratings"
        ),
    )
    adjusted = adjust_scores(tidy_reviews(export, fields=[]))
    median_scores = adjusted.groupBy(*CANDIDATE_KEY).agg(
        F.expr("median(score_adj) AS score_adj_median")
    )
    candidates = star_join(
        deduplicate_by_key(candidates, CANDIDATE_KEY), [median_scores], CANDIDATE_KEY
    )
    return (
        mark_invited(candidates, read_table(spark, data_dir, "panel_exports"))
        .groupBy("school")
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("count(DISTINCT cas_id) AS people"),
            F.expr("median(gpa) AS gpa_median"),
            F.expr("median(score_adj_median) AS score_adj_median"),
            F.expr("try_divide(sum(top_ratings), sum(ratings)) AS top_rating_share"),
            F.expr("count_if(invited) / count(*) AS invite_rate"),
        )
    )


def school_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match free-text school names to the closest official name within an edit distance of three.

    Newer exports contain only free-text names, so matching is needed to compare them with earlier years.
    """
    entered_names = read_table(spark, data_dir, "app_exports_phased").select(
        *CANDIDATE_KEY,
        _normalise_name("custom_questions_pharmacy_school").alias("typed_name"),
    )
    entered_names = count_by(
        entered_names.distinct(), ["typed_name"], "candidates"
    ).filter("typed_name IS NOT NULL")
    official_names = (
        read_table(spark, data_dir, "contacts")
        .select(CONTACT_COLUMNS["school"])
        .distinct()
    )
    official_names = official_names.select(
        _normalise_name(CONTACT_COLUMNS["school"]).alias("official_name")
    )
    return fuzzy_match_names(
        entered_names, "typed_name", official_names, "official_name", MAX_EDIT_DISTANCE
    )


def _normalise_name(column_name: str) -> Column:
    return F.regexp_replace(F.upper(cells.text(column_name)), " {2,}", " ")
