"""Applicant origin reports, based on the contacts table (one row per person and year)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.functions.labels import concat_columns
from evenmark.operators.joins import null_safe_join
from evenmark.operators.ranking import add_rank
from evenmark.operators.summaries import count_by
from evenmark.session import run_concurrently
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_table
from evenmark.workspace import resolve_output_dir

CONTACT_COLUMNS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "city": "city",
    "state": "state",
    "school": "pharmacy_school_name_0",
    "graduation_date": "pharmacy_school_graduation_date_0",
}
STATE_SPELLINGS = "explode(array_distinct(array_compact(array(lower(state_name), lower(state_code))))) AS state"


def read_contacts(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read ``cas_id``, ``cycle_year`` and the given fields, cleaned and deduplicated to one row per person and year."""
    cleaned_columns = [
        cells.text(CONTACT_COLUMNS[field]).alias(field) for field in fields
    ]
    return (
        read_table(spark, data_dir, "contacts")
        .select("cas_id", "cycle_year", *cleaned_columns)
        .distinct()
    )


def school_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per school and year, and rank each year's schools by descending count."""
    counts = count_by(
        read_contacts(spark, data_dir, "school"), ["cycle_year", "school"]
    )
    return add_rank(
        counts,
        [F.desc("people"), F.asc_nulls_last("school")],
        ["cycle_year"],
        "sort_position",
    )


def graduation_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people per graduation date and year. Dates are grouped as entered, without parsing."""
    return count_by(
        read_contacts(spark, data_dir, "graduation_date"),
        ["cycle_year", "graduation_date"],
    )


def applicant_origin_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per year and polygon vertex, with the count of people matched to its state by name or code.

    States with no applicants are kept with a null count. Also publishes the map's two companion tables,
    ``school_counts`` and ``graduation_counts``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    school_counts = school_frequency(spark, data_dir).orderBy(
        "cycle_year", "sort_position"
    )
    graduation_counts = graduation_frequency(spark, data_dir).orderBy(
        "cycle_year", "graduation_date"
    )
    run_concurrently(
        spark,
        lambda: publish(school_counts, f"{output_dir}/school_counts"),
        lambda: publish(graduation_counts, f"{output_dir}/graduation_counts"),
    )

    outlines = read_table(spark, data_dir, "state_outlines")
    contacts = read_contacts(spark, data_dir, "state").withColumn(
        "state", F.lower("state")
    )
    state_aliases = (
        outlines.select("state_name", "state_code")
        .distinct()
        .selectExpr("*", STATE_SPELLINGS)
    )
    state_year_key = ["cycle_year", "state_name", "state_code"]
    alias_counts = count_by(contacts, ["cycle_year", "state"])
    state_counts = (
        alias_counts.join(state_aliases, "state")
        .groupBy(*state_year_key)
        .agg(F.expr("sum(people) AS people"))
    )

    years = (
        read_table(spark, data_dir, "contacts")
        .select(F.collect_set("cycle_year"))
        .scalar()
    )
    vertices = outlines.withColumn("years", years).selectExpr(
        "explode(years) AS cycle_year", "* EXCEPT (years)"
    )
    return null_safe_join(vertices, state_counts, state_year_key).drop("state_code")


def home_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts and distinct people per home city across all years, expanding state codes to names.

    ``on_map`` is false for states missing from ``state_outlines``, which indicates a typo or incomplete map data.
    """
    state_aliases = read_table(spark, data_dir, "state_outlines").selectExpr(
        "state_name", STATE_SPELLINGS
    )
    state_lookup = state_aliases.groupBy("state").agg(
        F.expr("min(state_name) AS state_name")
    )
    contacts = read_contacts(spark, data_dir, "city", "state").withColumn(
        "state", F.lower("state")
    )
    home_cities = null_safe_join(contacts, state_lookup, ["state"]).select(
        concat_columns(
            ["city", F.coalesce("state_name", "state")], ", ", missing="null"
        ).alias("home_city"),
        F.expr("state_name IS NOT NULL AS on_map"),
        "cas_id",
    )
    return home_cities.groupBy("home_city", "on_map").agg(
        F.expr("count(*) AS contact_rows"), F.expr("count(DISTINCT cas_id) AS people")
    )
