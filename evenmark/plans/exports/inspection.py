"""Validate and profile received exports before scoring."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.layouts import APPLICATION_PREFIX, LETTERS
from evenmark.operators.joins import null_safe_join
from evenmark.policy import COHORT_KEY
from evenmark.sources import csv_text
from evenmark.sources.csv_text import IS_ACCEPTED, IS_READABLE, EXPORT_KEY
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import resolve_output_dir

SCORE_COLUMN_PATTERN = r"_score_[0-9]+\z"


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all received export files and parse their headers."""
    return csv_text.with_headers(read_table(spark, data_dir, "export_files"))


def export_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every received file, returning its verdict and counts of invalid records and unparseable scores.

    A malformed file does not prevent validation of the others. Publishes the report as ``export_validation``.
    """

    def is_invalid_score(position: Column) -> Column:
        return ~csv_text.cell_at(position).rlike(cells.DECIMAL_PATTERN)

    files = read_export_files(spark, data_dir).withColumn(
        "scores_at", csv_text.find_column_positions(SCORE_COLUMN_PATTERN)
    )
    records = csv_text.parse_records(files).withColumn(
        "bad_scores", F.size(F.filter("scores_at", is_invalid_score))
    )
    count_exprs = {
        "records": "count(record_no)",
        "ragged": "count_if(status = 'ragged')",
        "bad_ids": "count_if(status = 'bad_id')",
        "duplicates": "count_if(status = 'duplicate')",
        "bad_scores": f"sum(IF({IS_ACCEPTED}, bad_scores, 0))",
    }
    verdict_expr = f"""
        CASE WHEN NOT ({IS_READABLE}) THEN header_fault
             WHEN records = 0 THEN 'no_records'
             WHEN ragged + bad_ids + duplicates + bad_scores > 0 THEN 'has_faults'
             ELSE 'ok'
        END AS verdict"""
    report = records.groupBy("file_id", "cohort_id", "header_fault").agg(
        *(
            F.expr(f"IF({IS_READABLE}, {count_expr}, NULL) AS {name}")
            for name, count_expr in count_exprs.items()
        )
    )
    path = f"{resolve_output_dir(spark, out_dir)}/export_validation"
    return publish(
        report.selectExpr("file_id", "cohort_id", verdict_expr, *count_exprs), path
    )


def export_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every column name in use, parsed into block, station, field and slot, with its file count."""
    header_names = read_export_files(spark, data_dir).selectExpr(
        "kind", "explode(array_distinct(header)) AS column_name"
    )
    catalog = header_names.groupBy("kind", "column_name").agg(
        F.expr("count(*) AS files")
    )

    # Each pattern captures station, field and slot. The first matching pattern takes precedence.
    patterns = {
        "application": f"{APPLICATION_PREFIX}()(.*)",
        "reference": f"{LETTERS.prefix}()(.*)",
        "interview": "interview_(.+)_([^_]+)",
    }
    name_col = F.col("column_name")
    match_exprs = []
    for block, base_pattern in patterns.items():
        pattern = rf"(?s)\A{base_pattern}_([0-9]+)\z"
        station, field, slot = (
            F.regexp_extract(name_col, pattern, group) for group in (1, 2, 3)
        )
        parts = F.struct(
            F.lit(block).alias("block"),
            F.nullif(station, F.lit("")).alias("station"),
            (
                F.replace(field, F.lit("phase_ii_"))
                if block == "application"
                else field
            ).alias("field"),
            slot.try_cast("int").alias("slot"),
        )
        match_exprs.append(F.when(name_col.rlike(pattern), parts))
    return catalog.withColumn("parts", F.coalesce(*match_exprs)).selectExpr(
        "kind",
        "column_name",
        "coalesce(parts.block, 'profile') AS block",
        "parts.station",
        "coalesce(parts.field, column_name) AS field",
        "parts.slot",
        "files",
    )


def export_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added to or removed from a programme's exports since its previous year with an export."""
    headers = csv_text.get_latest_files(
        read_export_files(spark, data_dir).drop("csv_text")
    )
    cohorts = read_cohorts(spark, data_dir, "program_id", "phase", "cycle_year")
    prior_years_window = (
        Window.partitionBy("program_id", "phase", "kind")
        .orderBy("cycle_year")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    previous_export = F.max(F.struct("cycle_year", "header")).over(prior_years_window)
    with_previous = null_safe_join(headers, cohorts, COHORT_KEY, "inner").withColumn(
        "previous", previous_export
    )
    changes = with_previous.selectExpr(
        *EXPORT_KEY,
        "previous.cycle_year AS previous_year",
        """stack(2, 'added', array_except(header, previous.header),
                    'removed', array_except(previous.header, header)) AS (drift, names)""",
    )
    return changes.selectExpr(
        *EXPORT_KEY, "explode(names) AS column_name", "previous_year", "drift"
    )


def export_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract names, school and GPA from each cohort's latest exports, matching school and GPA columns by pattern.

    If several columns match for the school or the GPA, the value is left null and ``ambiguous`` is set.
    """
    files = csv_text.get_latest_files(read_export_files(spark, data_dir)).withColumns(
        {
            "schools_at": csv_text.find_column_positions(
                r"(?s)\A(?!.*gpa).*pharmacy_school"
            ),
            "gpas_at": csv_text.find_column_positions("gpa"),
        }
    )
    school_position, gpa_position = (
        F.expr(f"IF(size({column}) = 1, {column}[0], NULL)")
        for column in ("schools_at", "gpas_at")
    )
    return (
        csv_text.parse_records(files)
        .filter(IS_ACCEPTED)
        .select(
            *EXPORT_KEY,
            "cas_id",
            *(
                csv_text.cell_at(csv_text.position_of(name)).alias(name)
                for name in ("first_name", "last_name")
            ),
            csv_text.cell_at(school_position).alias("school"),
            cells.number(csv_text.cell_at(gpa_position)).alias("gpa"),
            F.expr("size(schools_at) > 1 OR size(gpas_at) > 1 AS ambiguous"),
        )
    )
