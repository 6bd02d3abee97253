"""Data quality audits for records that the sheets silently drop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.layouts import APPLICATION, ON_SITE, PHASE_TWO, VIDEO, find_slots
from evenmark.operators.joins import null_safe_join
from evenmark.operators.profiles import get_excluded_names
from evenmark.operators.reshape import union_with_source_label, unpivot_slots
from evenmark.operators.summaries import count_by
from evenmark.policy import CANDIDATE_KEY
from evenmark.sources.tables import WIDE_EXPORTS, read_table


def unreadable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-numeric score cells, such as ``31,5`` or ``28/40``, from all wide exports.

    Every sheet skips these reviews, so they should be sent back to the reviewers for correction before ranking.
    """

    def read_export_slots(table: str) -> DataFrame:
        export = read_table(spark, data_dir, table)
        slots = find_slots(export.columns, APPLICATION, PHASE_TWO, VIDEO, ON_SITE)
        return unpivot_slots(export, slots, ["reviewer", "score"], CANDIDATE_KEY)

    slots = union_with_source_label(
        {layout: read_export_slots(table) for layout, table in WIDE_EXPORTS.items()},
        "layout",
    )
    cleaned = slots.withColumns(
        {"reviewer": cells.text("reviewer"), "raw_text": cells.text("score")}
    ).drop("score")
    return cleaned.filter(~F.col("raw_text").rlike(cells.DECIMAL_PATTERN)).distinct()


def exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates matching each name on an exclusion list. Dashboards exclude by exact last name.

    ``excluded`` above 1 means that multiple candidates share the name and are all dropped. ``other_case`` counts
    candidates retained only because the match is case-sensitive. Cohorts without a dashboard are omitted.
    """
    export = read_table(spark, data_dir, "app_exports_video")
    candidates = export.select(
        *CANDIDATE_KEY, cells.text("last_name").alias("spelling")
    ).distinct()
    name_counts = count_by(candidates, ["cohort_id", "spelling"]).withColumn(
        "folded", F.lower("spelling")
    )
    excluded_names = get_excluded_names(
        read_table(spark, data_dir, "cohorts")
    ).withColumn("folded", F.lower("last_name"))
    excluded_names = excluded_names.join(
        export.select("cohort_id").distinct(), "cohort_id", "left_semi"
    )
    return (
        null_safe_join(excluded_names, name_counts, ["cohort_id", "folded"])
        .groupBy("cohort_id", "last_name")
        .agg(
            F.expr("sum(IF(spelling = last_name, people, 0)) AS excluded"),
            F.expr("sum(IF(spelling != last_name, people, 0)) AS other_case"),
        )
    )
