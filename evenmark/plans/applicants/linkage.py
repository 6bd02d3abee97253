"""Record linkage between manually maintained workbooks, which have no person ID, and the contact list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenmark.functions import cells
from evenmark.operators.joins import null_safe_join, with_group_aggregates
from evenmark.plans.applicants.origins import read_contacts
from evenmark.policy import CANDIDATE_KEY, COHORT_KEY
from evenmark.session import run_concurrently
from evenmark.sources.stored import publish
from evenmark.sources.tables import read_cohorts, read_table
from evenmark.workspace import resolve_output_dir, tabled

# Fields to match on, mapped to their workbook columns.
MATCH_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "school": "pharmacy_school",
}

_NON_NULL_COUNT_SQL = " + ".join(f"int({field} IS NOT NULL)" for field in MATCH_FIELDS)
_BLOCKING_KEY = ("cycle_year", *MATCH_FIELDS, "any_third")


def workbook_person_linkage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link each workbook row to a contact by name and school, and flag duplicate entries for the same candidate.

    A contact from the same year matches on all three fields, falling back to two if the third is null on either side.
    A row is linked only if it has a unique best match, so ambiguous names stay unlinked. Publishes the full linked rows
    as ``linked_workbook_rows``, and the rest with a ``reason`` as ``unlinked_workbook_rows``.
    """
    workbook = read_table(spark, data_dir, "phase_two_scores")
    entries = workbook.select(
        "row_id",
        *COHORT_KEY,
        *(cells.text(column).alias(field) for field, column in MATCH_FIELDS.items()),
    )
    entries = null_safe_join(
        entries, read_cohorts(spark, data_dir, "cycle_year"), COHORT_KEY, "inner"
    )
    with_matches = tabled(
        workbook.join(
            _find_best_matches(entries, read_contacts(spark, data_dir, *MATCH_FIELDS)),
            "row_id",
            "left",
        )
    )

    first_row_id = F.expr("min(row_id) AS duplicate_of")
    linked = with_group_aggregates(
        with_matches.filter("cas_id IS NOT NULL"), CANDIDATE_KEY, first_row_id
    )
    linked = linked.withColumn("duplicate_of", F.nullif("duplicate_of", "row_id"))
    unlinked = with_matches.filter("cas_id IS NULL").selectExpr(
        "*", "nvl2(matches, 'ambiguous', 'unmatched') AS reason"
    )
    output_dir = resolve_output_dir(spark, out_dir)
    linked, unlinked = run_concurrently(
        spark,
        lambda: publish(linked, f"{output_dir}/linked_workbook_rows"),
        lambda: publish(
            unlinked.fillna({"matches": 0}), f"{output_dir}/unlinked_workbook_rows"
        ),
    )
    combined = linked.unionByName(unlinked, allowMissingColumns=True)
    return combined.select(
        "row_id", *CANDIDATE_KEY, "matches", "equal_fields", "duplicate_of"
    )


def _find_best_matches(entries: DataFrame, contacts: DataFrame) -> DataFrame:
    """For each matched row, count the ``matches`` with the most ``equal_fields``, and set ``cas_id`` if there is only one.

    Contacts are pre-aggregated by blocking key, so a common name never causes join fan-out. A complete row matches
    contacts with the same values, including those missing one of them. A row that is missing a value joins on the
    ``any_third`` keys, which treat that field as a wildcard.
    """
    contact_keys = contacts.filter(f"{_NON_NULL_COUNT_SQL} >= 2").selectExpr(
        "cycle_year", "cas_id", _blocking_keys_sql("false", "true")
    )
    contact_counts = contact_keys.groupBy(*_BLOCKING_KEY).agg(
        F.expr("count(*) AS matches"), F.expr("min(cas_id) AS cas_id")
    )
    has_one_null = f"{_NON_NULL_COUNT_SQL} = 2"
    entry_keys = entries.selectExpr(
        "row_id", "cycle_year", _blocking_keys_sql(has_one_null, has_one_null)
    ).filter(f"{_NON_NULL_COUNT_SQL} >= 2")
    grouped_matches = null_safe_join(
        entry_keys, contact_counts, _BLOCKING_KEY, "inner"
    ).groupBy("row_id", F.expr(f"{_NON_NULL_COUNT_SQL} AS equal_fields"))
    match_counts = grouped_matches.agg(
        F.expr("sum(matches) AS matches"),
        F.expr("IF(sum(matches) = 1, min(cas_id), NULL) AS cas_id"),
    )
    best_matches = match_counts.groupBy("row_id").agg(
        F.expr("max(struct(equal_fields, matches, cas_id)) AS best")
    )
    return best_matches.select("row_id", "best.*")


def _blocking_keys_sql(full_any_third: str, partial_any_third: str) -> str:
    """Build a SQL generator of a row's blocking keys: the full key, and a partial key with each field nulled in turn."""

    def key_sql(omitted_field: str | None, any_third: str) -> str:
        fields_sql = ", ".join(
            f"{'string(NULL)' if field == omitted_field else field} AS {field}"
            for field in MATCH_FIELDS
        )
        return f"struct({fields_sql}, {any_third} AS any_third)"

    keys = [
        key_sql(None, full_any_third),
        *(key_sql(field, partial_any_third) for field in MATCH_FIELDS),
    ]
    return f"inline(array_distinct(array({', '.join(keys)})))"
