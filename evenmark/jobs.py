"""Registry of jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from evenmark.models import (
    comments,
    forecasts,
    least_squares,
    median_polish,
    pools,
    strengths,
    styles,
)
from evenmark.plans.applicants import (
    journey,
    linkage,
    movement,
    origins,
    profiles,
    rule_book,
    schools,
)
from evenmark.plans.calibration import agreement, leniency, robustness
from evenmark.plans.exports import (
    archive,
    column_types,
    dossier,
    file_order,
    folder_load,
    inspection,
    loading,
    sheet_run,
    single_export,
)
from evenmark.plans.feed import delays, entries, grid, monitoring, places, rankings
from evenmark.plans.feed import reports as feed_reports
from evenmark.plans.interviews import reports
from evenmark.plans.interviews import records as interview_records
from evenmark.plans.interviews import sheets as interview_sheets
from evenmark.plans.screening import audits, boards, season
from evenmark.plans.screening import records as application_records
from evenmark.plans.screening import sheets as application_sheets
from evenmark.streaming import exports, standings, workload

Job = Callable[..., DataFrame]

JOBS_BY_AREA: dict[str, list[Job]] = {
    "screening": [
        application_sheets.application_sheet,
        application_sheets.phase_two_application_sheet,
        application_sheets.application_vote_sheet,
        application_sheets.application_video_sheet,
        boards.applicant_summary_board,
        boards.applicant_score_boxes,
        boards.applicant_score_whiskers,
        boards.shortlist,
        boards.score_benchmarks,
        application_records.tidy_review_scores,
        application_records.tidy_references,
        application_records.review_comments,
        application_records.slot_matrix,
        application_records.candidate_quartiles,
        application_records.stack_cohorts,
        application_records.sheet_csv_round_trip,
        audits.unreadable_scores,
        audits.exclusion_audit,
        season.season_close,
    ],
    "interviews": [
        interview_sheets.panel_interview_sheet,
        interview_sheets.station_interview_sheet,
        interview_sheets.phase_two_interview_sheet,
        reports.panel_report,
        reports.panel_report_chart,
        reports.panel_benchmarks,
        reports.interview_summary_board,
        interview_records.tidy_panel_scores,
        interview_records.tidy_station_values,
        interview_records.station_medians,
    ],
    "applicants": [
        profiles.candidate_profiles,
        profiles.ranked_preferences,
        profiles.preference_digest,
        profiles.interest_demand,
        origins.applicant_origin_map,
        origins.school_frequency,
        origins.graduation_frequency,
        origins.home_city_counts,
        schools.school_abbreviations,
        schools.school_outcomes,
        schools.school_name_matching,
        movement.selection_funnel,
        movement.returning_candidates,
        movement.program_overlap,
        linkage.workbook_person_linkage,
        journey.candidate_journey,
        rule_book.school_rule_book,
    ],
    "exports": [
        inspection.export_validation,
        inspection.export_header_catalog,
        inspection.export_schema_drift,
        inspection.export_demographics,
        loading.export_ingest,
        loading.export_merge,
        sheet_run.export_sheet_run,
        sheet_run.export_interview_sheet,
        dossier.export_candidate_dossier,
        folder_load.export_folder_load,
        column_types.export_type_inference,
        archive.export_review_archive,
        file_order.file_order_audit,
        single_export.single_export_load,
    ],
    "feed": [
        entries.entry_validation,
        entries.entry_merge,
        entries.entry_history,
        entries.entries_to_wide,
        rankings.incremental_sheet_refresh,
        rankings.cycle_wide_ranking,
        rankings.ranking_at_deadline,
        feed_reports.feed_panel_report,
        monitoring.approx_score_quartiles,
        monitoring.approx_distinct_candidates,
        grid.feed_score_grid,
        grid.feed_stage_grid,
        delays.feed_delay_boxes,
        delays.stage_duration_quartiles,
        places.place_allocation,
    ],
    "calibration": [
        leniency.reviewer_severity,
        leniency.interviewer_adjustments,
        leniency.panel_fanout_audit,
        leniency.reviewer_drift,
        leniency.reviewer_percentile_scores,
        agreement.reviewer_pair_agreement,
        agreement.panel_reliability,
        agreement.discordant_reviews,
        agreement.application_interview_correlation,
        robustness.adjustment_sensitivity,
        robustness.reviewer_influence,
        robustness.shortlist_stability,
    ],
    "models": [
        median_polish.median_polish_scores,
        least_squares.least_squares_scores,
        least_squares.overdue_score_forecast,
        pools.reviewer_pools,
        strengths.pairwise_strengths,
        forecasts.interview_invite_model,
        forecasts.interview_score_forecast,
        comments.comment_vote_model,
        comments.comment_themes,
        styles.reviewer_styles,
    ],
    "streaming": [
        exports.stream_export_sheets,
        standings.stream_candidate_standing,
        standings.stream_reviewer_adjustments,
        standings.stream_low_fit_alerts,
        workload.stream_daily_progress,
        workload.stream_review_turnaround,
        workload.stream_reviewer_sittings,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_AREA.values() for job in jobs
}
