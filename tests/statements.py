"""Map each job whose result can be expressed in SQL to its reference DuckDB query."""

from daytally.plans.activities import associations, minutes
from daytally.plans.activities import duckdb_sql as activities_sql
from daytally.plans.deliveries import (
    conflicts,
    drift,
    layouts,
    load,
    parsing,
    quarantine,
)
from daytally.plans.deliveries import duckdb_sql as deliveries_sql
from daytally.plans.disclosure import duckdb_sql as disclosure_sql
from daytally.plans.disclosure import erasure
from daytally.plans.episodes import (
    context,
    editing,
    lengths,
    retired_codes,
    routines,
    timeline,
    wide_table,
)
from daytally.plans.episodes import duckdb_sql as episodes_sql
from daytally.plans.estimation import duckdb_sql as estimation_sql
from daytally.plans.estimation import leisure, raking, unpaid_work, weights
from daytally.plans.quality import columns, days, recall, repair
from daytally.plans.quality import duckdb_sql as quality_sql
from daytally.plans.report import (
    calendar,
    distributions,
    from_csv,
    group_means,
    partials,
    questions,
    schemes,
)
from daytally.plans.report import duckdb_sql as report_sql
from daytally.plans.report import sql_view, typed
from daytally.plans.revisions import duckdb_sql as revisions_sql
from daytally.plans.revisions import editions, history, upsert
from daytally.streaming import diaries as diary_streams
from daytally.streaming import duckdb_sql as streaming_sql
from daytally.streaming import episodes as episode_streams
from daytally.streaming import revisions as revision_streams

SQL_BY_JOB = {
    from_csv.delivered_lines_report: report_sql.DELIVERED_LINES_REPORT_SQL,
    group_means.time_use_report: report_sql.TIME_USE_REPORT_SQL,
    sql_view.time_use_report_sql: report_sql.TIME_USE_REPORT_SQL,
    typed.time_use_report_typed: report_sql.TYPED_REPORT_SQL,
    group_means.respondent_summary: report_sql.SUMMARY_ROWS_SQL,
    typed.typed_summary: report_sql.TYPED_SUMMARY_SQL,
    group_means.report_all_margins: report_sql.REPORT_ALL_MARGINS_SQL,
    group_means.longest_work_days: report_sql.LONGEST_WORK_DAYS_SQL,
    partials.report_from_partials: report_sql.CUMULATIVE_REPORT_SQL,
    schemes.custom_scheme_report: report_sql.CUSTOM_SCHEME_REPORT_SQL,
    questions.needs_versus_rest: report_sql.NEEDS_VERSUS_REST_SQL,
    questions.work_by_sex: report_sql.WORK_BY_SEX_SQL,
    questions.needs_by_age: report_sql.NEEDS_BY_AGE_SQL,
    questions.leisure_by_working: report_sql.LEISURE_BY_WORKING_SQL,
    questions.elder_men_versus_women: report_sql.ELDER_MEN_VERSUS_WOMEN_SQL,
    questions.leisure_elder_versus_active: report_sql.LEISURE_ELDER_VERSUS_ACTIVE_SQL,
    questions.work_of_active_employed: report_sql.WORK_OF_ACTIVE_EMPLOYED_SQL,
    calendar.yearly_trend: report_sql.YEARLY_TREND_SQL,
    calendar.trend_decomposition: report_sql.TREND_DECOMPOSITION_SQL,
    calendar.typical_week: report_sql.TYPICAL_WEEK_SQL,
    distributions.hours_percentiles: report_sql.HOURS_PERCENTILES_SQL,
    distributions.time_use_by_earnings: report_sql.TIME_USE_BY_EARNINGS_SQL,
    parsing.csv_typed_rows: deliveries_sql.CSV_TYPED_ROWS_SQL,
    layouts.csv_inferred_schema: deliveries_sql.CSV_INFERRED_SCHEMA_SQL,
    layouts.header_classification: deliveries_sql.HEADER_CLASSIFICATION_SQL,
    layouts.skipped_partner_files: deliveries_sql.SKIPPED_PARTNER_FILES_SQL,
    layouts.mixed_layout_report: deliveries_sql.MIXED_LAYOUT_REPORT_SQL,
    quarantine.csv_line_quarantine: deliveries_sql.CSV_LINE_QUARANTINE_SQL,
    load.csv_load_by_year: deliveries_sql.CSV_LOAD_BY_YEAR_SQL,
    conflicts.conflicting_deliveries: deliveries_sql.CONFLICTING_DELIVERIES_SQL,
    days.implausible_days: quality_sql.IMPLAUSIBLE_DAYS_SQL,
    days.unusual_days: quality_sql.UNUSUAL_DAYS_SQL,
    columns.column_profile: quality_sql.COLUMN_PROFILE_SQL,
    columns.codebook_violations: quality_sql.CODEBOOK_VIOLATIONS_SQL,
    columns.bucket_audit: quality_sql.BUCKET_AUDIT_SQL,
    repair.fill_missing_minutes: quality_sql.FILL_MISSING_MINUTES_SQL,
    repair.repaired_diaries_report: quality_sql.REPAIRED_REPORT_SQL,
    recall.recall_quality_by_year: quality_sql.RECALL_QUALITY_SQL,
    minutes.activity_long_form: activities_sql.ACTIVITY_LONG_FORM_SQL,
    minutes.class_minutes: activities_sql.CLASS_MINUTES_SQL,
    minutes.activity_participation: activities_sql.ACTIVITY_PARTICIPATION_SQL,
    minutes.top_activities_per_group: activities_sql.TOP_ACTIVITIES_PER_GROUP_SQL,
    minutes.sex_gap_by_activity: activities_sql.SEX_GAP_BY_ACTIVITY_SQL,
    associations.activity_correlations: activities_sql.ACTIVITY_CORRELATIONS_SQL,
    associations.frequent_activity_sets: activities_sql.FREQUENT_ACTIVITY_SETS_SQL,
    upsert.revisions_upsert: revisions_sql.REVISED_RESPONDENTS_SQL,
    editions.report_incremental_refresh: revisions_sql.REPORT_EDITIONS_SQL,
    history.summary_history: revisions_sql.SUMMARY_HISTORY_SQL,
    weights.weighted_report: estimation_sql.WEIGHTED_REPORT_SQL,
    weights.replicate_standard_errors: estimation_sql.REPLICATE_STANDARD_ERRORS_SQL,
    raking.rake_weights: estimation_sql.RAKED_WEIGHTS_SQL,
    leisure.matched_leisure_gap: estimation_sql.MATCHED_LEISURE_GAP_SQL,
    wide_table.episodes_to_diaries: episodes_sql.EPISODES_TO_DIARIES_SQL,
    wide_table.episode_reconciliation: episodes_sql.EPISODE_RECONCILIATION_SQL,
    timeline.episode_gaps_overlaps: episodes_sql.EPISODE_GAPS_OVERLAPS_SQL,
    timeline.activity_transitions: episodes_sql.ACTIVITY_TRANSITIONS_SQL,
    timeline.work_spells: episodes_sql.WORK_SPELLS_SQL,
    context.time_of_day_profile: episodes_sql.TIME_OF_DAY_PROFILE_SQL,
    context.time_with_companions: episodes_sql.TIME_WITH_COMPANIONS_SQL,
    routines.sleep_schedule: episodes_sql.SLEEP_SCHEDULE_SQL,
    routines.leisure_fragmentation: episodes_sql.LEISURE_FRAGMENTATION_SQL,
    routines.work_by_place: episodes_sql.WORK_BY_PLACE_SQL,
    lengths.episode_length_outliers: episodes_sql.EPISODE_LENGTH_OUTLIERS_SQL,
    retired_codes.retired_code_resolution: episodes_sql.RETIRED_CODE_RESOLUTION_SQL,
    editing.edited_day_timelines: episodes_sql.EDITED_DAY_TIMELINES_SQL,
    drift.delivery_drift: deliveries_sql.DELIVERY_DRIFT_SQL,
    unpaid_work.unpaid_work_value: estimation_sql.UNPAID_WORK_VALUE_SQL,
    erasure.withdrawal_erasure: disclosure_sql.WITHDRAWAL_ERASURE_SQL,
    diary_streams.stream_time_use_report: streaming_sql.LIVE_REPORT_SQL,
    diary_streams.stream_csv_summary: streaming_sql.LIVE_SUMMARY_SQL,
    episode_streams.stream_rolling_class_minutes: streaming_sql.ROLLING_CLASS_MINUTES_SQL,
    episode_streams.stream_completed_days: streaming_sql.COMPLETED_DAYS_SQL,
    revision_streams.stream_revised_report: streaming_sql.REVISED_REPORT_SQL,
}
