"""Reference queries for every job that has a SQL equivalent."""

from tarn import jobs
from tarn.jobs.accounts import equivalent_sql as account_sql
from tarn.jobs.clicks import equivalent_sql as click_sql
from tarn.jobs.commits import equivalent_sql as commit_sql
from tarn.jobs.logs import equivalent_sql as log_sql
from tarn.jobs.permits import equivalent_sql as permit_sql
from tarn.jobs.streams import equivalent_sql as stream_sql
from tarn.jobs.trips import equivalent_sql as trip_sql

SQL_BY_JOB = {
    jobs.click_message_rejects: click_sql.MESSAGE_REJECTS_SQL,
    jobs.click_arrival_lateness: click_sql.ARRIVAL_LATENESS_SQL,
    jobs.click_backfill_merge: click_sql.BACKFILLED_CLICKS_SQL,
    jobs.click_dedupe: click_sql.DISTINCT_CLICKS_SQL,
    jobs.click_branch_diff: click_sql.CLEANUP_DIFFERENCE_SQL,
    jobs.click_site_engagement: click_sql.SITE_ENGAGEMENT_SQL,
    jobs.click_top_items: click_sql.TOP_ITEMS_SQL,
    jobs.click_retention_cohorts: click_sql.RETENTION_COHORTS_SQL,
    jobs.click_sessions: click_sql.SESSIONS_SQL,
    jobs.click_funnel: click_sql.FUNNEL_SQL,
    jobs.click_abandoned_carts: click_sql.ABANDONED_CARTS_SQL,
    jobs.click_event_transitions: click_sql.EVENT_TRANSITIONS_SQL,
    jobs.click_stream_ingest: stream_sql.INGESTED_CLICKS_SQL,
    jobs.click_stream_restart: stream_sql.TOTALS_BY_RUN_SQL,
    jobs.click_stream_to_branch: stream_sql.CLICKS_BY_STAGE_SQL,
    jobs.stream_ingest_with_upkeep: stream_sql.TOTALS_AFTER_UPKEEP_SQL,
    jobs.stream_trip_file_load: stream_sql.LOCATED_TRIPS_SQL,
    jobs.stream_click_dedupe: stream_sql.FIRST_ARRIVALS_SQL,
    jobs.stream_site_windows: stream_sql.SITE_WINDOWS_SQL,
    jobs.stream_click_sessions: stream_sql.STREAMED_SESSIONS_SQL,
    jobs.stream_user_profile_upsert: stream_sql.USER_PROFILES_SQL,
    jobs.stream_purchase_attribution: stream_sql.PURCHASE_ATTRIBUTION_SQL,
    jobs.trip_load_evolve_clean: trip_sql.SHORT_TRIPS_SQL,
    jobs.trip_rollback_to_first_load: trip_sql.ROLLBACK_HISTORY_SQL,
    jobs.trip_corrections_merge: trip_sql.CORRECTED_TRIPS_SQL,
    jobs.trip_duplicate_removal: trip_sql.REPEATED_TRIPS_SQL,
    jobs.trip_time_travel: trip_sql.DAYS_BY_VERSION_SQL,
    jobs.trip_daily_summary_refresh: trip_sql.DAILY_SUMMARY_SQL,
    jobs.trip_delivery_audit_gate: trip_sql.DELIVERY_AUDIT_SQL,
    jobs.trip_mixed_layout_range_read: trip_sql.PICKUP_RANGE_SQL,
    jobs.trip_partition_retention: trip_sql.RETAINED_DAYS_SQL,
    jobs.trip_column_profile: trip_sql.COLUMN_PROFILE_SQL,
    jobs.trip_latest_preview: trip_sql.NEWEST_TRIPS_SQL,
    jobs.trip_delivery_drift: trip_sql.DELIVERY_DRIFT_SQL,
    jobs.trip_borough_flows: trip_sql.BOROUGH_FLOWS_SQL,
    jobs.trip_reload_fare_tip_study: trip_sql.FARE_AND_TIP_HISTOGRAMS_SQL,
    jobs.trip_fare_zscores: trip_sql.FARE_ZSCORES_SQL,
    jobs.trip_zone_fare_outliers: trip_sql.ZONE_OUTLIERS_SQL,
    jobs.fare_repeated_trim: trip_sql.REPEATED_TRIM_SQL,
    jobs.trip_fare_histogram: trip_sql.FARE_HISTOGRAM_SQL,
    jobs.trip_ordinary_tips: trip_sql.ORDINARY_TIPS_SQL,
    jobs.trip_correction_feed: trip_sql.CORRECTION_FEED_SQL,
    jobs.permit_json_load: permit_sql.LOADED_PERMITS_SQL,
    jobs.permit_feed_upsert: permit_sql.UPSERTED_ARCHIVE_SQL,
    jobs.permit_change_history: permit_sql.CHANGE_HISTORY_SQL,
    jobs.permit_staged_audit_publish: permit_sql.STAGED_PUBLISH_SQL,
    jobs.permit_branch_audit_publish: permit_sql.BRANCH_PUBLISH_SQL,
    jobs.permit_branch_discard: permit_sql.BRANCH_DISCARD_SQL,
    jobs.permit_borough_audit: permit_sql.BOROUGH_AUDIT_SQL,
    jobs.permit_unpivot: permit_sql.PERMIT_FIELDS_SQL,
    jobs.permit_street_search: permit_sql.STREET_SEARCH_SQL,
    jobs.permit_time_typing: permit_sql.TYPED_TIMES_SQL,
    jobs.permit_pickup_activity: permit_sql.PICKUP_ACTIVITY_SQL,
    jobs.permit_borough_counts: permit_sql.BOROUGH_COUNTS_SQL,
    jobs.log_validated_load: log_sql.FITTING_LOGS_SQL,
    jobs.log_error_signatures: log_sql.ERROR_SIGNATURES_SQL,
    jobs.log_error_bursts: log_sql.ERROR_BURSTS_SQL,
    jobs.user_event_schema_migration: account_sql.MIGRATED_EVENTS_SQL,
    jobs.api_usage_rollup: account_sql.USAGE_ROLLUP_SQL,
    jobs.account_identity_groups: account_sql.IDENTITY_GROUPS_SQL,
    jobs.commit_report: commit_sql.COMMIT_REPORT_SQL,
    jobs.branch_heads: commit_sql.BRANCH_HEADS_SQL,
    jobs.staged_commit_status: commit_sql.STAGED_STATUS_SQL,
    jobs.table_history: commit_sql.TABLE_HISTORY_SQL,
    jobs.table_daily_versions: commit_sql.DAILY_VERSIONS_SQL,
    jobs.branch_divergence: commit_sql.BRANCH_DIVERGENCE_SQL,
    jobs.live_files: commit_sql.LIVE_FILES_SQL,
    jobs.partition_report: commit_sql.PARTITION_REPORT_SQL,
    jobs.load_report: commit_sql.LOAD_REPORT_SQL,
    jobs.compaction_plan: commit_sql.COMPACTION_PLAN_SQL,
    jobs.orphan_file_report: commit_sql.ORPHAN_FILES_SQL,
    jobs.table_recovery_points: commit_sql.RECOVERY_POINTS_SQL,
    jobs.expiry_plan: commit_sql.EXPIRY_PLAN_SQL,
    jobs.file_skipping_report: commit_sql.FILE_SKIPPING_SQL,
}
