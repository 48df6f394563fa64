"""Ready-made jobs.

Each takes a session and its input data sets, as a folder or as DataFrames by name, and returns a
DataFrame. A job that writes tables also takes the ``Warehouse`` to put them in, and makes a fresh
one if given none.
"""

from tarn.jobs.accounts.event_table import (
    user_event_file_import,
    user_event_schema_migration,
)
from tarn.jobs.accounts.usage import account_identity_groups, api_usage_rollup
from tarn.jobs.clicks.housekeeping import (
    approx_hot_keys,
    click_branch_diff,
    click_dedupe,
    click_distributed_write,
)
from tarn.jobs.clicks.journeys import (
    click_abandoned_carts,
    click_event_transitions,
    click_funnel,
    click_sessions,
    item_navigation_rank,
)
from tarn.jobs.clicks.messages import (
    click_arrival_lateness,
    click_backfill_merge,
    click_message_export,
    click_message_rejects,
)
from tarn.jobs.clicks.predictions import click_purchase_model, item_recommendations
from tarn.jobs.clicks.robots import click_robot_scores, gateway_robot_model
from tarn.jobs.clicks.traffic import (
    approx_active_users,
    click_retention_cohorts,
    click_site_engagement,
    click_top_items,
)
from tarn.jobs.commits.files import (
    compaction_plan,
    expiry_plan,
    file_skipping_report,
    live_files,
    load_report,
    partition_report,
)
from tarn.jobs.commits.storage import orphan_file_report, table_recovery_points
from tarn.jobs.commits.versions import (
    branch_divergence,
    branch_heads,
    commit_report,
    staged_commit_status,
    table_daily_versions,
    table_history,
)
from tarn.jobs.logs.log_table import log_level_scan, log_validated_load
from tarn.jobs.logs.patterns import (
    log_error_bursts,
    log_error_signatures,
    log_message_templates,
    service_log_templates,
)
from tarn.jobs.permits.audited_changes import (
    permit_borough_audit,
    permit_branch_audit_publish,
    permit_branch_discard,
    permit_staged_audit_publish,
)
from tarn.jobs.permits.feed import (
    permit_change_history,
    permit_feed_upsert,
    permit_json_load,
)
from tarn.jobs.permits.inspection import (
    permit_borough_counts,
    permit_pickup_activity,
    permit_street_search,
    permit_time_typing,
    permit_unpivot,
)
from tarn.jobs.streams.landing import (
    click_quarantine_replay,
    click_stream_ingest,
    click_stream_restart,
    click_stream_to_branch,
    stream_distributed_ingest,
    stream_ingest_with_upkeep,
    stream_trip_file_load,
)
from tarn.jobs.streams.live_tables import (
    stream_click_dedupe,
    stream_click_sessions,
    stream_purchase_attribution,
    stream_site_windows,
    stream_user_profile_upsert,
)
from tarn.jobs.trips.corrections import (
    trip_correction_feed,
    trip_corrections_merge,
    trip_duplicate_removal,
    trip_load_evolve_clean,
    trip_rollback_to_first_load,
)
from tarn.jobs.trips.exploration import (
    approx_trip_quantiles,
    trip_borough_flows,
    trip_column_profile,
    trip_delivery_drift,
    trip_latest_preview,
    trip_stratified_sample,
)
from tarn.jobs.trips.fares import (
    fare_repeated_trim,
    trip_fare_histogram,
    trip_fare_zscores,
    trip_ordinary_tips,
    trip_reload_fare_tip_study,
    trip_zone_fare_outliers,
)
from tarn.jobs.trips.loads import (
    trip_daily_summary_refresh,
    trip_delivery_audit_gate,
    trip_time_travel,
)
from tarn.jobs.trips.predictions import (
    fare_tariff_fit,
    trip_duration_model,
    zone_demand_clusters,
)
from tarn.jobs.trips.storage import (
    trip_clustered_rewrite,
    trip_file_statistics,
    trip_load_and_relayout,
    trip_mixed_layout_range_read,
    trip_partition_retention,
    trip_sorted_export,
    trip_table_maintenance,
)

__all__ = [
    "account_identity_groups",
    "api_usage_rollup",
    "approx_active_users",
    "approx_hot_keys",
    "approx_trip_quantiles",
    "branch_divergence",
    "branch_heads",
    "click_abandoned_carts",
    "click_arrival_lateness",
    "click_backfill_merge",
    "click_branch_diff",
    "click_dedupe",
    "click_distributed_write",
    "click_event_transitions",
    "click_funnel",
    "click_message_export",
    "click_message_rejects",
    "click_purchase_model",
    "click_quarantine_replay",
    "click_retention_cohorts",
    "click_robot_scores",
    "click_sessions",
    "click_site_engagement",
    "click_stream_ingest",
    "click_stream_restart",
    "click_stream_to_branch",
    "click_top_items",
    "commit_report",
    "compaction_plan",
    "expiry_plan",
    "fare_repeated_trim",
    "fare_tariff_fit",
    "file_skipping_report",
    "gateway_robot_model",
    "item_navigation_rank",
    "item_recommendations",
    "live_files",
    "load_report",
    "log_error_bursts",
    "log_error_signatures",
    "log_level_scan",
    "log_message_templates",
    "log_validated_load",
    "orphan_file_report",
    "partition_report",
    "permit_borough_audit",
    "permit_borough_counts",
    "permit_branch_audit_publish",
    "permit_branch_discard",
    "permit_change_history",
    "permit_feed_upsert",
    "permit_json_load",
    "permit_pickup_activity",
    "permit_staged_audit_publish",
    "permit_street_search",
    "permit_time_typing",
    "permit_unpivot",
    "service_log_templates",
    "staged_commit_status",
    "stream_click_dedupe",
    "stream_click_sessions",
    "stream_distributed_ingest",
    "stream_ingest_with_upkeep",
    "stream_purchase_attribution",
    "stream_site_windows",
    "stream_trip_file_load",
    "stream_user_profile_upsert",
    "table_daily_versions",
    "table_history",
    "table_recovery_points",
    "trip_borough_flows",
    "trip_clustered_rewrite",
    "trip_column_profile",
    "trip_correction_feed",
    "trip_corrections_merge",
    "trip_daily_summary_refresh",
    "trip_delivery_audit_gate",
    "trip_delivery_drift",
    "trip_duplicate_removal",
    "trip_duration_model",
    "trip_fare_histogram",
    "trip_fare_zscores",
    "trip_file_statistics",
    "trip_latest_preview",
    "trip_load_and_relayout",
    "trip_load_evolve_clean",
    "trip_mixed_layout_range_read",
    "trip_ordinary_tips",
    "trip_partition_retention",
    "trip_reload_fare_tip_study",
    "trip_rollback_to_first_load",
    "trip_sorted_export",
    "trip_stratified_sample",
    "trip_table_maintenance",
    "trip_time_travel",
    "trip_zone_fare_outliers",
    "user_event_file_import",
    "user_event_schema_migration",
    "zone_demand_clusters",
]
