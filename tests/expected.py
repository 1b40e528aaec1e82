"""Reference queries for every job whose expected result can be expressed in SQL."""

from martwright.plans import operations
from martwright.plans.appointments import final_table as appointment_final
from martwright.plans.appointments import ingestion, monitors
from martwright.plans.appointments import queries as appointments
from martwright.plans.appointments import sql as appointments_sql
from martwright.plans.retail import dimensions
from martwright.plans.retail import queries as retail
from martwright.plans.retail import sql as retail_sql
from martwright.plans.sales import final_table as sales_final
from martwright.plans.sales import queries as sales
from martwright.plans.sales import sql as sales_sql
from martwright.plans.sales import staging, store_changes

EXPECTED_SQL = {
    retail.daily_sales_report: retail_sql.DAILY_SALES_SQL,
    retail.customer_spend_report: retail_sql.CUSTOMER_SPEND_SQL,
    retail.category_counts_report: retail_sql.CATEGORY_COUNTS_SQL,
    retail.sales_extract_by_date: retail_sql.SORTED_EXTRACT_SQL,
    retail.one_day_sales_lookup: retail_sql.OCTOBER_DAY_SALES_SQL,
    retail.mart_join_loss_audit: retail_sql.JOIN_LOSSES_SQL,
    retail.mart_repeated_lines_audit: retail_sql.DUPLICATE_LINE_SUMMARY_SQL,
    retail.customer_account_conflicts: retail_sql.SHARED_ACCOUNTS_SQL,
    retail.category_spelling_variants: retail_sql.SPELLING_VARIANTS_SQL,
    retail.daily_distinct_reach: retail_sql.DISTINCT_REACH_SQL,
    retail.monthly_category_rollup: retail_sql.CATEGORY_ROLLUP_SQL,
    retail.top_products_per_category: retail_sql.TOP_PRODUCTS_SQL,
    retail.customer_rfm_scores: retail_sql.RFM_SCORES_SQL,
    retail.customer_cohort_retention: retail_sql.COHORT_RETENTION_SQL,
    retail.basket_class_rules: retail_sql.CLASS_RULES_SQL,
    retail.basket_frequent_classes: retail_sql.FREQUENT_CLASS_SETS_SQL,
    sales_final.sales_change_cycle: sales_sql.APPENDED_THEN_MERGED_SALES_SQL,
    sales_final.sales_final_initial_build: sales_sql.ENRICHED_STAGING_SQL,
    sales_final.sales_stream_append: sales_sql.APPENDED_SALES_SQL,
    sales_final.sales_stream_merge: sales_sql.MERGED_SALES_SQL,
    sales_final.sales_merge_set_aside: sales_sql.SET_ASIDE_SALES_SQL,
    sales_final.sales_mirror_with_deletes: sales_sql.MIRRORED_SALES_SQL,
    sales_final.sales_merge_upsert: sales_sql.MERGE_OUTCOMES_SQL,
    sales_final.sales_merge_conflicts: sales_sql.MERGE_CONFLICTS_SQL,
    staging.staging_update_where: sales_sql.CORRECTED_STAGING_SQL,
    staging.stream_capture_writes: sales_sql.CLEANUP_CHANGES_SQL,
    staging.stream_create_and_replace: sales_sql.PENDING_BY_STREAM_SQL,
    staging.stream_store_totals: sales_sql.STORE_TOTALS_SQL,
    store_changes.stream_join_current_stores: sales_sql.SALES_WITH_CURRENT_STORES_SQL,
    store_changes.sales_late_store_retry: sales_sql.LOADED_AND_PARKED_SALES_SQL,
    store_changes.store_change_propagation: sales_sql.SALES_WITH_UPDATED_STORES_SQL,
    sales.sales_revenue_by_store: sales_sql.REVENUE_BY_STORE_SQL,
    sales.sales_store_match_audit: sales_sql.STORE_MISMATCHES_SQL,
    sales.stream_net_changes: sales_sql.NET_CHANGES_PER_SET_SQL,
    sales.staging_snapshot_as_of: sales_sql.STAGING_AFTER_THIRD_SET_SQL,
    sales.sales_version_history: sales_sql.VERSION_HISTORY_SQL,
    sales.sales_final_drift_report: sales_sql.FINAL_TABLE_DRIFT_SQL,
    sales.stream_consume_with_retry: sales_sql.RECOVERY_DRILL_SQL,
    ingestion.appointments_stage_to_dashboard: appointments_sql.CURATED_FIRST_WAVE_AND_INSERTS_SQL,
    ingestion.appointments_copy_into: appointments_sql.VALID_WAVE_ROWS_SQL,
    ingestion.appointments_pipe_refresh: appointments_sql.VALID_FILE_ROWS_SQL,
    ingestion.appointments_load_with_quarantine: appointments_sql.RAW_WITH_VALID_LINES_SQL,
    ingestion.appointments_continuous_ingest: appointments_sql.CURATED_WITH_VALID_FILES_SQL,
    ingestion.appointments_reset_and_reload: appointments_sql.RESET_PHASE_COUNTS_SQL,
    ingestion.stream_dedup_appointments: appointments_sql.DISTINCT_DELIVERED_ROWS_SQL,
    ingestion.pipe_status_audit: appointments_sql.FILE_STATES_SQL,
    ingestion.stage_line_validation: appointments_sql.BAD_LINES_SQL,
    ingestion.stage_csv_read: appointments_sql.TEXT_FIELDS_SQL,
    ingestion.stage_error_summary: appointments_sql.ERRORS_BY_FILE_SQL,
    ingestion.stage_file_inventory: appointments_sql.FILE_INVENTORY_SQL,
    ingestion.stage_duplicate_files: appointments_sql.DUPLICATE_FILES_SQL,
    appointment_final.appointments_full_refresh: appointments_sql.CURATED_SQL,
    appointment_final.appointments_stream_append: appointments_sql.CURATED_WITH_NET_INSERTS_SQL,
    appointment_final.appointments_stream_upsert: appointments_sql.CURATED_LATEST_SQL,
    appointment_final.appointments_dashboard_view: appointments_sql.CURATED_WITH_ALL_INSERTS_SQL,
    appointment_final.appointments_table_compaction: appointments_sql.CURATED_WITH_ALL_INSERTS_SQL,
    appointment_final.stream_capture_overwrite: appointments_sql.REFRESH_CHANGES_SQL,
    monitors.stream_dashboard_counts: appointments_sql.MONTHLY_ATTENDANCE_SQL,
    monitors.stream_hourly_bookings: appointments_sql.HOURLY_BOOKINGS_SQL,
    monitors.stream_repeat_miss_alerts: appointments_sql.REPEAT_MISS_ALERTS_SQL,
    appointments.dashboard_attendance_cube: appointments_sql.ATTENDANCE_CUBE_SQL,
    appointments.dashboard_neighborhood_ranking: appointments_sql.NEIGHBORHOOD_RANKING_SQL,
    appointments.dashboard_wait_and_sms: appointments_sql.WAIT_AND_SMS_SQL,
    appointments.dashboard_condition_rates: appointments_sql.CONDITION_RATES_SQL,
    appointments.dashboard_daily_trend: appointments_sql.DAILY_TREND_SQL,
    appointments.dashboard_waiting_list: appointments_sql.WAITING_LIST_SQL,
    appointments.patient_attendance_history: appointments_sql.ATTENDANCE_HISTORY_SQL,
    appointments.patient_identity_groups: appointments_sql.IDENTITY_GROUPS_SQL,
    appointments.appointments_quality_report: appointments_sql.QUALITY_REPORT_SQL,
    appointments.appointments_change_audit: appointments_sql.UPDATE_AUDIT_SQL,
    appointments.appointments_row_counts: appointments_sql.TABLE_ROW_COUNTS_SQL,
    appointments.appointments_refresh_drift: appointments_sql.DRIFT_BY_MONTH_SQL,
    appointments.stream_peek_inserts: appointments_sql.PENDING_INSERTS_SQL,
    dimensions.mart_dimension_refresh: retail_sql.REFRESHED_MART_SQL,
    ingestion.named_pipe_lifecycle: appointments_sql.FILE_STATES_BY_PHASE_SQL,
    operations.stream_backlog_report: operations.BACKLOG_SQL,
}
