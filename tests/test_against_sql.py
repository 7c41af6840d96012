"""Compare the columns, types and rows of each query that has a SQL equivalent against DuckDB."""

import pytest

from tests.helpers import assert_same_rows, assert_scalable, run_sql
from tillworks.plans.catalog import queries as catalog
from tillworks.plans.catalog import sql as catalog_sql
from tillworks.plans.logs import queries as logs
from tillworks.plans.logs import sql as logs_sql
from tillworks.plans.runs import queries as runs
from tillworks.plans.runs import sql as runs_sql
from tillworks.plans.sales import queries as sales
from tillworks.plans.sales import sql as sales_sql
from tillworks.streaming import queries as streams
from tillworks.streaming import sql as streams_sql

SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz"}

REFERENCE_SQL = {
    sales.sales_report: sales_sql.SALES_REPORT,
    sales.sales_report_in_order: sales_sql.SALES_REPORT_IN_ORDER,
    sales.sales_report_clean: sales_sql.SALES_REPORT_CLEAN,
    sales.sales_report_incremental: sales_sql.SALES_REPORT_INCREMENTAL,
    sales.sales_report_reconciliation: sales_sql.SALES_REPORT_RECONCILIATION,
    sales.sales_run_log: sales_sql.SALES_RUN_LOG,
    sales.sales_discount: sales_sql.SALES_DISCOUNT,
    sales.orphan_sales: sales_sql.ORPHAN_SALES,
    sales.duplicate_customer_ids: sales_sql.DUPLICATE_CUSTOMER_IDS,
    sales.delivery_repeats: sales_sql.DELIVERY_DUPLICATES,
    sales.sales_lateness: sales_sql.SALES_LATENESS,
    sales.threshold_sensitivity: sales_sql.THRESHOLD_SENSITIVITY,
    sales.discount_cost_by_product: sales_sql.DISCOUNT_COST_BY_PRODUCT,
    sales.customer_report_totals: sales_sql.CUSTOMER_REPORT_TOTALS,
    sales.report_by_product_and_age: sales_sql.REPORT_BY_PRODUCT_AND_AGE,
    sales.top_customers_per_product: sales_sql.TOP_CUSTOMERS_PER_PRODUCT,
    catalog.deploy_job_specs: catalog_sql.DEPLOYMENT,
    catalog.list_and_select_jobs: catalog_sql.SELECTED_MANAGED_JOBS,
    catalog.spec_files_scan: catalog_sql.SPEC_FILE_STATUSES,
    catalog.spec_tasks: catalog_sql.SPEC_TASKS,
    catalog.mapping_files_scan: catalog_sql.MAPPING_ENTRIES,
    catalog.listing_snapshot: catalog_sql.LISTING_SNAPSHOT,
    catalog.handover_order: catalog_sql.HANDOVER_ORDER,
    catalog.listing_preview: catalog_sql.LISTING_PREVIEW,
    catalog.job_catalog: catalog_sql.CATALOG,
    catalog.name_selector_matches: catalog_sql.NAME_SELECTOR_MATCHES,
    catalog.repo_managed_jobs: catalog_sql.REPO_MANAGED_JOBS,
    catalog.shadowed_jobs: catalog_sql.SHADOWED_JOBS,
    catalog.stale_mapping_audit: catalog_sql.STALE_MAPPING_AUDIT,
    catalog.mapping_history: catalog_sql.MAPPING_HISTORY,
    catalog.spec_path_usage: catalog_sql.SPEC_PATH_USAGE,
    catalog.output_path_conflicts: catalog_sql.OUTPUT_PATH_CONFLICTS,
    catalog.unused_jobs: catalog_sql.UNUSED_JOBS,
    runs.monitor_runs: runs_sql.MONITORED_RUNS,
    runs.deploy_then_monitor: runs_sql.RELEASE_REPORT,
    runs.jobs_to_resume: runs_sql.JOBS_TO_RESUME,
    runs.run_outcomes: runs_sql.RUN_OUTCOMES,
    runs.run_log_paths: runs_sql.RUN_LOG_PATHS,
    runs.run_state_spans: runs_sql.RUN_STATE_SPANS,
    runs.failure_excerpts: runs_sql.FAILURE_EXCERPTS,
    runs.failure_reasons: runs_sql.FAILURE_REASONS,
    runs.failure_streaks: runs_sql.FAILURE_STREAKS,
    runs.timeout_causes: runs_sql.TIMEOUT_CAUSES,
    runs.handover_verdicts: runs_sql.HANDOVER_VERDICTS,
    runs.job_reliability: runs_sql.JOB_RELIABILITY,
    runs.task_timeout_audit: runs_sql.TASK_TIMEOUT_AUDIT,
    runs.cluster_usage: runs_sql.CLUSTER_USAGE,
    runs.job_concurrency_peaks: runs_sql.JOB_CONCURRENCY_PEAKS,
    logs.log_chunk_offsets: logs_sql.LOG_CHUNK_OFFSETS,
    streams.sales_report_stream: sales_sql.REPORT_ROWS,
    streams.sales_daily_counts_stream: sales_sql.DAILY_COUNTS,
    streams.sales_dedup_stream: sales_sql.DISTINCT_SALES,
    streams.run_outcomes_stream: streams_sql.FINAL_RUN_OUTCOMES,
    streams.run_status_board_stream: streams_sql.LATEST_RUN_STATUS,
    streams.failure_alerts_stream: streams_sql.FAILURE_ALERTS,
    streams.job_catalog_stream: streams_sql.CATALOG_WITH_PAGES,
    streams.deploy_specs_stream: streams_sql.DEPLOYED_SPECS,
    catalog.named_specs: catalog_sql.NAMED_SPECS,
    catalog.mapping_entries: catalog_sql.MAPPING_ENTRIES,
    sales.sales_csv_export: sales_sql.SALES_CSV_EXPORT,
    sales.written_run_log: sales_sql.WRITTEN_RUN_LOG,
    catalog.exported_catalog: catalog_sql.CATALOG,
    sales.sales_at_threshold: sales_sql.SALES_AT_THRESHOLD,
    sales.discounted_sales: sales_sql.DISCOUNTED_SALES,
    sales.sales_with_customers: sales_sql.SALES_WITH_CUSTOMERS,
    sales.joined_and_kept_counts: sales_sql.JOINED_AND_FILTERED_COUNTS,
    catalog.listed_entries: catalog_sql.LISTED_ENTRIES,
    catalog.usable_entries: catalog_sql.USABLE_ENTRIES,
    catalog.latest_entries: catalog_sql.CATALOG,
    catalog.repository_names: catalog_sql.REPOSITORY_NAMES,
    catalog.jobs_to_reset: catalog_sql.JOBS_TO_RESET,
    catalog.jobs_named: catalog_sql.JOBS_NAMED,
    catalog.jobs_containing: catalog_sql.JOBS_CONTAINING,
    catalog.jobs_matching: catalog_sql.JOBS_MATCHING,
    catalog.jobs_in_list: catalog_sql.JOBS_IN_LIST,
    catalog.selected_jobs: catalog_sql.SELECTED_JOBS,
    catalog.catalog_preview: catalog_sql.CATALOG_PREVIEW,
    catalog.deployment_plan: catalog_sql.DEPLOYMENT_PLAN,
    catalog.planned_changes: catalog_sql.PLANNED_CHANGES,
    runs.log_locations: runs_sql.LOG_LOCATIONS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_sql_reference(data_dir, query, result):
    expected = run_sql(data_dir, REFERENCE_SQL[query])
    types = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(result.rows, expected.fetchall())
    assert_scalable(result.plan)
