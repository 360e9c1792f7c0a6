"""Each job against its DuckDB reference SQL over the same Parquet tables."""

import pytest

from ordersmith.plans import batches, form_reports, fulfilment, intake, interface, ledger, sales, sketches
from tests.compare import assert_same, duck

CASES = {
    "packed_po_lines": (intake.packed_po_lines, intake.PACKED_PO_LINES_SQL),
    "packed_po_rejects": (intake.packed_po_rejects, intake.PACKED_PO_REJECTS_SQL),
    "grid_po_lines": (intake.grid_po_lines, intake.GRID_PO_LINES_SQL),
    "narrow_po_lines": (intake.narrow_po_lines, intake.NARROW_PO_LINES_SQL),
    "by_name_po_lines": (intake.by_name_po_lines, intake.BY_NAME_PO_LINES_SQL),
    "fixed_price_po_lines": (intake.fixed_price_po_lines, intake.FIXED_PRICE_PO_LINES_SQL),
    "legacy_po_lines": (intake.legacy_po_lines, intake.LEGACY_PO_LINES_SQL),
    "grid_cell_rejects": (intake.grid_cell_rejects_job, intake.GRID_CELL_REJECTS_SQL),
    "grid_header_catalog": (intake.grid_header_catalog_job, intake.GRID_HEADER_CATALOG_SQL),
    "drop_empty_form_columns": (intake.drop_empty_form_columns, intake.DROP_EMPTY_FORM_COLUMNS_SQL),
    "processed_ledger": (ledger.processed_ledger, ledger.PROCESSED_LEDGER_SQL),
    "find_pos_in_logs": (ledger.find_pos_in_logs, ledger.FIND_POS_IN_LOGS_SQL),
    "import_outcomes": (ledger.import_outcomes, ledger.IMPORT_OUTCOMES_RESULT_SQL),
    "import_outcome_summary": (ledger.import_outcome_summary, ledger.IMPORT_OUTCOME_SUMMARY_SQL),
    "decode_log_files": (ledger.decode_log_files, ledger.DECODE_LOG_FILES_SQL),
    "list_log_files": (ledger.list_log_files, ledger.LIST_LOG_FILES_SQL),
    "log_po_index": (ledger.log_po_index_job, ledger.LOG_PO_INDEX_SQL),
    "ledger_daily_coverage": (ledger.ledger_daily_coverage_job, ledger.LEDGER_DAILY_COVERAGE_SQL),
    "sales_fact_table": (sales.sales_fact_table, sales.SALES_FACT_TABLE_SQL),
    "monthly_sales_report": (sales.monthly_sales_report, sales.MONTHLY_SALES_REPORT_SQL),
    "report_column_widths": (sales.report_column_widths, sales.REPORT_COLUMN_WIDTHS_SQL),
    "sales_by_rep_month": (sales.sales_by_rep_month_job, sales.SALES_BY_REP_MONTH_SQL),
    "sales_by_brand_customer": (sales.sales_by_brand_customer_job, sales.SALES_BY_BRAND_CUSTOMER_SQL),
    "top_customers_by_sales": (sales.top_customers_by_sales, sales.TOP_CUSTOMERS_BY_SALES_SQL),
    "top_items_by_cartons": (sales.top_items_by_cartons_job, sales.TOP_ITEMS_BY_CARTONS_SQL),
    "item_sales_month_over_month": (sales.item_sales_month_over_month, sales.ITEM_SALES_MONTH_OVER_MONTH_SQL),
    "customer_running_sales": (sales.customer_running_sales_job, sales.CUSTOMER_RUNNING_SALES_SQL),
    "invoices_without_order": (sales.invoices_without_order_job, sales.INVOICES_WITHOUT_ORDER_SQL),
    "order_line_invoice_check": (sales.order_line_invoice_check_job, sales.ORDER_LINE_INVOICE_CHECK_SQL),
    "conversion_rate_issues": (sales.conversion_rate_issues_job, sales.CONVERSION_RATE_ISSUES_SQL),
    "site_party_mismatch": (sales.site_party_mismatch_job, sales.SITE_PARTY_MISMATCH_SQL),
    "daily_order_intake": (form_reports.daily_order_intake_job, form_reports.DAILY_ORDER_INTAKE_SQL),
    "po_totals": (form_reports.po_totals_job, form_reports.PO_TOTALS_SQL),
    "outlet_order_history": (form_reports.outlet_order_history_job, form_reports.OUTLET_ORDER_HISTORY_SQL),
    "item_weekly_demand": (form_reports.item_weekly_demand_job, form_reports.ITEM_WEEKLY_DEMAND_SQL),
    "duplicate_submissions": (form_reports.duplicate_submissions_job, form_reports.DUPLICATE_SUBMISSIONS_SQL),
    "late_submissions": (form_reports.late_submissions_job, form_reports.LATE_SUBMISSIONS_SQL),
    "form_price_variance": (form_reports.form_price_variance_job, form_reports.FORM_PRICE_VARIANCE_SQL),
    "form_quality_report": (form_reports.form_quality_report_job, form_reports.FORM_QUALITY_REPORT_SQL),
    "category_split_by_sheet": (form_reports.category_split_by_sheet_job, form_reports.CATEGORY_SPLIT_BY_SHEET_SQL),
    "lapsed_outlets": (form_reports.lapsed_outlets_job, form_reports.LAPSED_OUTLETS_SQL),
    "quantity_outliers": (form_reports.quantity_outliers_job, form_reports.QUANTITY_OUTLIERS_SQL),
    "list_form_sheets": (form_reports.list_form_sheets_job, form_reports.LIST_FORM_SHEETS_SQL),
    "pending_po_backlog": (form_reports.pending_po_backlog, form_reports.PENDING_PO_BACKLOG_SQL),
    "reconcile_exported_pos": (interface.reconcile_exported_pos, interface.RECONCILE_EXPORTED_POS_SQL),
    "exported_pos_missing_in_erp": (interface.exported_pos_missing_in_erp,
                                    interface.EXPORTED_POS_MISSING_IN_ERP_SQL),
    "interface_message_summary": (interface.interface_message_summary, interface.INTERFACE_MESSAGE_SUMMARY_SQL),
    "interface_duplicate_pos": (interface.interface_duplicate_pos, interface.INTERFACE_DUPLICATE_POS_SQL),
    "po_status_upsert": (interface.po_status_upsert, interface.PO_STATUS_UPSERT_SQL),
    "reconcile_line_counts": (interface.reconcile_line_counts, interface.RECONCILE_LINE_COUNTS_SQL),
    "outlet_master_check": (interface.outlet_master_check_job, interface.OUTLET_MASTER_CHECK_SQL),
    "form_vs_invoice_by_outlet_month": (interface.form_vs_invoice_by_outlet_month,
                                        interface.FORM_VS_INVOICE_BY_OUTLET_MONTH_SQL),
    "export_po_batch": (batches.export_po_batch, batches.EXPORT_PO_BATCH_SQL),
    "archive_po_batch": (batches.archive_po_batch, batches.ARCHIVE_PO_BATCH_SQL),
    "multi_feed_po_lines": (batches.multi_feed_po_lines, batches.MULTI_FEED_PO_LINES_SQL),
    "multi_feed_rejects": (batches.multi_feed_rejects, batches.MULTI_FEED_REJECTS_SQL),
    "batch_import_completeness": (ledger.batch_import_completeness_job, ledger.BATCH_IMPORT_COMPLETENESS_SQL),
    "delivery_pick_list": (fulfilment.delivery_pick_list_job, fulfilment.DELIVERY_PICK_LIST_SQL),
    "item_master_check": (fulfilment.item_master_check_job, fulfilment.ITEM_MASTER_CHECK_SQL),
    "invoice_fill_rate": (fulfilment.invoice_fill_rate_job, fulfilment.INVOICE_FILL_RATE_SQL),
    "overcharged_invoice_lines": (fulfilment.overcharged_invoice_lines_job, fulfilment.OVERCHARGED_INVOICE_LINES_SQL),
    "double_ordered_items": (fulfilment.double_ordered_items_job, fulfilment.DOUBLE_ORDERED_ITEMS_SQL),
    "items_ordered_together": (fulfilment.items_ordered_together_job, fulfilment.ITEMS_ORDERED_TOGETHER_SQL),
    "sales_report_restatement": (sales.sales_report_restatement, sales.SALES_REPORT_RESTATEMENT_SQL),
    "approx_frequent_items": (sketches.approx_frequent_items, sketches.APPROX_FREQUENT_ITEMS_SQL),
    "reject_reason_trend": (form_reports.reject_reason_trend_job, form_reports.REJECT_REASON_TREND_SQL),
    "po_lead_time": (interface.po_lead_time_job, interface.PO_LEAD_TIME_SQL),
}


@pytest.fixture(scope="module")
def small_con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, small_con, name):
    job, sql = CASES[name]
    assert_same(job(spark, small_dir), small_con, sql)


ODD_CASES = ["packed_po_lines", "packed_po_rejects", "grid_po_lines", "processed_ledger", "sales_fact_table",
             "monthly_sales_report", "duplicate_submissions", "form_quality_report", "reconcile_exported_pos",
             "multi_feed_rejects", "batch_import_completeness", "delivery_pick_list", "item_master_check",
             "invoice_fill_rate", "overcharged_invoice_lines", "double_ordered_items", "items_ordered_together",
             "sales_report_restatement"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows_match_reference_sql(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
