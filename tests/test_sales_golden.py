"""Golden rows for the sales facts and monthly report, on made-up ERP rows."""

import datetime as dt
from decimal import Decimal

from ordersmith.plans import interface, sales


def erp_tables(spark):
    ts = dt.datetime(2025, 3, 31, 23, 59, 59)
    headers = spark.createDataFrame(
        [(1, "0001", ts, 7, " Rep A ", None), (2, "2", ts, None, "No Rep", None)],
        "header_id long, order_number string, ordered_at timestamp_ntz, rep_id long, rep_name string, "
        "customer_po string")
    lines = spark.createDataFrame([
        (11, 1, 100, "XL01", "EA", Decimal("24"), Decimal("2")),
        (12, 1, 100, "XL01", "EA", Decimal("24"), Decimal("2")),
        (13, 1, 100, "XL01", "EA", Decimal("6"), Decimal("2")),
        (14, 1, 100, "XL01", "CT", Decimal("3"), Decimal("22")),
        (15, 1, 100, "XL01", "EA", Decimal("0"), Decimal("2")),
        (16, 1, 100, "XL01", "EA", Decimal("5"), Decimal("2")),
        (17, 2, 100, "XL01", "EA", Decimal("5"), Decimal("2")),
    ], "line_id long, header_id long, ship_to_id long, ordered_item string, order_uom string, "
       "invoiced_quantity decimal(18,4), unit_price decimal(18,4)")
    invoices = spark.createDataFrame([(10, "INV1", ts, "1", 100), (20, "INV2", ts, "2", 100)],
                                     "invoice_id long, invoice_number string, invoice_date timestamp_ntz, "
                                     "order_ref string, site_use_id long")
    created = dt.datetime(2025, 4, 2, 9, 0)
    inv_lines = spark.createDataFrame([
        (1, 10, "11", 5, "Widget", created), (2, 10, " 12", 5, "Widget", created), (3, 10, "13", 5, "Widget", created),
        (4, 10, "14", 5, "Widget", created), (5, 10, "15", 5, "Widget", created),
        (6, 10, "16", 5, "1000g Widget", created), (7, 20, "17", 5, "Widget", created),
    ], "invoice_line_id long, invoice_id long, order_line_ref string, item_id long, description string, "
       "created_at timestamp_ntz")
    products = spark.createDataFrame([(5, 82, "XL01", "Widget", "Brand ", "EA", [Decimal("12")]),
                                      (5, 84, "XL01", "Widget", "Brand ", "EA", [Decimal("6")])],
                                     "item_id long, org_id long, item_code string, description string, brand string, "
                                     "primary_uom string, conversion_rates array<decimal(18,4)>")
    sites = spark.createDataFrame([(100, 1, 200, 300, "C", "a1", "a2", 2, 300, "Cafe One ", "CUSTOMER", 3, "123",
                                    "Addr")],
                                  "site_use_id long, account_site_id long, account_id long, account_party_id long, "
                                  "customer_class string, attribute1 string, attribute2 string, party_site_id long, "
                                  "site_party_id long, party_name string, party_category string, location_id long, "
                                  "postal_code string, address string")
    return {"so_headers": headers, "so_lines": lines, "invoices": invoices, "invoice_lines": inv_lines,
            "erp_products": products, "ship_sites": sites}


def test_facts_apply_every_filter(spark):
    facts = sales.sales_facts(erp_tables(spark))
    assert sorted(r.invoice_line_id for r in facts.collect()) == [1, 2, 3, 4]


def test_monthly_report_rows(spark):
    report = sales.monthly_report(sales.sales_facts(erp_tables(spark)), dt.date(2025, 3, 15))
    got = sorted((r.sales_amount, r.loose_qty, r.ctn_qty) for r in report.collect())
    assert got == sorted([(96.0, 48.0, 4.0), (12.0, 6.0, 0.5), (66.0, 36.0, 3.0)])
    row = report.collect()[0]
    assert (row.invoice_date, row.sales_rep, row.brands, row.customer_name, row.unit) == \
        ("02-04-2025", "Rep A", "Brand", "Cafe One", 12.0)
    assert sales.monthly_report(sales.sales_facts(erp_tables(spark)), dt.date(2025, 4, 15)).count() == 0


def test_column_widths(spark):
    report = sales.monthly_report(sales.sales_facts(erp_tables(spark)), dt.date(2025, 3, 15))
    got = {r.column: (r.width, r.max_len, r.n_null) for r in sales.column_widths(report).collect()}
    assert got["invoice_date"] == (14, 10, 0) and got["sales_rep"] == (11, 5, 0)


def test_reconcile_matches_text_literally(spark):
    runs = spark.createDataFrame(
        [("b1", "h", dt.date(2025, 5, 1), dt.datetime(2025, 5, 1), "packed", 3, True, ["101-F", "7-D", "9_%"])],
        "batch_id string, host string, run_date date, staged_at timestamp_ntz, feed string, row_count bigint, "
        "consumed boolean, po_nos array<string>")
    line = "struct<line_no:int,item_code:string,quantity:decimal(18,4)>"
    docs = spark.createDataFrame([
        ("D1", "PO 101-F", 82, dt.datetime(2025, 5, 2), "OPEN", [(2, "B", Decimal("1")), (1, "A", Decimal("2"))]),
        ("D2", "2101-F / cafe", 82, dt.datetime(2025, 5, 2), "CLOSED", []),
        ("D3", "9x% other", 82, dt.datetime(2025, 5, 2), "OPEN", []),
    ], f"doc_ref string, customer_po string, org_id long, created_at timestamp_ntz, status string, lines array<{line}>")
    msgs = spark.createDataFrame([(1, "D1", "later", dt.datetime(2025, 5, 3)), (2, "D1", "first", dt.datetime(2025, 5, 2)),
                                  (3, "DX", "orphan", dt.datetime(2025, 5, 2))],
                                 "transaction_id long, doc_ref string, text string, logged_at timestamp_ntz")
    got = {(r.po_no, r.doc_ref): r for r in interface.reconcile(runs, docs, msgs, dt.date(2025, 5, 1)).collect()}
    assert set(got) == {("101-F", "D1"), ("101-F", "D2"), ("7-D", None), ("9_%", None)}
    d1 = got[("101-F", "D1")]
    assert (d1.n_lines, d1.first_line_no, d1.first_item_code, d1.n_messages, d1.first_message) == \
        (2, 1, "A", 2, "first")
    assert got[("101-F", "D2")].n_lines == 0 and got[("101-F", "D2")].first_line_no is None
    dup = {r.po_no: (r.n_docs, r.doc_refs) for r in interface.duplicate_in_erp(runs, docs).collect()}
    assert dup == {"101-F": (2, ["D1", "D2"])}
    missing = {r.po_no for r in interface.missing_in_erp(runs, docs).collect()}
    assert missing == {"7-D", "9_%"}
