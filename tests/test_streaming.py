"""Streams over small made-up landings: the final state equals the batch result,
also when the stream stops and restarts from its checkpoint in between."""

import datetime as dt
from decimal import Decimal

from ordersmith.plans import intake, ledger
from ordersmith.plans.sales import SELLING_ORG
from ordersmith.schemas import PO_FORMS_SCHEMA, PO_LINE_SCHEMA, REJECT_SCHEMA
from ordersmith.session import work_path
from ordersmith.streaming import streams as S

RUN = dt.date(2025, 3, 6)


def form(sid, day, products, outlet="1001-2001-Cafe"):
    landed = dt.datetime(2025, 3, day, 23)
    return (sid, "f.xlsx", "Sheet", 1, 2, landed, landed - dt.timedelta(hours=5), f"{day}-3-2025", outlet, products,
            None)


# made-up submissions; 301 lands twice and only its first landing counts
CHUNKS = [
    [form("301", 1, "A - FR01 (Amount: 1.00 SGD, Quantity: 2, : CTN)"),
     form("302", 1, "B - DR01 (Amount: 2.00 SGD, Quantity: 1, : BAG)")],
    [form("303", 2, "C - ZF02 (Amount: 3.00 SGD, Quantity: 4, : PKT)", outlet="Walk-in"),
     form("301", 2, "Changed - FR09 (Amount: 9.00 SGD, Quantity: 9, : CTN)")],
    [form("304", 3, "D - CH01 (Amount: 1.50 SGD, Quantity: 2, : KG)\nE - DR02 (Amount: 1.00 SGD, Quantity: 1, : KG)")],
]
LOGS = [("h/output_ws/x.txt", dt.datetime(2025, 3, 1), b"OrderNo : 302-D")]


def test_packed_stream_restart_equals_batch(spark):
    root = work_path(spark, "test-stream")
    logs = spark.createDataFrame(LOGS, "path string, modified_at timestamp_ntz, content binary")

    def land(i):
        spark.createDataFrame(CHUNKS[i], PO_FORMS_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/c{i}")

    def run():
        source = spark.readStream.schema(PO_FORMS_SCHEMA).option("maxFilesPerTrigger", 1) \
            .parquet(f"{root}/landing/*/*.parquet")
        S.start_packed_intake(spark, source, lambda: ledger.build_ledger(logs), f"{root}/out", f"{root}/ckpt",
                              RUN, "S").awaitTermination()

    land(0)
    run()
    land(1)
    land(2)
    run()
    run()  # nothing new: emits nothing twice
    got = sorted((r.po_no, r.line_no, str(r.amount_required))
                 for r in S.read_orders(spark, f"{root}/out", "lines", PO_LINE_SCHEMA).collect())
    allforms = spark.createDataFrame([r for c in CHUNKS for r in c], PO_FORMS_SCHEMA)
    batch = intake.packed_line_detail(allforms, ledger.build_ledger(logs), run_date=RUN, supplier="S",
                                      first_landing=True)
    want = sorted((r.po_no, r.line_no, str(r.amount_required)) for r in batch.collect())
    assert got == want
    assert ("301-F", 1, "2.00000000") in got and ("302-D", 1, "2.00000000") not in got
    rejects = S.read_orders(spark, f"{root}/out", "rejects", REJECT_SCHEMA).collect()
    assert [(r.submission_id, r.reason) for r in rejects] == [("303", "bad_outlet")]


def test_outcome_updates_when_the_error_log_arrives_later(spark):
    root = work_path(spark, "test-outcome-stream")
    run_schema = ("batch_id string, host string, run_date date, staged_at timestamp_ntz, feed string, "
                  "row_count bigint, consumed boolean, po_nos array<string>")
    log_schema = "path string, modified_at timestamp_ntz, content binary"
    day = dt.date(2025, 3, 5)
    # made-up batches and importer logs
    runs = [("b1", "h", day, dt.datetime(2025, 3, 5, 7), "packed", 3, False, ["1-F"]),
            ("b2", "h", day, dt.datetime(2025, 3, 5, 8), "packed", 2, True, ["2-D"])]
    late_log = [("h/log/ErrorLogCS05032025.txt", dt.datetime(2025, 3, 6, 9), b"row 2 rejected")]

    def land(folder, name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{folder}/{name}")

    def run():
        arrivals = S.tag_runs(spark.readStream.schema(run_schema).parquet(f"{root}/runs/*/*.parquet")).unionByName(
            S.tag_logs(spark.readStream.schema(log_schema).parquet(f"{root}/logs/*/*.parquet")))
        S.start_import_outcomes(spark, arrivals, f"{root}/out", f"{root}/ckpt").awaitTermination()

    land("runs", "c0", runs, run_schema)
    land("logs", "c0", [("h/output_ws/x.txt", dt.datetime(2025, 3, 5, 9), b"OrderNo : 2-D")], log_schema)
    run()
    first = {r.batch_id: r.outcome for r in S.read_outcomes(spark, f"{root}/out").collect()}
    assert first == {"b1": "pending", "b2": "imported"}
    land("logs", "c1", late_log, log_schema)
    run()
    final = {r.batch_id: (r.outcome, r.error_text) for r in S.read_outcomes(spark, f"{root}/out").collect()}
    assert final == {"b1": ("failed", "row 2 rejected"), "b2": ("imported", None)}


def test_kept_ledger_reads_each_log_once(spark):
    path = work_path(spark, "test-ledger")

    def logs(*rows):  # made-up importer logs
        return spark.createDataFrame([(f"h/output_ws/{name}.txt", dt.datetime(2025, 3, day), text)
                                      for name, day, text in rows], "path string, modified_at timestamp_ntz, content binary")

    def kept(table):
        return sorted(r.po_no for r in ledger.grow_ledger(spark, table, path).collect())

    assert kept(logs(("a", 1, b"OrderNo : 1-F"), ("b", 20, b"OrderNo : 2-D\nOrderNo : 3-F"), ("none", 20, b""))) \
        == ["1-F", "2-D", "3-F"]
    # old logs with other content show that they aren't read again; c is new, b was written again, d comes late
    grown = logs(("a", 1, b"OrderNo : 8-F"), ("b", 20, b"OrderNo : 9-F"), ("none", 20, b"OrderNo : 9-D"),
                 ("c", 21, b"OrderNo : 4-D"), ("b", 22, b"OrderNo : 5-D"), ("d", 15, b"OrderNo : 6-D"))
    assert kept(grown) == kept(grown) == ["1-F", "2-D", "3-F", "4-D", "5-D", "6-D"]


def test_increments_read_no_earlier_submissions(spark):
    root = work_path(spark, "test-increments")
    product = "A - FR01 (Amount: 1.00 SGD, Quantity: 2, : CTN)"
    n_read = []
    for i in range(8):
        rows = [form(f"{i}{n:02d}", 1 + i, product) for n in range(5)] + [form("000", 20, product)]
        spark.createDataFrame(rows, PO_FORMS_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/c{i}")
        source = spark.readStream.schema(PO_FORMS_SCHEMA).parquet(f"{root}/landing/*/*.parquet")
        query = S.start_packed_intake(spark, source, lambda: spark.createDataFrame([], "po_no string"), f"{root}/out",
                                      f"{root}/ckpt", RUN, "S")
        query.awaitTermination()
        n_read += [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert n_read == [6] * 8
    lines = S.read_orders(spark, f"{root}/out", "lines", PO_LINE_SCHEMA)
    assert lines.count() == lines.select("po_no").distinct().count() == 40


def test_sales_increments_broadcast_no_lookup_table(spark, monkeypatch):
    root = work_path(spark, "test-sales-stream")
    day = dt.datetime(2025, 3, 5)
    # made-up sales: two orders of one rep, the first with two lines that are invoiced in different increments
    tables = {
        "so_lines": ([(i, 1 + i // 3, 7, "FR01", "CTN", Decimal(i), Decimal(2)) for i in (1, 2, 3)],
                     "line_id long, header_id long, ship_to_id long, ordered_item string, order_uom string, "
                     "invoiced_quantity decimal(18,4), unit_price decimal(18,4)"),
        "so_headers": ([(1, "51", 9, "Rep"), (2, "52", 9, "Rep")],
                       "header_id long, order_number string, rep_id long, rep_name string"),
        "invoices": ([(31, "71", day, "51", 7), (32, "72", day, "52", 7)],
                     "invoice_id long, invoice_number string, invoice_date timestamp_ntz, order_ref string, "
                     "site_use_id long"),
        "erp_products": ([(5, SELLING_ORG, "FR01", "Peas", "B", "CTN", [Decimal(1)])],
                         "item_id long, org_id long, item_code string, description string, brand string, "
                         "primary_uom string, conversion_rates array<decimal(18,4)>"),
        "ship_sites": ([(7, 8, 6, 6, "Cafe", *[None] * 6)],
                       "site_use_id long, account_id long, account_party_id long, site_party_id long, "
                       "party_name string, customer_class string, party_category string, postal_code string, "
                       "attribute1 string, attribute2 string, address string")}
    tables = {name: spark.createDataFrame(*table) for name, table in tables.items()}
    schema = ("invoice_line_id long, invoice_id long, order_line_ref string, item_id long, description string, "
              "created_at timestamp_ntz")
    plans, put = [], S.BatchStore.put

    def planned(store, name, df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return put(store, name, df, batch_id)

    monkeypatch.setattr(S.BatchStore, "put", planned)
    for i, lines in enumerate([[(41, 31, "1", 5, "Peas", day)],
                               [(42, 31, "2", 5, "Peas", day), (43, 32, "3", 5, "Peas", day)]]):
        spark.createDataFrame(lines, schema).write.parquet(f"{root}/landing/c{i}")
        S.start_sales_month_upsert(spark, spark.readStream.schema(schema).parquet(f"{root}/landing/*/*.parquet"),
                                   tables, f"{root}/out", f"{root}/ckpt").awaitTermination()
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
    assert [tuple(r) for r in S.read_rep_month(spark, f"{root}/out").collect()] == [("2025-03", "Rep", 12.0, 2, 1, 3)]
