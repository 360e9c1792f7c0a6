"""Tracing exported POs into the ERP order interface.

An interface document carries the customer's PO as free text (``PO <po>``,
``<po> / <label>``...), so a PO matches every document whose text contains it
literally.  :func:`ordersmith.operators.containment.contains_join` turns that
substring predicate into an equi-join on text fragments, never a nested loop
over all pairs of large tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.containment import contains_join
from ..operators.merge import merge_by_key
from ..session import work_path, written
from ..sources.tables import read_table
from .form_reports import FEEDS_CTE, GRID_ALL_CTE, PACKED_ALL_CTE, both_feeds, grid_all, packed_all
from .ledger import DECODED_LOGS_CTE, IMPORT_OUTCOMES_SQL, LEDGER_MENTIONS_CTE, build_ledger, classify_batches
from .sales import SALES_FACTS_CTE, facts_of

#: Run date reconciled when a job is started without one.
DEFAULT_RECONCILE_DATE = dt.date(2025, 5, 20)

# ---------------------------------------------------------------------------
# Builders


def exported_pos(runs: DataFrame, run_date=None, consumed_only: bool = False) -> DataFrame:
    """(po_no, batch_id, run_date, staged_at) for every PO listed in a staged batch."""
    rows = runs
    if run_date is not None:
        rows = rows.where(F.col("run_date") == F.lit(run_date).cast("date"))
    if consumed_only:
        rows = rows.where(F.col("consumed"))
    return rows.select(F.explode("po_nos").alias("po_no"), "batch_id", "run_date", "staged_at")


def match_documents(pos: DataFrame, docs: DataFrame) -> DataFrame:
    """(po_no, doc columns...) for every document whose customer PO text contains the PO."""
    return contains_join(docs, "customer_po", pos.select("po_no").distinct(), "po_no")


def message_stats(messages: DataFrame) -> DataFrame:
    """Per document reference: message count, first and last text, time range."""
    order = F.struct("logged_at", "transaction_id")
    return messages.groupBy("doc_ref").agg(
        F.count("*").alias("n_messages"),
        F.min_by("text", order).alias("first_message"),
        F.max_by("text", order).alias("last_text"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"))


def reconcile(runs: DataFrame, docs: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Each PO exported on ``run_date`` with every matching document, its lines and messages."""
    pos = exported_pos(runs, run_date).select("po_no").distinct()
    matched = match_documents(pos, docs.select("doc_ref", "customer_po", "status", "lines"))
    stats = message_stats(messages).select("doc_ref", "n_messages", "first_message")
    first = F.get(F.sort_array("lines"), 0)
    detail = matched.join(stats, "doc_ref", "left").select(
        "po_no", "doc_ref", "customer_po", "status", F.size("lines").cast("int").alias("n_lines"),
        first["line_no"].alias("first_line_no"), first["item_code"].alias("first_item_code"),
        first["quantity"].alias("first_quantity"),
        F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"), "first_message")
    misses = pos.join(matched.select("po_no"), "po_no", "left_anti")
    empty = misses.select("po_no", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("doc_ref", "string"), ("customer_po", "string"), ("status", "string"), ("n_lines", "int"),
        ("first_line_no", "int"), ("first_item_code", "string"), ("first_quantity", "decimal(18,4)"),
        ("n_messages", "bigint"), ("first_message", "string")]])
    return detail.unionByName(empty)


def missing_in_erp(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """POs the importer consumed that no interface document mentions."""
    consumed = exported_pos(runs, consumed_only=True).where(F.col("po_no").isNotNull())
    per = consumed.groupBy("po_no").agg(F.min("run_date").alias("first_run_date"),
                                         F.countDistinct("batch_id").alias("n_batches"))
    found = match_documents(per.select("po_no"), docs.select("doc_ref", "customer_po")).select("po_no")
    return per.join(found.distinct(), "po_no", "left_anti")


def message_summary(messages: DataFrame, docs: DataFrame) -> DataFrame:
    """Per document reference in the messages: counts, time range, last text and document status."""
    stats = message_stats(messages)
    d = docs.select("doc_ref", "status", F.lit(True).alias("__has"))
    return stats.join(d, "doc_ref", "left").select(
        "doc_ref", "n_messages", "first_logged_at", "last_logged_at", "last_text",
        F.coalesce("__has", F.lit(False)).alias("has_doc"), "status")


def duplicate_in_erp(runs: DataFrame, docs: DataFrame) -> DataFrame:
    """POs matched by two or more interface documents."""
    pos = exported_pos(runs).select("po_no").distinct()
    matched = match_documents(pos, docs.select("doc_ref", "customer_po", "status"))
    per = matched.groupBy("po_no").agg(
        F.count("*").alias("n_docs"), F.array_sort(F.collect_list("doc_ref")).alias("doc_refs"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return per.where(F.col("n_docs") >= 2)


def po_status(lines_pos: DataFrame, runs: DataFrame, logs: DataFrame, docs: DataFrame) -> DataFrame:
    """One status row per PO seen on the forms or in any staged batch.

    The staged POs and the list of all POs are written once, as several joins start from them.
    """
    outcomes = classify_batches(runs, logs)
    staged = outcomes.select(F.explode("po_nos").alias("po_no"), "batch_id", "staged_at", "outcome")
    per_batch = written(staged.groupBy("po_no").agg(
        F.max(F.col("outcome") == "failed").alias("__failed"),
        F.max_by("batch_id", F.struct("staged_at", "batch_id")).alias("last_batch_id")), "staged_pos")
    pos = written(lines_pos.unionByName(per_batch.select("po_no")).distinct(), "pos")
    loaded = build_ledger(logs).select("po_no", F.lit(True).alias("__loaded"))
    in_erp = match_documents(pos, docs.select("doc_ref", "customer_po")).select("po_no").distinct() \
        .withColumn("in_erp", F.lit(True))
    out = pos.join(loaded, "po_no", "left").join(per_batch, "po_no", "left").join(in_erp, "po_no", "left")
    status = (F.when(F.col("__loaded"), "loaded").when(F.col("__failed"), "failed")
              .when(F.col("last_batch_id").isNotNull(), "staged").otherwise("new"))
    return out.select("po_no", status.alias("status"), "last_batch_id",
                      F.coalesce("in_erp", F.lit(False)).alias("in_erp"))


STATUS_COLUMNS = ["po_no", "status", "last_batch_id", "in_erp"]


def merge_status(spark: SparkSession, updates: DataFrame, table_path: str) -> DataFrame:
    """Merge status rows into the status table by ``po_no`` (see :mod:`ordersmith.operators.merge`)."""
    return merge_by_key(spark, updates.select(*STATUS_COLUMNS), table_path, ["po_no"])


def line_count_check(recon: DataFrame, lines: DataFrame) -> DataFrame:
    """For matched POs: PO line count against the interface document's line count."""
    matched = recon.where(F.col("doc_ref").isNotNull())
    counts = lines.groupBy("po_no").agg(F.count("*").alias("__n"))
    out = matched.join(counts, "po_no", "left")
    po_lines = F.coalesce("__n", F.lit(0)).cast("bigint")
    diff = (F.col("n_lines") - po_lines).cast("bigint")
    return out.select("po_no", "doc_ref", po_lines.alias("po_lines"), F.col("n_lines").alias("doc_lines"),
                      diff.alias("diff"),
                      F.when(diff == 0, "equal").when(diff < 0, "short").otherwise("extra").alias("status"))


def outlet_master_check(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per outlet id pair on the forms: does the ship-to site exist and belong to the bill-to account."""
    pairs = lines.groupBy("bill_to", "business_outlet").agg(F.countDistinct("po_no").alias("n_pos"))
    s = sites.select(F.col("site_use_id").alias("business_outlet"), F.col("account_id").alias("__acct"),
                     F.trim("party_name").alias("party_name"), F.lit(True).alias("__site"))
    out = pairs.join(s, "business_outlet", "left")
    return out.select("bill_to", "business_outlet", F.coalesce("__site", F.lit(False)).alias("site_exists"),
                      F.coalesce(F.col("__acct") == F.col("bill_to"), F.lit(False)).alias("account_matches"),
                      "party_name", "n_pos")


def form_vs_invoice(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Per site and month: ordered value on the forms against invoiced value in the ERP."""
    ordered = lines.groupBy(F.col("business_outlet").alias("site"),
                            F.date_format("submitted_at", "yyyy-MM").alias("month")).agg(
        F.sum("amount_required").alias("__oa"), F.countDistinct("po_no").alias("__np"))
    invoiced = facts.groupBy(F.col("ship_to_id").alias("site"),
                             F.date_format("invoice_date", "yyyy-MM").alias("month")).agg(
        F.sum("amount").alias("__ia"), F.countDistinct("invoice_id").alias("__ni"))
    out = ordered.join(invoiced, ["site", "month"], "full")
    oa = F.coalesce(F.col("__oa").cast("double"), F.lit(0.0))
    ia = F.coalesce(F.col("__ia").cast("double"), F.lit(0.0))
    return out.select("site", "month", oa.alias("ordered_amount"),
                      F.coalesce("__np", F.lit(0)).cast("bigint").alias("n_pos"), ia.alias("invoiced_amount"),
                      F.coalesce("__ni", F.lit(0)).cast("bigint").alias("n_invoices"), (oa - ia).alias("gap"))


def po_lead_time(feeds: DataFrame, docs: DataFrame) -> DataFrame:
    """Days from form submission to the first ERP interface document naming the PO.

    One row per (sheet, month of submission): POs that reached the interface,
    their mean and largest lead time in days.  POs not (yet) in the interface
    are left out; ``exported_pos_missing_in_erp`` lists those.
    """
    pos = feeds.groupBy("po_no").agg(F.min("day").alias("__day"), F.max("sheet").alias("sheet"))
    first_doc = match_documents(pos.select("po_no"), docs.select("doc_ref", "customer_po", "created_at")) \
        .groupBy("po_no").agg(F.min("created_at").alias("__doc_at"))
    lead = pos.join(first_doc, "po_no").where(F.col("__day").isNotNull()) \
        .withColumn("__lead", F.datediff(F.to_date("__doc_at"), F.col("__day")))
    return lead.groupBy("sheet", F.date_format("__day", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("n_pos"), F.avg("__lead").alias("mean_lead_days"),
        F.max("__lead").cast("int").alias("max_lead_days"))


# ---------------------------------------------------------------------------
# Jobs


def reconcile_exported_pos(spark: SparkSession, data_dir: str, run_date=DEFAULT_RECONCILE_DATE) -> DataFrame:
    """Trace of the POs exported on ``run_date`` into the ERP interface."""
    return reconcile(read_table(spark, data_dir, "import_runs"), read_table(spark, data_dir, "iface_docs"),
                     read_table(spark, data_dir, "iface_messages"), run_date)


def exported_pos_missing_in_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed POs that no interface document mentions."""
    return missing_in_erp(read_table(spark, data_dir, "import_runs"), read_table(spark, data_dir, "iface_docs"))


def interface_message_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing messages summarised per interface document."""
    return message_summary(read_table(spark, data_dir, "iface_messages"), read_table(spark, data_dir, "iface_docs"))


def interface_duplicate_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """POs that reached the interface more than once."""
    return duplicate_in_erp(read_table(spark, data_dir, "import_runs"), read_table(spark, data_dir, "iface_docs"))


def po_status_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Status of every PO, merged into the status table (a fresh table unless one is given)."""
    table_path = table_path or work_path(spark, "po_status")
    lines_pos = packed_all(spark, data_dir).select("po_no").unionByName(
        grid_all(spark, data_dir).select("po_no"))
    updates = po_status(lines_pos, read_table(spark, data_dir, "import_runs"),
                        read_table(spark, data_dir, "import_logs"), read_table(spark, data_dir, "iface_docs"))
    return merge_status(spark, updates, table_path)


def reconcile_line_counts(spark: SparkSession, data_dir: str, run_date=DEFAULT_RECONCILE_DATE) -> DataFrame:
    """Line-count check of the POs exported on ``run_date``."""
    recon = reconcile_exported_pos(spark, data_dir, run_date)
    lines = packed_all(spark, data_dir).select("po_no").unionByName(grid_all(spark, data_dir).select("po_no"))
    return line_count_check(recon, lines)


def outlet_master_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form outlet ids checked against the customer master."""
    return outlet_master_check(packed_all(spark, data_dir), read_table(spark, data_dir, "ship_sites"))


def po_lead_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead time from submission to the ERP interface per sheet and month."""
    feeds = both_feeds(packed_all(spark, data_dir), grid_all(spark, data_dir))
    return po_lead_time(feeds, read_table(spark, data_dir, "iface_docs"))


def form_vs_invoice_by_outlet_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered against invoiced value per ship-to site and month."""
    return form_vs_invoice(packed_all(spark, data_dir), facts_of(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.

RECONCILE_CTE = f"""
pos AS (SELECT DISTINCT unnest(po_nos) AS po_no FROM import_runs WHERE run_date = DATE '{DEFAULT_RECONCILE_DATE}'),
m AS (SELECT p.po_no, d.doc_ref, d.customer_po, d.status, d.lines
      FROM pos p JOIN iface_docs d ON contains(d.customer_po, p.po_no)),
stats AS (
  SELECT doc_ref, count(*) AS n, first(text ORDER BY logged_at, transaction_id) AS first_message
  FROM iface_messages GROUP BY doc_ref
),
recon AS (
  SELECT m.po_no, m.doc_ref, m.customer_po, m.status, len(m.lines)::INTEGER AS n_lines,
         list_sort(m.lines)[1].line_no AS first_line_no, list_sort(m.lines)[1].item_code AS first_item_code,
         list_sort(m.lines)[1].quantity AS first_quantity, coalesce(s.n, 0)::BIGINT AS n_messages,
         s.first_message
  FROM m LEFT JOIN stats s USING (doc_ref)
  UNION ALL
  SELECT po_no, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM pos WHERE po_no NOT IN (SELECT po_no FROM m)
)"""

RECONCILE_EXPORTED_POS_SQL = "WITH " + RECONCILE_CTE + "\nSELECT * FROM recon"

EXPORTED_POS_MISSING_IN_ERP_SQL = """
WITH c AS (SELECT unnest(po_nos) AS po_no, run_date, batch_id FROM import_runs WHERE consumed),
per AS (SELECT po_no, min(run_date) AS first_run_date, count(DISTINCT batch_id) AS n_batches
        FROM c WHERE po_no IS NOT NULL GROUP BY po_no)
SELECT * FROM per p WHERE NOT EXISTS (SELECT 1 FROM iface_docs d WHERE contains(d.customer_po, p.po_no))"""

INTERFACE_MESSAGE_SUMMARY_SQL = """
SELECT m.doc_ref, count(*) AS n_messages, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       last(text ORDER BY logged_at, transaction_id) AS last_text, any_value(d.doc_ref) IS NOT NULL AS has_doc,
       any_value(d.status) AS status
FROM iface_messages m LEFT JOIN iface_docs d USING (doc_ref) GROUP BY m.doc_ref"""

INTERFACE_DUPLICATE_POS_SQL = """
WITH pos AS (SELECT DISTINCT unnest(po_nos) AS po_no FROM import_runs),
m AS (SELECT p.po_no, d.doc_ref, d.status FROM pos p JOIN iface_docs d ON contains(d.customer_po, p.po_no))
SELECT po_no, count(*) AS n_docs, list_sort(list(doc_ref)) AS doc_refs, list_sort(list(DISTINCT status)) AS statuses
FROM m GROUP BY po_no HAVING count(*) >= 2"""

PO_STATUS_UPSERT_SQL = ("WITH " + LEDGER_MENTIONS_CTE + ",\n" + PACKED_ALL_CTE + ",\n" + GRID_ALL_CTE
                        + "," + IMPORT_OUTCOMES_SQL[len("WITH " + DECODED_LOGS_CTE + ","):] + """,
staged AS (SELECT unnest(c.po_nos) AS po_no, c.batch_id, r.staged_at, c.outcome FROM classified c
           JOIN import_runs r USING (batch_id)),
per_batch AS (
  SELECT po_no, bool_or(outcome = 'failed') AS failed, arg_max(batch_id, (staged_at, batch_id)) AS last_batch_id
  FROM staged GROUP BY po_no
),
all_pos AS (SELECT po_no FROM packed_all UNION SELECT po_no FROM grid_all UNION SELECT po_no FROM staged)
SELECT a.po_no,
       CASE WHEN a.po_no IN (SELECT po_no FROM ledger) THEN 'loaded' WHEN coalesce(b.failed, false) THEN 'failed'
            WHEN b.last_batch_id IS NOT NULL THEN 'staged' ELSE 'new' END AS status,
       b.last_batch_id,
       EXISTS (SELECT 1 FROM iface_docs d WHERE contains(d.customer_po, a.po_no)) AS in_erp
FROM all_pos a LEFT JOIN per_batch b USING (po_no)""")

RECONCILE_LINE_COUNTS_SQL = "WITH " + RECONCILE_CTE + ",\n" + PACKED_ALL_CTE + ",\n" + GRID_ALL_CTE + """,
counts AS (SELECT po_no, count(*) AS n FROM (SELECT po_no FROM packed_all UNION ALL SELECT po_no FROM grid_all)
           GROUP BY po_no)
SELECT r.po_no, r.doc_ref, coalesce(c.n, 0)::BIGINT AS po_lines, r.n_lines AS doc_lines,
       (r.n_lines - coalesce(c.n, 0))::BIGINT AS diff,
       CASE WHEN r.n_lines = coalesce(c.n, 0) THEN 'equal' WHEN r.n_lines < coalesce(c.n, 0) THEN 'short'
            ELSE 'extra' END AS status
FROM recon r LEFT JOIN counts c USING (po_no) WHERE r.doc_ref IS NOT NULL"""

OUTLET_MASTER_CHECK_SQL = "WITH " + PACKED_ALL_CTE + """,
pairs AS (SELECT bill_to, business_outlet, count(DISTINCT po_no) AS n_pos FROM packed_all GROUP BY 1, 2)
SELECT p.bill_to, p.business_outlet, s.site_use_id IS NOT NULL AS site_exists,
       coalesce(s.account_id = p.bill_to, false) AS account_matches, trim(s.party_name) AS party_name, p.n_pos
FROM pairs p LEFT JOIN ship_sites s ON s.site_use_id = p.business_outlet"""

FORM_VS_INVOICE_BY_OUTLET_MONTH_SQL = "WITH " + PACKED_ALL_CTE + ",\n" + SALES_FACTS_CTE + """,
o AS (SELECT business_outlet AS site, strftime(submitted_at, '%Y-%m') AS month, sum(amount_required) AS oa,
             count(DISTINCT po_no) AS np FROM packed_all GROUP BY 1, 2),
i AS (SELECT ship_to_id AS site, strftime(invoice_date, '%Y-%m') AS month, sum(amount) AS ia,
             count(DISTINCT invoice_id) AS ni FROM facts GROUP BY 1, 2)
SELECT coalesce(o.site, i.site) AS site, coalesce(o.month, i.month) AS month,
       coalesce(oa::DOUBLE, 0) AS ordered_amount, coalesce(np, 0)::BIGINT AS n_pos,
       coalesce(ia::DOUBLE, 0) AS invoiced_amount, coalesce(ni, 0)::BIGINT AS n_invoices,
       coalesce(oa::DOUBLE, 0) - coalesce(ia::DOUBLE, 0) AS gap
FROM o FULL JOIN i ON o.site = i.site AND o.month = i.month"""

PO_LEAD_TIME_SQL = "WITH " + FEEDS_CTE + """,
pos AS (SELECT po_no, min(day) AS day, max(sheet) AS sheet FROM feeds GROUP BY po_no),
first_doc AS (
  SELECT p.po_no, min(d.created_at) AS doc_at FROM pos p JOIN iface_docs d ON contains(d.customer_po, p.po_no)
  GROUP BY p.po_no
)
SELECT sheet, strftime(day, '%Y-%m') AS month, count(*) AS n_pos,
       avg(doc_at::DATE - day) AS mean_lead_days, max(doc_at::DATE - day)::INTEGER AS max_lead_days
FROM pos JOIN first_doc USING (po_no) WHERE day IS NOT NULL GROUP BY 1, 2"""
