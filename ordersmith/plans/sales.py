"""Sales reporting over the ERP tables.

The base is the *sales fact table*: every invoice line joined to its order
line, order header (with a rep), invoice, product (selling organisation) and
customer ship-to site.  The monthly report and every sales analytic read the
facts.

Join plan: the three large tables (invoice lines, order lines, invoices and
order headers) join on their own keys and shuffle as AQE decides.  The two
reference tables (ship-to sites and the product master) stop growing at a
fixed size; Spark broadcasts them while their bytes are few.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip, trim_to_null
from ..operators.merge import refresh_copy
from ..schemas import AMOUNT
from ..session import work_path
from ..sources.sinks import write_flat_file
from ..sources.tables import read_table
from ..sources.workbooks import MANIFEST_SCHEMA, write_workbooks

#: The selling organisation and report family of the monthly report.
SELLING_ORG = 82
REPORT_PREFIX = "XL"
#: Report date and month used when a job is started without one.
DEFAULT_AS_OF = dt.date(2025, 3, 15)
DEFAULT_MONTH = "2025-03"

FACT_COLUMNS = [
    "invoice_line_id", "invoice_id", "invoice_number", "invoice_date", "created_at", "line_id", "ship_to_id",
    "account_id", "party_name", "customer_class", "party_category", "postal_code", "attribute1", "attribute2",
    "address", "rep_name", "item_id", "item_code", "ordered_item", "description", "brand", "primary_uom",
    "conversion_rates", "order_uom", "invoiced_quantity", "unit_price", "amount",
]

REPORT_TEXT_COLUMNS = ["invoice_date", "invoice_number", "customer_name", "brands", "item_code", "item_desc",
                       "sales_rep"]


def as_number(c) -> F.Column:
    """Text read as a number (surrounding whitespace ignored); non-numbers are null."""
    return strip(c).try_cast("decimal(38,9)")


# ---------------------------------------------------------------------------
# Facts


def sales_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """Invoiced sales lines with order, rep, customer site and product attributes."""
    il = tables["invoice_lines"].where(
        F.col("description").isNotNull() & ~F.col("description").startswith("100"))
    sl = tables["so_lines"].where(F.col("invoiced_quantity").isNotNull() & (F.col("invoiced_quantity") != 0))
    sh = tables["so_headers"].where(F.col("rep_id").isNotNull())
    inv = tables["invoices"]
    products = tables["erp_products"].where(F.col("org_id") == SELLING_ORG)
    sites = tables["ship_sites"].where(F.col("account_party_id") == F.col("site_party_id"))

    lines = il.select("invoice_line_id", "invoice_id", as_number("order_line_ref").alias("__line_ref"),
                      "item_id", "created_at")
    orders = sl.select("line_id", "header_id", "ship_to_id", "ordered_item", "order_uom", "invoiced_quantity",
                       "unit_price").join(
        sh.select("header_id", as_number("order_number").alias("__order_no"), "rep_name"), "header_id")
    facts = lines.join(orders, lines["__line_ref"] == orders["line_id"])
    invoices = inv.select("invoice_id", "invoice_number", "invoice_date", "site_use_id",
                          as_number("order_ref").alias("__order_ref"))
    facts = facts.join(invoices, (facts["invoice_id"] == invoices["invoice_id"])
                       & (facts["__order_no"] == invoices["__order_ref"])).drop(invoices["invoice_id"])
    facts = facts.join(products.select(
        "item_id", "item_code", "description", "brand", "primary_uom", "conversion_rates"), "item_id")
    facts = facts.join(sites.select(
        "site_use_id", "account_id", "party_name", "customer_class", "party_category", "postal_code",
        "attribute1", "attribute2", "address"), "site_use_id")
    return facts.withColumn("amount", (F.col("invoiced_quantity") * F.col("unit_price")).cast(AMOUNT)) \
        .select(*FACT_COLUMNS)


def month_bounds(as_of) -> tuple[F.Column, F.Column]:
    """[first instant of as_of's month, first instant of the next month)."""
    start = F.trunc(F.lit(as_of).cast("date"), "MM")
    return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")


def in_month(col: str, month: str) -> F.Column:
    """``col`` (a timestamp) falls in calendar month ``yyyy-MM``."""
    start, end = month_bounds(f"{month}-01")
    return (F.col(col) >= start) & (F.col(col) < end)


def monthly_report(facts: DataFrame, as_of, prefix: str = REPORT_PREFIX) -> DataFrame:
    """The monthly report: one row per shown and hidden grouping key, in value, loose units and cartons.

    Each fact pairs with every conversion rate of its product, so no rate drops
    the line and two rates double it.  Lines merge only when the hidden keys
    (including quantity and price) are equal, so shown keys may repeat.
    """
    lo, hi = month_bounds(as_of)
    month = facts.where((F.col("invoice_date") >= lo) & (F.col("invoice_date") < hi)
                        & F.col("item_code").startswith(prefix))
    rated = month.withColumn("rate", F.explode("conversion_rates"))
    keys = {
        "invoice_date": F.date_format("created_at", "dd-MM-yyyy"),
        "invoice_number": F.col("invoice_number"),
        "ship_code": F.col("ship_to_id"),
        "customer_name": trim_to_null("party_name"),
        "brands": trim_to_null("brand"),
        "item_code": trim_to_null("ordered_item"),
        "item_desc": trim_to_null("description"),
        "unit": F.col("rate"),
        "sales_rep": trim_to_null("rep_name"),
    }
    hidden = ["customer_class", "party_category", "postal_code", "attribute1", "attribute2", "address",
              "invoiced_quantity", "order_uom", "primary_uom", "unit_price"]
    q = F.col("invoiced_quantity")
    grouped = rated.groupBy(*[v.alias(k) for k, v in keys.items()], *hidden).agg(
        F.sum(q * F.col("unit_price")).alias("sales_amount"),
        F.sum(q).alias("__sum_q"),
        F.sum(F.try_divide(q, F.col("rate"))).alias("__sum_q_per_rate"),
        F.sum(q * F.col("rate")).alias("__sum_q_rate"),
    )
    same = F.col("order_uom") == F.col("primary_uom")
    return grouped.select(
        *keys.keys(),
        F.col("sales_amount").cast("double").alias("sales_amount"),
        F.when(same, F.col("__sum_q")).otherwise(F.col("__sum_q_rate")).cast("double").alias("loose_qty"),
        F.when(same, F.col("__sum_q_per_rate")).otherwise(F.col("__sum_q")).cast("double").alias("ctn_qty"),
    ).withColumn("unit", F.col("unit").cast("double"))


def sort_report(report: DataFrame) -> DataFrame:
    """The report's order: by the text of the date, then invoice number."""
    return report.orderBy(F.asc_nulls_last("invoice_date"), F.asc_nulls_last("invoice_number"))


def sales_by_rep_month(facts: DataFrame) -> DataFrame:
    """Per month and rep: value, distinct invoices and customers, lines."""
    return (facts.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"),
                          trim_to_null("rep_name").alias("sales_rep"))
            .agg(F.sum("amount").cast("double").alias("sales_amount"),
                 F.countDistinct("invoice_id").alias("n_invoices"),
                 F.countDistinct("account_id").alias("n_customers"),
                 F.count("*").alias("n_lines")))


def sales_by_brand_customer(facts: DataFrame) -> DataFrame:
    """Per month, brand and account: customer name, value, quantity and distinct items."""
    return (facts.groupBy(F.date_format("invoice_date", "yyyy-MM").alias("month"),
                          trim_to_null("brand").alias("brand"), "account_id")
            .agg(F.min(F.trim("party_name")).alias("customer_name"),
                 F.sum("amount").cast("double").alias("sales_amount"),
                 F.sum("invoiced_quantity").cast("double").alias("quantity"),
                 F.countDistinct(F.trim("ordered_item")).alias("n_items")))


def top_customers(facts: DataFrame, month: str, k: int = 10) -> DataFrame:
    """Top-k accounts of a month by sales value, ties kept.

    The ranking window sees one row per account; accounts are bounded by the
    customer master, so the single ordered partition stays small.
    """
    per = (facts.where(in_month("invoice_date", month)).groupBy("account_id")
           .agg(F.sum("amount").alias("__amt"), F.min(F.trim("party_name")).alias("customer_name")))
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("__amt"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "account_id", "customer_name", F.col("__amt").cast("double").alias("sales_amount"), "rank")


def top_items_by_cartons(facts: DataFrame, month: str, k: int = 20) -> DataFrame:
    """Top-k items of a month by cartons shipped, ties kept (items bounded by the product master)."""
    rate = F.array_min(F.filter("conversion_rates", lambda x: x > 0))
    rows = facts.where(in_month("invoice_date", month)).withColumn("__rate", rate) \
        .where(F.col("__rate").isNotNull())
    cartons = F.when(F.col("order_uom") == F.col("primary_uom"),
                     F.col("invoiced_quantity") / F.col("__rate")).otherwise(F.col("invoiced_quantity"))
    per = rows.groupBy(F.trim("item_code").alias("item_code")).agg(F.sum(cartons).alias("__c"))
    ranked = per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("__c"))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("item_code", F.col("__c").cast("double").alias("cartons"),
                                                    "rank")


def item_month_over_month(facts: DataFrame) -> DataFrame:
    """Per item and month: sales, the previous calendar month's sales (0 if none) and the change."""
    cur = facts.groupBy(F.trim("ordered_item").alias("item_code"),
                        F.trunc("invoice_date", "MM").alias("__m")).agg(F.sum("amount").alias("__amt"))
    prev = cur.select("item_code", F.add_months("__m", 1).alias("__m"), F.col("__amt").alias("__prev"))
    joined = cur.join(prev, ["item_code", "__m"], "left")
    prev_amt = F.coalesce("__prev", F.lit(0))
    cur_d, prev_d = F.col("__amt").cast("double"), prev_amt.cast("double")
    change = F.when(prev_amt != 0, (cur_d - prev_d) * 100 / prev_d)
    return joined.select("item_code", F.date_format("__m", "yyyy-MM").alias("month"),
                         F.col("__amt").cast("double").alias("sales_amount"),
                         prev_amt.cast("double").alias("prev_amount"), change.cast("double").alias("change_pct"))


def customer_running_sales(facts: DataFrame) -> DataFrame:
    """Daily sales per account with a month-to-date running total (a window over at most 31 days)."""
    daily = facts.groupBy("account_id", F.to_date("invoice_date").alias("day")).agg(
        F.sum("amount").alias("__amt"))
    w = (Window.partitionBy("account_id", F.trunc("day", "MM")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("account_id", "day", F.col("__amt").cast("double").alias("day_amount"),
                        F.sum("__amt").over(w).cast("double").alias("month_to_date"))


def invoices_without_order(invoices: DataFrame, headers: DataFrame) -> DataFrame:
    """Invoices whose order reference matches no order number, with the reason."""
    orders = headers.select(as_number("order_number").alias("__n")).where(F.col("__n").isNotNull()).distinct()
    keyed = invoices.withColumn("__n", as_number("order_ref"))
    missing = keyed.join(orders, "__n", "left_anti")
    return missing.select("invoice_id", "invoice_number", "order_ref",
                          F.when(F.col("__n").isNull(), "non_numeric").otherwise("no_order").alias("reason"))


def order_line_invoice_check(lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Order lines invoiced zero times or more than once."""
    counts = (invoice_lines.select(as_number("order_line_ref").alias("line_id"))
              .where(F.col("line_id").isNotNull()).groupBy("line_id").agg(F.count("*").alias("__n")))
    joined = lines.join(counts, lines["line_id"] == counts["line_id"], "left").drop(counts["line_id"])
    n = F.coalesce("__n", F.lit(0)).cast("bigint")
    return joined.where(n != 1).select("line_id", "header_id", "invoiced_quantity", n.alias("n_invoice_lines"),
                                       F.when(n == 0, "missing").otherwise("duplicate").alias("status"))


def conversion_rate_issues(products: DataFrame) -> DataFrame:
    """Product rows whose conversion rates would drop, multiply or break report lines."""
    rates = F.col("conversion_rates")
    issue = (F.when(F.size(rates) == 0, "none")
             .when(F.coalesce(F.exists(rates, lambda x: x <= 0), F.lit(False)), "zero")
             .when(F.size(rates) > 1, "multiple"))
    return products.select("item_id", "org_id", "item_code", issue.alias("issue"),
                           F.size(rates).cast("int").alias("n_rates")).where(F.col("issue").isNotNull()).distinct()


def site_party_mismatch(sites: DataFrame, invoices: DataFrame) -> DataFrame:
    """Ship-to sites whose account and site name different parties, with their invoice counts."""
    bad = sites.where(F.col("site_party_id") != F.col("account_party_id"))
    counts = invoices.groupBy("site_use_id").agg(F.count("*").alias("__n"))
    return bad.join(counts, "site_use_id", "left").select(
        "site_use_id", "account_id", "account_party_id", "site_party_id",
        F.coalesce("__n", F.lit(0)).cast("bigint").alias("n_invoices"))


def column_widths(report: DataFrame, columns=REPORT_TEXT_COLUMNS, cap: int = 50) -> DataFrame:
    """Display width per text column: min(cap, 2 + max(name length, longest value))."""
    aggs = []
    for c in columns:
        aggs.append(F.coalesce(F.max(F.length(c)), F.lit(0)).alias(f"{c}__len"))
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"{c}__nulls"))
    one = report.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__len").cast("int").alias("max_len"),
                              F.coalesce(F.col(f"{c}__nulls"), F.lit(0)).cast("bigint").alias("n_null"))
                     for c in columns])
    out = one.select(F.inline(rows))
    width = F.least(F.lit(cap), F.greatest(F.length("column"), "max_len") + 2).cast("int")
    return out.select("column", width.alias("width"), "max_len", "n_null")


# ---------------------------------------------------------------------------
# Jobs

SALES_TABLES = ("so_lines", "so_headers", "invoices", "invoice_lines", "erp_products", "ship_sites")


def load_sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six ERP tables the sales facts join, by name."""
    return {t: read_table(spark, data_dir, t) for t in SALES_TABLES}


def facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts over the landed ERP tables."""
    return sales_facts(load_sales_tables(spark, data_dir))


def sales_fact_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Materialise the facts partitioned by invoice month and return the written table."""
    path = path or work_path(spark, "sales_facts")
    (facts_of(spark, data_dir).withColumn("invoice_month", F.date_format("invoice_date", "yyyy-MM"))
     .hint("rebalance", "invoice_month").write.mode("overwrite").partitionBy("invoice_month").parquet(path))
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def monthly_sales_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         out_dir: str | None = None) -> DataFrame:
    """The monthly report, written as a table and as one CSV stamped with the run date (none when empty)."""
    out_dir = out_dir or work_path(spark, "sales_report")
    monthly_report(facts_of(spark, data_dir), as_of).write.mode("overwrite").parquet(f"{out_dir}/report")
    report = spark.read.parquet(f"{out_dir}/report")
    run_day = dt.date.fromisoformat(str(as_of))
    write_flat_file(sort_report(report), f"{out_dir}/sales_report_{run_day:%Y%m%d}")
    return report


def sales_by_rep_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per rep."""
    return sales_by_rep_month(facts_of(spark, data_dir))


def sales_by_brand_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per brand and customer account."""
    return sales_by_brand_customer(facts_of(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                           k: int = 10) -> DataFrame:
    """Top ``k`` accounts of ``month`` by sales value, ties kept."""
    return top_customers(facts_of(spark, data_dir), month, k)


def top_items_by_cartons_job(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH,
                             k: int = 20) -> DataFrame:
    """Top ``k`` items of ``month`` by cartons shipped, ties kept."""
    return top_items_by_cartons(facts_of(spark, data_dir), month, k)


def item_sales_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each item's sales value."""
    return item_month_over_month(facts_of(spark, data_dir))


def customer_running_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per account with a month-to-date total."""
    return customer_running_sales(facts_of(spark, data_dir))


def invoices_without_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices that cannot be tied to a sales order."""
    return invoices_without_order(read_table(spark, data_dir, "invoices"), read_table(spark, data_dir, "so_headers"))


def order_line_invoice_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines not invoiced exactly once."""
    return order_line_invoice_check(read_table(spark, data_dir, "so_lines"),
                                    read_table(spark, data_dir, "invoice_lines"))


def conversion_rate_issues_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows with unusable conversion rates."""
    return conversion_rate_issues(read_table(spark, data_dir, "erp_products"))


def site_party_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ship-to sites with mismatched parties."""
    return site_party_mismatch(read_table(spark, data_dir, "ship_sites"), read_table(spark, data_dir, "invoices"))


def sales_report_workbooks(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, group: str = "sales_rep",
                           out_dir: str | None = None) -> DataFrame:
    """Write the monthly report as one workbook per ``group`` value; returns the manifest.

    Nothing is written for an empty month.  The manifest is checkpointed, so
    each workbook is written exactly once however often it is read.
    """
    out_dir = out_dir or work_path(spark, "report_workbooks")
    report = monthly_report(facts_of(spark, data_dir), as_of).persist()
    if report.isEmpty():
        report.unpersist()
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    run_day = dt.date.fromisoformat(str(as_of))
    manifest = write_workbooks(report, group, out_dir, f"sales_report_{run_day:%Y%m%d}",
                               order_by=["invoice_date", "invoice_number"]).checkpoint()
    report.unpersist()
    return manifest


def report_column_widths(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Display widths of the monthly report's text columns."""
    return column_widths(monthly_report(facts_of(spark, data_dir), as_of))


def report_restatement(facts: DataFrame, prefix: str = REPORT_PREFIX) -> DataFrame:
    """Per closed month and customer: the sales that no monthly report showed, as their lines came after month-end.

    Facts count as in :func:`monthly_report`, once for each conversion rate.
    """
    month = F.date_format("invoice_date", "yyyy-MM")
    rated = facts.where(F.col("item_code").startswith(prefix)).select(
        month.alias("month"), "account_id", "invoice_line_id", "amount",
        (F.date_format("created_at", "yyyy-MM") > month).alias("late"), F.explode("conversion_rates"))

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("amount"))), F.lit(0)).cast("double")
    sums = rated.groupBy("month", "account_id").agg(
        total(~F.col("late")).alias("reported_amount"), total(F.col("late")).alias("missed_amount"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("final_amount"),
        F.count_distinct(F.when(F.col("late"), F.col("invoice_line_id"))).alias("n_missed_lines"))
    return sums.where(F.col("n_missed_lines") > 0)


def sales_report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate closed months with what arrived after them."""
    return report_restatement(facts_of(spark, data_dir))


#: ERP tables of which copies are kept, and what names a row of each.
ERP_KEYS = {"so_headers": ("header_id",), "so_lines": ("line_id",), "invoices": ("invoice_id",),
            "invoice_lines": ("invoice_line_id",), "ship_sites": ("site_use_id",), "erp_products": ("org_id", "item_id"),
            "iface_docs": ("doc_ref",), "iface_messages": ("transaction_id",)}


def erp_row_key(table: str) -> Column:
    """A row's key as text, its parts joined by ``-``."""
    return F.concat_ws("-", *[F.col(c).cast("string") for c in ERP_KEYS[table]])


def refresh_erp_copies(spark: SparkSession, sources: dict[str, DataFrame], target_dir: str) -> DataFrame:
    """Bring the kept copies of ERP tables in line with ``sources``: ``(table_name, row_key, change)`` for each difference.

    Changed, late and deleted rows are found wherever they are; see :func:`ordersmith.operators.merge.refresh_copy`.
    """
    changes = [refresh_copy(spark, df, f"{target_dir}/{table}", erp_row_key(table)).select(
        F.lit(table).alias("table_name"), "row_key", "change") for table, df in sources.items()]
    return reduce(DataFrame.unionByName, changes)


def load_erp_tables(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the ERP tables into copies kept under ``target_dir``: how many rows of each were new, changed or gone.

    The landed tables stand in for the operational database; :func:`ordersmith.sources.jdbc.read_jdbc` gives the same
    frames from a live one.  A later load moves only what differs by then.
    """
    sources = {t: read_table(spark, data_dir, t) for t in ERP_KEYS}
    changes = refresh_erp_copies(spark, sources, target_dir or work_path(spark, "erp"))
    return changes.groupBy("table_name").agg(*[
        F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("new", "changed", "gone")])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.


def _num(x: str) -> str:
    return f"try_cast(trim({x}, ' ' || chr(9) || chr(10) || chr(13)) AS DECIMAL(38,9))"


SALES_FACTS_CTE = f"""
facts AS (
  SELECT il.invoice_line_id, il.invoice_id, inv.invoice_number, inv.invoice_date, il.created_at, sl.line_id,
         sl.ship_to_id, ss.account_id, ss.party_name, ss.customer_class, ss.party_category, ss.postal_code,
         ss.attribute1, ss.attribute2, ss.address, sh.rep_name, p.item_id, p.item_code, sl.ordered_item,
         p.description, p.brand, p.primary_uom, p.conversion_rates, sl.order_uom, sl.invoiced_quantity,
         sl.unit_price, (sl.invoiced_quantity * sl.unit_price)::DECIMAL(37,8) AS amount
  FROM invoice_lines il
  JOIN so_lines sl ON sl.line_id = {_num('il.order_line_ref')}
  JOIN so_headers sh ON sh.header_id = sl.header_id AND sh.rep_id IS NOT NULL
  JOIN invoices inv ON inv.invoice_id = il.invoice_id AND {_num('inv.order_ref')} = {_num('sh.order_number')}
  JOIN erp_products p ON p.item_id = il.item_id AND p.org_id = {SELLING_ORG}
  JOIN ship_sites ss ON ss.site_use_id = inv.site_use_id AND ss.account_party_id = ss.site_party_id
  WHERE sl.invoiced_quantity IS NOT NULL AND sl.invoiced_quantity <> 0
    AND il.description IS NOT NULL AND NOT starts_with(il.description, '100')
)"""

SALES_FACT_TABLE_SQL = "WITH " + SALES_FACTS_CTE + "\nSELECT * FROM facts"


def _tn(x: str) -> str:
    return f"nullif(trim({x}), '')"


MONTHLY_REPORT_CTE = SALES_FACTS_CTE + f""",
rated AS (
  SELECT *, unnest(conversion_rates) AS rate FROM facts
  WHERE invoice_date >= date_trunc('month', DATE '{DEFAULT_AS_OF}')
    AND invoice_date < date_trunc('month', DATE '{DEFAULT_AS_OF}') + INTERVAL 1 MONTH
    AND starts_with(item_code, '{REPORT_PREFIX}')
),
report AS (
  SELECT strftime(created_at, '%d-%m-%Y') AS invoice_date, invoice_number, ship_to_id AS ship_code,
         {_tn('party_name')} AS customer_name, {_tn('brand')} AS brands, {_tn('ordered_item')} AS item_code,
         {_tn('description')} AS item_desc, rate::DOUBLE AS unit, {_tn('rep_name')} AS sales_rep,
         sum(invoiced_quantity * unit_price)::DOUBLE AS sales_amount,
         (CASE WHEN order_uom = primary_uom THEN sum(invoiced_quantity)
               ELSE sum(invoiced_quantity * rate) END)::DOUBLE AS loose_qty,
         (CASE WHEN order_uom = primary_uom THEN sum(CASE WHEN rate <> 0 THEN invoiced_quantity / rate END)
               ELSE sum(invoiced_quantity) END)::DOUBLE AS ctn_qty
  FROM rated
  GROUP BY strftime(created_at, '%d-%m-%Y'), invoice_number, ship_to_id, {_tn('party_name')}, {_tn('brand')},
           {_tn('ordered_item')}, {_tn('description')}, rate, {_tn('rep_name')}, customer_class, party_category,
           postal_code, attribute1, attribute2, address, invoiced_quantity, order_uom, primary_uom, unit_price
)"""

MONTHLY_SALES_REPORT_SQL = "WITH " + MONTHLY_REPORT_CTE + "\nSELECT * FROM report"

SALES_REPORT_RESTATEMENT_SQL = "WITH " + SALES_FACTS_CTE + f""",
rated AS (
  SELECT *, date_trunc('month', created_at) > date_trunc('month', invoice_date) AS late, unnest(conversion_rates) AS rate
  FROM facts WHERE starts_with(item_code, '{REPORT_PREFIX}')
)
SELECT strftime(invoice_date, '%Y-%m') AS month, account_id,
       coalesce(sum(amount) FILTER (WHERE NOT late), 0)::DOUBLE AS reported_amount,
       coalesce(sum(amount) FILTER (WHERE late), 0)::DOUBLE AS missed_amount, sum(amount)::DOUBLE AS final_amount,
       count(DISTINCT invoice_line_id) FILTER (WHERE late) AS n_missed_lines
FROM rated GROUP BY 1, 2 HAVING count(*) FILTER (WHERE late) > 0"""

REPORT_COLUMN_WIDTHS_SQL = "WITH " + MONTHLY_REPORT_CTE + ",\nwidths AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS \"column\", coalesce(max(length({c})), 0)::INTEGER AS max_len, "
    f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM report" for c in REPORT_TEXT_COLUMNS) + """
)
SELECT "column", least(50, greatest(length("column"), max_len) + 2)::INTEGER AS width, max_len, n_null
FROM widths"""

SALES_BY_REP_MONTH_SQL = "WITH " + SALES_FACTS_CTE + f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, {_tn('rep_name')} AS sales_rep, sum(amount)::DOUBLE AS sales_amount,
       count(DISTINCT invoice_id) AS n_invoices, count(DISTINCT account_id) AS n_customers, count(*) AS n_lines
FROM facts GROUP BY 1, 2"""

SALES_BY_BRAND_CUSTOMER_SQL = "WITH " + SALES_FACTS_CTE + f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, {_tn('brand')} AS brand, account_id,
       min(trim(party_name)) AS customer_name, sum(amount)::DOUBLE AS sales_amount,
       sum(invoiced_quantity)::DOUBLE AS quantity, count(DISTINCT trim(ordered_item)) AS n_items
FROM facts GROUP BY 1, 2, 3"""

TOP_CUSTOMERS_BY_SALES_SQL = "WITH " + SALES_FACTS_CTE + f""",
per AS (
  SELECT account_id, sum(amount) AS amt, min(trim(party_name)) AS customer_name
  FROM facts WHERE strftime(invoice_date, '%Y-%m') = '{DEFAULT_MONTH}' GROUP BY account_id
),
ranked AS (SELECT *, rank() OVER (ORDER BY amt DESC)::INTEGER AS rank FROM per)
SELECT account_id, customer_name, amt::DOUBLE AS sales_amount, rank FROM ranked WHERE rank <= 10"""

TOP_ITEMS_BY_CARTONS_SQL = "WITH " + SALES_FACTS_CTE + f""",
rows AS (
  SELECT *, list_min(list_filter(conversion_rates, lambda x: x > 0)) AS r
  FROM facts WHERE strftime(invoice_date, '%Y-%m') = '{DEFAULT_MONTH}'
),
per AS (
  SELECT trim(item_code) AS item_code,
         sum(CASE WHEN order_uom = primary_uom THEN invoiced_quantity / r ELSE invoiced_quantity END) AS c
  FROM rows WHERE r IS NOT NULL GROUP BY 1
),
ranked AS (SELECT *, rank() OVER (ORDER BY c DESC)::INTEGER AS rank FROM per)
SELECT item_code, c::DOUBLE AS cartons, rank FROM ranked WHERE rank <= 20"""

ITEM_SALES_MONTH_OVER_MONTH_SQL = "WITH " + SALES_FACTS_CTE + """,
cur AS (
  SELECT trim(ordered_item) AS item_code, date_trunc('month', invoice_date)::DATE AS m, sum(amount) AS amt
  FROM facts GROUP BY 1, 2
)
SELECT c.item_code, strftime(c.m, '%Y-%m') AS month, c.amt::DOUBLE AS sales_amount,
       coalesce(p.amt, 0)::DOUBLE AS prev_amount,
       CASE WHEN coalesce(p.amt, 0) <> 0
            THEN (c.amt::DOUBLE - p.amt::DOUBLE) * 100 / p.amt::DOUBLE END AS change_pct
FROM cur c LEFT JOIN cur p ON p.item_code = c.item_code AND p.m + INTERVAL 1 MONTH = c.m"""

CUSTOMER_RUNNING_SALES_SQL = "WITH " + SALES_FACTS_CTE + """,
daily AS (SELECT account_id, invoice_date::DATE AS day, sum(amount) AS amt FROM facts GROUP BY 1, 2)
SELECT account_id, day, amt::DOUBLE AS day_amount,
       sum(amt) OVER (PARTITION BY account_id, date_trunc('month', day) ORDER BY day
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS month_to_date
FROM daily"""

INVOICES_WITHOUT_ORDER_SQL = f"""
SELECT invoice_id, invoice_number, order_ref,
       CASE WHEN {_num('order_ref')} IS NULL THEN 'non_numeric' ELSE 'no_order' END AS reason
FROM invoices i
WHERE {_num('order_ref')} IS NULL
   OR NOT EXISTS (SELECT 1 FROM so_headers h WHERE {_num('h.order_number')} = {_num('i.order_ref')})"""

ORDER_LINE_INVOICE_CHECK_SQL = f"""
WITH counts AS (
  SELECT {_num('order_line_ref')} AS line_id, count(*) AS n FROM invoice_lines
  WHERE {_num('order_line_ref')} IS NOT NULL GROUP BY 1
)
SELECT l.line_id, l.header_id, l.invoiced_quantity, coalesce(c.n, 0)::BIGINT AS n_invoice_lines,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' ELSE 'duplicate' END AS status
FROM so_lines l LEFT JOIN counts c ON c.line_id = l.line_id
WHERE coalesce(c.n, 0) <> 1"""

CONVERSION_RATE_ISSUES_SQL = """
SELECT DISTINCT item_id, org_id, item_code,
       CASE WHEN len(conversion_rates) = 0 THEN 'none'
            WHEN coalesce(list_bool_or(list_transform(conversion_rates, lambda x: x <= 0)), false) THEN 'zero'
            WHEN len(conversion_rates) > 1 THEN 'multiple' END AS issue,
       len(conversion_rates)::INTEGER AS n_rates
FROM erp_products
WHERE len(conversion_rates) = 0 OR len(conversion_rates) > 1
   OR coalesce(list_bool_or(list_transform(conversion_rates, lambda x: x <= 0)), false)"""

SITE_PARTY_MISMATCH_SQL = """
SELECT s.site_use_id, s.account_id, s.account_party_id, s.site_party_id,
       (SELECT count(*) FROM invoices i WHERE i.site_use_id = s.site_use_id)::BIGINT AS n_invoices
FROM ship_sites s WHERE s.site_party_id <> s.account_party_id"""
