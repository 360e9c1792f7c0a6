"""Reports over the order forms: intake volumes, PO totals, outlets, items and data quality.

All of them start from the intake's own PO lines computed with an empty
ledger, so every submitted PO counts whether or not it was loaded.  Distinct
counts and sums are aggregations with map-side combine, so a hot outlet or
sheet does not put its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.text import parse_date, parse_day, strip
from ..operators.dedupe import earliest_per_key, latest_per_key
from ..operators.quantiles import exact_median
from ..session import written
from ..sources.tables import read_table
from .intake import (DEFAULT_RUN_DATE, DELIVERY_FORMAT, GRID_SUBMISSION_FORMATS, PACKED_PARSED_CTE,
                     _sql_date, _sql_strip, grid_line_detail, grid_lines_sql, packed_line_detail,
                     packed_lines_sql, packed_submissions, parse_packed, with_profile)
from .ledger import build_ledger

# ---------------------------------------------------------------------------
# Shared inputs


def packed_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed PO lines of every submission (empty ledger), with context columns."""
    return packed_line_detail(read_table(spark, data_dir, "po_forms"))


def grid_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid PO lines of every submission (empty ledger), with context columns."""
    return grid_line_detail(read_table(spark, data_dir, "grid_forms"))


def both_feeds(packed: DataFrame, grid: DataFrame) -> DataFrame:
    """Packed and grid lines in one frame with feed, submission day and common columns."""
    cols = ["po_no", "bill_to", "business_outlet", "supplier_item_code", "uom", "quantity_required",
            "amount_required", "delivery_date_required", "sheet", "submission_id"]
    p = packed.select(*cols, F.to_date("submitted_at").alias("day"), F.lit("packed").alias("feed"))
    g = grid.select(*cols, parse_day("submission_date", GRID_SUBMISSION_FORMATS).alias("day"),
                    F.lit("grid").alias("feed"))
    return p.unionByName(g)


# ---------------------------------------------------------------------------
# Builders


def daily_order_intake(forms: DataFrame) -> DataFrame:
    """Per submission day and sheet: submissions, rejected ones, POs, lines and value."""
    latest = latest_per_key(forms)
    parsed = packed_submissions(parse_packed(with_profile(latest, P.STANDARD)))
    subs = parsed.groupBy(F.to_date("submitted_at").alias("day"), "sheet").agg(
        F.count("*").alias("n_submissions"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"))
    lines = packed_line_detail(forms)
    per = lines.groupBy(F.to_date("submitted_at").alias("day"), "sheet").agg(
        F.countDistinct("po_no").alias("n_pos"), F.count("*").alias("n_lines"),
        F.sum("amount_required").cast("double").alias("amount"))
    out = subs.join(per, ["day", "sheet"], "left")
    return out.select("day", "sheet", "n_submissions", "n_rejected",
                      F.coalesce("n_pos", F.lit(0)).alias("n_pos"), F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                      "amount")


def po_totals(feeds: DataFrame) -> DataFrame:
    """One row per PO: feed, outlet, delivery date, line count, quantity and value."""
    return (feeds.groupBy("po_no", "feed").agg(
        F.max("bill_to").alias("bill_to"), F.max("business_outlet").alias("business_outlet"),
        F.max("delivery_date_required").alias("delivery_date_required"),
        F.count("*").alias("n_lines"),
        F.sum("quantity_required").cast("double").alias("total_quantity"),
        F.sum("amount_required").cast("double").alias("total_amount"))
        .select("po_no", "feed", F.expr("substring(po_no, 1, length(po_no) - 2)").alias("submission_id"),
                "bill_to", "business_outlet", "delivery_date_required", "n_lines", "total_quantity",
                "total_amount"))


def outlet_order_history(lines: DataFrame) -> DataFrame:
    """Per outlet: first and last order day, active days, submissions, POs, value and mean gap."""
    day = F.to_date("submitted_at")
    agg = lines.groupBy("bill_to", "business_outlet").agg(
        F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.countDistinct(day).alias("n_days"),
        F.countDistinct("submission_id").alias("n_submissions"), F.countDistinct("po_no").alias("n_pos"),
        F.sum("amount_required").cast("double").alias("total_amount"))
    gap = F.when(F.col("n_days") > 1,
                 F.datediff("last_day", "first_day").cast("double") / (F.col("n_days") - 1))
    return agg.withColumn("mean_gap_days", gap)


def item_weekly_demand(feeds: DataFrame) -> DataFrame:
    """Ordered quantity per item code, Monday-starting week and unit, with outlet and PO counts."""
    week = F.to_date(F.date_trunc("week", "day"))
    return (feeds.groupBy("supplier_item_code", week.alias("week_start"), "uom").agg(
        F.sum("quantity_required").cast("double").alias("quantity"),
        F.countDistinct("bill_to", "business_outlet").alias("n_outlets"),
        F.countDistinct("po_no").alias("n_pos")))


def duplicate_submissions(forms: DataFrame) -> DataFrame:
    """Submissions landed more than once, and whether their content changed between landings."""
    version = F.struct("delivery_date", "outlet", "products", "remark")
    agg = forms.groupBy("submission_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("landed_at").alias("n_landings"),
        F.countDistinct(version).alias("n_versions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return agg.where(F.col("n_rows") > 1).select(
        "submission_id", "n_rows", "n_landings", "n_versions", (F.col("n_versions") > 1).alias("changed"),
        "first_landed", "last_landed")


def late_submissions(forms: DataFrame) -> DataFrame:
    """First landings that arrived two or more days late or ask for delivery before submission."""
    first = earliest_per_key(forms)
    lag = F.datediff(F.to_date("landed_at"), F.to_date("submitted_at"))
    delivery = parse_date("delivery_date", DELIVERY_FORMAT)
    rows = first.select("submission_id", "sheet", lag.cast("int").alias("lag_days"), delivery.alias("delivery"),
                        F.to_date("submitted_at").alias("__day"))
    early = F.coalesce(F.col("delivery") < F.col("__day"), F.lit(False))
    return rows.where((F.col("lag_days") >= 2) | early).select(
        "submission_id", "sheet", "lag_days", "delivery",
        F.when(F.col("lag_days") >= 2, "late_landing").otherwise("delivery_before_submission").alias("reason"))


def form_price_variance(lines: DataFrame) -> DataFrame:
    """Spread of form prices per item and unit, to spot stale or wrong prices."""
    agg = lines.groupBy("supplier_item_code", "uom").agg(
        F.count("*").alias("n_lines"), F.min("unit_price").alias("__min"), F.max("unit_price").alias("__max"),
        F.countDistinct("unit_price").alias("n_prices"))
    spread = F.when(F.col("__min") != 0, (F.col("__max").cast("double") - F.col("__min").cast("double"))
                    * 100 / F.col("__min").cast("double"))
    return agg.select("supplier_item_code", "uom", "n_lines", F.col("__min").cast("double").alias("min_price"),
                      F.col("__max").cast("double").alias("max_price"), "n_prices", spread.alias("spread_pct"))


def form_quality_report(forms: DataFrame) -> DataFrame:
    """Per sheet: repeats, re-landings, reject reasons, unreadable delivery dates and walk-ins."""
    rows = forms.groupBy("sheet").agg(F.count("*").alias("n_rows"),
                                      F.countDistinct("submission_id").alias("n_submissions"))
    distinct_rows = forms.distinct().groupBy("sheet").agg(F.count("*").alias("__distinct"))
    landings = (forms.groupBy("sheet", "submission_id").agg(F.countDistinct("landed_at").alias("__l"))
                .groupBy("sheet").agg(F.count(F.when(F.col("__l") > 1, 1)).alias("n_relanded")))
    parsed = packed_submissions(parse_packed(with_profile(latest_per_key(forms), P.STANDARD)))
    walk_in = F.lower(strip("outlet")) == "walk-in"
    latest = parsed.groupBy("sheet").agg(
        F.count(F.when(F.col("reason") == "bad_outlet", 1)).alias("n_bad_outlet"),
        F.count(F.when(F.col("reason") == "bad_price", 1)).alias("n_bad_price"),
        F.count(F.when(F.col("reason") == "bad_quantity", 1)).alias("n_bad_quantity"),
        F.count(F.when(parse_date("delivery_date", DELIVERY_FORMAT).isNull(), 1)).alias("n_no_delivery"),
        F.count(F.when(walk_in, 1)).alias("n_walk_in"))
    out = rows.join(distinct_rows, "sheet").join(landings, "sheet").join(latest, "sheet", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "sheet", "n_rows", (F.col("n_rows") - F.col("__distinct")).alias("n_exact_repeats"), "n_submissions",
        "n_relanded", *[F.coalesce(c, zero).alias(c) for c in
                        ["n_bad_outlet", "n_bad_price", "n_bad_quantity", "n_no_delivery", "n_walk_in"]])


def category_split_by_sheet(lines: DataFrame) -> DataFrame:
    """Per sheet: frozen and dry POs, lines and value."""
    f = F.col("po_no").endswith("-F")
    d = F.col("po_no").endswith("-D")
    return lines.groupBy("sheet").agg(
        F.countDistinct(F.when(f, F.col("po_no"))).alias("n_pos_f"),
        F.countDistinct(F.when(d, F.col("po_no"))).alias("n_pos_d"),
        F.count(F.when(f, 1)).alias("n_lines_f"), F.count(F.when(d, 1)).alias("n_lines_d"),
        F.sum(F.when(f, F.col("amount_required"))).cast("double").alias("amount_f"),
        F.sum(F.when(d, F.col("amount_required"))).cast("double").alias("amount_d"))


def lapsed_outlets(lines: DataFrame, as_of, min_days: int = 4, quiet_days: int = 28) -> DataFrame:
    """Outlets with at least ``min_days`` order days whose last order is over ``quiet_days`` old."""
    a = F.lit(as_of).cast("date")
    day = F.to_date("submitted_at")
    agg = lines.where(day <= a).groupBy("bill_to", "business_outlet").agg(
        F.countDistinct(day).alias("n_days"), F.max(day).alias("last_day"))
    since = F.datediff(a, F.col("last_day")).cast("int")
    return agg.where((F.col("n_days") >= min_days) & (since > quiet_days)).select(
        "bill_to", "business_outlet", "n_days", "last_day", since.alias("days_since"))


def quantity_outliers(lines: DataFrame, min_lines: int = 5, factor: int = 5) -> DataFrame:
    """Lines ordering more than ``factor`` times the outlet's median quantity of that item."""
    keys = ["bill_to", "business_outlet", "supplier_item_code"]
    med = exact_median(lines, keys, "quantity_required", min_count=min_lines)
    joined = lines.join(med, keys)
    q = F.col("quantity_required")
    return joined.where((F.col("median") > 0) & (q > F.col("median") * factor)).select(
        "po_no", "line_no", *keys, q.cast("double").alias("quantity"), F.col("median").cast("double").alias("median"),
        (q.cast("double") / F.col("median").cast("double")).alias("ratio"))


def list_form_sheets(forms: DataFrame) -> DataFrame:
    """The customer sheets present, with row, submission and landing-time summaries."""
    return forms.groupBy("sheet", "sheet_index").agg(
        F.count("*").alias("n_rows"), F.countDistinct("submission_id").alias("n_submissions"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))


def select_form_sheets(forms: DataFrame, sheets=None) -> DataFrame:
    """All rows, or the rows of the named sheets (exact names, trailing spaces count)."""
    if sheets is None:
        return forms
    return forms.where(F.col("sheet").isin(list(sheets)))


AGE_BUCKETS = ((1, "0-1"), (7, "2-7"), (30, "8-30"))


def age_bucket(age) -> F.Column:
    """Age in days as one of the backlog buckets 0-1, 2-7, 8-30 and 31+."""
    out = None
    for upper, label in AGE_BUCKETS:
        out = (F.when(age <= upper, label) if out is None else out.when(age <= upper, label))
    return out.otherwise("31+")


def pending_backlog(feeds: DataFrame, as_of) -> DataFrame:
    """Per sheet and age bucket: POs not loaded yet, their lines and value as of ``as_of``."""
    a = F.lit(as_of).cast("date")
    rows = feeds.where(F.col("day").isNotNull() & (F.col("day") <= a)) \
        .withColumn("age_bucket", age_bucket(F.datediff(a, F.col("day"))))
    return rows.groupBy("sheet", "age_bucket").agg(
        F.countDistinct("po_no").alias("n_pos"), F.count("*").alias("n_lines"),
        F.sum("amount_required").cast("double").alias("amount"))


def reject_reason_trend(forms: DataFrame) -> DataFrame:
    """Weekly rejected packed submissions per sheet and reason, with their share of the week's submissions.

    A jump in one reason for one sheet usually means that customer's form
    changed layout.
    """
    subs = packed_submissions(parse_packed(with_profile(latest_per_key(forms), P.STANDARD))) \
        .withColumn("week_start", F.to_date(F.date_trunc("week", "submitted_at")))
    totals = subs.groupBy("week_start", "sheet").agg(F.count("*").alias("__all"))
    rejected = subs.where(F.col("reason").isNotNull()).groupBy("week_start", "sheet", "reason") \
        .agg(F.count("*").alias("n_rejected"))
    return rejected.join(totals, ["week_start", "sheet"]).select(
        "week_start", "sheet", "reason", "n_rejected",
        (F.col("n_rejected") / F.col("__all")).alias("share"))


# ---------------------------------------------------------------------------
# Jobs


def daily_order_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily intake per sheet over the landed packed forms."""
    return daily_order_intake(read_table(spark, data_dir, "po_forms"))


def po_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """PO summaries over both form feeds, every PO kept."""
    return po_totals(both_feeds(packed_all(spark, data_dir), grid_all(spark, data_dir)))


def outlet_order_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering history per outlet from the packed forms."""
    return outlet_order_history(packed_all(spark, data_dir))


def item_weekly_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly item demand over both form feeds.

    The lines are written before they are counted, so that no task holds parsed forms and counts at once.
    """
    feeds = both_feeds(packed_all(spark, data_dir), grid_all(spark, data_dir))
    return item_weekly_demand(written(feeds.select("supplier_item_code", "day", "uom", "quantity_required", "bill_to",
                                                   "business_outlet", "po_no"), "feed_lines"))


def duplicate_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions landed more than once."""
    return duplicate_submissions(read_table(spark, data_dir, "po_forms"))


def late_submissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or back-dated submissions."""
    return late_submissions(read_table(spark, data_dir, "po_forms"))


def form_price_variance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form price spread per item and unit."""
    return form_price_variance(packed_all(spark, data_dir))


def form_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per sheet."""
    return form_quality_report(read_table(spark, data_dir, "po_forms"))


def category_split_by_sheet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen/dry split per sheet."""
    return category_split_by_sheet(packed_all(spark, data_dir))


def lapsed_outlets_job(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Regular outlets that stopped ordering before ``as_of``."""
    return lapsed_outlets(packed_all(spark, data_dir), as_of)


def quantity_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually large order lines per outlet and item."""
    return quantity_outliers(packed_all(spark, data_dir))


def list_form_sheets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer sheets in the landed packed forms."""
    return list_form_sheets(read_table(spark, data_dir, "po_forms"))


def select_form_sheets_job(spark: SparkSession, data_dir: str, sheets=None) -> DataFrame:
    """Landed packed form rows of the given sheets (all rows when none are given)."""
    return select_form_sheets(read_table(spark, data_dir, "po_forms"), sheets)


def reject_reason_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly reject reasons per sheet."""
    return reject_reason_trend(read_table(spark, data_dir, "po_forms"))


def pending_po_backlog(spark: SparkSession, data_dir: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Backlog of POs not yet loaded, aged by submission day, per sheet."""
    ledger = build_ledger(read_table(spark, data_dir, "import_logs"))
    packed = packed_line_detail(read_table(spark, data_dir, "po_forms"), ledger, run_date=as_of)
    grid = grid_line_detail(read_table(spark, data_dir, "grid_forms"), ledger)
    return pending_backlog(both_feeds(packed, grid), as_of)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.

PACKED_ALL_CTE = "packed_all AS (" + packed_lines_sql(use_ledger=False, context=True) + ")"
GRID_ALL_CTE = "grid_all AS (" + grid_lines_sql(use_ledger=False, context=True) + ")"
GRID_DAY_SQL = ("coalesce(try_strptime(submission_date, '%Y-%m-%d %H:%M:%S'), "
                "try_strptime(submission_date, '%d/%m/%Y %H:%M'))::DATE")
FEEDS_CTE = PACKED_ALL_CTE + ",\n" + GRID_ALL_CTE + f""",
feeds AS (
  SELECT po_no, bill_to, business_outlet, supplier_item_code, uom, quantity_required, amount_required,
         delivery_date_required, sheet, submission_id, submitted_at::DATE AS day, 'packed' AS feed FROM packed_all
  UNION ALL
  SELECT po_no, bill_to, business_outlet, supplier_item_code, uom, quantity_required, amount_required,
         delivery_date_required, sheet, submission_id, {GRID_DAY_SQL} AS day, 'grid' AS feed FROM grid_all
)"""

DAILY_ORDER_INTAKE_SQL = "WITH " + PACKED_PARSED_CTE + ",\n" + PACKED_ALL_CTE + """,
subs AS (
  SELECT submitted_at::DATE AS day, sheet, count(*) AS n_submissions,
         count(*) FILTER (WHERE outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL OR bad_price
                          OR bad_qty) AS n_rejected
  FROM judged GROUP BY 1, 2
),
per AS (
  SELECT submitted_at::DATE AS day, sheet, count(DISTINCT po_no) AS n_pos, count(*) AS n_lines,
         sum(amount_required)::DOUBLE AS amount
  FROM packed_all GROUP BY 1, 2
)
SELECT day, sheet, n_submissions, n_rejected, coalesce(n_pos, 0) AS n_pos, coalesce(n_lines, 0) AS n_lines, amount
FROM subs LEFT JOIN per USING (day, sheet)"""

PO_TOTALS_SQL = "WITH " + FEEDS_CTE + """
SELECT po_no, feed, substr(po_no, 1, length(po_no) - 2) AS submission_id, max(bill_to) AS bill_to,
       max(business_outlet) AS business_outlet, max(delivery_date_required) AS delivery_date_required,
       count(*) AS n_lines, sum(quantity_required)::DOUBLE AS total_quantity,
       sum(amount_required)::DOUBLE AS total_amount
FROM feeds GROUP BY po_no, feed"""

OUTLET_ORDER_HISTORY_SQL = "WITH " + PACKED_ALL_CTE + """
SELECT bill_to, business_outlet, min(submitted_at::DATE) AS first_day, max(submitted_at::DATE) AS last_day,
       count(DISTINCT submitted_at::DATE) AS n_days, count(DISTINCT submission_id) AS n_submissions,
       count(DISTINCT po_no) AS n_pos, sum(amount_required)::DOUBLE AS total_amount,
       CASE WHEN count(DISTINCT submitted_at::DATE) > 1
            THEN (max(submitted_at::DATE) - min(submitted_at::DATE))::DOUBLE
                 / (count(DISTINCT submitted_at::DATE) - 1) END AS mean_gap_days
FROM packed_all GROUP BY bill_to, business_outlet"""

ITEM_WEEKLY_DEMAND_SQL = "WITH " + FEEDS_CTE + """
SELECT supplier_item_code, date_trunc('week', day)::DATE AS week_start, uom,
       sum(quantity_required)::DOUBLE AS quantity, count(DISTINCT (bill_to, business_outlet)) AS n_outlets,
       count(DISTINCT po_no) AS n_pos
FROM feeds GROUP BY 1, 2, 3"""

DUPLICATE_SUBMISSIONS_SQL = """
SELECT submission_id, count(*) AS n_rows, count(DISTINCT landed_at) AS n_landings,
       count(DISTINCT (delivery_date, outlet, products, remark)) AS n_versions,
       count(DISTINCT (delivery_date, outlet, products, remark)) > 1 AS changed,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM po_forms GROUP BY submission_id HAVING count(*) > 1"""

LATE_SUBMISSIONS_SQL = f"""
WITH first AS (
  SELECT * FROM po_forms QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at) = 1
),
rows AS (
  SELECT submission_id, sheet, (landed_at::DATE - submitted_at::DATE)::INTEGER AS lag_days,
         {_sql_date('delivery_date')} AS delivery, submitted_at::DATE AS day
  FROM first
)
SELECT submission_id, sheet, lag_days, delivery,
       CASE WHEN lag_days >= 2 THEN 'late_landing' ELSE 'delivery_before_submission' END AS reason
FROM rows WHERE lag_days >= 2 OR coalesce(delivery < day, false)"""

FORM_PRICE_VARIANCE_SQL = "WITH " + PACKED_ALL_CTE + """
SELECT supplier_item_code, uom, count(*) AS n_lines, min(unit_price)::DOUBLE AS min_price,
       max(unit_price)::DOUBLE AS max_price, count(DISTINCT unit_price) AS n_prices,
       CASE WHEN min(unit_price) <> 0
            THEN (max(unit_price)::DOUBLE - min(unit_price)::DOUBLE) * 100 / min(unit_price)::DOUBLE END AS spread_pct
FROM packed_all GROUP BY 1, 2"""

FORM_QUALITY_REPORT_SQL = "WITH " + PACKED_PARSED_CTE + f""",
rows AS (SELECT sheet, count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions FROM po_forms GROUP BY 1),
dist AS (SELECT sheet, count(*) AS d FROM (SELECT DISTINCT * FROM po_forms) GROUP BY 1),
land AS (
  SELECT sheet, count(*) FILTER (WHERE l > 1) AS n_relanded
  FROM (SELECT sheet, submission_id, count(DISTINCT landed_at) AS l FROM po_forms GROUP BY 1, 2) GROUP BY 1
),
lat AS (
  SELECT sheet,
    count(*) FILTER (WHERE outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL) AS n_bad_outlet,
    count(*) FILTER (WHERE NOT (outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL) AND bad_price)
      AS n_bad_price,
    count(*) FILTER (WHERE NOT (outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL) AND NOT bad_price
                     AND bad_qty) AS n_bad_quantity,
    count(*) FILTER (WHERE {_sql_date('delivery_date')} IS NULL) AS n_no_delivery,
    count(*) FILTER (WHERE lower({_sql_strip('outlet')}) = 'walk-in') AS n_walk_in
  FROM judged GROUP BY 1
)
SELECT sheet, n_rows, n_rows - d AS n_exact_repeats, n_submissions, n_relanded,
       coalesce(n_bad_outlet, 0) AS n_bad_outlet, coalesce(n_bad_price, 0) AS n_bad_price,
       coalesce(n_bad_quantity, 0) AS n_bad_quantity, coalesce(n_no_delivery, 0) AS n_no_delivery,
       coalesce(n_walk_in, 0) AS n_walk_in
FROM rows JOIN dist USING (sheet) JOIN land USING (sheet) LEFT JOIN lat USING (sheet)"""

CATEGORY_SPLIT_BY_SHEET_SQL = "WITH " + PACKED_ALL_CTE + """
SELECT sheet, count(DISTINCT po_no) FILTER (WHERE ends_with(po_no, '-F')) AS n_pos_f,
       count(DISTINCT po_no) FILTER (WHERE ends_with(po_no, '-D')) AS n_pos_d,
       count(*) FILTER (WHERE ends_with(po_no, '-F')) AS n_lines_f,
       count(*) FILTER (WHERE ends_with(po_no, '-D')) AS n_lines_d,
       sum(amount_required) FILTER (WHERE ends_with(po_no, '-F'))::DOUBLE AS amount_f,
       sum(amount_required) FILTER (WHERE ends_with(po_no, '-D'))::DOUBLE AS amount_d
FROM packed_all GROUP BY sheet"""

LAPSED_OUTLETS_SQL = "WITH " + PACKED_ALL_CTE + f""",
per AS (
  SELECT bill_to, business_outlet, count(DISTINCT submitted_at::DATE) AS n_days, max(submitted_at::DATE) AS last_day
  FROM packed_all WHERE submitted_at::DATE <= DATE '{DEFAULT_RUN_DATE}' GROUP BY 1, 2
)
SELECT bill_to, business_outlet, n_days, last_day, (DATE '{DEFAULT_RUN_DATE}' - last_day)::INTEGER AS days_since
FROM per WHERE n_days >= 4 AND DATE '{DEFAULT_RUN_DATE}' - last_day > 28"""

QUANTITY_OUTLIERS_SQL = "WITH " + PACKED_ALL_CTE + """,
med AS (
  SELECT bill_to, business_outlet, supplier_item_code, count(*) AS n, median(quantity_required) AS m
  FROM packed_all GROUP BY 1, 2, 3 HAVING count(*) >= 5
)
SELECT p.po_no, p.line_no, p.bill_to, p.business_outlet, p.supplier_item_code,
       p.quantity_required::DOUBLE AS quantity, m::DOUBLE AS median,
       p.quantity_required::DOUBLE / m::DOUBLE AS ratio
FROM packed_all p JOIN med USING (bill_to, business_outlet, supplier_item_code)
WHERE m > 0 AND p.quantity_required > 5 * m"""

LIST_FORM_SHEETS_SQL = """
SELECT sheet, sheet_index, count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM po_forms GROUP BY sheet, sheet_index"""

SELECT_FORM_SHEETS_SQL = "SELECT * FROM po_forms"

PENDING_PO_BACKLOG_SQL = ("WITH pk AS (" + packed_lines_sql(context=True) + "),\ngd AS ("
                          + grid_lines_sql(context=True) + f"""),
feeds AS (
  SELECT po_no, amount_required, sheet, submitted_at::DATE AS day FROM pk
  UNION ALL
  SELECT po_no, amount_required, sheet, {GRID_DAY_SQL} AS day FROM gd
),
aged AS (
  SELECT *, DATE '{DEFAULT_RUN_DATE}' - day AS age FROM feeds WHERE day IS NOT NULL AND day <= DATE '{DEFAULT_RUN_DATE}'
)
SELECT sheet, CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END
         AS age_bucket,
       count(DISTINCT po_no) AS n_pos, count(*) AS n_lines, sum(amount_required)::DOUBLE AS amount
FROM aged GROUP BY 1, 2""")

REJECT_REASON_TREND_SQL = "WITH " + PACKED_PARSED_CTE + """,
subs AS (
  SELECT date_trunc('week', submitted_at)::DATE AS week_start, sheet,
         CASE WHEN outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL THEN 'bad_outlet'
              WHEN bad_price THEN 'bad_price' WHEN bad_qty THEN 'bad_quantity' END AS reason
  FROM judged
),
totals AS (SELECT week_start, sheet, count(*) AS n_all FROM subs GROUP BY 1, 2)
SELECT s.week_start, s.sheet, s.reason, count(*) AS n_rejected, count(*) / any_value(t.n_all) AS share
FROM subs s JOIN totals t USING (week_start, sheet)
WHERE s.reason IS NOT NULL GROUP BY s.week_start, s.sheet, s.reason"""
