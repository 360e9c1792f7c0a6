"""What happens to an order after the form: picking, item checks, invoicing and late edits.

All jobs start from the order lines of both feeds, whether the importer has
loaded them or not.  Item codes are compared with their spaces removed, because
forms, invoices and the item master space them differently.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from ..sources.tables import read_table
from .intake import (DEFAULT_RUN_DATE, DEFAULT_SUPPLIER, grid_cells, grid_line_detail, grid_lines, grid_lines_sql,
                     packed_line_detail, packed_lines, packed_lines_sql, packed_submissions, parse_packed, with_profile)
from .ledger import first_loaded

#: The organisation whose item master rows count for selling.
SELLING_ORG = 82
CARTON_UNITS = ("CT", "CTN")
_LINE_COLUMNS = ["po_no", "supplier_item_code", "uom", "quantity_required", "unit_price", "delivery_date_required",
                 "business_outlet", "bill_to"]
#: Share of all baskets that two items must be in to count as ordered together.
MIN_SHARE = 0.001


def no_spaces(code: str) -> Column:
    """Item code as it is compared."""
    return F.replace(F.col(code), F.lit(" "), F.lit(""))


def order_lines(packed_forms: DataFrame, grid_forms: DataFrame) -> DataFrame:
    """PO lines of both feeds, with the month they were submitted in."""
    packed = packed_line_detail(packed_forms).select(
        *_LINE_COLUMNS, F.date_format("submitted_at", "yyyy-MM").alias("month"))
    grid = grid_line_detail(grid_forms).select(*_LINE_COLUMNS, F.date_format("order_date", "yyyy-MM").alias("month"))
    return packed.unionByName(grid)


def delivery_pick_list(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per delivery date and item: all that is ordered, once in loose units and once in cartons.

    A line converts if its code has a single selling row with a single positive
    rate, and its unit is that row's own or a carton; the others are counted.
    """
    master = (products.where(F.col("org_id") == SELLING_ORG)
              .groupBy(no_spaces("item_code").alias("__code"))
              .agg(F.count("*").alias("__rows"), F.max("primary_uom").alias("__unit"),
                   F.max(F.when(F.size("conversion_rates") == 1, F.get("conversion_rates", F.lit(0)))).alias("__rate"))
              .where((F.col("__rows") == 1) & (F.col("__rate") > 0)))
    known = lines.withColumn("__code", no_spaces("supplier_item_code")).join(master, "__code", "left")
    rated = F.col("__rate").isNotNull()
    kind = (F.when(rated & (F.col("uom") == F.col("__unit")), "loose")
            .when(rated & F.col("uom").isin(*CARTON_UNITS), "carton").otherwise("unconverted"))
    sums = known.withColumn("__kind", kind).groupBy("delivery_date_required", "supplier_item_code").agg(
        *[F.coalesce(F.sum(F.when(F.col("__kind") == k, F.col("quantity_required"))), F.lit(0)).cast("double").alias(k)
          for k in ("loose", "carton")],
        F.coalesce(F.max("__rate"), F.lit(1)).cast("double").alias("rate"),
        F.count_if(F.col("__kind") == "unconverted").alias("n_unconverted"),
        F.count_distinct("po_no").alias("n_pos"))
    return sums.select("delivery_date_required", "supplier_item_code",
                       (F.col("loose") + F.col("carton") * F.col("rate")).alias("loose_quantity"),
                       (F.col("carton") + F.col("loose") / F.col("rate")).alias("carton_quantity"),
                       "n_unconverted", "n_pos")


def item_master_check(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each ordered (item code, unit) with how often it occurs and whether the item master takes it."""
    cartons = F.when(F.exists("conversion_rates", lambda r: r > 0), F.array(*map(F.lit, CARTON_UNITS)))
    selling = F.col("org_id") == SELLING_ORG
    units = F.concat(F.array("primary_uom"), F.coalesce(cartons, F.array().cast("array<string>")))
    master = products.groupBy(no_spaces("item_code").alias("__code")).agg(
        F.max(selling).alias("__sold"), F.flatten(F.collect_set(F.when(selling, units))).alias("__units"))
    used = lines.groupBy("supplier_item_code", "uom").agg(F.count("*").alias("n_lines"),
                                                          F.count_distinct("po_no").alias("n_pos"))
    status = (F.when(F.col("__sold").isNull(), "unknown_item").when(~F.col("__sold"), "other_org")
              .when(F.coalesce(F.array_contains("__units", F.col("uom")), F.lit(False)), "ok")
              .otherwise("unknown_unit"))
    return (used.withColumn("__code", no_spaces("supplier_item_code")).join(master, "__code", "left")
            .select("supplier_item_code", "uom", "n_lines", "n_pos", status.alias("status")))


def invoice_fill_rate(lines: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Per outlet, month, item and unit: quantities ordered, invoiced and short.

    Shortage is taken PO by PO, so a surplus on one never covers another.
    Invoice lines of unknown POs are left out.
    """
    none = F.lit(0).cast("decimal(18,4)")
    both = lines.select(
        "po_no", no_spaces("supplier_item_code").alias("supplier_item_code"), "uom", "business_outlet", "month",
        F.lit(True).alias("__known"), F.col("quantity_required").alias("ordered"), none.alias("invoiced")).unionByName(
        invoiced.where(F.col("po_no").isNotNull()).select(
            "po_no", no_spaces("item_code").alias("supplier_item_code"), "uom", none.alias("ordered"),
            F.coalesce("quantity", none).alias("invoiced")), allowMissingColumns=True)
    of_order = ["business_outlet", "month", "__known"]
    per_item = both.groupBy("po_no", "supplier_item_code", "uom").agg(
        *[F.max(c).alias(c) for c in of_order], F.sum("ordered").alias("ordered"), F.sum("invoiced").alias("invoiced"))
    per_po = Window.partitionBy("po_no")
    known = per_item.withColumns({c: F.max(c).over(per_po) for c in of_order}).where("__known")
    sums = known.groupBy("business_outlet", "month", "supplier_item_code", "uom").agg(
        F.sum("ordered").cast("double").alias("ordered_quantity"),
        F.sum("invoiced").cast("double").alias("invoiced_quantity"),
        F.sum(F.greatest(F.col("ordered") - F.col("invoiced"), F.lit(0))).cast("double").alias("short_quantity"))
    return sums.withColumn("fill_rate", F.try_divide("invoiced_quantity", "ordered_quantity"))


def overcharged_invoice_lines(lines: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Invoice lines priced above the form, with the credit owed; the highest form price counts."""
    seen = lines.groupBy("po_no", no_spaces("supplier_item_code").alias("supplier_item_code"), "uom").agg(
        F.max("unit_price").alias("form_price")).where("form_price > 0")
    charged = invoiced.where("quantity > 0").withColumn("supplier_item_code", no_spaces("item_code"))
    over = charged.join(seen, ["po_no", "supplier_item_code", "uom"]).where("unit_price > form_price")
    return over.select("po_invoice_line_id", "po_no", "supplier_item_code", "uom", "quantity", "unit_price", "form_price",
                       ((F.col("unit_price") - F.col("form_price")) * F.col("quantity")).cast("double").alias("credit"))


def lost_order_edits(packed_forms: DataFrame, grid_forms: DataFrame, logs: DataFrame) -> DataFrame:
    """Quantities edited on the form after the importer had loaded the PO.

    The landing that was current when the PO was loaded is compared with the
    latest one.  Only submissions that landed more than once are parsed.
    """
    def versions(forms: DataFrame) -> DataFrame:
        again = forms.groupBy("submission_id").agg(F.min("landed_at").alias("a"), F.max("landed_at").alias("b"))
        return forms.join(again.where("a < b"), "submission_id", "left_semi").dropDuplicates(
            ["submission_id", "landed_at"])

    parsed = parse_packed(with_profile(versions(packed_forms)), ["submission_id", "landed_at"])
    grid = versions(grid_forms)
    landings = packed_submissions(parsed).select(
        "submission_id", F.struct("landed_at", F.col("reason").isNotNull().alias("rejected")).alias("v")).unionByName(
        grid.select("submission_id", F.struct("landed_at", F.lit(False).alias("rejected")).alias("v")))
    loaded = first_loaded(logs).withColumn("submission_id", F.expr("substring(po_no, 1, length(po_no) - 2)"))
    pairs = loaded.join(landings, "submission_id").groupBy("po_no", "loaded_at").agg(
        F.coalesce(F.max(F.when(F.col("v.landed_at") <= F.col("loaded_at"), F.col("v"))), F.min("v")).alias("old"),
        F.max("v").alias("new"))
    pairs = pairs.where("old.landed_at < new.landed_at and not old.rejected and not new.rejected")
    columns = ["po_no", "landed_at", "supplier_item_code", "uom", "quantity_required"]
    lines = packed_lines(parsed, None, DEFAULT_RUN_DATE, DEFAULT_SUPPLIER).select(*columns).unionByName(
        grid_lines(grid_cells(grid), None, DEFAULT_SUPPLIER).select(*columns))

    def quantity(version: str) -> Column:
        own = F.when(F.col("landed_at") == F.col(f"{version}.landed_at"), F.col("quantity_required"))
        return F.coalesce(F.sum(own), F.lit(0)).cast("decimal(28,4)")

    return (lines.join(pairs, "po_no").groupBy("po_no", "supplier_item_code", "uom")
            .agg(quantity("old").alias("loaded_quantity"), quantity("new").alias("current_quantity"),
                 F.max("loaded_at").alias("loaded_at"), F.max("new.landed_at").alias("edited_at"))
            .where("loaded_quantity <> current_quantity"))


# ---------------------------------------------------------------------------
# Jobs


def submission_of(po_no: str = "po_no") -> Column:
    """The submission a PO comes from: its number without ``-F`` or ``-D``."""
    return F.substring(po_no, F.lit(1), F.length(po_no) - 2)


def double_ordered_items(lines: DataFrame) -> DataFrame:
    """Items that one outlet ordered in several submissions for the same day, with what may be surplus.

    ``total_quantity`` minus ``largest_quantity``, the most that one submission asks for, is the possible surplus.
    """
    item = ["bill_to", "business_outlet", "delivery_date_required", "supplier_item_code", "uom"]
    known = lines.where((F.col("quantity_required") > 0) & F.col("delivery_date_required").isNotNull()
                        & (F.coalesce("bill_to", F.lit(1)) != 0) & (F.coalesce("business_outlet", F.lit(1)) != 0))
    ordered = known.groupBy(*item, submission_of().alias("submission_id")).agg(F.sum("quantity_required").alias("q"))
    return ordered.groupBy(*item).agg(
        F.array_sort(F.collect_list("submission_id")).alias("submission_ids"),
        F.sum("q").cast("decimal(28,4)").alias("total_quantity"),
        F.max("q").cast("decimal(28,4)").alias("largest_quantity")).where(F.size("submission_ids") > 1)


def items_ordered_together(lines: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of items that share at least ``min_share`` of all baskets, in both directions; a submission is a basket.

    Only items that are in enough baskets themselves are paired, so that rare ones cost nothing.
    """
    spark, path = lines.sparkSession, work_path(lines.sparkSession, "baskets")
    (lines.where((F.col("quantity_required") > 0) & (F.col("supplier_item_code") != ""))
     .select(submission_of().alias("basket"), F.col("supplier_item_code").alias("item")).distinct().write.parquet(path))
    baskets = spark.read.parquet(path)
    total = baskets.agg(F.count_distinct("basket")).first()[0]
    least = F.lit(Decimal(str(min_share)) * total)
    items = baskets.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    often = baskets.join(items, "item")
    both = often.select("basket", F.col("item").alias("item_code"), F.col("n").alias("n_item")).join(
        often.select("basket", F.col("item").alias("with_item"), F.col("n").alias("n_with")), "basket")
    pairs = both.where(F.col("item_code") != F.col("with_item")).groupBy("item_code", "with_item", "n_item", "n_with") \
        .agg(F.count("*").alias("n_baskets")).where(F.col("n_baskets") >= least)
    confidence = F.col("n_baskets") / F.col("n_item")
    return pairs.select("item_code", "with_item", "n_baskets", confidence.alias("confidence"),
                        (confidence / (F.col("n_with") / F.lit(total))).alias("lift"))


def _order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_lines(read_table(spark, data_dir, "po_forms"), read_table(spark, data_dir, "grid_forms"))


def delivery_pick_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the warehouse must pick for each requested delivery date."""
    return delivery_pick_list(_order_lines(spark, data_dir), read_table(spark, data_dir, "erp_products"))


def item_master_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes and units on the forms that the importer would reject."""
    return item_master_check(_order_lines(spark, data_dir), read_table(spark, data_dir, "erp_products"))


def invoice_fill_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short shipments: invoiced against ordered quantity per outlet, month and item."""
    return invoice_fill_rate(_order_lines(spark, data_dir), read_table(spark, data_dir, "po_invoice_lines"))


def overcharged_invoice_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines charged above the price on the form."""
    return overcharged_invoice_lines(_order_lines(spark, data_dir), read_table(spark, data_dir, "po_invoice_lines"))


def double_ordered_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items to ask the customer about before they are delivered twice."""
    return double_ordered_items(_order_lines(spark, data_dir))


def items_ordered_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items to place side by side on the forms."""
    return items_ordered_together(_order_lines(spark, data_dir))


def lost_order_edits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edits that the ERP never received because their PO was already loaded."""
    return lost_order_edits(read_table(spark, data_dir, "po_forms"), read_table(spark, data_dir, "grid_forms"),
                            read_table(spark, data_dir, "import_logs"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.

_SQL_COLUMNS = ", ".join(_LINE_COLUMNS)
ORDER_LINES_CTE = f"""
order_lines AS (
  SELECT {_SQL_COLUMNS}, strftime(submitted_at, '%Y-%m') AS month
  FROM ({packed_lines_sql(use_ledger=False, context=True)})
  UNION ALL
  SELECT {_SQL_COLUMNS}, strftime(order_date, '%Y-%m') AS month FROM ({grid_lines_sql(use_ledger=False)})
)"""

DOUBLE_ORDERED_ITEMS_SQL = "WITH " + ORDER_LINES_CTE + """
SELECT bill_to, business_outlet, delivery_date_required, supplier_item_code, uom,
       list_sort(list(submission_id)) AS submission_ids, sum(q) AS total_quantity, max(q) AS largest_quantity
FROM (SELECT bill_to, business_outlet, delivery_date_required, supplier_item_code, uom,
             left(po_no, -2) AS submission_id, sum(quantity_required) AS q
      FROM order_lines WHERE quantity_required > 0 AND delivery_date_required IS NOT NULL
        AND bill_to IS DISTINCT FROM 0 AND business_outlet IS DISTINCT FROM 0 GROUP BY ALL)
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) > 1"""

ITEMS_ORDERED_TOGETHER_SQL = "WITH " + ORDER_LINES_CTE + f""",
baskets AS (SELECT DISTINCT left(po_no, -2) AS basket, supplier_item_code AS item FROM order_lines
            WHERE quantity_required > 0 AND supplier_item_code <> ''),
total AS (SELECT count(DISTINCT basket) AS n FROM baskets),
items AS (SELECT item, count(*) AS n FROM baskets GROUP BY item)
SELECT a.item AS item_code, b.item AS with_item, count(*) AS n_baskets, count(*) / any_value(i.n) AS confidence,
       count(*) / any_value(i.n) / (any_value(w.n) / any_value(total.n)) AS lift
FROM baskets a JOIN baskets b ON a.basket = b.basket AND a.item <> b.item
JOIN items i ON i.item = a.item JOIN items w ON w.item = b.item CROSS JOIN total
GROUP BY 1, 2 HAVING count(*) >= {MIN_SHARE} * any_value(total.n)"""

DELIVERY_PICK_LIST_SQL = "WITH " + ORDER_LINES_CTE + """,
judged AS (
  SELECT l.*, m.rate, CASE WHEN m.rate IS NULL THEN NULL WHEN l.uom = m.primary_uom THEN 'loose'
                           WHEN l.uom IN ('CT', 'CTN') THEN 'carton' END AS kind
  FROM order_lines l LEFT JOIN (
    SELECT replace(item_code, ' ', '') AS code, any_value(primary_uom) AS primary_uom,
           any_value(conversion_rates)[1]::DOUBLE AS rate
    FROM erp_products WHERE org_id = 82 GROUP BY 1
    HAVING count(*) = 1 AND len(any_value(conversion_rates)) = 1 AND any_value(conversion_rates)[1] > 0
  ) m ON replace(l.supplier_item_code, ' ', '') = m.code
)
SELECT delivery_date_required, supplier_item_code,
       sum(CASE kind WHEN 'loose' THEN quantity_required::DOUBLE WHEN 'carton' THEN quantity_required * rate ELSE 0 END)
         AS loose_quantity,
       sum(CASE kind WHEN 'carton' THEN quantity_required::DOUBLE WHEN 'loose' THEN quantity_required / rate ELSE 0 END)
         AS carton_quantity,
       count(*) FILTER (kind IS NULL) AS n_unconverted, count(DISTINCT po_no) AS n_pos
FROM judged GROUP BY ALL"""

ITEM_MASTER_CHECK_SQL = "WITH " + ORDER_LINES_CTE + """,
used AS (
  SELECT supplier_item_code, uom, count(*) AS n_lines, count(DISTINCT po_no) AS n_pos FROM order_lines GROUP BY ALL
),
master AS (SELECT *, replace(item_code, ' ', '') AS code FROM erp_products)
SELECT u.*, CASE
  WHEN NOT EXISTS (SELECT 1 FROM master WHERE code = replace(supplier_item_code, ' ', '')) THEN 'unknown_item'
  WHEN NOT EXISTS (SELECT 1 FROM master WHERE code = replace(supplier_item_code, ' ', '') AND org_id = 82)
    THEN 'other_org'
  WHEN EXISTS (SELECT 1 FROM master WHERE code = replace(supplier_item_code, ' ', '') AND org_id = 82
               AND (primary_uom = uom OR (uom IN ('CT', 'CTN') AND list_max(conversion_rates) > 0))) THEN 'ok'
  ELSE 'unknown_unit' END AS status
FROM used u"""

INVOICE_FILL_RATE_SQL = "WITH " + ORDER_LINES_CTE + """,
pos AS (SELECT DISTINCT po_no, business_outlet, month FROM order_lines),
ordered AS (
  SELECT po_no, replace(supplier_item_code, ' ', '') AS code, uom, sum(quantity_required) AS q FROM order_lines GROUP BY ALL
),
billed AS (
  SELECT po_no, replace(item_code, ' ', '') AS code, uom, sum(coalesce(quantity, 0)) AS q FROM po_invoice_lines
  WHERE po_no IN (SELECT po_no FROM pos) GROUP BY ALL
),
items AS (
  SELECT coalesce(o.po_no, b.po_no) AS po_no, coalesce(o.code, b.code) AS code, coalesce(o.uom, b.uom) AS uom,
         coalesce(o.q, 0) AS o, coalesce(b.q, 0) AS i
  FROM ordered o FULL JOIN billed b
    ON o.po_no = b.po_no AND o.code IS NOT DISTINCT FROM b.code AND o.uom IS NOT DISTINCT FROM b.uom
)
SELECT business_outlet, month, code AS supplier_item_code, uom, sum(o)::DOUBLE AS ordered_quantity,
       sum(i)::DOUBLE AS invoiced_quantity, sum(greatest(o - i, 0))::DOUBLE AS short_quantity,
       CASE WHEN sum(o) <> 0 THEN sum(i)::DOUBLE / sum(o)::DOUBLE END AS fill_rate
FROM items JOIN pos USING (po_no) GROUP BY business_outlet, month, code, uom"""

OVERCHARGED_INVOICE_LINES_SQL = "WITH " + ORDER_LINES_CTE + """,
seen AS (
  SELECT po_no, replace(supplier_item_code, ' ', '') AS code, uom, max(unit_price) AS form_price FROM order_lines GROUP BY ALL
)
SELECT po_invoice_line_id, i.po_no, s.code AS supplier_item_code, i.uom, i.quantity, i.unit_price, s.form_price,
       ((i.unit_price - s.form_price) * i.quantity)::DOUBLE AS credit
FROM po_invoice_lines i JOIN seen s ON s.po_no = i.po_no AND s.uom = i.uom AND s.code = replace(i.item_code, ' ', '')
WHERE i.quantity > 0 AND s.form_price > 0 AND i.unit_price > s.form_price"""
