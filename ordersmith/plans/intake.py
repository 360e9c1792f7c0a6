"""Order intake: form submissions -> purchase-order (PO) lines for the importer.

Two form shapes exist.  *Packed* forms hold one row per order with every
product in one text cell; *grid* forms hold one column per product and pack.
Both become lines of the importer's 21-column layout.  A submission becomes up
to two POs, ``<id>-F`` for frozen and ``<id>-D`` for dry items, and POs the
importer already loaded (the ledger) are left out.

Plan shape: one shuffle keeps each submission's latest landing; parsing,
rejection and classification are row-local array expressions; the ledger is
joined on the submission id, which the dedupe already partitioned by, so the
large side is not shuffled again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.forms import (merge_outlet_cells, packed_fragment, parse_grid_header, parse_outlet,
                               parse_outlet_lenient, resolve_price, resolve_uom)
from ..functions.text import is_number, parse_date, parse_day, split_literal, starts_with_any, strip
from ..operators.dedupe import earliest_per_key, latest_per_key
from ..schemas import (AMOUNT, DRY_TYPE, FROZEN_TYPE, GRID_LINE_COLUMNS, MONEY, PO_LINE_COLUMNS)
from ..session import work_path
from ..sources.sinks import LINES, REJECTS, write_outcomes
from ..sources.tables import read_table
from .ledger import LEDGER_MENTIONS_CTE, SQL_WS, processed_ledger

#: Run date and supplier used when a job is started without them.
DEFAULT_RUN_DATE = dt.date(2025, 7, 1)
DEFAULT_SUPPLIER = "Acme Food Supply"

DELIVERY_FORMAT = "d-M-yyyy"
GRID_SUBMISSION_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm")

#: Columns that describe where a line came from; kept next to the layout for reports.
CONTEXT_COLUMNS = ["submission_id", "sheet", "sheet_index", "submitted_at", "landed_at"]

# ---------------------------------------------------------------------------
# Profiles as per-row columns


def profile_columns(profile: P.FeedProfile) -> dict[str, Column]:
    """A profile's rules as literal columns, so one plan serves every profile."""
    return {
        "__profile": F.lit(profile.name),
        "__prefixes": F.array(*[F.lit(p) for p in profile.prefixes]).cast("array<string>"),
        "__test_on": F.lit(profile.test_on),
        "__code_mode": F.lit(profile.code_mode),
        "__fixed_price": F.lit(profile.fixed_price).cast(MONEY),
    }


def profile_table(spark: SparkSession, sheet_profiles: dict[str, str]) -> DataFrame:
    """(sheet, profile rule columns) for an explicit sheet -> profile-name map."""
    rows = []
    for sheet, name in sheet_profiles.items():
        p = P.PROFILES[name]
        rows.append((sheet, p.name, list(p.prefixes), p.test_on, p.code_mode, p.fixed_price))
    return spark.createDataFrame(
        rows, "sheet string, __profile string, __prefixes array<string>, __test_on string, "
              "__code_mode string, __fixed_price decimal(18,4)")


def with_profile(forms: DataFrame, profile: P.FeedProfile | None = None,
                 profiles_by_sheet: DataFrame | None = None) -> DataFrame:
    """Attach profile rules to every form row: one profile, or per sheet (unmapped = standard).

    The per-sheet table has one row per mapped sheet; it is small and bounded
    by the number of customer sheets, so it is broadcast.
    """
    if profiles_by_sheet is None:
        profile = profile or P.STANDARD
        out = forms.withColumns(profile_columns(profile))
        if profile.sheets is not None:
            out = out.where(F.col("sheet").isin(list(profile.sheets)))
        return out
    std = profile_columns(P.STANDARD)
    joined = forms.join(F.broadcast(profiles_by_sheet), "sheet", "left")
    return joined.withColumns({k: F.coalesce(F.col(k), v) for k, v in std.items()})


# ---------------------------------------------------------------------------
# Ledger keyed by submission


def loaded_by_submission(ledger: DataFrame | None) -> DataFrame | None:
    """Ledger POs grouped under the submission id they would come from (PO minus ``-F``/``-D``).

    Every ledger token of the form ``<id>-X`` lands under ``<id>``; a submission
    collects at most a handful of tokens, so the set per key stays tiny.
    """
    if ledger is None:
        return None
    return (ledger.select(F.expr("substring(po_no, 1, length(po_no) - 2)").alias("submission_id"), "po_no")
            .groupBy("submission_id").agg(F.collect_set("po_no").alias("__loaded")))


# ---------------------------------------------------------------------------
# Packed forms


def parse_packed(forms: DataFrame, key: Sequence[str] = ("submission_id",)) -> DataFrame:
    """Parse packed rows into one row per product fragment, with outlet ids and the reject reason.

    ``key`` names a form row: add ``landed_at`` to parse several landings of a submission.

    Expects profile columns (see :func:`with_profile`).  Fragments are exploded
    first and parsed with plain column expressions, so parsing runs inside
    whole-stage code generation.  The reject flags are maxima over each
    submission's fragments; the input is already partitioned by submission id
    (the latest-landing dedupe), so that window adds no shuffle.  The reason is
    the first of ``bad_outlet``, ``bad_price`` (a fragment with a quantity has
    a price that is not a number; ignored under a fixed price) and
    ``bad_quantity``.  ``__first`` marks one row per submission.
    """
    bill_to, ship_to = parse_outlet("outlet")
    context = [c for c in forms.columns if c != "products"]
    frags = forms.select(*context, bill_to.alias("bill_to"), ship_to.alias("business_outlet"),
                         F.posexplode_outer(split_literal("products", ")")).alias("__pos", "__frag"))
    parsed = frags.withColumn("it", packed_fragment(F.col("__frag"), F.coalesce("__pos", F.lit(0)))) \
        .drop("__frag")
    per_sub = Window.partitionBy(*key)
    bad_price = F.max(F.coalesce(F.col("it.has_quantity") & F.col("it.price").isNull(), F.lit(False))).over(per_sub)
    bad_qty = F.max(F.coalesce(F.col("it.has_quantity") & F.col("it.quantity").isNull(), F.lit(False))).over(per_sub)
    priced = F.col("__fixed_price").isNull()
    reason = (F.when(F.col("outlet").isNull() | F.col("bill_to").isNull()
                     | F.col("business_outlet").isNull(), "bad_outlet")
              .when(priced & bad_price, "bad_price")
              .when(bad_qty, "bad_quantity"))
    return parsed.withColumns({"reason": reason, "__first": F.coalesce(F.col("__pos"), F.lit(0)) == 0})


def packed_submissions(parsed: DataFrame) -> DataFrame:
    """One row per parsed submission (its first fragment row)."""
    return parsed.where(F.col("__first"))


def packed_rejects(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: rejected submissions with their reason."""
    return packed_submissions(parsed).where(F.col("reason").isNotNull()) \
        .select("submission_id", "sheet", "landed_at", "reason")


def packed_lines(parsed: DataFrame, loaded: DataFrame | None, run_date, supplier: str,
                 keep: Sequence[str] = (), with_rejects: bool = False) -> DataFrame:
    """Good parsed fragments -> PO lines (layout + context columns and ``keep``), ledger POs removed.

    ``with_rejects`` adds one row per rejected submission, so that one write serves both;
    ``outcome`` and ``reason`` tell them apart.
    """
    rejected = F.col("reason").isNotNull()
    wanted = ~rejected & F.col("it.has_quantity")
    if with_rejects:
        parsed = parsed.withColumn("outcome", F.when(rejected, REJECTS).otherwise(LINES))
        wanted, keep = wanted | (rejected & F.col("__first")), [*keep, "outcome", "reason"]
    lines = parsed.where(wanted)
    if loaded is not None:
        lines = lines.join(loaded, "submission_id", "left")
    else:
        lines = lines.withColumn("__loaded", F.lit(None).cast("array<string>"))
    code = F.when(F.col("__code_mode") == "strip20", F.substring(strip("it.code_raw"), 1, 20)) \
        .otherwise(F.replace(F.col("it.code_raw"), F.lit(" "), F.lit("")))
    lines = lines.withColumn("supplier_item_code", code)
    target = F.when(F.col("__test_on") == "name", F.col("it.item_name")).otherwise(F.col("supplier_item_code"))
    frozen = F.coalesce(F.exists("__prefixes", lambda p: target.startswith(p)), F.lit(False))
    price = F.coalesce(F.col("__fixed_price"), F.col("it.price"))
    quantity = F.col("it.quantity")
    run_day = F.lit(run_date).cast("date")
    delivery = parse_date("delivery_date", DELIVERY_FORMAT)
    lines = lines.withColumns({
        "po_no": F.concat("submission_id", F.when(frozen, F.lit("-F")).otherwise(F.lit("-D"))),
        "type": F.when(frozen, F.lit(FROZEN_TYPE)).otherwise(F.lit(DRY_TYPE)).cast("int"),
        "__price": price.cast(MONEY),
        "__qty": quantity.cast(MONEY),
    })
    lines = lines.where(rejected | ~F.coalesce(F.array_contains("__loaded", F.col("po_no")), F.lit(False)))
    amount = (F.col("__price") * F.col("__qty")).cast(AMOUNT)
    return lines.select(
        "po_no",
        F.col("it.line_no").alias("line_no"),
        F.lit("").alias("buyer_code"),
        F.col("business_outlet").cast("bigint"),
        F.lit(supplier).alias("supplier"),
        run_day.alias("order_date"),
        "supplier_item_code",
        F.col("it.item_name").alias("item_name"),
        F.col("it.uom").alias("uom"),
        F.col("__qty").alias("quantity_required"),
        F.col("__qty").alias("quantity_supplier"),
        F.lit(None).cast(MONEY).alias("weight"),
        F.col("__price").alias("unit_price"),
        amount.alias("amount_required"),
        amount.alias("amount_supplier"),
        delivery.alias("delivery_date_required"),
        delivery.alias("delivery_date_supplier"),
        F.col("remark").alias("specific_request"),
        run_day.alias("purchase_order_date"),
        "remark",
        F.col("bill_to").cast("bigint"),
        "type",
        *CONTEXT_COLUMNS,
        *keep,
        F.col("__profile").alias("profile"),
    )


def packed_line_detail(forms: DataFrame, ledger: DataFrame | None = None,
                       profile: P.FeedProfile | None = None, run_date=DEFAULT_RUN_DATE,
                       supplier: str = DEFAULT_SUPPLIER, profiles_by_sheet: DataFrame | None = None,
                       first_landing: bool = False) -> DataFrame:
    """Packed forms -> PO lines with context columns (no writes).

    ``ledger=None`` keeps every PO.  ``first_landing`` takes each submission's
    earliest landing instead of its latest (the incremental intake's rule).
    """
    pick = earliest_per_key if first_landing else latest_per_key
    latest = pick(forms)
    parsed = parse_packed(with_profile(latest, profile, profiles_by_sheet))
    return packed_lines(parsed, loaded_by_submission(ledger), run_date, supplier)


def to_layout(lines: DataFrame) -> DataFrame:
    """Keep only the importer's columns, in its order."""
    return lines.select(*PO_LINE_COLUMNS)


# ---------------------------------------------------------------------------
# Grid forms


def grid_cells(forms: DataFrame) -> DataFrame:
    """Latest grid rows -> one row per non-null product cell, with outlet ids and number test.

    The outlet text needs all of a row's outlet cells, so it is built inside
    the row; product cells are exploded first and filtered with plain column
    expressions, which run in generated code.
    """
    outlet = merge_outlet_cells("cells")
    with_outlet = forms.withColumn("__outlet", outlet)
    bill_to, ship_to = parse_outlet_lenient("__outlet")
    with_outlet = with_outlet.withColumns({"bill_to": bill_to, "business_outlet": ship_to})
    cells = with_outlet.select("*", F.explode("cells").alias("cell")).drop("cells")
    cells = cells.where(~F.col("cell.header").contains("Outlet") & F.col("cell.value").isNotNull())
    return cells.withColumn("__is_number", is_number("cell.value"))


def grid_lines(cells: DataFrame, loaded: DataFrame | None, supplier: str, with_rejects: bool = False) -> DataFrame:
    """Numeric product cells -> grid PO lines (layout + context columns), ledger POs removed.

    ``with_rejects`` adds the other cells, told apart by ``outcome``, with their ``value`` and ``reason``.
    """
    rejected = ~F.col("__is_number")
    keep = []
    if with_rejects:
        keep = [F.when(rejected, REJECTS).otherwise(LINES).alias("outcome"), F.col("cell.value").alias("value"),
                F.when(rejected, "bad_quantity").alias("reason")]
    good = cells if with_rejects else cells.where(F.col("__is_number"))
    if loaded is not None:
        good = good.join(loaded, "submission_id", "left")
    else:
        good = good.withColumn("__loaded", F.lit(None).cast("array<string>"))
    h = parse_grid_header(F.col("cell.header"))
    good = good.withColumn("h", h)
    uom = resolve_uom("h.variant", "h.unit")
    good = good.withColumn("uom", uom)
    price = resolve_price("uom", "h.each_price", "h.carton_price")
    raw_qty = F.when(F.col("__is_number"), strip("cell.value").cast(MONEY))
    frozen = starts_with_any("h.code", P.GRID_PREFIXES)
    good = good.withColumns({
        "po_no": F.concat("submission_id", F.when(frozen, F.lit("-F")).otherwise(F.lit("-D"))),
        "order_type": F.when(frozen, F.lit(FROZEN_TYPE)).otherwise(F.lit(DRY_TYPE)).cast("int"),
        "__price": price,
        "__raw_qty": raw_qty,
    })
    good = good.where(rejected | ~F.coalesce(F.array_contains("__loaded", F.col("po_no")), F.lit(False)))
    qty = F.col("__raw_qty").cast("bigint").cast(MONEY)
    amount = (F.col("__price") * F.col("__raw_qty")).cast(AMOUNT)
    order_day = parse_day("submission_date", GRID_SUBMISSION_FORMATS)
    delivery = parse_date("delivery_date", DELIVERY_FORMAT)
    return good.select(
        "po_no",
        F.col("cell.header").alias("source_header"),
        F.lit(None).cast("string").alias("buyer_code"),
        F.col("business_outlet").cast("bigint"),
        F.lit(supplier).alias("supplier"),
        order_day.alias("order_date"),
        F.col("h.code").alias("supplier_item_code"),
        F.col("h.item_name").alias("item_name"),
        "uom",
        qty.alias("quantity_required"),
        qty.alias("quantity_supplier"),
        F.lit(None).cast(MONEY).alias("weight"),
        F.coalesce(F.col("__price"), F.lit(0).cast(MONEY)).alias("unit_price"),
        amount.alias("amount_required"),
        amount.alias("amount_supplier"),
        delivery.alias("delivery_date_required"),
        delivery.alias("delivery_date_supplier"),
        F.lit(None).cast("string").alias("specific_request"),
        order_day.alias("purchase_order_date"),
        F.lit(None).cast("string").alias("remark"),
        F.col("bill_to").cast("bigint"),
        "order_type",
        "submission_id", "sheet", "landed_at", "submission_date",
        *keep,
    )


def grid_line_detail(forms: DataFrame, ledger: DataFrame | None = None, supplier: str = DEFAULT_SUPPLIER,
                     first_landing: bool = False) -> DataFrame:
    """Grid forms -> PO lines with context columns (no writes); ``ledger=None`` keeps every PO."""
    pick = earliest_per_key if first_landing else latest_per_key
    return grid_lines(grid_cells(pick(forms)), loaded_by_submission(ledger), supplier)


def grid_cell_rejects(forms: DataFrame) -> DataFrame:
    """Product cells whose value is not a number once stripped (e.g. ``2 ctn`` or empty)."""
    cells = grid_cells(latest_per_key(forms))
    return cells.where(~F.col("__is_number")).select(
        "submission_id", "sheet", F.col("cell.header").alias("header"), F.col("cell.value").alias("value"),
        F.lit("bad_quantity").alias("reason"))


def grid_header_catalog(forms: DataFrame) -> DataFrame:
    """Each distinct (sheet, product header) parsed once."""
    headers = forms.select("sheet", F.explode("cells.header").alias("header")) \
        .where(~F.col("header").contains("Outlet")).distinct()
    return headers.select("sheet", "header", parse_grid_header("header").alias("h")).select(
        "sheet", "header", "h.grp", "h.item_name", "h.code", "h.unit", "h.each_price", "h.carton_price",
        "h.variant")


def empty_form_columns(forms: DataFrame) -> DataFrame:
    """Per (sheet, cell header) over latest rows: filled count and whether it is blank everywhere."""
    latest = latest_per_key(forms)
    cells = latest.select("sheet", F.explode("cells").alias("c"))
    return (cells.groupBy("sheet", F.col("c.header").alias("header"))
            .agg(F.count("c.value").alias("n_filled"))
            .withColumn("empty", F.col("n_filled") == 0))


# ---------------------------------------------------------------------------
# Jobs


def _forms(spark, data_dir, name="po_forms"):
    return read_table(spark, data_dir, name)


def _ledger(spark, data_dir, ledger_path=None):
    """The ledger kept at ``ledger_path`` with all newer logs added, or one built from all logs for this run."""
    return processed_ledger(spark, data_dir, ledger_path)


def run_packed_intake(spark: SparkSession, data_dir: str, profile: P.FeedProfile | None = None,
                      run_date=DEFAULT_RUN_DATE, supplier: str = DEFAULT_SUPPLIER,
                      out_dir: str | None = None, profiles_by_sheet: DataFrame | None = None,
                      ledger_path: str | None = None) -> DataFrame:
    """Packed intake: writes the lines and the quarantined submissions under ``out_dir``, each form parsed once.

    The lines replace the previous batch only when some line remains; the
    result is the batch as written (or an empty frame).
    """
    out_dir = out_dir or work_path(spark, f"packed-{(profile or P.STANDARD).name}")
    ledger = _ledger(spark, data_dir, ledger_path)
    latest = latest_per_key(_forms(spark, data_dir))
    parsed = parse_packed(with_profile(latest, profile, profiles_by_sheet))
    rows = packed_lines(parsed, loaded_by_submission(ledger), run_date, supplier, with_rejects=True)
    return to_layout(write_outcomes(rows, out_dir))


def packed_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                    supplier: str = DEFAULT_SUPPLIER, out_dir: str | None = None,
                    ledger_path: str | None = None) -> DataFrame:
    """New PO lines from packed forms under the standard rules.

    Order jobs that share a ``ledger_path`` keep one ledger there, to which each adds the logs that are new since.
    """
    return run_packed_intake(spark, data_dir, P.STANDARD, run_date, supplier, out_dir, ledger_path=ledger_path)


def narrow_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                    supplier: str = DEFAULT_SUPPLIER, out_dir: str | None = None) -> DataFrame:
    """As :func:`packed_po_lines` with RMVE replacing RMV among frozen prefixes."""
    return run_packed_intake(spark, data_dir, P.NARROW, run_date, supplier, out_dir)


def by_name_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                     supplier: str = DEFAULT_SUPPLIER, out_dir: str | None = None) -> DataFrame:
    """As :func:`packed_po_lines` with the frozen test applied to the item name."""
    return run_packed_intake(spark, data_dir, P.BY_NAME, run_date, supplier, out_dir)


def first_sheet(spark: SparkSession, data_dir: str) -> str:
    """The sheet at the smallest position (ties: smallest name); the default single-sheet feed."""
    row = (_forms(spark, data_dir).groupBy("sheet").agg(F.min("sheet_index").alias("i"))
           .orderBy("i", "sheet").select("sheet").first())
    return row[0] if row else ""


def fixed_price_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                         supplier: str = DEFAULT_SUPPLIER, sheet: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """One sheet's lines at the fixed contract price (default sheet: :func:`first_sheet`)."""
    sheet = first_sheet(spark, data_dir) if sheet is None else sheet
    return run_packed_intake(spark, data_dir, P.FIXED_PRICE_FEED.for_sheets([sheet]), run_date, supplier,
                             out_dir)


def legacy_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                    supplier: str = DEFAULT_SUPPLIER, sheets: list[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Lines under the oldest rules for a sheet list (default: every sheet, with no filter)."""
    profile = P.LEGACY if sheets is None else P.LEGACY.for_sheets(sheets)
    return run_packed_intake(spark, data_dir, profile, run_date, supplier, out_dir)


def packed_po_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions that cannot become PO lines, with the first reason that applies."""
    latest = latest_per_key(_forms(spark, data_dir))
    return packed_rejects(parse_packed(with_profile(latest, P.STANDARD)))


def grid_po_lines(spark: SparkSession, data_dir: str, supplier: str = DEFAULT_SUPPLIER,
                  out_dir: str | None = None, ledger_path: str | None = None) -> DataFrame:
    """New PO lines from grid forms; writes them and the quarantined cells under ``out_dir``."""
    out_dir = out_dir or work_path(spark, "grid")
    ledger = _ledger(spark, data_dir, ledger_path)
    forms = _forms(spark, data_dir, "grid_forms")
    rows = grid_lines(grid_cells(latest_per_key(forms)), loaded_by_submission(ledger), supplier, with_rejects=True)
    return write_outcomes(rows, out_dir).select(*GRID_LINE_COLUMNS)


def grid_cell_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid product cells whose quantity is not a number."""
    return grid_cell_rejects(_forms(spark, data_dir, "grid_forms"))


def grid_header_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct grid product header parsed once."""
    return grid_header_catalog(_forms(spark, data_dir, "grid_forms"))


def drop_empty_form_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid form headers and how many latest rows fill them."""
    return empty_form_columns(_forms(spark, data_dir, "grid_forms"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.

def _sql_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def _sql_int(x: str) -> str:
    s = _sql_strip(x)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END"


def _sql_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN try_strptime({x}, '%d-%m-%Y')::DATE END")


def _sql_prefix(x: str, prefixes) -> str:
    return "(" + " OR ".join(f"starts_with({x}, '{p}')" for p in prefixes) + ")"


PACKED_PARSED_CTE = """
latest_forms AS (
  SELECT * FROM po_forms QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at DESC) = 1
),
frags AS (
  SELECT submission_id, generate_subscripts(string_split(products, ')'), 1) AS line_no,
         unnest(string_split(products, ')')) AS raw_frag
  FROM latest_forms
),
f1 AS (SELECT submission_id, line_no, """ + _sql_strip("raw_frag") + """ AS frag FROM frags),
f2 AS (
  SELECT *, CASE WHEN strpos(frag, '-') > 0 THEN substr(frag, 1, strpos(frag, '-') - 1) ELSE frag END AS item_name,
            CASE WHEN strpos(frag, '-') > 0 THEN substr(frag, strpos(frag, '-') + 1) END AS rest
  FROM f1
),
f3 AS (
  SELECT *, CASE WHEN strpos(rest, '(') > 0 THEN substr(rest, 1, strpos(rest, '(') - 1) ELSE rest END AS code_raw,
            CASE WHEN strpos(rest, '(') > 0 THEN string_split(substr(rest, strpos(rest, '(') + 1), ', ') END AS ap
  FROM f2
),
items AS (
  SELECT submission_id, line_no::INTEGER AS line_no, item_name, code_raw, ap[2] IS NOT NULL AS has_qty,
         try_cast(replace(replace(ap[1], 'Amount: ', ''), ' SGD', '') AS DECIMAL(18,4)) AS price,
         try_cast(replace(ap[2], 'Quantity:', '') AS DECIMAL(18,4)) AS qty,
         replace(ap[3], ': ', '') AS uom
  FROM f3
),
flags AS (
  SELECT submission_id, bool_or(has_qty AND price IS NULL) AS bad_price, bool_or(has_qty AND qty IS NULL) AS bad_qty
  FROM items GROUP BY submission_id
),
judged AS (
  SELECT l.*, """ + _sql_int("string_split(outlet, '-')[1]") + """ AS bill_to,
         """ + _sql_int("string_split(outlet, '-')[2]") + """ AS business_outlet,
         coalesce(f.bad_price, false) AS bad_price, coalesce(f.bad_qty, false) AS bad_qty
  FROM latest_forms l LEFT JOIN flags f USING (submission_id)
)"""

PACKED_PO_REJECTS_SQL = "WITH " + PACKED_PARSED_CTE + """
SELECT submission_id, sheet, landed_at,
       CASE WHEN outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL THEN 'bad_outlet'
            WHEN bad_price THEN 'bad_price' ELSE 'bad_quantity' END AS reason
FROM judged
WHERE outlet IS NULL OR bill_to IS NULL OR business_outlet IS NULL OR bad_price OR bad_qty"""


def packed_lines_sql(prefixes=P.STANDARD_PREFIXES, test_on="code", code_mode="no_spaces",
                     fixed_price=None, sheet_filter="TRUE", use_ledger=True, context=False,
                     first_landing=False) -> str:
    """Reference SQL for packed PO lines under one profile (latest or first landing per submission)."""
    code = ("replace(i.code_raw, ' ', '')" if code_mode == "no_spaces"
            else "substr(" + _sql_strip("i.code_raw") + ", 1, 20)")
    target = "i.item_name" if test_on == "name" else code
    frozen = _sql_prefix(target, prefixes)
    price = f"{fixed_price}::DECIMAL(18,4)" if fixed_price is not None else "i.price"
    bad = ("j.outlet IS NULL OR j.bill_to IS NULL OR j.business_outlet IS NULL"
           + ("" if fixed_price is not None else " OR j.bad_price") + " OR j.bad_qty")
    ledger = (" AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.po_no = x.po_no)" if use_ledger else "")
    parsed = PACKED_PARSED_CTE.replace("ORDER BY landed_at DESC", "ORDER BY landed_at") if first_landing \
        else PACKED_PARSED_CTE
    head = "WITH " + (LEDGER_MENTIONS_CTE + "," if use_ledger else "") + parsed
    extra = (", j.submission_id, j.sheet, j.sheet_index, j.submitted_at, j.landed_at" if context else "")
    return head + f""",
lines AS (
  SELECT j.submission_id || CASE WHEN {frozen} THEN '-F' ELSE '-D' END AS po_no, i.line_no,
         '' AS buyer_code, j.business_outlet, '{DEFAULT_SUPPLIER}' AS supplier, DATE '{DEFAULT_RUN_DATE}' AS order_date,
         {code} AS supplier_item_code, i.item_name, i.uom,
         i.qty AS quantity_required, i.qty AS quantity_supplier, NULL::DECIMAL(18,4) AS weight,
         {price} AS unit_price, ({price} * i.qty)::DECIMAL(37,8) AS amount_required,
         ({price} * i.qty)::DECIMAL(37,8) AS amount_supplier,
         {_sql_date('j.delivery_date')} AS delivery_date_required,
         {_sql_date('j.delivery_date')} AS delivery_date_supplier,
         j.remark AS specific_request, DATE '{DEFAULT_RUN_DATE}' AS purchase_order_date, j.remark,
         j.bill_to, (CASE WHEN {frozen} THEN 1019 ELSE 1016 END)::INTEGER AS type{extra}
  FROM judged j JOIN items i USING (submission_id)
  WHERE i.has_qty AND NOT ({bad}) AND ({sheet_filter})
)
SELECT * FROM lines x WHERE TRUE{ledger}"""


FIRST_SHEET_SQL = "(SELECT sheet FROM po_forms GROUP BY sheet ORDER BY min(sheet_index), sheet LIMIT 1)"

PACKED_PO_LINES_SQL = packed_lines_sql()
NARROW_PO_LINES_SQL = packed_lines_sql(prefixes=P.NARROW_PREFIXES)
BY_NAME_PO_LINES_SQL = packed_lines_sql(test_on="name")
FIXED_PRICE_PO_LINES_SQL = packed_lines_sql(prefixes=P.FIXED_PRICE_PREFIXES, fixed_price=P.FIXED_PRICE,
                                            sheet_filter=f"j.sheet = {FIRST_SHEET_SQL}")
LEGACY_PO_LINES_SQL = packed_lines_sql(prefixes=P.LEGACY_PREFIXES, test_on="name", code_mode="strip20")

GRID_CELLS_CTE = """
latest_grid AS (
  SELECT * FROM grid_forms QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at DESC) = 1
),
grid_outlet AS (
  SELECT *, coalesce(array_to_string(list_transform(list_filter(cells, lambda c: contains(c.header, 'Outlet')
                                                                 AND c.value IS NOT NULL),
                                                     lambda c: c.value), ' '), '') AS outlet_text
  FROM latest_grid
),
grid_cells AS (
  SELECT submission_id, sheet, submission_date, delivery_date, outlet_text, unnest(cells) AS cell
  FROM grid_outlet
),
product_cells AS (
  SELECT submission_id, sheet, submission_date, delivery_date, outlet_text, cell.header AS header, cell.value AS value,
         try_cast(""" + _sql_strip("cell.value") + """ AS DECIMAL(18,4)) AS qty
  FROM grid_cells WHERE NOT contains(cell.header, 'Outlet') AND cell.value IS NOT NULL
)"""


def _sql_split_first(x: str, sep: str) -> tuple[str, str]:
    left = f"CASE WHEN strpos({x}, '{sep}') > 0 THEN substr({x}, 1, strpos({x}, '{sep}') - 1) ELSE {x} END"
    right = f"CASE WHEN strpos({x}, '{sep}') > 0 THEN substr({x}, strpos({x}, '{sep}') + length('{sep}')) END"
    return left, right


def _grid_header_sql(src: str) -> str:
    """SELECT list parsing ``header`` of ``src`` into the catalog fields."""
    return f"""
h1 AS (
  SELECT *, string_split(header, '>>') AS secs FROM {src}
),
h2 AS (
  SELECT *, secs[1] AS grp, CASE WHEN len(secs) >= 2 THEN secs[2] END AS label,
         CASE WHEN len(secs) >= 3 THEN array_to_string(secs[3:], '>>') END AS variant
  FROM h1
),
h3 AS (
  SELECT *, {_sql_split_first('label', '-')[0]} AS head, {_sql_split_first('label', '-')[1]} AS item_name FROM h2
),
h4 AS (
  SELECT *, string_split(head, '/') AS sl FROM h3
),
h5 AS (
  SELECT *, sl[1] AS a, sl[2] AS b, CASE WHEN len(sl) >= 3 THEN array_to_string(sl[3:], '/') END AS c FROM h4
),
h6 AS (
  SELECT *, {_sql_split_first('a', '(')[1]} AS each_txt, {_sql_split_first('b', '$')[1]} AS carton_txt,
         {_sql_split_first('b', '$')[0]} AS b_cut
  FROM h5
),
h7 AS (
  SELECT *, {_sql_split_first('b_cut', ')')[0]} AS bl, {_sql_split_first('b_cut', ')')[1]} AS br,
         {_sql_split_first('c', ')')[0]} AS cl, {_sql_split_first('c', ')')[1]} AS cr
  FROM h6
),
parsed_headers AS (
  SELECT *,
    coalesce({_sql_strip('bl')}, '') || coalesce({_sql_strip('cl')}, '') AS unit,
    replace(coalesce({_sql_strip('br')}, '') || coalesce({_sql_strip('cr')}, ''), ' ', '') AS code,
    try_cast({_sql_strip("replace(each_txt, '$', '')")} AS DECIMAL(18,4)) AS each_price,
    try_cast({_sql_strip('carton_txt')} AS DECIMAL(18,4)) AS carton_price
  FROM h7
)"""


GRID_HEADER_CATALOG_SQL = """WITH headers AS (
  SELECT DISTINCT sheet, header FROM (SELECT sheet, unnest(cells).header AS header FROM grid_forms)
  WHERE NOT contains(header, 'Outlet')
),""" + _grid_header_sql("headers") + """
SELECT sheet, header, grp, item_name, code, unit, each_price, carton_price, variant FROM parsed_headers"""

GRID_CELL_REJECTS_SQL = "WITH " + GRID_CELLS_CTE + """
SELECT submission_id, sheet, header, value, 'bad_quantity' AS reason FROM product_cells WHERE qty IS NULL"""


def grid_lines_sql(use_ledger: bool = True, context: bool = False) -> str:
    """Reference SQL for grid PO lines."""
    frozen = _sql_prefix("code", P.GRID_PREFIXES)
    day = ("coalesce(try_strptime(submission_date, '%Y-%m-%d %H:%M:%S'), "
           "try_strptime(submission_date, '%d/%m/%Y %H:%M'))::DATE")
    ledger = " AND NOT EXISTS (SELECT 1 FROM ledger g WHERE g.po_no = x.po_no)" if use_ledger else ""
    extra = ", submission_id, sheet, submission_date" if context else ""
    head = "WITH " + (LEDGER_MENTIONS_CTE + "," if use_ledger else "") + GRID_CELLS_CTE + ","
    return head + _grid_header_sql("product_cells") + f""",
priced AS (
  SELECT *, CASE WHEN contains(coalesce(variant, ''), 'EA') THEN unit ELSE 'CT' END AS uom FROM parsed_headers
),
lines AS (
  SELECT submission_id || CASE WHEN {frozen} THEN '-F' ELSE '-D' END AS po_no, header AS source_header,
         NULL::VARCHAR AS buyer_code,
         coalesce({_sql_int("string_split(outlet_text, '-')[2]")}, 0) AS business_outlet,
         '{DEFAULT_SUPPLIER}' AS supplier, {day} AS order_date, code AS supplier_item_code, item_name, uom,
         trunc(qty)::DECIMAL(18,4) AS quantity_required, trunc(qty)::DECIMAL(18,4) AS quantity_supplier,
         NULL::DECIMAL(18,4) AS weight,
         coalesce(CASE WHEN contains(uom, 'CT') AND carton_price IS NOT NULL THEN carton_price ELSE each_price END,
                  0)::DECIMAL(18,4) AS unit_price,
         ((CASE WHEN contains(uom, 'CT') AND carton_price IS NOT NULL THEN carton_price ELSE each_price END)
           * qty)::DECIMAL(37,8) AS amount_required,
         ((CASE WHEN contains(uom, 'CT') AND carton_price IS NOT NULL THEN carton_price ELSE each_price END)
           * qty)::DECIMAL(37,8) AS amount_supplier,
         {_sql_date('delivery_date')} AS delivery_date_required,
         {_sql_date('delivery_date')} AS delivery_date_supplier,
         NULL::VARCHAR AS specific_request, {day} AS purchase_order_date, NULL::VARCHAR AS remark,
         coalesce({_sql_int("string_split(outlet_text, '-')[1]")}, 0) AS bill_to,
         (CASE WHEN {frozen} THEN 1019 ELSE 1016 END)::INTEGER AS order_type{extra}
  FROM priced WHERE qty IS NOT NULL
)
SELECT * FROM lines x WHERE TRUE{ledger}"""


GRID_PO_LINES_SQL = grid_lines_sql()

DROP_EMPTY_FORM_COLUMNS_SQL = """
WITH latest_grid AS (
  SELECT * FROM grid_forms QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY landed_at DESC) = 1
),
cells AS (SELECT sheet, unnest(cells) AS c FROM latest_grid)
SELECT sheet, c.header AS header, count(c.value) AS n_filled, count(c.value) = 0 AS empty
FROM cells GROUP BY sheet, c.header"""
