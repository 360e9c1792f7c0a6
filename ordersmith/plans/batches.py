"""PO batches for the importer: flat-file export, dated archive, all feeds in one run,
and the early single-sheet intake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import profiles as P
from ..functions.forms import packed_fragment
from ..functions.text import part, split_literal
from ..operators.dedupe import latest_per_key
from ..operators.ordering import global_row_number
from ..schemas import AMOUNT, DRY_TYPE, FROZEN_TYPE, MONEY, PO_LINE_COLUMNS, PO_LINE_SCHEMA
from ..session import work_path, written
from ..sources.sinks import archive_batch, archive_range, read_batch, read_range, write_flat_file, write_outcomes
from ..sources.tables import read_table
from .intake import (DEFAULT_RUN_DATE, DEFAULT_SUPPLIER, GRID_CELL_REJECTS_SQL, PACKED_PO_REJECTS_SQL, _ledger, first_sheet,
                     grid_cell_rejects, grid_cells, grid_lines, grid_lines_sql, loaded_by_submission, packed_line_detail,
                     packed_lines, packed_lines_sql, packed_po_rejects, packed_submissions, parse_packed, profile_table,
                     to_layout, with_profile)
from .ledger import first_loaded

EXPORT_COLUMNS = ["po_no", "line_no", "seq", "delivery_date_required", "order_date", "purchase_order_date",
                  "delivery_date_supplier", "quantity_required", "unit_price", "amount_required", "business_outlet",
                  "bill_to"]
#: The importer's 21 columns, in its order.
FILE_COLUMNS = [c for c in PO_LINE_COLUMNS if c != "line_no"]

# ---------------------------------------------------------------------------
# Rendering


def render_number(c) -> F.Column:
    """Plain decimal text: no exponent, no thousands separator, trailing zeros removed; null -> ''."""
    number = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.call_function("format_number", number, F.lit("#0.##################")), F.lit(""))


def render_date(c, fmt: str = "dd/MM/yyyy") -> F.Column:
    """Date as text in the importer's format; null becomes an empty string."""
    return F.coalesce(F.date_format(c, fmt), F.lit(""))


def export_rows(lines: DataFrame) -> DataFrame:
    """PO lines (with ``sheet_index``) -> the importer's text columns, ``line_no`` and a global sequence number.

    Rows come in the order of that number, so one file of them needs no further sort.
    """
    seq = global_row_number(lines, ["sheet_index", "po_no", "line_no"])
    render = {"string": lambda c: F.coalesce(c, F.lit("")), "date": render_date}
    types = dict(seq.dtypes)
    return seq.select("line_no", "seq", *[render.get(types[c], render_number)(c).alias(c) for c in FILE_COLUMNS])


# ---------------------------------------------------------------------------
# Multi-feed


#: The batch over all feeds: ``line_ref`` is the line number of a packed line, the header of a grid cell.
MULTI_FEED_COLUMNS = [*[c for c in PO_LINE_COLUMNS if c != "line_no"], "feed", "line_ref"]
FEED_REJECT_COLUMNS = ["feed", "submission_id", "sheet", "source_header", "value", "reason"]


def multi_feed_rows(packed_forms: DataFrame, grid_forms: DataFrame, ledger: DataFrame | None,
                    profiles_by_sheet: DataFrame, run_date, supplier: str) -> DataFrame:
    """Every packed sheet under its own profile plus the grid feed: lines and rejects, told apart by ``outcome``."""
    loaded = loaded_by_submission(ledger)
    parsed = parse_packed(with_profile(latest_per_key(packed_forms), profiles_by_sheet=profiles_by_sheet))
    packed = packed_lines(parsed, loaded, run_date, supplier, with_rejects=True).withColumns({
        "feed": F.col("profile"), "line_ref": F.col("line_no").cast("string"),
        "source_header": F.lit(None).cast("string"), "value": F.lit(None).cast("string")})
    grid = grid_lines(grid_cells(latest_per_key(grid_forms)), loaded, supplier, with_rejects=True).withColumns({
        "feed": F.lit("grid"), "line_ref": F.col("source_header"), "type": F.col("order_type")})
    columns = [*dict.fromkeys([*MULTI_FEED_COLUMNS, *FEED_REJECT_COLUMNS]), "outcome"]
    return packed.select(*columns).unionByName(grid.select(*columns))


def feed_rejects(packed_forms: DataFrame, grid_forms: DataFrame, profiles_by_sheet: DataFrame) -> DataFrame:
    """What the multi-feed batch leaves out as unreadable: whole packed submissions and single grid cells."""
    parsed = parse_packed(with_profile(latest_per_key(packed_forms), profiles_by_sheet=profiles_by_sheet))
    packed = packed_submissions(parsed).where(F.col("reason").isNotNull()).select(
        F.col("__profile").alias("feed"), "submission_id", "sheet", F.lit(None).cast("string").alias("source_header"),
        F.lit(None).cast("string").alias("value"), "reason")
    return packed.unionByName(grid_cell_rejects(grid_forms).select(
        F.lit("grid").alias("feed"), "submission_id", "sheet", F.col("header").alias("source_header"), "value", "reason"))


# ---------------------------------------------------------------------------
# Past batches


def past_batches(forms: DataFrame, logs: DataFrame, first: dt.date, last: dt.date,
                 supplier: str) -> tuple[DataFrame, DataFrame]:
    """``(lines, rejects)`` of the daily packed intake for the run dates from ``first`` to ``last``.

    A landing is current on the days after it up to the day the submission lands
    again, and a PO is due until the day its first success log appears.  So each
    landing is parsed once, and a row belongs to every run date from its ``__from`` to its ``__until``.
    """
    following = F.lead("landed_at").over(Window.partitionBy("submission_id").orderBy("landed_at"))
    current = forms.dropDuplicates(["submission_id", "landed_at"]).withColumn("__until", F.least(
        F.lit(last), F.to_date(following))).withColumn("__from", F.greatest(
            F.lit(first), F.date_add(F.to_date("landed_at"), 1))).where("__from <= __until")
    parsed = parse_packed(with_profile(current), ["submission_id", "landed_at"])

    lines = packed_lines(parsed, None, None, supplier, ["__from", "__until"]).join(first_loaded(logs), "po_no", "left")
    lines = lines.withColumn("__until", F.least("__until", F.to_date("loaded_at"))).where("__from <= __until")
    rejects = packed_submissions(parsed).where(F.col("reason").isNotNull())
    return (lines.select(*PO_LINE_COLUMNS, "__from", "__until"),
            rejects.select("submission_id", "sheet", "landed_at", "reason", "__from", "__until"))


# ---------------------------------------------------------------------------
# Prototype feed

#: Delivery date formats the early intake accepted, day first.
PROTOTYPE_DATE_FORMATS = ("d-M-yyyy", "yyyy-MM-dd", "d-M-yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "d/M/yyyy")


def prototype_lines(forms: DataFrame, sheet: str, run_date, supplier: str) -> DataFrame:
    """The early single-sheet intake: five-part outlet with the ids swapped (kept as text), raw codes,
    name-based frozen test on three prefixes, every fragment kept, no ledger.

    Rows whose price or quantity is not a number are left out, as the
    standard intake's rejects are.
    """
    latest = latest_per_key(forms).where(F.col("sheet") == sheet)
    outlet = split_literal("outlet", "-")
    rows = latest.select("*", F.posexplode(split_literal("products", ")")).alias("__pos", "__frag")) \
        .withColumn("it", packed_fragment(F.col("__frag"), F.col("__pos")))
    bad = F.col("it.has_quantity") & (F.col("it.price").isNull() | F.col("it.quantity").isNull())
    rows = rows.where(~bad)
    frozen = F.coalesce(F.exists(F.array(*[F.lit(p) for p in P.LEGACY_PREFIXES]),
                                 lambda p: F.col("it.item_name").startswith(p)), F.lit(False))
    delivery = F.to_date(F.coalesce(*[F.try_to_timestamp("delivery_date", F.lit(f))
                                      for f in PROTOTYPE_DATE_FORMATS]))
    amount = (F.col("it.price") * F.col("it.quantity")).cast(AMOUNT)
    day = F.lit(run_date).cast("date")
    return rows.select(
        F.concat("submission_id", F.when(frozen, F.lit("-F")).otherwise(F.lit("-D"))).alias("po_no"),
        delivery.alias("delivery_date_required"),
        part(outlet, 0).alias("business_outlet"), part(outlet, 1).alias("bill_to"),
        F.col("it.item_name").alias("item_name"), F.col("it.code_raw").alias("supplier_item_code"),
        F.col("it.price").alias("unit_price"), F.col("it.quantity").alias("quantity_required"),
        F.col("it.uom").alias("uom"), amount.alias("amount_required"), F.lit("").alias("buyer_code"),
        F.lit(supplier).alias("supplier"), day.alias("order_date"),
        F.lit(None).cast(MONEY).alias("quantity_supplier"), F.lit(None).cast(MONEY).alias("weight"),
        amount.alias("amount_supplier"), F.lit(None).cast("date").alias("delivery_date_supplier"),
        F.col("remark").alias("specific_request"), day.alias("purchase_order_date"), "remark",
        F.when(frozen, F.lit(FROZEN_TYPE)).otherwise(F.lit(DRY_TYPE)).cast("int").alias("type"),
        F.col("it.line_no").alias("line_no"))


# ---------------------------------------------------------------------------
# Jobs


def export_po_batch(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                    supplier: str = DEFAULT_SUPPLIER, out_dir: str | None = None,
                    ledger_path: str | None = None) -> DataFrame:
    """Render new packed PO lines as the importer's flat file (one CSV of all its columns, none when empty).

    Returns the keys, dates, quantities and amounts as written, with each line's place in the file.
    """
    out_dir = out_dir or work_path(spark, "export")
    ledger = _ledger(spark, data_dir, ledger_path)
    parsed = parse_packed(with_profile(latest_per_key(read_table(spark, data_dir, "po_forms")), P.STANDARD))
    lines = write_outcomes(packed_lines(parsed, loaded_by_submission(ledger), run_date, supplier, with_rejects=True),
                           f"{out_dir}/parsed")
    rows = export_rows(lines)
    write_flat_file(rows.select(*FILE_COLUMNS), f"{out_dir}/po_batch")
    return rows.select(*EXPORT_COLUMNS)


def archive_po_batch(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                     supplier: str = DEFAULT_SUPPLIER, archive_path: str | None = None,
                     ledger_path: str | None = None) -> DataFrame:
    """Store today's packed PO lines under their run date and read that date back.

    Rejected submissions go to the same date of ``<archive_path>-rejects``.
    """
    archive_path = archive_path or work_path(spark, "archive")
    ledger = _ledger(spark, data_dir, ledger_path)
    lines = to_layout(packed_line_detail(read_table(spark, data_dir, "po_forms"), ledger, run_date=run_date,
                                         supplier=supplier))
    archive_batch(packed_po_rejects(spark, data_dir), f"{archive_path}-rejects", run_date)
    archive_batch(lines, archive_path, run_date)
    return read_batch(spark, archive_path, run_date)


def backfill_po_archive(spark: SparkSession, data_dir: str, first: dt.date = dt.date(2025, 6, 1),
                        last: dt.date = dt.date(2025, 6, 30), supplier: str = DEFAULT_SUPPLIER,
                        archive_path: str | None = None) -> DataFrame:
    """Rebuild the archive for past run dates, each as that morning's run would have made it.

    Rejected submissions go to ``<archive_path>-rejects``.  Returns the archived POs with their line counts and amounts.
    """
    archive_path = archive_path or work_path(spark, "archive")
    tables = past_batches(read_table(spark, data_dir, "po_forms"), read_table(spark, data_dir, "import_logs"),
                          first, last, supplier)
    for rows, path in zip(tables, (archive_path, f"{archive_path}-rejects"), strict=True):
        archive_range(written(rows, "past_rows"), path, first, last, ["order_date", "purchase_order_date"])
    return read_range(spark, archive_path, PO_LINE_SCHEMA, first, last).groupBy("run_date", "po_no").agg(
        F.count("*").alias("n_lines"), F.sum("amount_required").cast("double").alias("amount"))


def multi_feed_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                        supplier: str = DEFAULT_SUPPLIER, sheet_profiles: dict[str, str] | None = None,
                        out_dir: str | None = None,
                        ledger_path: str | None = None) -> DataFrame:
    """One batch over every feed: packed sheets under their profiles plus the grid feed.

    ``sheet_profiles`` maps sheet names to profile names; other sheets are standard.  What the batch leaves out as
    unreadable is quarantined under ``out_dir``; :func:`multi_feed_rejects` gives the same rows.
    """
    rows = multi_feed_rows(read_table(spark, data_dir, "po_forms"), read_table(spark, data_dir, "grid_forms"),
                           _ledger(spark, data_dir, ledger_path), profile_table(spark, sheet_profiles or {}),
                           run_date, supplier)
    return write_outcomes(rows, out_dir or work_path(spark, "multi_feed")).select(*MULTI_FEED_COLUMNS)


def multi_feed_rejects(spark: SparkSession, data_dir: str, sheet_profiles: dict[str, str] | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """What the batch over every feed leaves out as unreadable, written under ``out_dir``."""
    out_dir = out_dir or work_path(spark, "multi_feed_rejects")
    feed_rejects(read_table(spark, data_dir, "po_forms"), read_table(spark, data_dir, "grid_forms"),
                 profile_table(spark, sheet_profiles or {})).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def prototype_po_lines(spark: SparkSession, data_dir: str, run_date=DEFAULT_RUN_DATE,
                       supplier: str = DEFAULT_SUPPLIER, sheet: str | None = None) -> DataFrame:
    """The early intake on one sheet (default: :func:`first_sheet`)."""
    sheet = first_sheet(spark, data_dir) if sheet is None else sheet
    return prototype_lines(read_table(spark, data_dir, "po_forms"), sheet, run_date, supplier)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, for the tests.


def _sql_num(c: str) -> str:
    t = f"{c}::VARCHAR"
    return (f"coalesce(CASE WHEN contains({t}, '.') THEN regexp_replace(regexp_replace({t}, '0+$', ''), '\\.$', '') "
            f"ELSE {t} END, '')")


def _sql_day(c: str) -> str:
    return f"coalesce(strftime({c}, '%d/%m/%Y'), '')"


EXPORT_PO_BATCH_SQL = "WITH pl AS (" + packed_lines_sql(context=True) + ")\n" + f"""
SELECT po_no, line_no, row_number() OVER (ORDER BY sheet_index, po_no, line_no) AS seq,
       {_sql_day('delivery_date_required')} AS delivery_date_required, {_sql_day('order_date')} AS order_date,
       {_sql_day('purchase_order_date')} AS purchase_order_date,
       {_sql_day('delivery_date_supplier')} AS delivery_date_supplier,
       {_sql_num('quantity_required')} AS quantity_required, {_sql_num('unit_price')} AS unit_price,
       {_sql_num('amount_required')} AS amount_required, {_sql_num('business_outlet')} AS business_outlet,
       {_sql_num('bill_to')} AS bill_to
FROM pl"""

ARCHIVE_PO_BATCH_SQL = ("WITH pl AS (" + packed_lines_sql() + ")\n"
                        + f"SELECT *, DATE '{DEFAULT_RUN_DATE}' AS run_date FROM pl")


def multi_feed_sql(sheet_profiles: dict[str, str]) -> str:
    """The batch over every feed for a map from sheet to profile name."""
    named = ", ".join("'" + sheet.replace("'", "''") + "'" for sheet in sheet_profiles)
    cols = ", ".join(c for c in PO_LINE_COLUMNS if c != "line_no")
    others = packed_lines_sql(sheet_filter=f"j.sheet NOT IN ({named})" if named else "TRUE")
    parts = [f"SELECT {cols}, 'standard' AS feed, line_no::VARCHAR AS line_ref FROM ({others})"]
    for sheet, name in sheet_profiles.items():
        p = P.PROFILES[name]
        quoted = sheet.replace("'", "''")
        sql = packed_lines_sql(prefixes=p.prefixes, test_on=p.test_on, code_mode=p.code_mode,
                               fixed_price=p.fixed_price, sheet_filter=f"j.sheet = '{quoted}'")
        parts.append(f"SELECT {cols}, '{name}' AS feed, line_no::VARCHAR AS line_ref FROM ({sql})")
    grid_cols = ", ".join(c for c in PO_LINE_COLUMNS if c not in ("line_no", "type"))
    parts.append(f"SELECT {grid_cols}, order_type AS type, 'grid' AS feed, source_header AS line_ref FROM ("
                 + grid_lines_sql() + ")")
    return "\nUNION ALL\n".join(parts)


MULTI_FEED_PO_LINES_SQL = multi_feed_sql({})

MULTI_FEED_REJECTS_SQL = f"""
SELECT 'standard' AS feed, submission_id, sheet, NULL AS source_header, NULL AS value, reason FROM ({PACKED_PO_REJECTS_SQL})
UNION ALL
SELECT 'grid' AS feed, submission_id, sheet, header AS source_header, value, reason FROM ({GRID_CELL_REJECTS_SQL})"""
