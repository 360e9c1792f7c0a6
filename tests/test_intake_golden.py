"""Golden rows for the intake, ledger, search and outcome rules.

All submissions, logs and batches below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith import profiles as P
from ordersmith.operators.dedupe import latest_per_key
from ordersmith.plans import intake, ledger
from ordersmith.schemas import GRID_FORMS_SCHEMA, PO_FORMS_SCHEMA

LANDED = dt.datetime(2025, 3, 4, 23, 0)
SUBMITTED = dt.datetime(2025, 3, 4, 10, 0)
RUN = dt.date(2025, 3, 6)


def packed_row(sid, delivery, outlet, products, sheet="Cafe Form", landed=LANDED, remark=None):
    return (sid, "forms/x.xlsx", sheet, 1, 2, landed, SUBMITTED, delivery, outlet, products, remark)


PACKED = [
    packed_row("101", "05-03-2025", "1001-2001-Harbour Cafe - L2",
               "Fries 2kg - FR 0012 (Amount: 12.50 SGD, Quantity: 2, : CTN)\n"
               "Rice 5kg - DR0450 (Amount: 8.00 SGD, Quantity: 3, : BAG)\nTotal: 49.00 SGD"),
    packed_row("102", "5-3-2025", "1002-2002-Depot", "Stir-fry Mix - ZF0100 (Amount: 4.00 SGD, Quantity: 1, : PKT)"),
    packed_row("103", "31-02-2025", "1002-2002-Depot", "Peas - RMVA01 (Amount: 3.00 SGD, Quantity: 1.5, UOM: KG)"),
    packed_row("104", "06-03-2025", "1002-2002-Depot", "Oil (2L) - DR0007 (Amount: 6.00 SGD, Quantity: 1, : BTL)"),
    packed_row("105", "06-03-2025", "1002-2002-Depot", "Beef - FR0900 (Amount: 1,234.50 SGD, Quantity: 1, : CTN)"),
    packed_row("106", "06-03-2025", "Walk-in", "Salt - DR0001 (Amount: 1.00 SGD, Quantity: 1, : PKT)"),
    packed_row("107", "06-03-2025", "1002-2002-Depot", "Salt - DR0001 (Amount: 1.00 SGD, Quantity: 2pcs, : PKT)"),
    # an earlier landing of 102 that the latest landing replaces
    packed_row("102", "5-3-2025", "1002-2002-Depot", "Stale - FR0001 (Amount: 9.00 SGD, Quantity: 9, : CTN)",
               landed=LANDED - dt.timedelta(days=1)),
]


@pytest.fixture(scope="module")
def forms(spark):
    return spark.createDataFrame(PACKED, PO_FORMS_SCHEMA)


def lines_of(spark, forms, profile=P.STANDARD, ledger_pos=None):
    led = None if ledger_pos is None else spark.createDataFrame([(p,) for p in ledger_pos], "po_no string")
    out = intake.packed_line_detail(forms, led, profile, run_date=RUN, supplier="S")
    return {(r.po_no, r.line_no): r for r in out.collect()}


def test_packed_lines_standard(spark, forms):
    got = lines_of(spark, forms)
    assert set(got) == {("101-F", 1), ("101-D", 2), ("102-D", 1), ("103-F", 1), ("104-D", 2)}
    fries = got[("101-F", 1)]
    assert (fries.item_name, fries.supplier_item_code, fries.uom) == ("Fries 2kg ", "FR0012", "CTN")
    assert fries.quantity_required == Decimal("2.0000") and fries.unit_price == Decimal("12.5000")
    assert fries.amount_required == Decimal("25.00000000") and fries.type == 1019
    assert (fries.bill_to, fries.business_outlet) == (1001, 2001)
    assert fries.delivery_date_required == dt.date(2025, 3, 5) and fries.order_date == RUN
    assert got[("101-D", 2)].amount_required == Decimal("24.00000000")
    stir = got[("102-D", 1)]
    assert (stir.item_name, stir.supplier_item_code) == ("Stir", "fryMix-ZF0100")
    peas = got[("103-F", 1)]
    assert peas.uom == "UOMKG" and peas.amount_required == Decimal("4.50000000")
    assert peas.delivery_date_required is None
    oil = got[("104-D", 2)]
    assert oil.item_name == "" and oil.supplier_item_code == "DR0007"
    assert fries.buyer_code == "" and fries.weight is None


def test_packed_rejects(spark, forms):
    parsed = intake.parse_packed(intake.with_profile(latest_per_key(forms), P.STANDARD))
    got = {r.submission_id: r.reason for r in intake.packed_rejects(parsed).collect()}
    assert got == {"105": "bad_price", "106": "bad_outlet", "107": "bad_quantity"}


def test_narrow_and_fixed_price(spark, forms):
    narrow = lines_of(spark, forms, P.NARROW)
    assert ("103-D", 1) in narrow and ("103-F", 1) not in narrow
    fixed = lines_of(spark, forms, P.FIXED_PRICE_FEED.for_sheets(["Cafe Form"]))
    assert fixed[("101-F", 1)].amount_required == Decimal("309.60000000")
    # a bad form price no longer rejects under a fixed price
    assert ("105-F", 1) in fixed
    assert lines_of(spark, forms, P.FIXED_PRICE_FEED.for_sheets(["No Such Sheet"])) == {}


def test_legacy_tests_the_name(spark, forms):
    got = lines_of(spark, forms, P.LEGACY.for_sheets(["Cafe Form"]))
    assert ("101-D", 1) in got and got[("101-D", 1)].supplier_item_code == "FR 0012"


def test_ledger_excludes_loaded_pos(spark, forms):
    got = lines_of(spark, forms, ledger_pos=["101-F", "102-D", "unrelated"])
    assert {k[0] for k in got} == {"101-D", "103-F", "104-D"}


LOGS = [
    ("h/output_ws/a.txt", dt.datetime(2025, 3, 5), b"ok OrderNo : 101-F loaded\nOrderNo :101-F\nOrderNo :"),
    ("h/output_ws/b.txt", dt.datetime(2025, 3, 5), "café OrderNo : 102-D OrderNo : 999-D".encode("latin-1")),
    ("h/output_ws/c.txt", dt.datetime(2025, 3, 5), b"OrderNo: 103-F"),
    ("h/output_ws/d.log", dt.datetime(2025, 3, 5), b"OrderNo : 104-D"),
    ("h/log/ErrorLogCS05032025.txt", dt.datetime(2025, 3, 5), b"Import failed: bad row"),
]


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(LOGS, "path string, modified_at timestamp_ntz, content binary")


def test_ledger_from_logs(logs):
    assert sorted(r.po_no for r in ledger.build_ledger(logs).collect()) == ["101-F", "102-D"]


def test_ledger_then_intake(spark, forms, logs):
    got = intake.packed_line_detail(forms, ledger.build_ledger(logs), run_date=RUN, supplier="S")
    assert sorted({r.po_no for r in got.collect()}) == ["101-D", "103-F", "104-D"]


def test_find_in_logs(spark, logs):
    needles = spark.createDataFrame([("101",), (" 103-F ",), ("OrderNo",), ("104-D",), ("  ",)], "needle string")
    got = {r.needle: (r.hits, r.n_files) for r in ledger.find_in_logs(logs, needles).collect()}
    assert got["101"] == ("h/output_ws/a.txt", 1)
    assert got[" 103-F "] == ("h/output_ws/c.txt", 1)
    assert got["OrderNo"] == ("h/output_ws/a.txt, h/output_ws/b.txt, h/output_ws/c.txt", 3)
    assert got["104-D"] == ("Not found.", 0) and got["  "] == ("Not found.", 0)


def test_import_outcomes(spark, logs):
    day = dt.date(2025, 3, 5)
    runs = spark.createDataFrame([
        ("b1", "h", day, dt.datetime(2025, 3, 5, 7), "packed", 5, True, ["1-F"]),
        ("b2", "h", day, dt.datetime(2025, 3, 5, 7), "packed", 0, False, []),
        ("b3", "h", day, dt.datetime(2025, 3, 5, 7), "packed", 5, False, ["3-F"]),
        ("b4", "h", dt.date(2025, 3, 6), dt.datetime(2025, 3, 6, 7), "grid", 5, None, ["4-D"]),
    ], "batch_id string, host string, run_date date, staged_at timestamp_ntz, feed string, row_count bigint, "
       "consumed boolean, po_nos array<string>")
    got = {r.batch_id: (r.outcome, r.error_text) for r in ledger.classify_batches(runs, logs).collect()}
    assert got == {"b1": ("imported", None), "b2": ("no_data", None),
                   "b3": ("failed", "Import failed: bad row"), "b4": ("pending", None)}


GRID_HEADERS = [
    ("Dry >> ($12.50/BTL) DR 001 - Soy Sauce >> EA", "2"),
    ("Dry >> ($12.50/BTL) DR 001 - Soy Sauce >> CTN", "1"),
    ("Cold >> ($2.50/$28.00/PKT) ZF002 - Corn >> EA", "2.5"),
    ("Cold >> ($2.50/$28.00/PKT) ZF002 - Corn >> CTN", "1"),
    ("Cold >> ($2.50/PKT $28.00/CT) ZF003 - Peas >> EA", "1"),
    ("Dry >> (ask/TIN) DR009 - Tea >> EA", "1"),
    ("Dry >> ($1.00/EA) DR010 - Salt >> EA", None),
    ("Dry >> ($1.00/EA) DR011 - Pepper >> EA", "0"),
    ("Dry >> ($1.00/EA) DR012 - Sugar >> EA", "2 ctn"),
]


def grid_row(sid, outlets, cells, landed=LANDED):
    all_cells = [("Outlet 地址 (North)", outlets[0]), ("Outlet 地址 (East)", outlets[1])] + cells
    return (sid, "Grid Sheet", "forms/g.xlsx", landed, "2025-03-04 10:00:00", "X1", "06-03-2025", None, all_cells)


@pytest.fixture(scope="module")
def grid(spark):
    rows = [grid_row("201", (None, "1001-2001-Harbour Cafe"), GRID_HEADERS),
            grid_row("201", (None, "1001-2001-Harbour Cafe"), GRID_HEADERS),
            grid_row("202", ("Walk-in", None), [("Dry >> ($1.00/EA) DR010 - Salt >> EA", "3")])]
    return spark.createDataFrame(rows, GRID_FORMS_SCHEMA)


def test_grid_lines(grid):
    got = {(r.po_no, r.source_header): r for r in intake.grid_line_detail(grid, None, "S").collect()}
    expect = {
        GRID_HEADERS[0][0]: ("201-D", "DR001", " Soy Sauce ", "BTL", "2", "12.5", "25"),
        GRID_HEADERS[1][0]: ("201-D", "DR001", " Soy Sauce ", "CT", "1", "12.5", "12.5"),
        GRID_HEADERS[2][0]: ("201-F", "ZF002", " Corn ", "PKT", "2", "2.5", "6.25"),
        GRID_HEADERS[3][0]: ("201-F", "ZF002", " Corn ", "CT", "1", "28", "28"),
        GRID_HEADERS[4][0]: ("201-F", "ZF003", " Peas ", "PKTCT", "1", "28", "28"),
        GRID_HEADERS[5][0]: ("201-D", "DR009", " Tea ", "TIN", "1", "0", None),
        GRID_HEADERS[7][0]: ("201-D", "DR011", " Pepper ", "EA", "0", "1", "0"),
    }
    sub201 = {h: r for (po, h), r in got.items() if po.startswith("201")}
    assert set(sub201) == set(expect)
    for header, (po, code, name, uom, qty, price, amount) in expect.items():
        r = sub201[header]
        assert (r.po_no, r.supplier_item_code, r.item_name, r.uom) == (po, code, name, uom)
        assert r.quantity_required == Decimal(qty) and r.unit_price == Decimal(price)
        assert (r.amount_required is None) if amount is None else r.amount_required == Decimal(amount)
        assert (r.bill_to, r.business_outlet) == (1001, 2001)
        assert r.order_date == dt.date(2025, 3, 4) and r.delivery_date_required == dt.date(2025, 3, 6)
    walk_in = [r for (po, _), r in got.items() if po.startswith("202")]
    assert [(r.bill_to, r.business_outlet) for r in walk_in] == [(0, 0)]


def test_grid_cell_rejects(grid):
    got = [(r.submission_id, r.value) for r in intake.grid_cell_rejects(grid).collect()]
    assert got == [("201", "2 ctn")]


def test_grid_header_catalog(grid):
    cat = {r.header: r for r in intake.grid_header_catalog(grid).collect()}
    peas = cat["Cold >> ($2.50/PKT $28.00/CT) ZF003 - Peas >> EA"]
    assert (peas.unit, peas.code, peas.each_price, peas.carton_price) == ("PKTCT", "ZF003", Decimal("2.5"),
                                                                          Decimal("28"))
    assert (peas.grp, peas.item_name, peas.variant) == ("Cold ", " Peas ", " EA")


def test_drop_empty_form_columns_keeps_blank_headers(grid):
    got = {(r.sheet, r.header): (r.n_filled, r.empty) for r in intake.empty_form_columns(grid).collect()}
    assert got[("Grid Sheet", "Outlet 地址 (North)")] == (1, False)
    assert got[("Grid Sheet", "Dry >> ($1.00/EA) DR010 - Salt >> EA")] == (1, False)
    assert got[("Grid Sheet", "Dry >> (ask/TIN) DR009 - Tea >> EA")] == (1, False)


def test_latest_landing_wins(spark, forms):
    latest = latest_per_key(forms).where(F.col("submission_id") == "102").collect()
    assert len(latest) == 1 and latest[0].landed_at == LANDED


def test_sheet_names_match_exactly(spark):
    from ordersmith.plans import form_reports

    rows = [packed_row("301", "05-03-2025", "1-2-A", "X - FR1 (Amount: 1 SGD, Quantity: 1, : CTN)", sheet="Cafe Form "),
            packed_row("302", "05-03-2025", "1-2-A", "X - FR1 (Amount: 1 SGD, Quantity: 1, : CTN)", sheet="Cafe Form")]
    forms = spark.createDataFrame(rows, PO_FORMS_SCHEMA)
    assert [r.submission_id for r in form_reports.select_form_sheets(forms, ["Cafe Form "]).collect()] == ["301"]
    assert [r.submission_id for r in form_reports.select_form_sheets(forms, ["Cafe Form"]).collect()] == ["302"]
    assert form_reports.select_form_sheets(forms, None).count() == 2
    fixed = lines_of(spark, forms, P.FIXED_PRICE_FEED.for_sheets(["Cafe Form "]))
    assert {po for po, _ in fixed} == {"301-F"}


def test_empty_legacy_sheet_list_gives_no_rows(spark, forms):
    assert lines_of(spark, forms, P.LEGACY.for_sheets([])) == {}
