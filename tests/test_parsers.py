"""Render-then-parse is the identity for packed items and grid headers.

Items are generated at random (made up for the test) from alphabets that
avoid the separators the formats use."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ordersmith import profiles as P
from ordersmith.functions.forms import parse_grid_header
from ordersmith.plans import intake
from ordersmith.schemas import PO_FORMS_SCHEMA

NAME_CHARS = "abcxyzABCXYZ0123456789 .éü茶餐厅&/"
CODE_CHARS = "ABCDEFGHJKLMNPRSTUVWXYZ0123456789"


def word(rng, chars, lo, hi):
    return "".join(rng.choice(chars) for _ in range(rng.randint(lo, hi))).strip() or "x"


def money(rng, hi):
    return Decimal(rng.randint(0, hi * 100)) / 100


def items(rng, n):
    out = []
    for _ in range(n):
        name = word(rng, NAME_CHARS, 1, 18)
        code = word(rng, CODE_CHARS, 2, 4) + (" " if rng.random() < 0.3 else "") + word(rng, CODE_CHARS, 2, 5)
        out.append((name, code, money(rng, 2000), money(rng, 500), word(rng, "ABCDEFGKLMNOPT", 1, 4)))
    return out


def test_packed_items_round_trip(spark):
    rng = random.Random(11)
    rows, expected = [], {}
    for s in range(40):
        its = items(rng, rng.randint(1, 8))
        text = "\n".join(f"{n} - {c} (Amount: {p} SGD, Quantity: {q}, : {u})" for n, c, p, q, u in its)
        sid = f"9{s:05d}"
        rows.append((sid, "f.xlsx", "S", 1, 2, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "1-1-2025",
                     "1-2-X", text + "\nTotal: 1.00 SGD", None))
        for i, (n, c, p, q, u) in enumerate(its, start=1):
            expected[(sid, i)] = (n + " ", c.replace(" ", ""), p, q, u)
    forms = spark.createDataFrame(rows, PO_FORMS_SCHEMA)
    lines = intake.packed_line_detail(forms, profile=P.STANDARD)
    got = {(r.submission_id, r.line_no): (r.item_name, r.supplier_item_code, r.unit_price, r.quantity_required, r.uom)
           for r in lines.collect()}
    assert got == expected


def test_grid_headers_round_trip(spark):
    rng = random.Random(5)
    rows, expected = [], {}
    for n, c, each, carton, unit in items(rng, 300):
        grp = word(rng, "ColdryFz ", 3, 8)
        variant = rng.choice(["EA", "CTN"])
        with_carton = rng.random() < 0.5
        head = f"(${each}/${carton}/{unit})" if with_carton else f"(${each}/{unit})"
        header = f"{grp} >> {head} {c} - {n} >> {variant}"
        rows.append((header,))
        expected[header] = (f" {n} ", c.replace(" ", ""), unit, each, carton if with_carton else None, f" {variant}")
    df = spark.createDataFrame(rows, "header string").select("header", parse_grid_header("header").alias("h"))
    got = {r.header: (r.h.item_name, r.h.code, r.h.unit, r.h.each_price, r.h.carton_price, r.h.variant)
           for r in df.collect()}
    assert got == expected
    assert df.where(F.col("h.grp").isNull()).count() == 0
