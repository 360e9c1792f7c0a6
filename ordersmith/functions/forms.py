"""Parsers for order-form cells.

Packed product cells look like
``<name> - <code> (Amount: <price> SGD, Quantity: <qty>, : <unit>)``, one
item per ``)``-terminated fragment.  Grid product headers look like
``<group> >> ($<each>/$<carton>/<unit>) <code> - <name> >> <variant>``.
Both are parsed with array and string expressions only, so a whole product
list is handled inside one row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY
from .text import (col_of, part, remove_all, split_first, split_literal, strip,
                   to_decimal, to_long)


def packed_fragment(fragment: Column, position: Column) -> Column:
    """One product fragment -> struct of its raw and typed attributes.

    ``position`` is the 0-based index of the fragment in the cell; ``line_no``
    is 1-based.  ``has_quantity`` is false for fragments without a quantity
    attribute, such as a ``Total:`` footer; those never become lines.
    """
    frag = strip(fragment)
    name, rest = split_first(frag, "-")
    code_raw, attrs = split_first(rest, "(")
    attr_parts = split_literal(attrs, ", ")
    price_txt = part(attr_parts, 0)
    qty_txt = part(attr_parts, 1)
    uom_txt = part(attr_parts, 2)
    return F.struct(
        (position + 1).cast("int").alias("line_no"),
        name.alias("item_name"),
        code_raw.alias("code_raw"),
        qty_txt.isNotNull().alias("has_quantity"),
        to_decimal(remove_all(price_txt, "Amount: ", " SGD")).alias("price"),
        to_decimal(remove_all(qty_txt, "Quantity:")).alias("quantity"),
        remove_all(uom_txt, ": ").alias("uom"),
    )


def parse_outlet(outlet) -> tuple[Column, Column]:
    """``bill_to-ship_to-label`` -> (bill_to, ship_to); null when either id is not an integer."""
    parts = split_literal(outlet, "-", 3)
    return to_long(part(parts, 0)), to_long(part(parts, 1))


def parse_outlet_lenient(outlet) -> tuple[Column, Column]:
    """As :func:`parse_outlet`, but a missing or non-numeric id is 0."""
    bill_to, ship_to = parse_outlet(outlet)
    return F.coalesce(bill_to, F.lit(0).cast("bigint")), F.coalesce(ship_to, F.lit(0).cast("bigint"))


def merge_outlet_cells(cells) -> Column:
    """Space-join the non-null values of cells whose header contains ``Outlet``."""
    outlet_cells = F.filter(col_of(cells), lambda c: c["header"].contains("Outlet"))
    return F.concat_ws(" ", F.transform(outlet_cells, lambda c: c["value"]))


def _nz(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def parse_grid_header(header) -> Column:
    """Grid product header -> struct(grp, item_name, code, unit, each_price, carton_price, variant).

    The rules, in order: split on ``>>`` into group, label and variant; split the
    label at its first ``-`` into head and item name; split the head on ``/``
    into at most three parts a, b, c.  The each price is ``a`` after its first
    ``(`` without ``$``; the carton price is ``b`` after its first ``$``.  ``b``
    is cut before its first ``$``; ``b`` and ``c`` are split at their first
    ``)``; the unit is the two left pieces, the code the two right pieces with
    spaces removed.
    """
    h = col_of(header)
    sections = split_literal(h, ">>", 3)
    grp, label, variant = part(sections, 0), part(sections, 1), part(sections, 2)
    head, item_name = split_first(label, "-")
    slashes = split_literal(head, "/", 3)
    a, b, c = part(slashes, 0), part(slashes, 1), part(slashes, 2)
    _, each_txt = split_first(a, "(")
    _, carton_txt = split_first(b, "$")
    b_cut, _ = split_first(b, "$")
    b_left, b_right = split_first(b_cut, ")")
    c_left, c_right = split_first(c, ")")
    unit = F.concat(_nz(strip(b_left)), _nz(strip(c_left)))
    code = F.replace(F.concat(_nz(strip(b_right)), _nz(strip(c_right))), F.lit(" "), F.lit(""))
    return F.struct(
        grp.alias("grp"),
        item_name.alias("item_name"),
        code.alias("code"),
        unit.alias("unit"),
        strip(remove_all(each_txt, "$")).try_cast(MONEY).alias("each_price"),
        strip(carton_txt).try_cast(MONEY).alias("carton_price"),
        variant.alias("variant"),
    )


def resolve_uom(variant, unit) -> Column:
    """The header's unit when the variant contains ``EA``, else carton (``CT``)."""
    return F.when(F.coalesce(col_of(variant).contains("EA"), F.lit(False)), col_of(unit)).otherwise(F.lit("CT"))


def resolve_price(uom, each_price, carton_price) -> Column:
    """Carton price when the unit contains ``CT`` and a carton price exists, else each price."""
    return F.coalesce(F.when(col_of(uom).contains("CT"), col_of(carton_price)), col_of(each_price))
