"""Fixed output layouts.

Money and quantities stay decimal end to end: a line amount is the exact
product of a ``decimal(18,4)`` price and quantity, i.e. ``decimal(37,8)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
AMOUNT = T.DecimalType(37, 8)

#: Order types the importer expects for frozen (F) and dry (D) POs.
FROZEN_TYPE = 1019
DRY_TYPE = 1016

#: The importer's 21-column PO line layout, plus ``line_no`` as second key.
PO_LINE_FIELDS = [
    ("po_no", T.StringType()),
    ("line_no", T.IntegerType()),
    ("buyer_code", T.StringType()),
    ("business_outlet", T.LongType()),
    ("supplier", T.StringType()),
    ("order_date", T.DateType()),
    ("supplier_item_code", T.StringType()),
    ("item_name", T.StringType()),
    ("uom", T.StringType()),
    ("quantity_required", MONEY),
    ("quantity_supplier", MONEY),
    ("weight", MONEY),
    ("unit_price", MONEY),
    ("amount_required", AMOUNT),
    ("amount_supplier", AMOUNT),
    ("delivery_date_required", T.DateType()),
    ("delivery_date_supplier", T.DateType()),
    ("specific_request", T.StringType()),
    ("purchase_order_date", T.DateType()),
    ("remark", T.StringType()),
    ("bill_to", T.LongType()),
    ("type", T.IntegerType()),
]
PO_LINE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in PO_LINE_FIELDS])
PO_LINE_COLUMNS = [n for n, _ in PO_LINE_FIELDS]

#: Grid intake keeps the source header instead of a line number and names the
#: order type ``order_type``.
GRID_LINE_FIELDS = (
    [("po_no", T.StringType()), ("source_header", T.StringType())]
    + [f for f in PO_LINE_FIELDS[2:-1]]
    + [("order_type", T.IntegerType())]
)
GRID_LINE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in GRID_LINE_FIELDS])
GRID_LINE_COLUMNS = [n for n, _ in GRID_LINE_FIELDS]

REJECT_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

#: Packed form rows as landed; every form cell is text.
PO_FORMS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("sheet_index", T.IntegerType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("delivery_date", T.StringType()),
    T.StructField("outlet", T.StringType()),
    T.StructField("products", T.StringType()),
    T.StructField("remark", T.StringType()),
])

GRID_FORMS_SCHEMA = T.StructType([
    T.StructField("submission_id", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("submission_date", T.StringType()),
    T.StructField("access_code", T.StringType()),
    T.StructField("delivery_date", T.StringType()),
    T.StructField("remark", T.StringType()),
    T.StructField("cells", T.ArrayType(T.StructType([
        T.StructField("header", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
])
