"""Reshaping form rows read from workbooks.

A workbook row arrives as an array of (header, value) cells.  Header text is
data (it holds ``.``, ``$``, ``/`` and Chinese text), so cells stay a list
until a header map picks the wanted ones and names them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell(header: str) -> F.Column:
    """Value of the first cell whose header equals ``header`` (null when absent)."""
    hit = F.filter("cells", lambda c: c["header"] == F.lit(header))
    return F.get(hit, 0)["value"]


def rename_headers(rows: DataFrame, mapping: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Workbook rows -> one column per mapped header (canonical name), plus ``keep`` columns.

    Cells whose header is not in ``mapping`` are dropped; a mapped header
    missing from a sheet gives nulls.
    """
    keep = keep or []
    return rows.select(*keep, *[cell(h).alias(name) for h, name in mapping.items()])


def other_cells(rows: DataFrame, exclude: list[str]) -> F.Column:
    """The cells whose header is not in ``exclude`` (the product columns of a grid form)."""
    skip = F.array(*[F.lit(h) for h in exclude])
    return F.filter("cells", lambda c: ~F.array_contains(skip, c["header"]))
