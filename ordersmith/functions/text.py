"""Generic text, number and date helpers (``Column -> Column``).

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen.  Parsing never raises: a value that does not parse becomes null and
the caller decides whether that rejects the row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MONEY

#: Whitespace as Python's ``str.split()``/``str.strip()`` know it: ASCII
#: controls 09-0D and 1C-1F, space, and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]


def col_of(c) -> Column:
    """A column name or column as a column."""
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    return "\\Q" + literal + "\\E"


def strip(c) -> Column:
    """Remove surrounding whitespace, newlines included (``trim`` only drops spaces)."""
    return F.regexp_replace(col_of(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def split_literal(c, sep: str, limit: int = -1) -> Column:
    """Split on a literal separator; with ``limit`` the last part keeps the rest."""
    return F.split(col_of(c), quote_regex(sep), limit)


def part(arr: Column, i: int) -> Column:
    """0-based element of an array, null when missing (never raises)."""
    return F.get(arr, i)


def split_first(c, sep: str) -> tuple[Column, Column]:
    """(text before the first ``sep``, text after it or null when absent)."""
    parts = split_literal(c, sep, 2)
    return part(parts, 0), part(parts, 1)


def remove_all(c, *needles: str) -> Column:
    """Remove every occurrence of each literal ``needle``."""
    out = col_of(c)
    for n in needles:
        out = F.replace(out, F.lit(n), F.lit(""))
    return out


def to_decimal(c, dtype: str = "decimal(18,4)") -> Column:
    """Text to decimal; null unless the whole (trimmed) text is a number."""
    return col_of(c).try_cast(dtype)


def to_long(c) -> Column:
    """Text to an integer: surrounding whitespace removed, then an exact cast."""
    return strip(c).try_cast("bigint")


def is_number(c) -> Column:
    """True when the text, stripped, is a decimal number."""
    return strip(c).try_cast(MONEY).isNotNull()


def parse_date(c, fmt: str = "d-M-yyyy") -> Column:
    """Parse a date with one pattern; invalid or impossible dates give null."""
    return F.to_date(F.try_to_timestamp(col_of(c), F.lit(fmt)))


def parse_day(c, formats: Iterable[str]) -> Column:
    """The day of a timestamp text given in any of ``formats`` (first match wins)."""
    return F.to_date(F.coalesce(*[F.try_to_timestamp(col_of(c), F.lit(f)) for f in formats]))


def starts_with_any(c, prefixes: Iterable[str]) -> Column:
    """Case-sensitive test against a fixed prefix list."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col_of(c).startswith(p)
    return F.coalesce(cond, F.lit(False))


def starts_with_any_of(c, prefixes_col) -> Column:
    """Case-sensitive test against a per-row prefix array."""
    target = col_of(c)
    return F.coalesce(F.exists(col_of(prefixes_col), lambda p: target.startswith(p)), F.lit(False))


def trim_to_null(c) -> Column:
    """Trim spaces; an empty result is null (as the ERP's SQL dialect treats it)."""
    t = F.trim(col_of(c))
    return F.when(t != "", t)


def clean_item_code(c, mode: str = "no_spaces") -> Column:
    """Item code cleaning: every space removed, or stripped and cut to 20 characters."""
    if mode == "no_spaces":
        return F.replace(col_of(c), F.lit(" "), F.lit(""))
    if mode == "strip20":
        return F.substring(strip(c), 1, 20)
    raise ValueError(f"unknown code mode {mode!r}")


def normalise_label(c) -> Column:
    """Trimmed, lower-cased, inner whitespace runs collapsed to one space."""
    return F.lower(F.regexp_replace(strip(c), f"{WHITESPACE_CLASS}+", " "))
