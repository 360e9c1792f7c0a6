"""Importer log helpers: decoding, markers and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import NON_WHITESPACE_CLASS, WHITESPACE_CLASS, col_of

#: Success log names carry the run time: Oracle<dd><MM>0<yyyy>_<HH>_<mm>.txt.
SUCCESS_LOG_NAME = r"^Oracle(\d{2}\d{2}0\d{4}_\d{2}_\d{2})\.txt$"

#: The marker that precedes a loaded PO number in a success log line.
ORDER_MARKER = "OrderNo :"


def decode_text(content) -> Column:
    """Bytes -> text: UTF-8 when the whole content is valid UTF-8, else Latin-1."""
    raw = col_of(content).cast("string")
    return F.when(F.is_valid_utf8(raw), raw).otherwise(F.decode(col_of(content), "ISO-8859-1"))


def text_encoding(content) -> Column:
    """``utf-8`` or ``latin-1``: the encoding :func:`decode_text` chooses."""
    raw = col_of(content).cast("string")
    return F.when(F.is_valid_utf8(raw), F.lit("utf-8")).otherwise(F.lit("latin-1"))


def extract_order_no(line) -> Column:
    """First whitespace-delimited token between the first and second marker; null when none."""
    ln = col_of(line)
    segment = F.split_part(ln, F.lit(ORDER_MARKER), F.lit(2))
    token = F.regexp_extract(segment, f"^{WHITESPACE_CLASS}*({NON_WHITESPACE_CLASS}+)", 1)
    return F.when(ln.contains(ORDER_MARKER) & (token != ""), token)


def file_name(path) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(col_of(path), "/", -1)


def folder(path) -> Column:
    """Text before the last ``/`` (empty when there is none)."""
    p = col_of(path)
    return F.substring(p, F.lit(1), F.greatest(F.length(p) - F.length(file_name(p)) - 1, F.lit(0)))


def is_success_log(path) -> Column:
    """Success logs live under ``/output_ws/`` and end in ``.txt``."""
    p = col_of(path)
    return p.contains("/output_ws/") & p.endswith(".txt")


def success_log_date(path) -> Column:
    """Date in a success log name ``Oracle<dd><MM>0<yyyy>_<HH>_<mm>.txt``; null for other names."""
    name = file_name(path)
    stamp = F.regexp_extract(name, SUCCESS_LOG_NAME, 1)
    return F.when(stamp != "", F.to_date(F.try_to_timestamp(stamp, F.lit("ddMM0yyyy_HH_mm"))))


def error_log_path(host, run_date) -> Column:
    """Path of the importer's error log for a host and day: ``<host>/log/ErrorLogCS<ddMMyyyy>.txt``."""
    return F.concat(col_of(host), F.lit("/log/ErrorLogCS"), F.date_format(col_of(run_date), "ddMMyyyy"),
                    F.lit(".txt"))


def first_path_part(path) -> Column:
    """Text before the first ``/`` (the importer host)."""
    return F.substring_index(col_of(path), "/", 1)
