"""Cheap summaries of the order lines: distinct outlets, frequent items, PO value quantiles,
and a reproducible audit sample.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna summary behind ``percentile_approx``),
so each task keeps a fixed-size summary whatever the data size.  Item counts
are exact: a grouped count with map-side combine is already cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import sample_keys
from ..schemas import PO_LINE_COLUMNS
from .form_reports import PACKED_ALL_CTE, packed_all

DEFAULT_FRACTION = 0.01
DEFAULT_SEED = 42


def distinct_outlets_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct outlet pairs per month (HyperLogLog++, ``rsd`` relative error)."""
    outlet = F.concat_ws("-", "bill_to", "business_outlet")
    return lines.groupBy(F.date_format("submitted_at", "yyyy-MM").alias("month")).agg(
        F.approx_count_distinct(outlet, rsd).cast("double").alias("outlets"))


def frequent_items(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Item codes on at least ``min_share`` of all lines, with their line counts.

    The per-code counts are persisted; their sum (one number) gives the total,
    so no step gathers the codes into a single task.
    """
    per = lines.groupBy("supplier_item_code").agg(F.count("*").alias("__n")).persist()
    total = per.agg(F.sum("__n")).first()[0] or 0
    shared = per.withColumn("share", F.col("__n") / F.lit(total))
    return shared.where(F.col("share") >= min_share).select(
        "supplier_item_code", F.col("__n").cast("double").alias("est_lines"), "share")


def po_amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sheet: PO count and approximate median, 90th and 99th percentile PO value."""
    po = lines.groupBy("po_no", "sheet").agg(F.sum("amount_required").alias("__v")).where(F.col("__v").isNotNull())
    q = F.percentile_approx(F.col("__v").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return po.groupBy("sheet").agg(F.count("*").alias("n_pos"), q.alias("__q")).select(
        "sheet", "n_pos", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def audit_sample(lines: DataFrame, fraction: float = DEFAULT_FRACTION, seed: int = DEFAULT_SEED) -> DataFrame:
    """All lines of ceil(fraction x n) POs chosen at random per sheet, reproducible by seed."""
    chosen = sample_keys(lines, "sheet", "po_no", fraction, seed)
    return lines.join(chosen, ["sheet", "po_no"]).select(*PO_LINE_COLUMNS, "sheet")


def approx_distinct_outlets_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ordering outlets per month, estimated."""
    return distinct_outlets_by_month(packed_all(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes on at least 1% of packed lines."""
    return frequent_items(packed_all(spark, data_dir))


def approx_po_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """PO value quantiles per sheet."""
    return po_amount_quantiles(packed_all(spark, data_dir))


def audit_sample_po_lines(spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION,
                          seed: int = DEFAULT_SEED) -> DataFrame:
    """A reproducible stratified sample of POs per sheet, with all their lines."""
    return audit_sample(packed_all(spark, data_dir), fraction, seed)


# Reference SQL (DuckDB dialect): item counts are exact, so their SQL states the result.

APPROX_FREQUENT_ITEMS_SQL = "WITH " + PACKED_ALL_CTE + """,
per AS (SELECT supplier_item_code, count(*) AS n FROM packed_all GROUP BY 1)
SELECT supplier_item_code, n::DOUBLE AS est_lines, n / sum(n) OVER () AS share FROM per
QUALIFY n / sum(n) OVER () >= 0.01"""
