"""Properties that hold for any input, checked on the smallest table set."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordersmith.plans import batches, intake, sales
from ordersmith.sources.tables import read_table


@pytest.fixture(scope="module")
def forms(spark, small_dir):
    return read_table(spark, small_dir, "po_forms")


def layout(df):
    return intake.to_layout(df)


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_output_pos_fed_back_as_ledger_empty_the_output(spark, forms):
    first = intake.packed_line_detail(forms)
    ledger = first.select("po_no").distinct()
    assert intake.packed_line_detail(forms, ledger).count() == 0


def test_results_ignore_partitioning(spark, forms):
    one = layout(intake.packed_line_detail(forms.coalesce(1)))
    many = layout(intake.packed_line_detail(forms.repartition(13, "sheet")))
    assert same_rows(one, many)


def test_frozen_and_dry_lines_partition_each_submission(spark, forms):
    lines = intake.packed_line_detail(forms)
    per = lines.groupBy("submission_id").agg(F.countDistinct("line_no").alias("n"), F.count("*").alias("rows"))
    assert per.where(F.col("n") != F.col("rows")).count() == 0
    suffixes = {r[0] for r in lines.select(F.substring("po_no", -2, 2)).distinct().collect()}
    assert suffixes <= {"-F", "-D"}


def test_loose_units_are_cartons_times_rate(spark, small_dir):
    report = sales.monthly_report(sales.facts_of(spark, small_dir), sales.DEFAULT_AS_OF)
    rows = report.where((F.col("unit") > 0) & F.col("ctn_qty").isNotNull()).collect()
    assert rows
    for r in rows:
        assert abs(r.loose_qty - r.ctn_qty * r.unit) < 1e-6 * max(1.0, abs(r.loose_qty))


def test_rendered_export_parses_back(spark, small_dir, forms):
    lines = intake.packed_line_detail(forms)
    rows = batches.export_rows(lines)
    joined = rows.alias("r").join(lines.alias("l"), ["po_no", "line_no"]).select(
        "r.quantity_required", "l.quantity_required", "r.amount_required", "l.amount_required",
        "r.delivery_date_required", "l.delivery_date_required", "r.bill_to", "l.bill_to").collect()
    assert joined
    for r in joined:
        assert Decimal(r[0]) == r[1]
        assert (r[2] == "" and r[3] is None) or Decimal(r[2]) == r[3]
        assert (r[4] == "" and r[5] is None) or r[4] == r[5].strftime("%d/%m/%Y")
        assert int(r[6]) == r[7]
    seqs = sorted(r.seq for r in rows.select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
