"""Edits after loading on hand-written orders; rebuilt archives against the daily intake on the same past data."""

import datetime as dt

from pyspark.sql import functions as F

from ordersmith.plans import batches, fulfilment, intake, ledger
from ordersmith.schemas import GRID_FORMS_SCHEMA, PO_FORMS_SCHEMA
from ordersmith.sources.tables import read_table
from tests.compare import rows_of_spark


def test_edits_after_loading(spark):
    # Orders and logs made up for the test.
    def form(sub, day, *items, outlet="1-2-shop"):
        text = "\n".join(f"{n} - {c} (Amount: 2.00 SGD, Quantity: {q}, : PKT)" for n, c, q in items)
        return (sub, "f", "s", 0, 1, dt.datetime(2025, 1, day), dt.datetime(2025, 1, 1), None, outlet, text, None)

    corn, rice = ("Corn", "ZF1"), ("Rice", "DR1")
    forms = spark.createDataFrame([
        form("1", 2, (*corn, 5), (*rice, 1)), form("1", 4, (*corn, 7), (*rice, 1)), form("1", 4, (*corn, 7), (*rice, 1)),
        form("2", 2, (*corn, 5)), form("2", 4, (*corn, 9)),                       # loaded after the edit
        form("3", 2, (*corn, 5)), form("3", 4, (*corn, 9), outlet="Walk-in"),     # the edit is rejected
        form("4", 4, (*corn, 1)), form("4", 5, (*rice, 1)),                       # loaded before any landing; item gone
        form("5", 2, (*corn, 5)),
    ], PO_FORMS_SCHEMA)
    logs = spark.createDataFrame([
        ("h/output_ws/a.txt", dt.datetime(2025, 1, 3), b"OrderNo : 1-F\nOrderNo : 1-D\nOrderNo : 3-F\nOrderNo : 4-F\nOrderNo : 5-F"),
        ("h/output_ws/b.txt", dt.datetime(2025, 1, 6), b"OrderNo : 2-F\nOrderNo : 1-F"),
    ], "path string, modified_at timestamp_ntz, content binary")
    got = fulfilment.lost_order_edits(forms, spark.createDataFrame([], GRID_FORMS_SCHEMA), logs)
    assert [(r.po_no, r.supplier_item_code, int(r.loaded_quantity), int(r.current_quantity), r.edited_at.day)
            for r in got.orderBy("po_no").collect()] == [("1-F", "ZF1", 5, 7, 4), ("4-F", "ZF1", 1, 0, 5)]


def test_rebuilt_archive_equals_the_daily_runs(spark, small_dir, tmp_path):
    first, last, archive = dt.date(2025, 6, 10), dt.date(2025, 6, 12), str(tmp_path / "archive")
    batches.backfill_po_archive(spark, small_dir, first, dt.date(2025, 6, 11), archive_path=archive)
    batches.backfill_po_archive(spark, small_dir, dt.date(2025, 6, 11), last, archive_path=archive)
    forms, logs = read_table(spark, small_dir, "po_forms"), read_table(spark, small_dir, "import_logs")
    for day in (first, dt.date(2025, 6, 11), last):
        known = ledger.build_ledger(logs.where(F.col("modified_at") < F.lit(day)))
        past = forms.where(F.col("landed_at") < F.lit(day))
        stored = spark.read.parquet(f"{archive}/run_date={day}")
        want = intake.to_layout(intake.packed_line_detail(past, known, run_date=day))
        assert stored.count() > 0 and rows_of_spark(stored.select(*want.columns)) == rows_of_spark(want)
        rejects = intake.packed_rejects(intake.parse_packed(intake.with_profile(intake.latest_per_key(past))))
        assert rows_of_spark(spark.read.parquet(f"{archive}-rejects/run_date={day}")) == rows_of_spark(rejects)


def test_dates_without_orders_are_emptied(spark, small_dir, tmp_path):
    archive, day = str(tmp_path / "archive"), dt.date(2020, 1, 1)
    spark.range(1).write.parquet(f"{archive}/run_date={day}")
    assert batches.backfill_po_archive(spark, small_dir, day, day, archive_path=archive).count() == 0
    assert spark.read.parquet(f"{archive}/run_date={day}").count() == 0


def test_order_jobs_share_a_kept_ledger(spark, small_dir, tmp_path):
    path = str(tmp_path / "ledger")
    new = intake.packed_po_lines(spark, small_dir)
    done = new.select("po_no").orderBy("po_no").first()[0]
    ledger.processed_ledger(spark, small_dir, path)
    assert intake.packed_po_lines(spark, small_dir, ledger_path=path).count() == new.count()
    spark.createDataFrame([(done,)], "po_no string").write.mode("append").parquet(path)
    left = intake.packed_po_lines(spark, small_dir, ledger_path=path)
    assert left.count() == new.where(F.col("po_no") != done).count()
