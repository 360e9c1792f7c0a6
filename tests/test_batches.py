"""Batch sinks: reruns replace, never duplicate; other dates stay as they were."""

import datetime as dt

from pyspark.sql import functions as F

from ordersmith.plans import batches, intake, interface
from ordersmith.plans.ledger import batch_import_completeness, build_ledger
from ordersmith.session import work_path
from ordersmith.sources.sinks import (LINES, REJECTS, archive_batch, read_batch, read_outcome, write_flat_file,
                                      write_outcomes)
from ordersmith.sources.tables import read_table
from tests.compare import assert_same, duck


def test_archive_rerun_replaces_only_its_date(spark, small_dir):
    path = work_path(spark, "test-archive")
    day1, day2 = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    first = batches.archive_po_batch(spark, small_dir, run_date=day1, archive_path=path).count()
    batches.archive_po_batch(spark, small_dir, run_date=day2, archive_path=path)
    again = batches.archive_po_batch(spark, small_dir, run_date=day1, archive_path=path)
    assert again.count() == first > 0
    assert again.select("po_no", "line_no").distinct().count() == first
    per_day = {r.run_date: r["count"] for r in spark.read.parquet(path).groupBy("run_date").count().collect()}
    assert per_day == {day1: first, day2: first}


def test_status_upsert_rerun_changes_nothing(spark, small_dir):
    path = work_path(spark, "test-status")
    first = set(interface.po_status_upsert(spark, small_dir, table_path=path).collect())
    second = interface.po_status_upsert(spark, small_dir, table_path=path)
    assert second.count() == len(first) == second.select("po_no").distinct().count()
    assert set(second.collect()) == first
    assert second.where(F.col("status").isNull()).count() == 0


def test_archive_takes_empty_batches(spark):
    path = work_path(spark, "test-empty-archive")
    rows = spark.createDataFrame([("p1", 1)], "po_no string, line_no int")
    archive_batch(rows.limit(0), path, dt.date(2025, 7, 1))
    assert read_batch(spark, path, dt.date(2025, 7, 1)).count() == 0
    archive_batch(rows, path, dt.date(2025, 7, 1))
    assert read_batch(spark, path, dt.date(2025, 7, 1)).count() == 1
    archive_batch(rows.limit(0), path, dt.date(2025, 7, 1))
    assert read_batch(spark, path, dt.date(2025, 7, 1)).count() == 0


def test_import_file_has_every_column_and_whole_remarks(spark, small_dir):
    path = work_path(spark, "test-export")
    result = batches.export_po_batch(spark, small_dir, out_dir=path)
    assert result.columns == batches.EXPORT_COLUMNS
    read = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    written = read.csv(f"{path}/po_batch")
    assert written.columns == batches.FILE_COLUMNS and len(written.columns) == 21
    lines = intake.packed_line_detail(read_table(spark, small_dir, "po_forms"),
                                      build_ledger(read_table(spark, small_dir, "import_logs")))
    rows = batches.export_rows(lines).orderBy("seq").select(*batches.FILE_COLUMNS).collect()
    assert [tuple(r) for r in written.collect()] == [tuple(v or None for v in r) for r in rows]
    assert not any("E" in r.amount_required for r in rows)
    remark = ' made-up "remark"\nof two lines, with a comma '
    write_flat_file(spark.createDataFrame([(remark,)], "remark string"), f"{path}/one")
    assert [r.remark for r in read.csv(f"{path}/one").collect()] == [remark]


def test_one_write_keeps_the_last_lines_and_renews_the_quarantine(spark):
    path = work_path(spark, "test-outcomes")
    rows = spark.createDataFrame([("p1", LINES), ("p2", LINES), ("s1", REJECTS)], "id string, outcome string")
    assert sorted(r.id for r in write_outcomes(rows, path).collect()) == ["p1", "p2"]
    assert write_outcomes(rows.where("id = 's1'"), path).count() == 0
    assert read_outcome(spark, path, LINES).count() == 2
    assert write_outcomes(rows.where("id = 'p1'"), path).count() == 1
    assert read_outcome(spark, path, REJECTS).count() == 0
    assert write_outcomes(rows.limit(0), path).columns == ["id"]
    assert read_outcome(spark, path, LINES).count() == 1


def test_all_feeds_in_one_batch_under_mapped_profiles(spark, small_dir):
    forms = read_table(spark, small_dir, "po_forms")
    sheets = sorted(r[0] for r in forms.select("sheet").distinct().collect())
    mapped = dict(zip(sheets, ("narrow", "by_name", "legacy", "fixed_price"), strict=False))
    path = work_path(spark, "test-feeds")
    lines = batches.multi_feed_po_lines(spark, small_dir, sheet_profiles=mapped, out_dir=path)
    assert_same(lines, duck(small_dir), batches.multi_feed_sql(mapped))
    rejects = batches.multi_feed_rejects(spark, small_dir, sheet_profiles=mapped)
    quarantine = read_outcome(spark, path, REJECTS).select(*rejects.columns)
    assert quarantine.exceptAll(rejects).count() == rejects.exceptAll(quarantine).count() == 0 < rejects.count()


def test_pos_missing_in_the_interface_count_each_batch_once(spark):
    day = dt.date(2025, 5, 1)
    runs = spark.createDataFrame([("b1", day, dt.datetime(2025, 5, 1), True, ["p1", "p1", None]),
                                  ("b2", day, dt.datetime(2025, 5, 1), True, ["p1"])],
                                 "batch_id string, run_date date, staged_at timestamp, consumed boolean, po_nos array<string>")
    docs = spark.createDataFrame([("d1", "PO p2")], "doc_ref string, customer_po string")
    assert [tuple(r) for r in interface.missing_in_erp(runs, docs).collect()] == [("p1", day, 2)]


def test_batches_staged_at_the_same_moment_keep_their_own_pos(spark):
    at = dt.datetime(2025, 5, 1)
    runs = spark.createDataFrame([(b, "h", at.date(), at, True, ["p1"]) for b in ("b2", "b1", "b3")],
                                 "batch_id string, host string, run_date date, staged_at timestamp_ntz, consumed boolean, "
                                 "po_nos array<string>")
    logs = spark.createDataFrame([("h/output_ws/run.txt", at, b"OrderNo : p1\n")],
                                 "path string, modified_at timestamp_ntz, content binary")
    got = {r.batch_id: (r.n_pos, r.status) for r in batch_import_completeness(runs, logs).collect()}
    assert got == {"b1": (1, "none"), "b2": (1, "none"), "b3": (1, "complete")}
