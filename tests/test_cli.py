"""The command line finds every job and writes a job's result."""

from ordersmith.__main__ import jobs, main
from ordersmith.session import work_path


def test_jobs_are_discovered():
    names = set(jobs())
    assert {"packed_po_lines", "monthly_sales_report", "late_submissions", "reconcile_exported_pos",
            "po_lead_time", "reject_reason_trend"} <= names
    assert len(names) >= 60


def test_run_one_job(spark, small_dir, capsys):
    out = work_path(spark, "test-cli")
    assert main(["late_submissions", small_dir, out]) == 0
    assert "late_submissions: wrote" in capsys.readouterr().out
    assert spark.read.parquet(out).columns == ["submission_id", "sheet", "lag_days", "delivery", "reason"]
    assert main(["no_such_job", small_dir, out]) == 2
    assert main(["late_submissions", small_dir, out, "no_such_parameter=1"]) == 2


def test_runs_of_two_dates_fill_one_archive(spark, small_dir):
    archive, out = work_path(spark, "test-cli-archive"), work_path(spark, "test-cli-out")
    for day in ("2025-07-01", "2025-07-02"):
        assert main(["archive_po_batch", small_dir, out, f"run_date={day}", f"archive_path={archive}"]) == 0
    assert spark.read.parquet(archive).select("run_date").distinct().count() == 2
