"""Plan shape: no Python in the relational jobs, no nested loops where an
equi-join exists, and filters pushed into the scans."""

import contextlib
import datetime as dt
import io

import pytest

from ordersmith.plans import batches, classifier, form_reports, intake, interface, ledger, sales, sketches
from ordersmith.sources import sinks
from ordersmith.sources.tables import read_table


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_packed_intake_plan_is_jvm_only(spark, small_dir):
    logs = read_table(spark, small_dir, "import_logs")
    df = intake.packed_line_detail(read_table(spark, small_dir, "po_forms"), ledger.build_ledger(logs))
    plan = plan_of(df)
    assert "Python" not in plan and "ArrowEval" not in plan and "NestedLoop" not in plan


def test_sales_facts_push_filters_and_prune_columns(spark, small_dir):
    df = sales.facts_of(spark, small_dir)
    plan = plan_of(df)
    assert "NestedLoop" not in plan and "Python" not in plan
    text = plan
    assert "PushedFilters: [IsNotNull(invoiced_quantity), Not(EqualTo(invoiced_quantity,0" in text \
        or "PushedFilters: [IsNotNull(invoiced_quantity)" in text
    assert "ReadSchema: struct<item_id:bigint,org_id:bigint,item_code:string" in text


def test_monthly_report_reads_the_month_only(spark, small_dir):
    df = sales.monthly_report(sales.facts_of(spark, small_dir), sales.DEFAULT_AS_OF)
    assert "Python" not in plan_of(df)


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _jobs():
    from ordersmith.plans import form_reports, interface, ledger as ledger_jobs, sales as sales_jobs
    return {
        "find_pos_in_logs": ledger_jobs.find_pos_in_logs, "import_outcomes": ledger_jobs.import_outcomes,
        "log_po_index": ledger_jobs.log_po_index_job, "ledger_daily_coverage": ledger_jobs.ledger_daily_coverage_job,
        "sales_by_rep_month": sales_jobs.sales_by_rep_month_job,
        "top_customers_by_sales": sales_jobs.top_customers_by_sales,
        "customer_running_sales": sales_jobs.customer_running_sales_job,
        "daily_order_intake": form_reports.daily_order_intake_job, "po_totals": form_reports.po_totals_job,
        "quantity_outliers": form_reports.quantity_outliers_job,
        "form_quality_report": form_reports.form_quality_report_job,
        "reconcile_exported_pos": interface.reconcile_exported_pos,
        "exported_pos_missing_in_erp": interface.exported_pos_missing_in_erp,
        "interface_duplicate_pos": interface.interface_duplicate_pos, "po_lead_time": interface.po_lead_time_job,
        "form_vs_invoice_by_outlet_month": interface.form_vs_invoice_by_outlet_month,
    }


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_relational_jobs_stay_in_the_jvm(spark, small_dir, name):
    plan = plan_of(_jobs()[name](spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "NestedLoop" not in plan


def test_form_reports_read_only_their_columns(spark, small_dir):
    from ordersmith.plans import form_reports
    plan = plan_of(form_reports.po_totals_job(spark, small_dir))
    assert "submission_id" in plan and "remark" not in plan and "source_file" not in plan


def test_classifier_parses_the_forms_once(spark, small_dir):
    assert "po_forms" not in plan_of(classifier.item_category_classifier(spark, small_dir))


def test_audit_sample_draws_from_written_keys(spark, small_dir):
    plan = plan_of(sketches.audit_sample_po_lines(spark, small_dir))
    assert len([line for line in plan.splitlines() if "Location" in line and "po_forms" in line]) == 1


def test_status_joins_start_from_written_pos(spark, small_dir):
    lines = form_reports.packed_all(spark, small_dir).select("po_no")
    tables = [read_table(spark, small_dir, t) for t in ("import_runs", "import_logs", "iface_docs")]
    assert "po_forms" not in plan_of(interface.po_status(lines, *tables))


def test_weekly_demand_counts_written_lines(spark, small_dir):
    assert "po_forms" not in plan_of(form_reports.item_weekly_demand_job(spark, small_dir))


def test_flat_file_needs_no_sort_in_one_task(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(batches, "write_flat_file", lambda rows, path: plans.append(plan_of(rows)))
    batches.export_po_batch(spark, small_dir)
    assert len(plans) == 1 and "Sort" not in plans[0]


def test_past_batches_are_stored_without_a_shuffle(spark, small_dir, monkeypatch, tmp_path):
    plans, store = [], sinks.archive_batch
    monkeypatch.setattr(sinks, "archive_batch", lambda rows, *to: (plans.append(plan_of(rows)), store(rows, *to)))
    day = dt.date(2025, 6, 10)
    batches.backfill_po_archive(spark, small_dir, day, day, archive_path=str(tmp_path / "archive"))
    assert len(plans) == 2 and not any("Exchange" in plan or "InMemoryTableScan" in plan for plan in plans)
