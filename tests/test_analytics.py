"""Jobs whose result SQL cannot state exactly, checked against exact or brute-force references."""

import math
import re

import pytest
from pyspark.sql import functions as F

from ordersmith.operators.merge import read_merged
from ordersmith.plans import classifier, form_reports, sales, sketches
from ordersmith.session import work_path
from ordersmith.sources.tables import read_table
from tests.compare import duck

PACKED = "WITH " + form_reports.PACKED_ALL_CTE + " "


@pytest.fixture(scope="module")
def con(mid_dir):
    return duck(mid_dir)


def test_distinct_outlets_within_five_percent(spark, mid_dir, con):
    got = {r.month: r.outlets for r in sketches.approx_distinct_outlets_by_month(spark, mid_dir).collect()}
    exact = dict(con.execute(PACKED + "SELECT strftime(submitted_at, '%Y-%m'), count(DISTINCT (bill_to, "
                             "business_outlet)) FROM packed_all GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_values_of_the_right_rank(spark, mid_dir, con):
    values = dict(con.execute(PACKED + ", po AS (SELECT po_no, sheet, sum(amount_required)::DOUBLE AS v "
                              "FROM packed_all GROUP BY 1, 2 HAVING v IS NOT NULL) "
                              "SELECT sheet, list(v ORDER BY v) FROM po GROUP BY 1").fetchall())
    rows = sketches.approx_po_amount_quantiles(spark, mid_dir).collect()
    assert {r.sheet for r in rows} == set(values)
    for r in rows:
        vals = values[r.sheet]
        n = len(vals)
        assert r.n_pos == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert any(abs(rank - math.ceil(q * n)) <= max(1, 0.01 * n) for rank in ranks)


def _components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups


def test_classifier_holdout_accuracy(spark, mid_dir):
    out = classifier.item_category_classifier(spark, mid_dir).collect()
    assert all((r.predicted == "F") == (r.p_frozen >= 0.5) and 0.0 <= r.p_frozen <= 1.0 for r in out)
    holdout = [r for r in out if r.holdout]
    assert holdout and sum(r.predicted == r.label for r in holdout) >= 0.85 * len(holdout)


def test_erp_copies_follow_the_source(spark, small_dir):
    path = work_path(spark, "test-erp")
    loaded = {r.table_name: r.n_new for r in sales.load_erp_tables(spark, small_dir, path).collect()}
    assert loaded == {t: read_table(spark, small_dir, t).count() for t in sales.ERP_KEYS}
    assert sales.load_erp_tables(spark, small_dir, path).count() == 0
    docs = read_table(spark, small_dir, "iface_docs")
    first, second, third = (r.doc_ref for r in docs.orderBy("doc_ref").limit(3).collect())
    late = docs.where(F.col("doc_ref") == first).withColumn("doc_ref", F.lit("!"))  # sorts before all others
    now = docs.where(F.col("doc_ref") != first).withColumn(
        "status", F.when(F.col("doc_ref") == second, "CANCELLED").otherwise(F.col("status"))).withColumn(
        "lines", F.when(F.col("doc_ref") != third, F.col("lines"))).unionByName(late)
    changes = sales.refresh_erp_copies(spark, {"iface_docs": now}, path)
    assert sorted(map(tuple, changes.collect())) == sorted(
        ("iface_docs", key, change) for key, change in (("!", "new"), (first, "gone"), (second, "changed"), (third, "changed")))
    kept = read_merged(spark, f"{path}/iface_docs")
    assert kept.exceptAll(now).count() == now.exceptAll(kept).count() == 0
