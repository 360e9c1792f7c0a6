"""Line reading checked against a brute-force Python reading of the same bytes."""

import datetime as dt
import os

import pyarrow.parquet as pq

from ordersmith.plans import ledger
from ordersmith.sources.logs import read_log_lines


def brute_force_lines(rows):
    want = set()
    for path, content in rows:
        if not path.endswith(".txt"):
            continue
        parts = content.split(b"\n")
        if parts and parts[-1] == b"":
            parts = parts[:-1]
        for i, part in enumerate(parts, start=1):
            try:
                text = part.decode("utf-8")
            except UnicodeDecodeError:
                continue
            want.add((path, i, text[:-1] if text.endswith("\r") else text))
    return want


def test_lines_match_brute_force_on_the_table(spark, mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "import_logs.parquet"), columns=["path", "content"]).to_pylist()
    want = brute_force_lines((r["path"], r["content"]) for r in table)
    got = {(r.path, r.line_no, r.line) for r in ledger.read_log_lines(spark, mid_dir).collect()}
    assert got == want


def test_an_undecodable_line_drops_alone(spark):
    # made-up log content: the middle line holds a byte that is not valid UTF-8
    content = "ok line\r\ncaf\xe9 latin line\nlast é line\n".encode("utf-8").replace(b"caf\xc3\xa9", b"caf\xe9")
    df = spark.createDataFrame([("h/output_ws/x.txt", dt.datetime(2025, 1, 1), content)],
                               "path string, modified_at timestamp_ntz, content binary")
    got = sorted((r.line_no, r.line) for r in read_log_lines(df).collect())
    assert got == [(1, "ok line"), (3, "last é line")]


def test_bulk_search_with_many_needles_matches_brute_force(spark, mid_dir):
    rows = pq.read_table(os.path.join(mid_dir, "import_logs.parquet"), columns=["path", "content"]).to_pylist()

    def decode(b):
        try:
            return b.decode("utf-8")
        except UnicodeDecodeError:
            return b.decode("latin-1")
    files = {r["path"]: decode(r["content"]) for r in rows
             if "/output_ws/" in r["path"] and r["path"].endswith(".txt")}
    tokens = sorted(r.po_no for r in ledger.build_ledger(spark.read.parquet(
        os.path.join(mid_dir, "import_logs.parquet"))).limit(150).collect())
    needles = tokens + ["  " + tokens[0] + " ", "no-such-po", "", "OrderNo"]
    needle_df = spark.createDataFrame([(n,) for n in needles], "needle string")
    got = {r.needle: (r.hits, r.n_files) for r in ledger.find_in_logs(
        spark.read.parquet(os.path.join(mid_dir, "import_logs.parquet")), needle_df).collect()}
    for n in needles:
        probe = n.strip()
        paths = sorted(p for p, t in files.items() if probe and probe in t)
        assert got[n] == ((", ".join(paths), len(paths)) if paths else ("Not found.", 0)), n
