"""Log files read straight from folders, in batch and as a stream.

The log files are made up for the tests."""

import os

from pyspark.sql import functions as F

from ordersmith.plans import ledger
from ordersmith.session import work_path
from ordersmith.sources.logs import list_log_files, read_log_folder, stream_log_folder
from ordersmith.streaming import streams as S

FIRST = {"h1/output_ws/Oracle010302025_07_00.txt": b"OrderNo : 101-F loaded\r\nOrderNo : 102-D\n",
         "h1/log/ErrorLogCS01032025.txt": b"failed OrderNo : 999-D\n",
         "h1/output_ws/~$lock.txt": b"",
         "h1/output_ws/notes.log": b"OrderNo : 555-F\n"}
SECOND = {"h2/output_ws/Oracle020302025_07_00.txt": "caf\xe9 OrderNo : 103-F\n".encode("latin-1"),
          "h2/output_ws/Oracle030302025_07_00.txt": b"OrderNo : 101-F again\n"}


def write_files(root, files):
    for rel, content in files.items():
        full = os.path.join(root.removeprefix("file:"), rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)


def test_ledger_from_a_log_folder(spark):
    root = work_path(spark, "test-logs")
    write_files(root, {**FIRST, **SECOND})
    logs = read_log_folder(spark, root)
    assert sorted(r.po_no for r in ledger.build_ledger(logs).collect()) == ["101-F", "102-D", "103-F"]
    names = sorted(r.file_name for r in list_log_files(logs).collect())
    assert names == ["ErrorLogCS01032025.txt", "Oracle010302025_07_00.txt", "Oracle020302025_07_00.txt",
                     "Oracle030302025_07_00.txt"]


def test_ledger_stream_over_a_log_folder_survives_a_restart(spark):
    root = work_path(spark, "test-log-stream")
    inbox, out, ckpt = f"{root}/inbox", f"{root}/out", f"{root}/ckpt"

    def run():
        S.start_ledger(spark, stream_log_folder(spark, inbox), out, ckpt).awaitTermination()

    write_files(inbox, FIRST)
    run()
    write_files(inbox, SECOND)
    run()
    run()
    got = {r.po_no: r.first_seen_at for r in S.read_ledger(spark, out).collect()}
    assert sorted(got) == ["101-F", "102-D", "103-F"]
    batch = ledger.ledger_mentions(read_log_folder(spark, inbox)).groupBy("po_no").agg(
        F.min("modified_at").alias("first_seen_at"))
    assert got == {r.po_no: r.first_seen_at for r in batch.collect()}
