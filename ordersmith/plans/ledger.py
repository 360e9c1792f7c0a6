"""The processed-PO ledger and the jobs over importer logs.

The importer writes a success log per run listing every PO it loaded as
``OrderNo : <po>``.  The ledger is the distinct set of those tokens; the
order intake excludes ledger POs so each PO is loaded once.  The other jobs
here index, search and summarise the same logs, and classify staged import
batches by what the importer left behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.logs import (ORDER_MARKER, decode_text, error_log_path, extract_order_no, first_path_part,
                              is_success_log, success_log_date)
from ..functions.text import strip
from ..operators.containment import search_texts
from ..session import is_missing_path, work_path
from ..sources import logs as log_sources
from ..sources.tables import read_table

# ---------------------------------------------------------------------------
# DataFrame builders


def success_logs(logs: DataFrame) -> DataFrame:
    """Success logs with decoded text: ``(path, modified_at, text)``."""
    return logs.where(is_success_log("path")).select("path", "modified_at", decode_text("content").alias("text"))


def ledger_mentions(logs: DataFrame) -> DataFrame:
    """Every PO token a success-log line yields: ``(path, modified_at, line_no, po_no)``.

    Lines are exploded with their positions and filtered on the marker before
    any parsing, so the token regex runs (in generated code) only on marker
    lines.
    """
    lines = success_logs(logs).select(
        "path", "modified_at", F.posexplode(log_sources.split_lines(F.col("text"))).alias("pos", "line"))
    marked = lines.where(F.col("line").contains(ORDER_MARKER))
    return (marked.select("path", "modified_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                          extract_order_no("line").alias("po_no"))
            .where(F.col("po_no").isNotNull()))


def build_ledger(logs: DataFrame) -> DataFrame:
    """Distinct PO numbers the importer loaded (one column ``po_no``)."""
    return ledger_mentions(logs).select("po_no").distinct()


#: How long after a newer log an older one may still arrive and be taken in.
LATE_LOGS = dt.timedelta(days=7)


def _taken_logs(spark: SparkSession, path: str, time: T.DataType) -> DataFrame | None:
    """The logs a kept ledger has read: ``(path, modified_at, po_nos)``; None before the first.

    Rows with a ``po_no`` alone are POs that were added without a log.
    """
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", time),
                           T.StructField("po_nos", T.ArrayType(T.StringType())), T.StructField("po_no", T.StringType())])
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if is_missing_path(err):
            return None
        raise


def grow_ledger(spark: SparkSession, logs: DataFrame, path: str, late: dt.timedelta = LATE_LOGS) -> DataFrame:
    """Take new success logs into the ledger kept at ``path`` and return its distinct PO numbers.

    The kept table has one row per log that was read, with the POs it records.  Only logs from ``late`` before the
    newest of them are looked at, and of these only the ones not read yet (a log that was written again counts as
    new), so the cost of a run doesn't grow with the history.  A run that breaks off loses nothing: what it didn't
    store is read by the next.
    """
    time = logs.schema["modified_at"].dataType
    new, taken = logs.where(is_success_log("path")), _taken_logs(spark, path, time)
    newest = None if taken is None else taken.agg(F.max("modified_at")).first()[0]
    if newest is not None:
        recent = F.col("modified_at") >= F.lit(newest - late).cast("timestamp_ntz")
        new = new.where(recent).join(taken.where(recent).select("path", "modified_at"), ["path", "modified_at"], "left_anti")
    pos = ledger_mentions(new).select("path", "modified_at", "po_no").unionByName(
        new.select("path", "modified_at", F.lit(None).cast("string").alias("po_no")))
    (pos.groupBy("path", "modified_at").agg(F.collect_set("po_no").alias("po_nos"))
     .write.mode("append").parquet(path))
    return _taken_logs(spark, path, time).select(
        F.explode(F.coalesce("po_nos", F.array("po_no"))).alias("po_no")).where("po_no IS NOT NULL").distinct()


def first_loaded(logs: DataFrame) -> DataFrame:
    """``(po_no, loaded_at)``: when a success log first recorded each PO."""
    return ledger_mentions(logs).groupBy("po_no").agg(F.min("modified_at").alias("loaded_at"))


def log_po_index(logs: DataFrame) -> DataFrame:
    """Inverted index (po_no, path) -> first line and number of lines mentioning it."""
    return (ledger_mentions(logs).groupBy("po_no", "path")
            .agg(F.min("line_no").alias("first_line"), F.count("*").cast("int").alias("mentions")))


def ledger_daily_coverage(logs: DataFrame) -> DataFrame:
    """Per host and log date: files, distinct POs, and POs not seen on an earlier date."""
    named = logs.where(is_success_log("path")).withColumn("log_date", success_log_date("path")) \
        .where(F.col("log_date").isNotNull()).withColumn("host", first_path_part("path"))
    files = named.groupBy("host", "log_date").agg(F.count("*").alias("n_files"))
    mentions = ledger_mentions(named.select("path", "modified_at", "content")) \
        .join(named.select("path", "host", "log_date"), "path")
    per_day = mentions.select("po_no", "host", "log_date").distinct()
    first_day = per_day.groupBy("po_no").agg(F.min("log_date").alias("first_date"))
    flagged = per_day.join(first_day, "po_no") \
        .withColumn("is_new", (F.col("log_date") == F.col("first_date")).cast("int"))
    counts = flagged.groupBy("host", "log_date").agg(
        F.count("*").alias("n_pos"), F.sum("is_new").cast("bigint").alias("n_new"))
    return (files.join(counts, ["host", "log_date"], "left")
            .select("host", "log_date", "n_files",
                    F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                    F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new")))


def find_in_logs(logs: DataFrame, needles: DataFrame) -> DataFrame:
    """Per needle: success-log paths whose text contains the stripped needle.

    ``needles`` has one column ``needle``; each distinct value gives one row.
    Blank needles match nothing.  ``hits`` is the sorted, comma-joined path
    list or ``Not found.``.
    """
    distinct = needles.select("needle").distinct().withColumn("__probe", strip("needle"))
    matched = search_texts(success_logs(logs), "text", ["path"], distinct, "__probe")
    hits = matched.groupBy("__probe").agg(
        F.array_join(F.array_sort(F.collect_list("path")), ", ").alias("hits"),
        F.count("*").cast("int").alias("n_files"))
    out = distinct.join(hits, "__probe", "left")
    return out.select("needle", F.coalesce("hits", F.lit("Not found.")).alias("hits"),
                      F.coalesce("n_files", F.lit(0)).cast("int").alias("n_files"))


def classify_batches(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Outcome of each staged batch: imported, no_data, failed (with error text) or pending.

    ``consumed`` is taken as given; null counts as not consumed, so an unknown
    check never reads as success.
    """
    error_logs = logs.where(F.col("path").contains("/log/ErrorLogCS"))
    errors = error_logs.select(F.col("path").alias("__err_path"), decode_text("content").alias("__err_text"))
    keyed = runs.withColumn("__err_path", error_log_path("host", "run_date"))
    joined = keyed.join(errors, "__err_path", "left")
    consumed = F.coalesce(F.col("consumed"), F.lit(False))
    outcome = (F.when(consumed, "imported")
               .when(F.col("row_count") == 0, "no_data")
               .when(F.col("__err_text").isNotNull(), "failed")
               .otherwise("pending"))
    return joined.select("batch_id", "host", "run_date", "feed", outcome.alias("outcome"),
                         F.when(outcome == "failed", F.col("__err_text")).alias("error_text"),
                         "po_nos", "row_count", "staged_at")


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Per month, feed and outcome: batches, POs (list sizes) and staged lines."""
    return (outcomes.groupBy(F.date_format("run_date", "yyyy-MM").alias("month"), "feed", "outcome")
            .agg(F.count("*").alias("n_batches"), F.sum(F.size("po_nos")).cast("bigint").alias("n_pos"),
                 F.sum("row_count").cast("bigint").alias("n_lines")))


def batch_import_completeness(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Per staged batch: which of its POs the success logs record, and which are missing.

    A log record belongs to the batch with its PO that was staged last on that host
    before the log was written, found by one ordered pass over each PO's batches and records.
    """
    staged = runs.select("host", F.explode(F.array_distinct("po_nos")).alias("po_no"), F.col("staged_at").alias("at"),
                         F.lit(False).alias("recorded"), F.struct("staged_at", "batch_id").alias("batch"))
    staged = staged.where(F.col("po_no").isNotNull())
    records = ledger_mentions(logs).select(first_path_part("path").alias("host"), "po_no",
                                           F.col("modified_at").alias("at"), F.lit(True).alias("recorded")).distinct()
    so_far = Window.partitionBy("host", "po_no") \
        .orderBy("at", "recorded", "batch.batch_id").rowsBetween(Window.unboundedPreceding, 0)
    owned = staged.unionByName(records, allowMissingColumns=True).withColumn("batch", F.max("batch").over(so_far))
    per_po = owned.where(F.col("batch").isNotNull()).groupBy("batch.batch_id", "po_no").agg(
        F.min(F.when(F.col("recorded"), F.col("at"))).alias("loaded_at"))
    per_batch = per_po.groupBy("batch_id").agg(
        F.count("*").alias("n_pos"), F.count("loaded_at").alias("n_loaded"), F.min("loaded_at").alias("first_loaded_at"),
        F.array_sort(F.collect_list(F.when(F.col("loaded_at").isNull(), F.col("po_no")))).alias("missing_pos"))
    found = runs.select("batch_id", "host", "run_date", "consumed").join(per_batch, "batch_id", "left").withColumns({
        "n_pos": F.coalesce("n_pos", F.lit(0)), "n_loaded": F.coalesce("n_loaded", F.lit(0)),
        "missing_pos": F.coalesce("missing_pos", F.array().cast("array<string>"))})
    status = (F.when(F.col("n_pos") == 0, "empty").when(F.size("missing_pos") == 0, "complete")
              .when(F.col("n_loaded") == 0, "none").otherwise("partial"))
    return found.select("batch_id", "host", "run_date", "consumed", "n_pos", "n_loaded", "first_loaded_at",
                        "missing_pos", status.alias("status"))


# ---------------------------------------------------------------------------
# Jobs


#: Lookups run by the bulk search job when no list is given: marker text, a
#: padded PO, a suffix, a blank and a needle that matches nothing.
DEFAULT_NEEDLES = ("OrderNo", " 5800000031000000000-F ", "-F", "   ", "Total orders",
                   "no-such-po", "status=OK")


def processed_ledger(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Ledger of loaded POs from every success log, kept at ``path`` for the order jobs, which add newer logs to it.

    An unreadable log table raises; an empty ledger is never substituted.
    """
    return grow_ledger(spark, read_table(spark, data_dir, "import_logs"), path or work_path(spark, "ledger"))


def log_po_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index from PO number to the success logs that record it."""
    return log_po_index(read_table(spark, data_dir, "import_logs"))


def ledger_daily_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and log date: POs recorded and how many were new."""
    return ledger_daily_coverage(read_table(spark, data_dir, "import_logs"))


def find_pos_in_logs(spark: SparkSession, data_dir: str, needles=DEFAULT_NEEDLES) -> DataFrame:
    """Bulk lookup of needles (PO numbers or any text) in the success logs."""
    needle_df = spark.createDataFrame([(n,) for n in needles], "needle string")
    return find_in_logs(read_table(spark, data_dir, "import_logs"), needle_df)


def import_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every staged import batch."""
    runs = read_table(spark, data_dir, "import_runs")
    logs = read_table(spark, data_dir, "import_logs")
    return classify_batches(runs, logs).select("batch_id", "host", "run_date", "feed", "outcome", "error_text")


def batch_import_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged batches that were imported only in part, and the POs they lack."""
    return batch_import_completeness(read_table(spark, data_dir, "import_runs"),
                                     read_table(spark, data_dir, "import_logs"))


def import_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches, POs and lines per month, feed and outcome."""
    runs = read_table(spark, data_dir, "import_runs")
    logs = read_table(spark, data_dir, "import_logs")
    return outcome_summary(classify_batches(runs, logs))


def decode_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text log decoded once, with its encoding and line count."""
    return log_sources.decode_log_files(read_table(spark, data_dir, "import_logs"))


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text logs line by line, undecodable lines left out."""
    return log_sources.read_log_lines(read_table(spark, data_dir, "import_logs"))


def list_log_files(spark: SparkSession, data_dir: str, suffix: str = ".txt", tag: str = "",
                   skip_prefix: str = "~") -> DataFrame:
    """Log files selected by name, with their sizes."""
    return log_sources.list_log_files(read_table(spark, data_dir, "import_logs"), suffix, tag, skip_prefix)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the landed tables, used by the tests to
# check the jobs above against an independent formulation.

#: Whitespace class of Python's str.split(), in RE2 syntax.
SQL_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
SQL_NON_WS = "[^" + SQL_WS[1:]

#: Decoded import logs: UTF-8 when valid, else each byte as its Latin-1 code point.
DECODED_LOGS_CTE = """
decoded_logs AS (
  SELECT path, modified_at, content,
         coalesce(try(decode(content)),
                  array_to_string(list_transform(range(octet_length(content)),
                    lambda i: chr(('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER)), '')) AS text,
         CASE WHEN try(decode(content)) IS NOT NULL THEN 'utf-8' ELSE 'latin-1' END AS encoding
  FROM import_logs
)"""

LEDGER_MENTIONS_CTE = DECODED_LOGS_CTE + """,
success_lines AS (
  SELECT path, modified_at, generate_subscripts(string_split(text, chr(10)), 1) AS line_no,
         unnest(string_split(text, chr(10))) AS line
  FROM decoded_logs
  WHERE contains(path, '/output_ws/') AND ends_with(path, '.txt')
),
ledger_mentions AS (
  SELECT path, modified_at, line_no,
         regexp_extract(split_part(line, 'OrderNo :', 2), '^""" + SQL_WS + "*(" + SQL_NON_WS + """+)', 1) AS po_no
  FROM success_lines
  WHERE contains(line, 'OrderNo :')
    AND regexp_extract(split_part(line, 'OrderNo :', 2), '^""" + SQL_WS + "*(" + SQL_NON_WS + """+)', 1) <> ''
),
ledger AS (SELECT DISTINCT po_no FROM ledger_mentions)"""

PROCESSED_LEDGER_SQL = "WITH " + LEDGER_MENTIONS_CTE + "\nSELECT po_no FROM ledger"

LOG_PO_INDEX_SQL = "WITH " + LEDGER_MENTIONS_CTE + """
SELECT po_no, path, min(line_no)::INTEGER AS first_line, count(*)::INTEGER AS mentions
FROM ledger_mentions GROUP BY po_no, path"""

LEDGER_DAILY_COVERAGE_SQL = "WITH " + LEDGER_MENTIONS_CTE + r""",
named AS (
  SELECT path, split_part(path, '/', 1) AS host,
         try_strptime(regexp_extract(regexp_extract(path, '[^/]*$'), '^Oracle(\d{2}\d{2}0\d{4}_\d{2}_\d{2})\.txt$', 1),
                      '%d%m0%Y_%H_%M')::DATE AS log_date
  FROM import_logs
  WHERE contains(path, '/output_ws/') AND ends_with(path, '.txt')
),
dated AS (SELECT * FROM named WHERE log_date IS NOT NULL),
per_day AS (SELECT DISTINCT m.po_no, d.host, d.log_date FROM ledger_mentions m JOIN dated d USING (path)),
first_day AS (SELECT po_no, min(log_date) AS first_date FROM per_day GROUP BY po_no),
counts AS (
  SELECT host, log_date, count(*) AS n_pos, sum(CASE WHEN log_date = first_date THEN 1 ELSE 0 END) AS n_new
  FROM per_day JOIN first_day USING (po_no) GROUP BY host, log_date
),
files AS (SELECT host, log_date, count(*) AS n_files FROM dated GROUP BY host, log_date)
SELECT host, log_date, n_files, coalesce(n_pos, 0)::BIGINT AS n_pos, coalesce(n_new, 0)::BIGINT AS n_new
FROM files LEFT JOIN counts USING (host, log_date)"""

FIND_POS_IN_LOGS_SQL = "WITH " + DECODED_LOGS_CTE + """,
needles AS (
  SELECT DISTINCT needle FROM (VALUES ('OrderNo'), (' 5800000031000000000-F '), ('-F'), ('   '),
                                      ('Total orders'), ('no-such-po'), ('status=OK')) t(needle)
),
probes AS (
  SELECT needle, regexp_replace(needle, '^""" + SQL_WS + "+|" + SQL_WS + """+$', '', 'g') AS probe FROM needles
),
hits AS (
  SELECT p.needle, d.path
  FROM probes p JOIN decoded_logs d
    ON p.probe <> '' AND contains(d.path, '/output_ws/') AND ends_with(d.path, '.txt')
       AND strpos(d.text, p.probe) > 0
)
SELECT p.needle,
       coalesce((SELECT string_agg(path, ', ' ORDER BY path) FROM (SELECT DISTINCT path FROM hits h
                 WHERE h.needle = p.needle)), 'Not found.') AS hits,
       (SELECT count(DISTINCT path) FROM hits h WHERE h.needle = p.needle)::INTEGER AS n_files
FROM probes p"""

IMPORT_OUTCOMES_SQL = "WITH " + DECODED_LOGS_CTE + """,
classified AS (
  SELECT r.batch_id, r.host, r.run_date, r.feed, r.po_nos, r.row_count,
         CASE WHEN coalesce(r.consumed, false) THEN 'imported'
              WHEN r.row_count = 0 THEN 'no_data'
              WHEN d.path IS NOT NULL THEN 'failed'
              ELSE 'pending' END AS outcome,
         d.text AS err_text
  FROM import_runs r
  LEFT JOIN decoded_logs d
    ON d.path = r.host || '/log/ErrorLogCS' || strftime(r.run_date, '%d%m%Y') || '.txt'
)"""

IMPORT_OUTCOMES_RESULT_SQL = IMPORT_OUTCOMES_SQL + """
SELECT batch_id, host, run_date, feed, outcome, CASE WHEN outcome = 'failed' THEN err_text END AS error_text
FROM classified"""

IMPORT_OUTCOME_SUMMARY_SQL = IMPORT_OUTCOMES_SQL + """
SELECT strftime(run_date, '%Y-%m') AS month, feed, outcome, count(*) AS n_batches,
       sum(len(po_nos))::BIGINT AS n_pos, sum(row_count)::BIGINT AS n_lines
FROM classified GROUP BY ALL"""

DECODE_LOG_FILES_SQL = "WITH " + DECODED_LOGS_CTE + """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS file_name,
       encoding, text,
       (length(text) - length(replace(text, chr(10), ''))
        + CASE WHEN length(text) > 0 AND NOT ends_with(text, chr(10)) THEN 1 ELSE 0 END)::INTEGER AS n_lines
FROM decoded_logs
WHERE ends_with(path, '.txt') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~')"""

LIST_LOG_FILES_SQL = """
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, modified_at, octet_length(content)::BIGINT AS size
FROM import_logs
WHERE ends_with(regexp_extract(path, '[^/]*$'), '.txt') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '~')"""

BATCH_IMPORT_COMPLETENESS_SQL = "WITH " + LEDGER_MENTIONS_CTE + """,
batch_pos AS (
  SELECT DISTINCT batch_id, host, staged_at, po_no FROM (SELECT *, unnest(po_nos) AS po_no FROM import_runs)
  WHERE po_no IS NOT NULL
),
owned AS (
  SELECT b.batch_id, b.po_no, m.modified_at
  FROM (SELECT DISTINCT po_no, path, modified_at FROM ledger_mentions) m
  JOIN batch_pos b ON b.po_no = m.po_no AND b.host = split_part(m.path, '/', 1) AND b.staged_at <= m.modified_at
  QUALIFY row_number() OVER (PARTITION BY m.po_no, m.path ORDER BY b.staged_at DESC, b.batch_id DESC) = 1
),
per_po AS (
  SELECT b.batch_id, b.po_no, min(o.modified_at) AS loaded_at
  FROM batch_pos b LEFT JOIN owned o USING (batch_id, po_no) GROUP BY ALL
),
per_batch AS (
  SELECT batch_id, count(*) AS n_pos, count(loaded_at) AS n_loaded, min(loaded_at) AS first_loaded_at,
         list_sort(coalesce(list(po_no) FILTER (loaded_at IS NULL), [])) AS missing_pos
  FROM per_po GROUP BY batch_id
)
SELECT batch_id, host, run_date, consumed, coalesce(n_pos, 0) AS n_pos, coalesce(n_loaded, 0) AS n_loaded,
       first_loaded_at, coalesce(missing_pos, []) AS missing_pos,
       CASE WHEN n_pos IS NULL THEN 'empty' WHEN n_loaded = n_pos THEN 'complete' WHEN n_loaded = 0 THEN 'none'
            ELSE 'partial' END AS status
FROM import_runs LEFT JOIN per_batch USING (batch_id)"""
