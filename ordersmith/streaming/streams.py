"""Incremental versions of the intake, ledger and reports (Structured Streaming).

Every stream uses ``foreachBatch`` with two rules that make restarts safe:

* each micro-batch writes its own slice ``<table>/micro_batch=<n>`` with
  overwrite, so a batch replayed after a failure replaces what it wrote
  before instead of adding to it;
* a batch reads earlier state only from Spark's state store or from slices with
  a smaller batch id, so a replay sees exactly what the first attempt saw.

Aggregates that must be exact across increments (distinct counts) keep their
per-batch contributions and recompute only the keys a batch touched, then
upsert those keys into a target table kept in buckets.  No watermark is used: late
rows always count and state never expires, as the reports require.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from .. import profiles as P
from ..operators.merge import merge_by_key, read_merged
from ..plans.intake import grid_cells, grid_lines, loaded_by_submission, packed_lines, parse_packed, with_profile
from ..plans.ledger import classify_batches, ledger_mentions
from ..plans.sales import sales_facts
from ..session import is_missing_path

STREAM_GRID_COLUMNS = ["po_no", "source_header", "business_outlet", "bill_to", "supplier_item_code", "item_name",
                       "uom", "quantity_required", "unit_price", "amount_required", "order_date",
                       "delivery_date_required", "order_type"]


#: Keeps stream state on the executors' disks, so that it may outgrow their memory; map states need it.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Hashed groups in which an increment's submissions are looked up among those seen.
SEEN_GROUPS = 256


class BatchStore:
    """Per-micro-batch slices of named tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's slice of ``name``; returns it as written, so that nothing is computed again."""
        path = f"{self.path(name)}/micro_batch={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self, name: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """All slices of ``name`` (optionally only those up to a micro-batch id), without the slice id."""
        full = T.StructType(schema.fields + [T.StructField("micro_batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(self.path(name))
            df.limit(0).collect()
        except Exception as err:
            if is_missing_path(err):
                return self.spark.createDataFrame([], schema)
            raise
        if upto is not None:
            df = df.where(F.col("micro_batch") <= upto)
        return df.select(*schema.fieldNames())


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# Intake


class _FirstLandings(StatefulProcessor):
    """Passes on the earliest row of each submission not seen in an earlier increment."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "submission_id string", "seen boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = pd.concat(rows).sort_values("landed_at", kind="stable").drop_duplicates("submission_id")
        new = first[[not self.seen.containsKey((i,)) for i in first["submission_id"]]]
        for i in new["submission_id"]:
            self.seen.updateValue((i,), (True,))
        yield new

    def close(self) -> None:
        pass


def first_landings(forms: DataFrame) -> DataFrame:
    """Each submission's earliest row of the increment it first lands in; later landings are dropped.

    The ids seen so far, and nothing else, live in Spark's state store, so an increment reads no earlier one.
    Submissions are handled in hashed groups, since a call into Python for each would take most of the time.
    """
    forms.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    grouped = forms.withColumn("__group", F.pmod(F.xxhash64("submission_id"), F.lit(SEEN_GROUPS))).groupBy("__group")
    return grouped.transformWithStateInPandas(_FirstLandings(), forms.schema, "append", "none")


def _put_orders(rows: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write an increment's lines and quarantine in one job, replacing what an earlier attempt wrote."""
    rows.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/orders/micro_batch={batch_id}")


def read_orders(spark: SparkSession, out_dir: str, outcome: str, schema: T.StructType) -> DataFrame:
    """The ``lines`` or the ``rejects`` that an intake stream wrote so far."""
    dealt = T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])
    return BatchStore(spark, out_dir).read("orders", dealt).where(F.col("outcome") == outcome).drop("outcome")


def start_packed_intake(spark: SparkSession, forms: DataFrame, ledger: Callable[[], DataFrame], out_dir: str,
                        checkpoint: str, run_date, supplier: str, available_now: bool = True) -> StreamingQuery:
    """Emit PO lines for submissions at their first landing; later landings are ignored.

    ``ledger`` is called for every increment, so POs loaded meanwhile are
    excluded.  :func:`read_orders` gives the lines and the rejected submissions.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_packed(with_profile(batch, P.STANDARD))
        _put_orders(packed_lines(parsed, loaded_by_submission(ledger()), run_date, supplier, with_rejects=True),
                    out_dir, batch_id)

    return _start(first_landings(forms), process, checkpoint, available_now)


def start_grid_intake(spark: SparkSession, forms: DataFrame, ledger: Callable[[], DataFrame], out_dir: str,
                      checkpoint: str, supplier: str, available_now: bool = True) -> StreamingQuery:
    """Grid lines for submissions at their first landing, ledger re-read per increment."""
    def process(batch: DataFrame, batch_id: int) -> None:
        _put_orders(grid_lines(grid_cells(batch), loaded_by_submission(ledger()), supplier, with_rejects=True),
                    out_dir, batch_id)

    return _start(first_landings(forms), process, checkpoint, available_now)


# ---------------------------------------------------------------------------
# Ledger


FIRST_SEEN_SCHEMA = T.StructType([T.StructField("po_no", T.StringType()),
                                  T.StructField("first_seen_at", T.TimestampNTZType())])


def start_ledger(spark: SparkSession, logs: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep, per PO, the earliest modification time of a success log naming it.

    The per-PO minimum lives in Spark's state store (no watermark, so it never
    expires); each increment writes only the POs whose value changed.
    """
    store = BatchStore(spark, out_dir)
    firsts = ledger_mentions(logs).groupBy("po_no").agg(F.min("modified_at").alias("first_seen_at"))

    def process(batch: DataFrame, batch_id: int) -> None:
        store.put("updates", batch, batch_id)

    writer = (firsts.writeStream.outputMode("update").foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger the ledger stream built: each PO with the first time it was seen."""
    updates = BatchStore(spark, out_dir).read("updates", FIRST_SEEN_SCHEMA)
    return updates.groupBy("po_no").agg(F.min("first_seen_at").alias("first_seen_at"))


# ---------------------------------------------------------------------------
# Import outcomes

RUN_FIELDS = ["batch_id", "host", "run_date", "staged_at", "feed", "row_count", "consumed", "po_nos"]
LOG_FIELDS = ["path", "modified_at", "content"]


def tag_runs(runs: DataFrame) -> DataFrame:
    """Staged batches in the shared arrival layout of the outcome stream."""
    return runs.select(F.lit("run").alias("kind"), *RUN_FIELDS,
                       *[F.lit(None).cast(t).alias(c) for c, t in
                         [("path", "string"), ("modified_at", "timestamp_ntz"), ("content", "binary")]])


def tag_logs(logs: DataFrame) -> DataFrame:
    """Importer log files in the shared arrival layout of the outcome stream."""
    return logs.select(F.lit("log").alias("kind"),
                       *[F.lit(None).cast(t).alias(c) for c, t in
                         [("batch_id", "string"), ("host", "string"), ("run_date", "date"),
                          ("staged_at", "timestamp_ntz"), ("feed", "string"), ("row_count", "bigint"),
                          ("consumed", "boolean"), ("po_nos", "array<string>")]],
                       *LOG_FIELDS)


def start_import_outcomes(spark: SparkSession, arrivals: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep every batch's outcome current as batches and logs arrive (a union of both, see tag_*).

    A new error log changes the outcome of the batches it names, which may have
    arrived long before; those batches are re-classified and upserted.
    """
    store = BatchStore(spark, out_dir)
    runs_schema = T.StructType([f for f in arrivals.schema.fields if f.name in RUN_FIELDS])
    logs_schema = T.StructType([f for f in arrivals.schema.fields if f.name in LOG_FIELDS])

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new_runs = batch.where(F.col("kind") == "run").select(*RUN_FIELDS)
        new_logs = batch.where((F.col("kind") == "log") & F.col("path").contains("/log/")).select(*LOG_FIELDS)
        store.put("runs", new_runs, batch_id)
        store.put("errors", new_logs, batch_id)
        runs = store.read("runs", runs_schema, upto=batch_id)
        errors = store.read("errors", logs_schema, upto=batch_id)
        touched = classify_batches(runs, new_logs).where(F.col("outcome") == "failed").select("batch_id")
        affected = runs.join(new_runs.select("batch_id").unionByName(touched).distinct(), "batch_id")
        outcomes = classify_batches(affected, errors).select("batch_id", "host", "run_date", "feed", "outcome",
                                                             "error_text")
        merge_by_key(spark, outcomes, f"{out_dir}/outcomes", ["batch_id"])
        batch.unpersist()

    return _start(arrivals, process, checkpoint, available_now)


OUTCOME_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("batch_id", T.StringType()), ("host", T.StringType()), ("run_date", T.DateType()), ("feed", T.StringType()),
    ("outcome", T.StringType()), ("error_text", T.StringType())]])


def read_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current outcome of every batch the outcome stream has seen."""
    return read_merged(spark, f"{out_dir}/outcomes", OUTCOME_SCHEMA)


# ---------------------------------------------------------------------------
# Daily intake counts

COUNT_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("sheet", T.StringType()),
                             T.StructField("submission_id", T.StringType()), T.StructField("n", T.LongType())])
DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("sheet", T.StringType()),
                             T.StructField("n_rows", T.LongType()), T.StructField("n_submissions", T.LongType())])


def start_daily_intake(spark: SparkSession, forms: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Rows and distinct submissions per submission day and sheet; late rows update their day."""
    store = BatchStore(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("submitted_at").alias("day"), "sheet", "submission_id") \
            .agg(F.count("*").alias("n"))
        store.put("counts", counts, batch_id)
        keys = counts.select("day", "sheet").distinct()
        history = store.read("counts", COUNT_SCHEMA, upto=batch_id).join(keys, ["day", "sheet"])
        totals = history.groupBy("day", "sheet").agg(F.sum("n").alias("n_rows"),
                                                     F.countDistinct("submission_id").alias("n_submissions"))
        merge_by_key(spark, totals, f"{out_dir}/daily", ["day", "sheet"])

    return _start(forms, process, checkpoint, available_now)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current daily counts per submission day and sheet."""
    return read_merged(spark, f"{out_dir}/daily", DAILY_SCHEMA)


# ---------------------------------------------------------------------------
# Monthly sales per rep

CONTRIB_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("month", T.StringType()), ("sales_rep", T.StringType()), ("invoice_id", T.LongType()),
    ("account_id", T.LongType()), ("amount", T.DecimalType(37, 8))]])
REP_MONTH_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("month", T.StringType()), ("sales_rep", T.StringType()), ("sales_amount", T.DoubleType()),
    ("n_invoices", T.LongType()), ("n_customers", T.LongType()), ("n_lines", T.LongType())]])


def start_sales_month_upsert(spark: SparkSession, invoice_lines: DataFrame, tables: dict[str, DataFrame],
                             out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge newly invoiced lines into monthly totals per rep; distinct counts stay exact.

    Lines meet the other tables by shuffles: a broadcast would send these through the driver for every increment.
    """
    store = BatchStore(spark, out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        facts = sales_facts({t: df.hint("merge") for t, df in {**tables, "invoice_lines": batch}.items()})
        contrib = facts.select(F.date_format("invoice_date", "yyyy-MM").alias("month"),
                               F.nullif(F.trim("rep_name"), F.lit("")).alias("sales_rep"),
                               "invoice_id", "account_id", "amount")
        contrib = store.put("contrib", contrib, batch_id)
        keys = contrib.select("month", "sales_rep").distinct()
        c = store.read("contrib", CONTRIB_SCHEMA, upto=batch_id).alias("c")
        k = keys.alias("k")
        history = c.join(k, (F.col("c.month") == F.col("k.month"))
                         & F.col("c.sales_rep").eqNullSafe(F.col("k.sales_rep"))).select("c.*")
        totals = history.groupBy("month", "sales_rep").agg(
            F.sum("amount").cast("double").alias("sales_amount"),
            F.countDistinct("invoice_id").alias("n_invoices"), F.countDistinct("account_id").alias("n_customers"),
            F.count("*").alias("n_lines"))
        merge_by_key(spark, totals, f"{out_dir}/rep_month", ["month", "sales_rep"])

    return _start(invoice_lines, process, checkpoint, available_now)


def read_rep_month(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monthly sales per rep."""
    return read_merged(spark, f"{out_dir}/rep_month", REP_MONTH_SCHEMA)
