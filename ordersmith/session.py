"""Spark session helpers and the shared work folder.

Jobs that persist intermediate tables (ledgers, batches, stream state) write
them under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder must be shared storage on a cluster; the library never invents a
machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ordersmith",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: lineage cuts and persisted tables
    need storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def is_missing_path(err: Exception) -> bool:
    """True when a read failed only because the table has not been written yet.

    That is a missing folder, or a folder without data files (a first write
    that never committed).
    """
    return isinstance(err, AnalysisException) and err.getCondition() in ("PATH_NOT_FOUND",
                                                                         "UNABLE_TO_INFER_SCHEMA")


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder under the checkpoint root for a job's written tables.

    With ``fresh`` the last component gets a unique suffix, so concurrent runs
    never share state unless the caller passes the same path explicitly.
    """
    name = "/".join(parts)
    if fresh:
        name = f"{name}-{uuid.uuid4().hex[:12]}"
    return f"{checkpoint_root(spark)}/ordersmith/{name}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the work folder and read back, for frames that several later steps start from."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
