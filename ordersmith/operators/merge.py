"""Keyed changes to Parquet tables that are kept in buckets of their keys.

Plain Parquet has no MERGE.  A table is partitioned by a hash of its key, and a change rewrites only the buckets that
hold a changed key.  Spark writes new files beside the old ones and swaps a bucket's folder when the job
commits, so a job that breaks off before leaves the table as it was.  One that breaks off while it commits may
have swapped some buckets only; both functions here can simply run again, and then settle the rest.

A table keeps the number of buckets it was first written with, so callers pass the same number every time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import is_missing_path, work_path

#: Buckets of a table, unless the caller knows it to be large.
BUCKETS = 16


def _stored(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The kept rows with their ``__bucket``; None for a table not written yet."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("__bucket", T.IntegerType())]))
    try:
        return reader.parquet(table_path)
    except Exception as err:
        if is_missing_path(err):
            return None
        raise


def _replace_buckets(rows: DataFrame, table_path: str) -> None:
    (rows.hint("rebalance", "__bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("__bucket").parquet(table_path))


def _bucket(buckets: int, *key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def read_merged(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a table kept in buckets, or an empty frame with ``schema``."""
    rows = _stored(spark, table_path, schema)
    if rows is None:
        if schema is None:
            raise FileNotFoundError(table_path)
        return spark.createDataFrame([], schema)
    return rows.drop("__bucket")


def merge_by_key(spark: SparkSession, updates: DataFrame, table_path: str, keys: list[str],
                 buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``updates`` into the table at ``table_path`` by ``keys``; returns the whole table.

    Keys compare null-safely, so a null key value is a key like any other.
    """
    staged = work_path(spark, "updates")
    updates.withColumn("__bucket", _bucket(buckets, *map(F.col, keys))).write.parquet(staged)
    updates, schema = spark.read.parquet(staged), updates.schema
    stored = _stored(spark, table_path, schema)
    if stored is None:
        _replace_buckets(updates, table_path)
    elif touched := [r[0] for r in updates.select("__bucket").distinct().collect()]:
        old = stored.where(F.col("__bucket").isin(touched)).alias("old")
        same = F.lit(True)
        for key in ["__bucket", *keys]:
            same = same & F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
        _replace_buckets(old.join(updates.alias("new"), same, "left_anti").unionByName(updates), table_path)
    return read_merged(spark, table_path, schema)


def _checksums(rows: DataFrame) -> DataFrame:
    """Per bucket the number of rows and two sums of their hashes, in which nulls and nested values count."""
    parts = []
    for field in rows.schema:
        value = F.col(field.name)
        nested = isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType))
        parts += [F.to_json(value, {"ignoreNullFields": "false"}) if nested else value, value.isNull()]
    return rows.select("__bucket", F.xxhash64(*parts).alias("h")).groupBy("__bucket").agg(
        F.count("*").alias("n"), F.bit_xor("h").alias("x"), F.sum(F.col("h") % (1 << 31)).alias("s"))


def refresh_copy(spark: SparkSession, source: DataFrame, table_path: str, key: Column,
                 buckets: int = BUCKETS) -> DataFrame:
    """Make the copy kept at ``table_path`` equal to ``source``; returns ``(row_key, change)`` for all that differed.

    ``key`` names a row as text.  Both sides are summed up by bucket, and only buckets whose sums differ are
    compared and written, wherever in them rows are ``new``, ``changed`` or ``gone``.
    """
    source = source.withColumn("__bucket", _bucket(buckets, key))
    fields = [f for f in source.schema if f.name != "__bucket"]
    stored = _stored(spark, table_path, T.StructType(fields))
    if stored is None:
        stored = source.limit(0)
    sums = _checksums(source).unionByName(_checksums(stored)).groupBy("__bucket", "n", "x", "s").count()
    differing = [r[0] for r in sums.where("count = 1").select("__bucket").distinct().collect()]
    new, old = (side.where(F.col("__bucket").isin(differing)) for side in (source, stored))
    row = F.struct(*[F.col(f.name) for f in fields])
    sides = new.select(key.alias("row_key"), row.alias("new")).join(
        old.select(key.alias("row_key"), row.alias("old")), "row_key", "full")
    change = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone").otherwise("changed")
    changes = work_path(spark, "changes")
    sides.where(~F.col("new").eqNullSafe(F.col("old"))).select("row_key", change.alias("change")).write.parquet(changes)
    if differing:
        _replace_buckets(new, table_path)
        filled = {r[0] for r in new.select("__bucket").distinct().collect()}
        for emptied in set(differing) - filled:
            spark.createDataFrame([], T.StructType(fields)).write.mode("overwrite").parquet(f"{table_path}/__bucket={emptied}")
    return spark.read.parquet(changes)
