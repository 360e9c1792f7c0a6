"""Helpers the corpus operators share: written intermediates, distributed numbering, document keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import work_path

#: White space that separates words and is stripped from lines: space, tab, LF, VT, FF, CR.
ASCII_SPACE = " \t\n\x0b\x0c\r"
#: One word: a run of anything else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a reread of files, never a new
    run of what came before.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash(text: str = "text") -> Column:
    """64-bit hash of a text; a null text hashes like an empty one."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def with_key(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``__id`` and ``__hash``, which name a document by id and text and are never null."""
    return docs.withColumn("__id", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("__hash", text_hash())


def number_within(df: DataFrame, group: str, order: list[str], name: str, spread: int = 1024) -> DataFrame:
    """``df`` plus ``name``: a gapless number from 0 within each ``group``.

    A group may hold most of the table, so it is cut into ``spread`` hashed
    slices: rows are numbered inside their slice, and each slice starts where
    the counts of the slices before it end.  ``group`` must not be null.
    ``df`` is evaluated twice, so it should be a written table.
    """
    sliced = df.withColumn("__slice", F.pmod(F.xxhash64(*order), F.lit(spread)))
    before = Window.partitionBy(group).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(group, "__slice").agg(F.count("*").alias("__n"))
              .select(group, "__slice", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, "__slice").orderBy(*order)
    return (sliced.withColumn("__row", F.row_number().over(inside))
            .join(starts, [group, "__slice"])
            .withColumn(name, (F.col("__start") + F.col("__row") - 1).cast("bigint"))
            .drop("__slice", "__row", "__start"))
