"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by document and position within,
so one pass over each partition streams every line's occurrences in order and
sees where a new document begins.  The answer is a compressed bitmap per
document, 64 lines to a word and only the words that drop something; texts are
never shuffled to decide.

A line in very many documents is cut into ``SPLITS`` ranges by document, each
counted on its own and summed per line, so no hash is bound to one task.

A line's key is the line without ASCII white space at both ends and with A-Z in
lower case.  A null or empty text is one empty line, which has no key and always
stays.  Rows repeated with the same id and text are one document and get the
same bitmap; null ids are legal.  Everything is built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ASCII_SPACE, materialize, text_hash

MIN_DOCS = 10
MIN_CHARS = 1
SPLITS = 32


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_occurrences(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, text_hash, pos, line)``: the hashed key of every line long enough to judge."""
    lower = F.translate(F.coalesce(F.col("text"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    lines = docs.select("doc_id", text_hash().alias("text_hash"), F.posexplode(F.split(lower, "\n", -1)))
    key = F.trim(F.col("col"), F.lit(ASCII_SPACE))
    return lines.where(F.length(key) >= min_chars).select("doc_id", "text_hash", "pos", F.xxhash64(key).alias("line"))


def drop_bitmaps(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                 keep_first: bool = False) -> DataFrame:
    """``(doc_id, text_hash, dropped)`` for the documents that lose a line.

    ``dropped`` maps a word's number to its 64 bits; bit ``i`` of word ``w`` is
    line ``64 * w + i``.  Lines found in at least ``min_docs`` documents are
    dropped everywhere, or with ``keep_first`` everywhere but at their first
    occurrence in (doc_id, position) order.
    """
    lines = materialize(line_occurrences(docs, min_chars), "lines") \
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(SPLITS)))
    ranged = lines.repartitionByRange("line", "part").sortWithinPartitions(
        "line", "part", "doc_id", "text_hash", "pos")
    stream = Window.partitionBy("line", "part").orderBy("doc_id", "text_hash", "pos")
    doc = F.struct("doc_id", "text_hash")
    opens = F.when(F.lag(doc).over(stream).eqNullSafe(doc), 0).otherwise(1)
    parts = ranged.withColumn("opens", opens).groupBy("line", "part").agg(
        F.sum("opens").alias("docs"), F.min(F.struct("doc_id", "text_hash", "pos")).alias("first"))
    common = parts.groupBy("line").agg(F.sum("docs").alias("docs"), F.min("first").alias("first")) \
        .where(F.col("docs") >= min_docs).select("line", "first")
    hits = lines.join(parts.select("line", "part").join(common, "line"), ["line", "part"])
    if keep_first:
        hits = hits.where(~F.struct("doc_id", "text_hash", "pos").eqNullSafe(F.col("first")))
    words = hits.groupBy("doc_id", "text_hash", F.expr("pos div 64").cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return words.groupBy("doc_id", "text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def with_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` plus ``__dropped``, the document's bitmap or null when it keeps every line."""
    marks = bitmaps.select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"),
                           F.col("dropped").alias("__dropped"))
    return docs.join(marks, F.col("doc_id").eqNullSafe(F.col("__id")) & (text_hash() == F.col("__hash")), "left") \
        .drop("__id", "__hash")


def kept_text(text: Column, dropped: Column) -> Column:
    """The text without its dropped lines; as it was (null stays null) when nothing is dropped."""
    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at(dropped, F.floor(i / 64).cast("int")), F.lit(0).cast("bigint"))
        return F.getbit(bits, F.pmod(i, F.lit(64))) == 0

    return F.when(dropped.isNull(), text).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))


def drop_common_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                      keep_first: bool = False) -> DataFrame:
    """``docs`` with all its columns, common lines cut out of ``text``."""
    marked = with_bitmaps(docs, drop_bitmaps(docs, min_docs, min_chars, keep_first))
    return marked.withColumn("text", kept_text(F.col("text"), F.col("__dropped"))).drop("__dropped")


def line_dedup_digest(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, n_lines, n_dropped, kept_sha256)``: what line removal leaves of each document."""
    marked = with_bitmaps(docs.select("doc_id", "text"), drop_bitmaps(docs, min_docs, min_chars))
    text, dropped = F.coalesce(F.col("text"), F.lit("")), F.col("__dropped")
    n_dropped = F.aggregate(F.map_values(dropped), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits))
    return marked.select(
        "doc_id", F.size(_lines(text)).cast("bigint").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0).cast("bigint")).alias("n_dropped"),
        F.sha2(kept_text(text, dropped), 256).alias("kept_sha256"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that ten or more landed documents share, from all of them."""
    return line_dedup_digest(read_table(spark, data_dir, "documents"))
