"""Joins on "text contains needle" (literal, case-sensitive substring).

Spark has no index for substring predicates, so a plain join on
``instr(text, needle) > 0`` compares all pairs.  There are two ways around it,
by which side is the large one:

* :func:`search_texts` looks for a list of needles in long texts.  Each text
  stays one row and is read once for a whole block of needles.
* :func:`contains_pairs` matches short texts with needles that are themselves a
  large table.  Every text is cut into its substrings of each length that a needle
  has, one row per position, and these are equi-joined with the needles.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_path

#: Start positions taken from a text at a time: finding a position in a long text means reading up to it.
PIECE = 1000

#: Characters of needles searched for in one pass over the texts; bounds the search tree a task holds (about 100 MB).
NEEDLE_BLOCK = 1_000_000

#: Needles up to which a built-in test for each costs less than handing the texts to Python.
FEW_NEEDLES = 32


def _found_in(text: Column, needles: list[str]) -> Column:
    """Distinct ``needles`` that ``text`` contains; many are found in one pass over it."""
    if len(needles) <= FEW_NEEDLES:
        return F.filter(F.array(*map(F.lit, needles)), lambda needle: F.contains(text, needle))

    @F.pandas_udf("array<string>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = ahocorasick.Automaton()
        for needle in needles:
            tree.add_word(needle, needle)
        tree.make_automaton()
        for texts in batches:
            yield texts.map(lambda t: list({needle for _, needle in tree.iter(t)}) if t else [])
    return found(text)


def search_texts(texts: DataFrame, text_col: str, key_cols: list[str], needles: DataFrame, needle_col: str,
                 block_chars: int = NEEDLE_BLOCK) -> DataFrame:
    """Distinct (key columns, needle) for every needle that occurs in a text; blank and null ones never do.

    The needles are taken in blocks of about ``block_chars`` characters, each one pass over the texts, so neither
    the number of needles nor the length of a text multiplies rows.
    """
    spark = texts.sparkSession
    path = work_path(spark, "needles")
    needles.select(F.col(needle_col).alias("__needle")).where(F.col(needle_col) != "").distinct().write.parquet(path)
    needles = spark.read.parquet(path)
    n_blocks = (needles.agg(F.sum(F.length("__needle"))).first()[0] or 0) // block_chars + 1
    block = F.pmod(F.xxhash64("__needle"), F.lit(n_blocks))
    found = None
    for i in range(n_blocks):
        wanted = [r[0] for r in needles.where(block == i).collect()]
        hits = F.explode(_found_in(F.col(text_col), wanted) if wanted else F.array().cast("array<string>"))
        pairs = texts.select(*key_cols, hits.alias(needle_col))
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def contains_pairs(texts: DataFrame, text_col: str, key_cols: list[str], needles: DataFrame,
                   needle_col: str) -> DataFrame:
    """Distinct (key columns, needle) for every needle that occurs in a text; blank and null ones never do.

    The distinct needles are written once, as their lengths are needed before the join.
    """
    spark = texts.sparkSession
    path = work_path(spark, "needles")
    needles.select(F.col(needle_col).alias("__needle")).where(F.col(needle_col) != "").distinct().write.parquet(path)
    needles = spark.read.parquet(path)
    lengths = sorted(r[0] for r in needles.select(F.length("__needle")).distinct().collect())
    if not lengths:
        return texts.select(*key_cols, F.col(text_col).alias("__needle")).limit(0) \
            .withColumnRenamed("__needle", needle_col)
    keys = [F.col(c).alias(f"__key{i}") for i, c in enumerate(key_cols)]
    names = [f"__key{i}" for i in range(len(key_cols))]
    text = texts.select(*keys, F.col(text_col).alias("__text")).where(F.length("__text") >= lengths[0])
    pieces = text.select(*names, "__text", F.explode(F.sequence(F.lit(1), F.length("__text"), F.lit(PIECE))).alias("__at")) \
        .select(*names, F.substring("__text", F.col("__at"), F.lit(PIECE + lengths[-1] - 1)).alias("__piece"))
    sized = pieces.select(*names, "__piece", F.explode(F.array(*map(F.lit, lengths))).alias("__n")) \
        .where(F.length("__piece") >= F.col("__n"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("__piece") - F.col("__n") + 1, F.lit(1)))
    cut = sized.select(*names, "__piece", "__n", F.explode(starts).alias("__at")) \
        .select(*names, F.substring("__piece", F.col("__at"), F.col("__n")).alias("__needle"))
    return cut.join(needles, "__needle").select(
        *[F.col(n).alias(c) for n, c in zip(names, key_cols, strict=True)], F.col("__needle").alias(needle_col)).distinct()


def contains_join(texts: DataFrame, text_col: str, needles: DataFrame, needle_col: str) -> DataFrame:
    """Rows of ``texts`` with each distinct needle their text contains, as one more column."""
    pairs = contains_pairs(texts.select(text_col).distinct(), text_col, [text_col], needles, needle_col)
    return texts.join(pairs, text_col).select(*texts.columns, needle_col)
