"""Quality rules by robust outlier detection on text statistics.

Every document gets a vector of transformed statistics: word length, and the
shares of symbols, duplicate lines, repeated words and capitals.  Per language
and source the minimum covariance determinant (MCD) estimate finds the centre and spread of
the three quarters of documents that lie closest together, so that junk does
not widen what counts as usual.  A document whose Mahalanobis distance from
that centre is beyond the cut-off is rejected.

Estimation follows the nested plan for large data: slices of a group are solved
on their own, the tightest solution of all slices starts the group, and
concentration steps over all its rows refine it.  A step sums moments per
distance bin before anything is shuffled, so a source with most of the
documents costs no task more than another.

Groups below ``MIN_GROUP`` documents are judged together with the other small
groups of their language, or with all small groups.  Null languages and sources
are values like any other.  A null text has no words; such short documents fail
the base rules, as do those that mostly repeat themselves, and take no part in estimates.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import ASCII_SPACE, materialize

SYMBOLS = "#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 50, 50
#: Share of documents the estimate rests on, and the factor that makes it unbiased for normally distributed ones.
COVERAGE, CONSISTENCY = 0.75, 1.41
#: Smallest spread that counts per dimension: word length, symbols, duplicate lines, repeated words, capitals.
LEAST_SPREAD = (0.1, 0.05, 0.15, 0.15, 0.05)
CONFIDENCE = 0.9999
MIN_GROUP, SLICE_ROWS = 200, 4000
STEPS = 2
_SIZE = len(LEAST_SPREAD)
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, " \
          "n_capitals long"
_ESTIMATE = "group string, centre array<double>, precision array<double>, spread double"


def cut_off(confidence: float = CONFIDENCE) -> float:
    """Squared distance that this share of normal documents stays below (chi-squared, Wilson-Hilferty)."""
    part = 2 / (9 * _SIZE)
    return _SIZE * (1 - part + NormalDist().inv_cdf(confidence) * part ** 0.5) ** 3


def text_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines, words in repeated triples, lines with a word, capitals."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # bytes split on ASCII white space only
    lines = [x for x in raw.split(b"\n") if x.strip(ASCII_SPACE.encode())]
    repeated = 0
    if len(words) > 3:
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
        _, triple, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[triple] > 1)
        covered = np.zeros(len(words), bool)
        for i in range(3):
            covered[again + i] = True
        repeated = int(covered.sum())
    letters = np.frombuffer(raw, np.uint8)
    return (len(words), len(text) - len(raw) + sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), int(((letters >= 65) & (letters <= 90)).sum()))


def _count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=[c.split()[0] for c in _COUNTS.split(", ")])


def document_statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, lang, source)``, the counts, ``base_failed`` and the vector ``x`` of every row of ``docs``."""
    counts = F.pandas_udf(_count_texts, _COUNTS)
    stats = docs.select("doc_id", "lang", "source", counts("text").alias("c")).select("doc_id", "lang", "source", "c.*")

    def share(part: str, whole: str) -> Column:
        return F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))

    word_length = F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1)))
    return stats.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                            | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))) \
        .withColumn("x", F.array(word_length, share("n_symbols", "word_chars"), share("n_dup_lines", "n_lines"),
                                 share("n_repeat_words", "n_words"), share("n_capitals", "word_chars")))


def _estimate(group: str, centre: np.ndarray, cov: np.ndarray) -> dict:
    full = CONSISTENCY * cov + np.diag(np.square(LEAST_SPREAD))
    return {"group": group, "centre": centre.tolist(), "precision": np.linalg.inv(full).ravel().tolist(),
            "spread": float(np.linalg.slogdet(full)[1])}


def concentrate(x: np.ndarray, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the rows that lie closest together, from a start at the medians."""
    centre = np.median(x, axis=0)
    cov = np.diag(np.square(1.48 * np.median(np.abs(x - centre), axis=0)))
    n = max(1, int(np.ceil(COVERAGE * len(x))))
    for _ in range(rounds):
        off = x - centre
        distance = np.einsum("ij,jk,ik->i", off, np.linalg.inv(cov + np.diag(np.square(LEAST_SPREAD))), off)
        near = x[np.argpartition(distance, n - 1)[:n]]
        centre, cov = near.mean(0), np.cov(near.T, bias=True)
    return centre, cov


def _solve_slice(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame([_estimate(key[0], *concentrate(np.stack(rows.x)))])


def _merge_bins(key: tuple, bins: pd.DataFrame) -> pd.DataFrame:
    """The estimate from the moments of the nearest bins that hold the covered share of a group."""
    bins = bins.sort_values("bin")
    before = bins.n.cumsum() - bins.n
    near = bins[before < COVERAGE * bins.n.sum()]
    sums = np.stack(near.moments).sum(0) / near.n.sum()
    centre, square = sums[:_SIZE], sums[_SIZE:].reshape(_SIZE, _SIZE)
    return pd.DataFrame([_estimate(key[0], centre, square - np.outer(centre, centre))])


def squared_distance() -> Column:
    """Mahalanobis distance, squared, of ``x`` from ``centre`` under ``precision``."""
    off = [F.col("x")[i] - F.col("centre")[i] for i in range(_SIZE)]
    return sum(F.col("precision")[i * _SIZE + j] * off[i] * off[j] for i in range(_SIZE) for j in range(_SIZE))


def _with_groups(stats: DataFrame) -> DataFrame:
    """``stats`` plus ``group``, the name of the rows judged together, and its ``slices``."""
    sizes = stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
    small = F.when(F.col("n") < MIN_GROUP, F.col("n"))
    pooled = F.sum(small).over(Window.partitionBy("lang"))
    name = F.when(small.isNull(), F.to_json(F.struct("lang", "source"))) \
        .when(pooled >= MIN_GROUP, F.to_json(F.struct("lang"))).otherwise("all")
    named = sizes.withColumn("group", name)
    named = named.withColumn("slices", F.ceil(F.sum("n").over(Window.partitionBy("group")) / SLICE_ROWS))
    named = named.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), "group", "slices")
    return stats.join(named, F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))) \
        .drop("__lang", "__source")


def robust_estimates(grouped: DataFrame) -> DataFrame:
    """``(group, centre, precision, spread)`` from the rows of ``grouped`` that pass the base rules."""
    rows = grouped.where(~F.col("base_failed")).select("doc_id", "group", "slices", "x")
    slices = rows.withColumn("slice", F.pmod(F.xxhash64("doc_id", "x"), F.col("slices")))
    best = slices.groupBy("group", "slice").applyInPandas(_solve_slice, _ESTIMATE).groupBy("group") \
        .agg(F.min_by(F.struct("centre", "precision", "spread"), "spread").alias("e")).select("group", "e.*")
    estimates = materialize(best, "estimates")
    products = [F.col("x")[i] for i in range(_SIZE)] + [F.col("x")[i] * F.col("x")[j]
                                                        for i in range(_SIZE) for j in range(_SIZE)]
    for _ in range(STEPS):
        bins = rows.join(estimates, "group").withColumn("bin", F.floor(16 * F.log(squared_distance() + 1e-6))) \
            .groupBy("group", "bin").agg(F.count("*").alias("n"), F.array(*map(F.sum, products)).alias("moments"))
        estimates = materialize(bins.groupBy("group").applyInPandas(_merge_bins, _ESTIMATE), "estimates")
    return estimates


def judge(docs: DataFrame) -> DataFrame:
    """``(doc_id, counts, base_failed, kept, distance)`` of every row of ``docs``."""
    grouped = materialize(_with_groups(materialize(document_statistics(docs), "statistics")), "grouped")
    return grouped.join(robust_estimates(grouped), "group", "left").withColumn("distance", F.sqrt(squared_distance())) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                (~F.col("base_failed") & (F.col("distance") <= cut_off() ** 0.5)).alias("kept"), "distance")


def document_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every landed document by the base rules and its distance from what its source usually holds."""
    return judge(read_table(spark, data_dir, "documents"))
