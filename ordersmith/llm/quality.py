"""Quality classifier by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text is compressed with each, in pieces so that its whole length meets
a fresh dictionary; the difference of the two sizes, relative to the text, says
which kind it resembles.  A logistic curve fitted on other labelled texts turns
the difference, and how far the text compresses at all, into a probability.

Fitting uses a bounded hash sample of labelled rows of any length.  The curve's texts
are measured whole where they lie, and every text is scored whole.
Null and empty texts compress to nothing and get the score of an empty text.  A
document labelled twice counts as good if any label says so.  Where labels name
only one class every score is that class, and 1 where there are no labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

#: Texts per class behind the dictionaries, and texts per class the curve is fitted on.
DICTIONARY_TEXTS, CURVE_TEXTS = 2000, 3000
#: A dictionary holds far less than a long text, so it learns from passages spread evenly over each whole text.
PASSAGES, PASSAGE_CHARS = 8, 2500
DICTIONARY_BYTES = 112_640
PIECE_BYTES = 16_384
LEVEL = 3
ACCEPT = 0.3


def _dictionary(texts: list[bytes]) -> zstd.ZstdCompressionDict:
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, texts)
    except zstd.ZstdError:  # too few texts to train on: they serve as the dictionary themselves
        raw = b"\n".join(texts)[-DICTIONARY_BYTES:].ljust(8, b"\n")
        return zstd.ZstdCompressionDict(raw, dict_type=zstd.DICT_TYPE_RAWCONTENT)


def measures(texts: list[bytes], good: zstd.ZstdCompressionDict, bad: zstd.ZstdCompressionDict) -> np.ndarray:
    """Per text: size difference by length and by size, compressed share and its log, log length; and their products."""
    packers = [zstd.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False, write_dict_id=False)
               for d in (good, bad)]
    sizes = np.array([[sum(len(p.compress(t[i:i + PIECE_BYTES])) for i in range(0, len(t), PIECE_BYTES))
                       for p in packers] for t in texts], dtype=float).reshape(-1, 2)
    length = np.array([len(t) for t in texts], dtype=float) + 1
    by_good, by_bad = sizes.T + 1
    base = np.stack([(by_bad - by_good) / length, (by_bad - by_good) / np.maximum(by_good, by_bad),
                     by_good / length, np.log(by_good / length), np.log(length)], axis=1)
    i, j = np.triu_indices(base.shape[1])
    return np.hstack([base, base[:, i] * base[:, j]])


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps: (mean, scale, coefficients)."""
    mean, scale = x.mean(0), x.std(0) + 1e-9
    z = np.hstack([np.ones((len(x), 1)), (x - mean) / scale])
    weight, w, ridge = weight / weight.sum(), np.zeros(z.shape[1]), 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = z.T @ (weight * (p - y)) + ridge * w
        w = w - np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), slope)
    return mean, scale, w


def passages_of(text: str) -> Column:
    """Passages spread evenly from a text's start to its end; they cover it all where it is short enough."""
    length = F.length(text)
    last = F.least(F.ceil(length / PASSAGE_CHARS).cast("int"), F.lit(PASSAGES)) - 1
    room = F.greatest(length - PASSAGE_CHARS, F.lit(0)).cast("long")
    return F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.substr(
        F.col(text), (F.floor(room * i / F.greatest(last, F.lit(1))) + 1).cast("int"), F.lit(PASSAGE_CHARS)))


def fit(docs: DataFrame, marks: DataFrame) -> Callable[[list[bytes]], np.ndarray]:
    """A scoring function from ``docs(doc_id, text)`` and their ``marks(doc_id, quality)``.

    The sample is drawn from the marks, so only its few thousand ids meet the texts.
    """
    marks = marks.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    counts = {r["quality"]: r["count"] for r in marks.groupBy("quality").count().collect()}
    if len(counts) < 2:
        only = float(next(iter(counts), 1))
        return lambda batch: np.full(len(batch), only)
    wanted = DICTIONARY_TEXTS + CURVE_TEXTS
    draw = F.pmod(F.xxhash64(F.lit(8), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.when(F.col("quality") == 1, wanted / counts[1]).otherwise(wanted / counts[0])
    drawn = F.broadcast(marks.where(draw < share).select("doc_id", "quality",
                                                         F.xxhash64(F.lit(9), "doc_id").alias("turn")))
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(drawn, "doc_id").drop("doc_id")
    turns = {k: np.sort(own) for k, own in sample.select("quality", "turn").toPandas().groupby("quality").turn}
    if len(turns) < 2:
        return lambda batch: np.full(len(batch), counts[1] / (counts[0] + counts[1]))
    last = {k: int(own[min(DICTIONARY_TEXTS, (len(own) + 1) // 2) - 1]) for k, own in turns.items()}
    first = F.col("turn") <= F.when(F.col("quality") == 1, last[1]).otherwise(last[0])
    passages = sample.where(first).select("quality", "turn", F.explode(passages_of("text")).alias("text"))
    known = {k: _dictionary([t.encode() for t in rows.text]).as_bytes()
             for k, rows in passages.toPandas().sort_values(["turn", "text"]).groupby("quality")}
    good, bad = known[1], known[0]

    @F.pandas_udf("array<double>")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(measures([t.encode() for t in texts], zstd.ZstdCompressionDict(good),
                                          zstd.ZstdCompressionDict(bad))), dtype=object)

    whole = [k for k, own in turns.items() if own[-1] <= last[k]]  # classes too small to set texts aside
    curve = sample.where(~first | F.col("quality").isin(whole)).select("quality", "turn", measured("text").alias("x")) \
        .toPandas().sort_values("turn")
    weight = curve.quality.map(counts) / curve.groupby("quality").quality.transform("size")
    mean, scale, w = _fit_curve(np.array(curve.x.tolist()), curve.quality.to_numpy(float), weight.to_numpy(float))

    def score(batch: list[bytes]) -> np.ndarray:
        x = measures(batch, zstd.ZstdCompressionDict(good), zstd.ZstdCompressionDict(bad))
        return 1 / (1 + np.exp(-np.clip(w[0] + ((x - mean) / scale) @ w[1:], -30, 30)))
    return score


def held_out() -> Column:
    """True for the documents whose labels are kept for checking."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def usable_marks(labels: DataFrame) -> DataFrame:
    """``(doc_id, quality)`` of the labelled documents a model may learn from."""
    return labels.where(~held_out()).groupBy("doc_id").agg(F.max("quality").alias("quality"))


def score_column(model: Callable[[list[bytes]], np.ndarray]) -> Callable[[str], Column]:
    """The fitted model as a column function of a text column."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model([(t or "").encode() for t in texts]))
    return score


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept``, columns unchanged."""
    return docs.where(score_column(fit(docs, usable_marks(labels)))("text") >= accept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, held_out, score, predicted)``: how likely each landed document is a good one."""
    docs = read_table(spark, data_dir, "documents")
    score = score_column(fit(docs, usable_marks(read_table(spark, data_dir, "labels"))))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
