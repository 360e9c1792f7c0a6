"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Divided by the source's size it is the
number of copies a document is expected to get; longer documents get somewhat
more of them than short ones.  The whole part is certain: so many copies are
taken outright.  What remains is an inclusion probability p.  With a uniform u
per document, documents are ranked by the random odds u / (1 - u) divided by
the inclusion odds p / (1 - p), and the smallest ranks are taken until the
source's remaining words are reached.  The sample thus has a fixed size in
words and inclusion probabilities very close to p.

The cut-off rank of a source is found by summing words per rank bin, then
within the bin that crosses the target, then over the few rows left.  A source
that holds most of the table never meets in one task, and the result of it all
is one small row per source that any pass over the documents can apply.

u comes from a hash of the row, so reruns agree.  Texts without a word (null,
empty, blank) have size 0 and add nothing.  A null source is a source, ordered
last.  Rows repeated with the same id and text share a rank and are taken
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import WORD_PATTERN, materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
#: How far expected copies lean towards long documents (0: all alike), and the size where the lean is half.
TILT, HALF_SIZE = 0.5, 500
BINS = 4096


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` plus its size in words, ``__size``, and its uniform number, ``__u``."""
    return docs.withColumn("__size", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")) \
        .withColumn("__u", (F.shiftrightunsigned(F.xxhash64(F.lit(17), "doc_id", "text"), 12) + 0.5)
                    / F.lit(float(1 << 52)))


def _lean(size: Column) -> Column:
    return size / (size + HALF_SIZE)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_copies: int) -> DataFrame:
    """Targets per source: ``(source, source_size, lean, target)``.

    Sources in code point order weigh ``weights``, repeating, and share
    ``share`` times all words.  A target stops at ``max_copies`` times its
    source; the excess goes to the others by weight until none is above.  That
    is a common level: target = min(cap, level * weight).
    """
    per = sizes.groupBy("source").agg(F.sum("__size").alias("source_size"),
                                      F.sum(F.col("__size") * _lean(F.col("__size"))).alias("leaning"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    cap = F.col("source_size") * F.lit(float(max_copies))
    per = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)) \
        .withColumn("cap", cap).withColumn("full_at", F.col("cap") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(share) - capped) / open_weight
    per = per.withColumn("level", level)
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return per.select("source", "source_size",
                      F.when(F.col("source_size") > 0, F.col("leaning") / F.col("source_size")).otherwise(0.0)
                      .alias("lean"),
                      F.least(F.col("cap"), F.coalesce(settled * F.col("weight"), F.col("cap"))).alias("target"))


def _ranked(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """``sizes`` with certain copies ``__whole`` and rank ``__rank`` in (0, 1), null when nothing is left to draw."""
    plan = targets.withColumnRenamed("source", "__source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    room = F.least(F.col("__ratio"), F.lit(float(max_copies)) - F.col("__ratio"))
    odds = (F.col("__u") / (1 - F.col("__u"))) * (1 - F.col("__p")) / F.col("__p")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("__ratio", ratio)
            .withColumn("__copies", F.col("__ratio") + TILT * F.least(room, F.lit(1.0))
                        * (_lean(F.col("__size")) - F.col("lean")))
            .withColumn("__whole", F.floor("__copies"))
            .withColumn("__p", F.col("__copies") - F.col("__whole"))
            .withColumn("__odds", F.when((F.col("__p") > 0) & (F.col("__size") > 0), odds))
            .withColumn("__rank", F.col("__odds") / (1 + F.col("__odds")))
            .drop("__ratio", "__copies", "__p", "__odds"))


def _crossing(rows: DataFrame, step: Column) -> DataFrame:
    """Per source, the first ``step`` at which the words taken so far reach what is wanted."""
    so_far = Window.partitionBy("source").orderBy("step")
    sums = rows.groupBy("source", step.alias("step")).agg(F.sum("__size").alias("words"),
                                                          F.first("wanted").alias("wanted"))
    sums = sums.withColumn("upto", F.sum("words").over(so_far))
    return sums.where(F.col("upto") >= F.col("wanted")).groupBy("source").agg(
        F.min_by(F.struct("step", (F.col("wanted") - F.col("upto") + F.col("words")).alias("wanted")), "step")
        .alias("cut")).select(F.col("source").alias("__source"), "cut.*")


def mixing_plan(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                max_copies: int = MAX_COPIES) -> tuple[DataFrame, DataFrame]:
    """``(sizes, plan)``: the written document sizes, and per source its target and ``last_rank`` taken."""
    sizes = materialize(measured(docs).select("doc_id", "source", "__size", "__u"), "sizes")
    targets = materialize(source_targets(sizes, weights, share, max_copies), "targets")
    ranked = _ranked(sizes, targets, max_copies)
    certain = ranked.groupBy("source").agg((F.first("target") - F.sum(F.col("__whole") * F.col("__size")))
                                           .alias("wanted"))
    open_rows = ranked.where(F.col("__rank").isNotNull()).select("source", "__rank", "__size")
    wanted = certain.where(F.col("wanted") > 0).select(F.col("source").alias("__source"), "wanted")
    same = F.col("source").eqNullSafe(F.col("__source"))
    for scale in (BINS, BINS * BINS):
        step = F.floor(F.col("__rank") * scale)
        cut = materialize(_crossing(open_rows.join(wanted, same).drop("__source"), step), "cuts")
        open_rows = open_rows.join(cut, same & (step == F.col("step"))).select("source", "__rank", "__size")
        wanted = cut.select("__source", "wanted")
    before = Window.partitionBy("source").orderBy("__rank").rowsBetween(Window.unboundedPreceding, -1)
    taken = open_rows.join(wanted, same).drop("__source") \
        .withColumn("before", F.coalesce(F.sum("__size").over(before), F.lit(0))) \
        .withColumn("in", F.col("before") + F.col("__size") / 2 <= F.col("wanted"))
    edge = taken.groupBy("source").agg(F.max(F.when(F.col("in"), F.col("__rank"))).alias("within"),
                                       F.min("__rank").alias("lowest"))
    last = edge.select(F.col("source").alias("__source"),
                       F.coalesce("within", F.col("lowest") - F.lit(2.0 ** -52)).alias("last_rank"))
    plan = targets.join(last, same, "left").drop("__source")
    return sizes, materialize(plan, "mix")


def _taken(sizes: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    extra = F.coalesce((F.col("__rank") <= F.col("last_rank")).cast("int"), F.lit(0))
    return _ranked(sizes, plan, max_copies).withColumn("__take", (F.col("__whole") + extra).cast("int"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  max_copies: int = MAX_COPIES) -> DataFrame:
    """The mix itself: each row of ``docs`` repeated as often as it was taken, with its columns unchanged.

    Documents without a word are taken as often as their source's certain copies say.
    """
    _, plan = mixing_plan(docs, weights, share, max_copies)
    rows = measured(docs.select("source", "doc_id", "text", F.struct(*docs.columns).alias("__row")))
    return _taken(rows, plan, max_copies).where(F.col("__take") > 0) \
        .select("__row", F.explode(F.sequence(F.lit(1), F.col("__take")))).select("__row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)``: the words the mix takes of every landed document."""
    sizes, plan = mixing_plan(read_table(spark, data_dir, "documents"))
    return _taken(sizes, plan, MAX_COPIES).select(
        "doc_id", F.col("__size").alias("size"), F.col("source_size"), "target",
        (F.col("__take") * F.col("__size")).alias("taken"))
