"""Exact-size stratified sampling of keys, reproducible by seed.

Each key gets a pseudo-random rank ``xxhash64(seed, key)``; a stratum's sample
is its ``k`` keys with the smallest ranks, which is a uniform random subset of
exactly ``k`` keys.  Ranking a whole large stratum would put it in one task,
so a mergeable quantile sketch first brackets the k-th rank between two
thresholds.  Keys at or under the lower one are taken outright (counted, not
sorted); only the narrow band between the thresholds is ranked to fill the
remaining places.  A stratum whose bracket misses ``k`` ranks all its keys, so
the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

#: Rank-error allowance around the target quantile; the sketch's own error at
#: accuracy 10000 is 0.01% of a stratum, far inside it.
SLACK = 0.001
ACCURACY = 10_000


def sample_keys(keys: DataFrame, stratum: str, key: str, fraction: float, seed: int,
                slack: float = SLACK) -> DataFrame:
    """(stratum, key) rows for exactly ceil(fraction x n) distinct keys per stratum.

    The distinct keys are written once, since finding the thresholds and filling the places read them again.
    """
    ranked = written(keys.select(stratum, key).distinct(), "sample_keys").withColumn("__r", F.xxhash64(F.lit(seed), F.col(key)))
    qs = [max(0.0, fraction - slack), min(1.0, fraction + slack)]
    stats = ranked.groupBy(stratum).agg(F.count("*").alias("__n"),
                                        F.percentile_approx("__r", qs, ACCURACY).alias("__t"))
    stats = stats.select(stratum, F.ceil(F.col("__n") * F.lit(fraction)).cast("bigint").alias("__k"),
                         F.col("__t")[0].alias("__lo"), F.col("__t")[1].alias("__hi"))
    tagged = ranked.join(stats, stratum)
    bracket = tagged.groupBy(stratum, "__k").agg(
        F.count(F.when(F.col("__r") <= F.col("__lo"), 1)).alias("__c_lo"),
        F.count(F.when(F.col("__r") <= F.col("__hi"), 1)).alias("__c_hi"))
    ok = (F.col("__c_lo") <= F.col("__k")) & (F.col("__k") <= F.col("__c_hi"))
    bounds = bracket.select(
        stratum, ok.alias("__ok"),
        F.when(ok, F.col("__c_lo")).otherwise(F.lit(0)).alias("__taken"))
    scoped = tagged.join(bounds, stratum)
    sure = F.col("__ok") & (F.col("__r") <= F.col("__lo"))
    band = ~F.col("__ok") | ((F.col("__r") > F.col("__lo")) & (F.col("__r") <= F.col("__hi")))
    taken = scoped.where(sure).select(stratum, key)
    w = Window.partitionBy(stratum).orderBy("__r", key)
    filled = (scoped.where(band).withColumn("__pos", F.row_number().over(w))
              .where(F.col("__pos") <= F.col("__k") - F.col("__taken")).select(stratum, key))
    return taken.unionByName(filled)
