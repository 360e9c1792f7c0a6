"""Sharding by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring
table is kept or broadcast.  As shards are appended a key either stays or jumps
into a new shard, so growing from n to n + 1 shards moves about 1 / (n + 1) of
the keys, all of them into the new shard.

Everything is column expressions.  Jump hashing draws one pseudo-random number
per jump; here ``xxhash64(key, current shard)`` supplies it.

Rows with a null or repeated key are legal: equal keys share a shard, null is a
key like any other.  A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize, number_within

SHARDS = 8


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, as an int from 0.

    The walk visits ever larger shards and ends before it leaves the range, so
    ``shards`` steps always suffice.
    """
    def step(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        jump = F.least(F.floor((at + 1) / draw), F.lit(1 << 52)).cast("bigint")
        return F.when(at < shards, F.struct(at.alias("shard"), jump.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("bigint").alias("shard"), F.lit(0).cast("bigint").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda s: s["shard"].cast("int"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``, one row per document.

    ``size`` is the text's UTF-8 bytes plus one for a separator, ``slot`` the
    gapless place within the shard, ``grown_shard`` the shard after one more is
    appended.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard")), "shards")
    return number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, files_per_shard: int = 1) -> None:
    """Write ``docs`` as Parquet with one folder ``shard=N`` per shard, all columns kept."""
    spread = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    (docs.withColumn("shard", jump_shard(F.col("doc_id"), shards))
     .repartition(shards * files_per_shard, F.col("shard"), spread)
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every landed document into one of eight shards."""
    return shard_documents(read_table(spark, data_dir, "documents"))
