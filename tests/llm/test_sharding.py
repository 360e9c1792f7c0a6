"""Jump hashing: few moves, all into the new shard; slots without gaps."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from ordersmith.llm import sharding


def test_growing_moves_keys_only_into_the_new_shard(spark):
    keys = spark.range(20000)
    for n in (1, 2, 7, 40):
        moved = keys.select(sharding.jump_shard(F.col("id"), n).alias("a"),
                            sharding.jump_shard(F.col("id"), n + 1).alias("b")).toPandas()
        assert moved.a.between(0, n - 1).all()
        changed = moved[moved.a != moved.b]
        assert (changed.b == n).all()
        assert abs(len(changed) / len(moved) - 1 / (n + 1)) < 0.02
        assert moved.a.value_counts().max() < 1.25 * len(moved) / n


def test_every_row_gets_one_gapless_slot(odd_docs, no_docs, landed):
    for docs in (odd_docs, landed):
        out = sharding.shard_documents(docs).toPandas()
        assert len(out) == docs.count()
        for _, group in out.groupby("shard"):
            assert sorted(group.slot) == list(range(len(group)))
        want = Counter((len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
        assert Counter(zip(out["size"], out.text_crc32, strict=True)) == want
    assert sharding.shard_documents(no_docs).count() == 0


def test_shards_written_as_folders(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs.drop("shard"), str(tmp_path / "out"), shards=3)
    assert spark.read.parquet(str(tmp_path / "out")).count() == odd_docs.count()
