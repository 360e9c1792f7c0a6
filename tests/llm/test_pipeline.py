"""The stages in order: documents in, documents out, every decision in effect."""

from pyspark.sql import functions as F

import corpus_pipeline
from ordersmith.llm import line_dedup, near_dedup
from ordersmith.llm.common import materialize
from ordersmith.sources.tables import read_table


def test_stages(spark, mid_dir):
    docs = read_table(spark, mid_dir, "documents")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, mid_dir), name)
        seen[name] = docs
        assert name == "packing" or docs.columns == columns
    ids = {n: {r.doc_id for r in d.select("doc_id").collect()} for n, d in seen.items()}
    assert 700 < len(ids["quality"]) < 1000 and ids["lines"] == ids["quality"]
    assert ids["near_duplicates"] < ids["lines"] and ids["mixing"] <= ids["near_duplicates"]
    assert line_dedup.line_dedup_digest(seen["quality"]).where("n_dropped > 0").count() > 0
    left = near_dedup.near_duplicates(seen["near_duplicates"]).where("n_shingles > 0")
    assert left.select("component_id").distinct().count() == left.count()
    assert seen["packing"].groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
    assert seen["packing"].where("start = 0").count() == seen["mixing"].count()


def test_a_text_with_many_copies_comes_through_once(spark, mid_dir):
    text = "\n".join(f"made-up line {i} about parcel {i * i} and shelf {i % 7}" for i in range(20))
    columns = read_table(spark, mid_dir, "documents").limit(1)
    docs = columns.crossJoin(spark.range(12)).withColumn("doc_id", F.col("id")).withColumn("text", F.lit(text)) \
        .select(columns.columns)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("lines", "near_duplicates"):
        docs = materialize(stages[name](spark, docs, mid_dir), name)
    assert [r.text for r in docs.where("text != ''").collect()] == [text]


def test_odd_rows_and_empty_tables_pass_all_stages(spark, mid_dir, odd_docs, no_docs):
    (_, first), *others = corpus_pipeline.STAGES
    assert first(spark, odd_docs, mid_dir).columns == odd_docs.columns and first(spark, no_docs, mid_dir).isEmpty()
    for docs in (odd_docs, no_docs):
        kept = {}
        for name, stage in others:
            columns, docs = docs.columns, materialize(stage(spark, docs, mid_dir), name)
            assert name == "packing" or docs.columns == columns
            kept[name] = docs.count()
        if kept["lines"]:
            assert kept["lines"] == odd_docs.count() and kept["near_duplicates"] == kept["lines"] - 1
            assert docs.where("start = 0").count() == kept["mixing"] > 0
        else:
            assert set(kept.values()) == {0}
