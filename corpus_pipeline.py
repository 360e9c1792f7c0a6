"""From raw documents to packed training sequences, in five stages.

Every stage takes all that the stage before kept, written as Parquet and read
again, so a lost executor never costs more than the stage it was lost in.
``STAGES`` lists them; ``run`` applies them to the landed ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm import line_dedup, mixing, near_dedup, packing, quality
from ordersmith.llm.common import materialize
from ordersmith.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, data_dir, "labels"))


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that ten or more documents share out of every text but the first, so one copy reaches the packing."""
    return line_dedup.drop_common_lines(docs, keep_first=True).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw the sources to their target weights; documents taken twice are two rows."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the mix and pack it into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_common_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the landed documents after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
