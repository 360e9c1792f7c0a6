"""Frozen/dry classification of items by name, for feeds that classify by name.

Labels come from the code-prefix rule: a name is frozen (F) when most of its
lines are F under the standard prefixes (ties F).  Names whose CRC-32 is
divisible by 5 are held out of training.  The model is a Spark ML pipeline
(word and character trigram hashing, naive Bayes), trained and scored
on the executors.  Multinomial naive Bayes needs one pass over the data,
where logistic regression needs one job per iteration.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip
from ..session import written
from .form_reports import packed_all

HOLDOUT_MODULUS = 5


def examples(lines: DataFrame) -> DataFrame:
    """Distinct normalised names with their majority label and holdout flag."""
    named = lines.select(F.lower(strip("item_name")).alias("item_name"),
                         F.col("po_no").endswith("-F").cast("int").alias("__f"))
    per = named.where(F.col("item_name") != "").groupBy("item_name").agg(F.avg("__f").alias("__share"))
    return per.select(
        "item_name", F.when(F.col("__share") >= 0.5, "F").otherwise("D").alias("label"),
        ((F.crc32(F.col("item_name").cast("binary")) % HOLDOUT_MODULUS) == 0).alias("holdout"))


def pipeline() -> Pipeline:
    """Tokenise words and character trigrams, hash them into features, and fit naive Bayes."""
    words = RegexTokenizer(inputCol="item_name", outputCol="__words", pattern="[^\\p{L}\\p{N}.]+")
    chars = RegexTokenizer(inputCol="__padded", outputCol="__chars", pattern="", minTokenLength=1)
    trigrams = NGram(n=3, inputCol="__chars", outputCol="__trigrams")
    tf = [HashingTF(inputCol=c, outputCol=f"{c}_tf", numFeatures=1 << 16) for c in ("__words", "__trigrams")]
    assemble = VectorAssembler(inputCols=[t.getOutputCol() for t in tf], outputCol="features")
    model = NaiveBayes(featuresCol="features", labelCol="__y", smoothing=1.0)
    return Pipeline(stages=[words, chars, trigrams, *tf, assemble, model])


def classify(ex: DataFrame) -> DataFrame:
    """Fit on the training names and score every example with its frozen probability.

    Fitting reads the names several times, so they are written once.
    """
    data = written(ex, "item_names").withColumns({"__y": (F.col("label") == "F").cast("double"),
                           "__padded": F.concat(F.lit(" "), F.col("item_name"), F.lit(" "))})
    fitted = pipeline().fit(data.where(~F.col("holdout")))
    scored = fitted.transform(data)
    p = vector_to_array("probability")[1]
    return scored.select("item_name", "label", F.when(p >= 0.5, "F").otherwise("D").alias("predicted"),
                         p.alias("p_frozen"), "holdout")


def item_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frozen/dry predictions for every distinct item name on the packed forms."""
    return classify(examples(packed_all(spark, data_dir)))
