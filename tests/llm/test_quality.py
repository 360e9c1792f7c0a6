"""Compression scores tell labelled texts apart, and odd rows get a score too."""

from ordersmith.llm import quality
from ordersmith.sources.tables import read_table


def test_held_out_accuracy(spark, mid_dir):
    scored = quality.document_quality(spark, mid_dir)
    rows = scored.join(read_table(spark, mid_dir, "labels"), "doc_id").where("held_out").toPandas()
    good = rows[rows.quality == 1]
    assert (rows.predicted == rows.quality).mean() > 0.9
    assert good.predicted.mean() > 0.95
    assert (scored.toPandas().score.between(0, 1)).all()


def test_odd_rows_are_scored(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, 0), (4, 0), (6, 1), (7, 1), (None, 1), (8, None)],
                                   "doc_id long, quality int")
    score = quality.score_column(quality.fit(odd_docs, quality.usable_marks(labels)))
    got = odd_docs.select("text", score("text").alias("s")).toPandas()
    assert got.s.between(0, 1).all() and len(got) == odd_docs.count()
    assert got[got.text.isna()].s.iloc[0] == got[got.text == ""].s.iloc[0]
    assert quality.keep_good(no_docs, labels).count() == 0
    kept = quality.keep_good(odd_docs, labels.where("quality = 1"))
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    assert quality.keep_good(odd_docs, labels.limit(0)).count() == odd_docs.count()


def test_long_texts_are_learned_from(spark):
    """Made-up texts: the good ones are all long."""
    docs = spark.createDataFrame(
        [(i, " ".join(f"fine{(i * k) % 97} prose" for k in range(3000))) for i in range(1, 13)]
        + [(i, " ".join(f"buy{(i * k) % 89} now!!" for k in range(50))) for i in range(13, 40)],
        "doc_id long, text string")
    marks = docs.select("doc_id", (docs.doc_id < 13).cast("int").alias("quality"))
    got = docs.select("doc_id", quality.score_column(quality.fit(docs, marks))("text").alias("s")).toPandas()
    assert got[got.doc_id < 13].s.min() > 0.5 > got[got.doc_id >= 13].s.max()


def test_passages_reach_over_the_whole_text(spark):
    chars, most = quality.PASSAGE_CHARS, quality.PASSAGES
    texts = ["", "short", *("".join(chr(256 + i % 50_000) for i in range(n)) for n in (chars, chars + 1, 3 * chars - 7,
                                                                                     most * chars, 45_000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality.passages_of("text").alias("p"))
    for text, passages in rows.collect():
        assert text.startswith(passages[0]) and text.endswith(passages[-1]) and len(passages) <= most
        assert all(p in text and len(p) == min(chars, len(text)) for p in passages)
        assert len(text) > most * chars or set("".join(passages)) == set(text)
