"""Counts against plain Python, verdicts against labels and planted outliers."""

import numpy as np

from ordersmith.llm import outliers
from ordersmith.sources.tables import read_table
from tests.llm import brute


def counts(text):
    text = text or ""
    words = brute.words(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if brute.words(x)]
    return (len(words), sum(map(len, words)), sum(c in outliers.SYMBOLS for c in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


def test_counts():
    for text in [None, "", " \n ", "a b c a b c", "a a a a", "a b c", "x\x1cy\xa0z w\n\nw\n w\nw", "é # b <é>\n" * 9,
                 "one two three four one two three", "漢 字 | 漢 字 |"]:
        assert outliers.text_counts(text)[:5] == counts(text), text


def test_concentration_ignores_outliers():
    rng = np.random.default_rng(0)
    x = np.vstack([rng.normal(0, 1, (800, 5)), rng.normal(30, 1, (200, 5))])
    centre, cov = outliers.concentrate(x)
    assert np.abs(centre).max() < 0.2 and np.diag(cov).max() < 1.2


def test_labelled_junk_goes_and_clean_text_stays(spark, mid_dir):
    rows = outliers.document_outliers(spark, mid_dir).join(read_table(spark, mid_dir, "labels"), "doc_id") \
        .where("not base_failed").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.97
    assert rows[rows.quality == 0].kept.mean() < 0.1


def test_slices_and_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(outliers, "SLICE_ROWS", 100)
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(i, text + f" more{i % 7}" if i % 50 else text.replace(" ", " #$% "), None if i % 2 else "en", "a")
            for i in range(900)]
    out = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in out.where("not kept").collect()} == set(range(0, 900, 50))
    odd = outliers.judge(odd_docs).toPandas()
    assert len(odd) == odd_docs.count() and odd[odd.n_words < 50].base_failed.all()
    assert outliers.judge(no_docs).count() == 0
