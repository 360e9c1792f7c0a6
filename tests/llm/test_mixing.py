"""Targets against repeated sharing, taken words against targets, inclusion against probabilities."""

from collections import Counter

import pytest

from ordersmith.llm import mixing
from tests.llm import brute


def job(docs):
    sizes, plan = mixing.mixing_plan(docs)
    return mixing._taken(sizes, plan, mixing.MAX_COPIES).toPandas(), plan


def test_targets_match_repeated_sharing(odd_docs, landed):
    for docs in (odd_docs, landed):
        sizes = Counter()
        for r in docs.collect():
            sizes[r.source] += len(brute.words(r.text))
        want = brute.targets(dict(sizes))
        got = {r.source: r for r in job(docs)[1].collect()}
        assert {s: r.source_size for s, r in got.items()} == dict(sizes)
        for s, target in want.items():
            assert got[s].target == pytest.approx(target)


def test_taken_words_come_near_the_target(spark):
    rows = [(i, "w " * (1 + i * 7919 % 400), None if i % 4 == 3 else "abc"[i % 4 % 3]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rows, _ = job(docs)
    again, _ = job(docs.repartition(7))
    assert dict(zip(rows.doc_id, rows.__take, strict=True)) == dict(zip(again.doc_id, again.__take, strict=True))
    for _, group in rows.groupby("source", dropna=False):
        taken = (group.__take * group.__size).sum()
        assert abs(taken - group.target.iloc[0]) <= group.__size.max()
        assert group.__take.between(0, 2).all()


def test_mix_repeats_rows_and_keeps_columns(odd_docs, no_docs):
    out = mixing.mix_documents(odd_docs)
    assert out.columns == odd_docs.columns
    assert out.where("doc_id = 7").count() <= 2
    assert mixing.mix_documents(no_docs).count() == 0
