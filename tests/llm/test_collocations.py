"""Collocations against plain dictionaries of all phrases."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ordersmith.llm import collocations as C
from tests.llm.brute import LOWER


def brute(docs, least, top):
    found, n_words = Counter(), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang or "und"] += len(words)
            for k in range(1, 5):
                found.update((lang or "und", *words[i:i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in found.items() if len(p) > 2 and a >= least}
    rows = []
    for (lang, *words), a in candidates.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = found[(lang, *words[:k])], found[(lang, *words[k:])]
            cuts.append((2000000 * a // (left + right), k, left, right))
        inside = [b for (other, *longer), b in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if not any(100 * b >= 80 * a for b in inside):
            score, _, left, right = min(cuts)
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n_words[lang], -score))
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_as_brute_force(odd_docs, landed):
    for docs, least in ((odd_docs, 2), (landed, 12)):
        want = brute([(r.lang, r.text) for r in docs.select("lang", "text").collect()], least, 50)
        assert rows(C.collocations(docs, least=least, top=50)) == want and want


def test_bursts_spills_and_parts_change_nothing(spark, monkeypatch):
    rng = random.Random(3)
    texts = [("en", " ".join(rng.choices("A b c d é f. g,".split(), k=rng.randint(0, 200)))) for _ in range(60)]
    docs = spark.createDataFrame(texts, "lang string, text string").coalesce(2)
    want = brute(texts, 5, 2000)
    trie, ids = C.HatTrie(burst=1), [1, 2, 3, 1, 3, 2, 1, 1, 2, 3, 1, 0, 0, 0]
    trie.add(np.array([ids[i:i + 10] for i in range(4)]))
    grams, counts = trie.windows()
    assert trie.burst == {1, 2, 3}
    assert Counter(dict(zip(map(tuple, grams.T.tolist()), counts.tolist(), strict=True))) \
        == Counter(tuple(ids[i:i + 4]) for i in range(10))
    monkeypatch.setattr(C, "FILL", 7)
    monkeypatch.setattr(C, "WAITING", 5)
    count = C.count_phrases
    monkeypatch.setattr(C, "count_phrases", lambda docs, least: count(docs, least, part_bytes=500))
    assert rows(C.collocations(docs, least=5)) == want


def test_no_documents(no_docs):
    assert C.collocations(no_docs).count() == 0


@pytest.mark.parametrize("a, score", [(5 * 10 ** 12, 1000000), (9 * 10 ** 17, 1000000)])
def test_scores_pass_64_bits(spark, monkeypatch, a, score):
    counts = spark.createDataFrame([("en", p, a) for p in ("x", "y", "x y")] + [("en", None, 2 * a)],
                                   "lang string, phrase string, n long")
    monkeypatch.setattr(C, "count_phrases", lambda docs, least: counts)
    assert rows(C.collocations(None)) == [("en", 1, "x y", a, a, a, 2 * a, score)]
