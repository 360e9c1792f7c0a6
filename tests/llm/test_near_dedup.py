"""Components against all pairs; links inside a group against all pairs; slices against one piece."""

import numpy as np
import pytest

from ordersmith.llm import near_dedup as nd
from tests.llm import brute


def sets_of(docs, words):
    out = []
    for doc_id, text in docs:
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = brute.words(w)
        out.append((doc_id, {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())))
    return out


def components(docs, words, similarity):
    """{doc_id: (set size, smallest linked id)} from every pair."""
    sets = sets_of(docs, words)
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and min(len(a), len(b)) * 100 >= similarity * max(len(a), len(b)) \
                    and 100 * len(a & b) >= similarity * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def found(docs, words, similarity):
    rows = nd.near_duplicates(docs, words, similarity).collect()
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def edited(rng, n_groups, copies):
    """Made-up documents: chains and stars of texts with a few words changed."""
    docs = []
    for _ in range(n_groups):
        text = [f"w{i}" for i in rng.integers(0, 5000, rng.integers(3, 200))]
        for _ in range(rng.integers(1, copies)):
            new = list(text)
            for _ in range(rng.integers(0, 1 + len(text) // 25)):
                new[rng.integers(len(new))] = f"x{rng.integers(10**6)}"
            docs.append(" ".join(new))
            if rng.random() < 0.4:
                text = new
    order = rng.permutation(len(docs))
    return [(int(i), docs[k]) for i, k in enumerate(order)]


@pytest.mark.parametrize("slice_shingles", [nd.SLICE_SHINGLES, 400])
def test_components_match_all_pairs(spark, monkeypatch, slice_shingles):
    monkeypatch.setattr(nd, "SLICE_SHINGLES", slice_shingles)
    docs = edited(np.random.default_rng(2), 40, 25)
    assert found(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85) == components(docs, 3, 85)


def test_a_family_without_links_is_verified_in_small_parts(spark, monkeypatch):
    """Made-up pages of one template: half the words in common, so many candidates and next to no links."""
    rng = np.random.default_rng(6)
    frame = " ".join(f"frame{i}" for i in range(60))
    docs = [(i, frame + " " + " ".join(f"x{k}" for k in rng.integers(0, 10 ** 6, 30))) for i in range(200)]
    docs += [(200 + i, docs[i][1] + " more") for i in range(0, 200, 20)]
    monkeypatch.setattr(nd, "SLICE_SHINGLES", 2000)
    monkeypatch.setattr(nd, "BLOCK_NODES", 15, raising=False)
    verified, parts = nd._verified, []

    def watched(texts, words, similarity):
        parts.extend(r["count"] for r in texts.groupBy("group", "slice").count().collect())
        return verified(texts, words, similarity)

    monkeypatch.setattr(nd, "_verified", watched)
    assert found(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85) == components(docs, 3, 85)
    assert len(parts) > 5 and max(parts) < 70


def test_landed_documents(landed):
    docs = [(r.doc_id, r.text) for r in landed.collect()]
    assert found(landed, 3, 85) == components(docs, 3, 85)
    assert found(landed, 5, 80) == components(docs, 5, 80)


def test_estimates_follow_similarity():
    rng = np.random.default_rng(0)
    for j in (0.0, 0.5, 0.85):
        errors = []
        for _ in range(40):
            pool = np.unique(rng.integers(0, 2 ** 63, 2000, dtype=np.uint64))
            common = int(len(pool) * j)
            half = (len(pool) - common) // 2
            a, b = pool[:common + half], np.r_[pool[:common], pool[common + half:]]
            errors.append(nd.estimate(nd.registers(a), nd.registers(b)[None])[0] - j)
        assert abs(np.mean(errors)) < 0.03


def test_odd_rows(odd_docs, no_docs):
    rows = nd.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.component_id for r in rows if r.n_shingles == 0} == {4: 4, 5: 5, 6: 6, None: None}
    kept = nd.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    left = [r.doc_id for r in kept.collect()]
    assert left.count(8) == 2 and {4, 5, 6, 7, 9} <= set(left)
    assert nd.near_duplicates(no_docs).count() == 0 and nd.drop_near_duplicates(no_docs).count() == 0
