"""Suffix order against sorting; removed bytes against a dictionary of all strings."""

import random
import zlib

from ordersmith.llm import repeats
from tests.llm import brute


def removed(docs, span=repeats.SPAN):
    """{doc_id: (bytes, bytes removed, runs, sha256)} for documents of unique ids."""
    first = {}
    raws = {i: (t or "").encode() for i, t in docs}
    for i in sorted(raws):
        for at in range(len(raws[i]) - span + 1):
            first.setdefault(raws[i][at:at + span], i)
    out = {}
    for i, raw in raws.items():
        gone = bytearray(len(raw))
        for at in range(len(raw) - span + 1):
            if first[raw[at:at + span]] < i:
                gone[at:at + span] = b"\1" * span
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = len(raw), sum(gone), runs, brute.sha(bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def found(docs):
    return {r.doc_id: tuple(r)[1:] for r in repeats.repeats_digest(docs).collect()}


def test_columns_sort_all_suffixes():
    rng = random.Random(4)
    for letters in (b"ab", b"abcdefgh\0\xff"):
        strings = [bytes(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(60)]
        strings += [strings[0] + b"a", b"a" * 84, b"a" * 70]
        owner, length, prefix = repeats.sort_columns(strings)
        got = [strings[o][len(strings[o]) - n:] for o, n in zip(owner, length, strict=True)]
        assert len(got) == sum(len(s) + 1 for s in strings) and got == sorted(got)
        for a, b, p in zip(got, got[1:], prefix[1:], strict=False):
            common = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            assert p == min(common, repeats.SPAN)


def test_same_as_a_dictionary_of_strings(spark, landed, monkeypatch):
    rng = random.Random(5)
    pool = ["".join(rng.choices("abcdeé ", k=rng.randint(20, 300))) for _ in range(25)]
    docs = [(i, "".join(rng.choice(pool)[rng.randint(0, 9):] for _ in range(rng.randint(0, 6)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "a" * 5000), (203, "a" * 300), (204, "ab" * 99), (205, "b" + "ab" * 80)]
    monkeypatch.setattr(repeats, "PART_BYTES", 9000)
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == removed(docs)
    docs = [(r.doc_id, r.text) for r in landed.collect()]
    assert found(landed) == removed(docs)


def test_stretches_with_equal_checksums_are_not_copies(spark):
    """Made-up texts that share a passage and go on with different letters of one CRC32."""
    rng, seen, docs = random.Random(7), {}, []
    while len(docs) < 60:
        tail = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8))
        other = seen.setdefault(zlib.crc32(tail.encode()), tail)
        if other != tail:
            passage = "".join(rng.choices("ABCDEFGH ", k=60))
            docs += [(len(docs), passage + other + "." * 9), (len(docs) + 1, passage + tail + "." * 9)]
    assert found(spark.createDataFrame(docs, "doc_id long, text string")) == removed(docs)


def test_odd_rows(odd_docs, no_docs):
    assert repeats.repeats_digest(odd_docs).count() == odd_docs.count()
    assert repeats.repeats_digest(no_docs).count() == 0
