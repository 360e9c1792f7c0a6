"""Token ids against the tokenizer's own library; plans against best fit decreasing."""

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordersmith.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def best_fit(lengths, capacity):
    rooms, used = [], 0
    for n in sorted(lengths, reverse=True):
        at = bisect_left(rooms, n)
        used += at == len(rooms)
        room = capacity if at == len(rooms) else rooms.pop(at)
        insort(rooms, room - n)
    return used


@pytest.mark.parametrize("seed", range(6))
def test_plan_is_valid_and_tight(seed):
    rng = np.random.default_rng(seed)
    lengths = [rng.integers(1, 1025, 3000), np.clip(rng.lognormal(6, 1.5, 5000), 1, 1024), rng.integers(400, 700, 999),
               np.full(50, 1024), rng.integers(1, 9, 4000), np.full(777, 342)][seed].astype(int).tolist()
    counts = Counter(lengths)
    plan = min((packing.Plan(counts, small=s) for s in packing.SMALL), key=lambda p: p.sequences)
    places, index = {}, Counter()
    for length, first, count, sequence, offset in plan.runs:
        assert first == index[length]
        index[length] += count
        for i in range(count):
            places.setdefault(sequence + i, []).append((offset, length))
    assert index == counts
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert len(places) == plan.sequences <= best_fit(lengths, 1024) * 1.002 + 1


def check(docs):
    out = packing.pack_documents(docs, PATH).toPandas()
    tokenizer = Tokenizer.from_file(PATH)
    want = Counter()
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        start = 0
        for i, n in enumerate(([len(ids) % 1024] if len(ids) % 1024 else []) + [1024] * (len(ids) // 1024)):
            part = np.array(ids[start:start + n], dtype="<u4")
            want[r.doc_id, i, start, n, zlib.crc32(part.tobytes())] += 1
            start += n
    ids = [None if np.isnan(i) else int(i) for i in out.doc_id]
    assert Counter(zip(ids, out.piece, out.start, out.length, out.ids_crc32, strict=True)) == want
    for _, s in out.groupby("sequence_id"):
        s = s.sort_values("offset")
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 1024


def test_documents(odd_docs, landed, no_docs, spark):
    check(odd_docs)
    check(landed)
    check(spark.createDataFrame([(1, "a <|endoftext|> b"), (2, "x" * 30000)], "doc_id long, text string"))
    assert packing.pack_documents(no_docs, PATH).count() == 0


def test_long_uniform_texts():
    encoder, tokenizer = packing.load_encoder(PATH), Tokenizer.from_file(PATH)
    for text in (" " * 2_000_000, "\n" * 2_000_000, "a" + " \n" * 20_000 + "b", " " * 10_000 + "b  c", "\n" * 10_001 + "\x1c",
                 "x" + "\u3000" * 12_000 + "\nb" + "\t" * 12_000, "x" * 1_000_000):
        assert packing.encode(encoder, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
