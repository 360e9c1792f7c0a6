"""Pattern spans against the plain patterns; the tagger on held-out spans in forms that the patterns miss."""

import random
import re

import numpy as np

from ordersmith.llm import personal_data as P
from tests.llm.brute import sha

# plain patterns, one search each
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def brute(text):
    def fits(kind, found):
        digits = [int(d) for d in found if d.isdigit()]
        if kind == "card":
            total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "phone": 9 <= len(digits) <= 15}[kind]
    return sorted((m.start(), i, m.end()) for i, (kind, pattern) in enumerate(PLAIN.items())
                  for m in re.finditer(pattern, text) if fits(kind, m.group()))


def made_up(rng):
    """An invented span of each kind."""
    card = "".join(str(rng.randint(0, 9)) for _ in range(15))
    card = next(card + str(d) for d in range(10) if P.luhn(card + str(d)))
    name = "".join(rng.choices("abcdefgh", k=5))
    return [f"{name}{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com", ".".join(str(rng.randint(0, 255)) for _ in range(4)),
            card, f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"]


def made_up_rows(rng, n):
    words = "the order of and was sent to them in 12 boxes by 3 people on".split()
    rows = []
    for _ in range(n):
        before, after = (" ".join(rng.choices(words, k=15)) for _ in range(2))
        rows += [(kind, before + " ", span, " " + after) for kind, span in enumerate(made_up(rng))]
        rows.append((-1, before + " ", str(rng.randint(1, 10 ** 15)), " " + after))
    return rows


def test_patterns_match_the_plain_ones():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aZ1234.@-+ ()_é", k=rng.randint(0, 60))) for _ in range(20000)]
    texts += [" x ".join(rng.sample(made_up(rng), 4)) for _ in range(50)]
    assert [P.pattern_spans(t) for t in texts] == [brute(t) for t in texts]
    long = ["1" * 10 ** 6, "a" * 10 ** 6 + "@", "a@" * 10 ** 5, "+" + "1 " * 10 ** 5]
    assert [P.pattern_spans(t) for t in long] == [[]] * 4


def test_tagger_finds_rewritten_spans():
    rng = random.Random(2)
    tagger = P.train(made_up_rows(rng, 100), epochs=16, batch=25)
    codes, tags = P.labelled_windows(made_up_rows(rng, 60), seed=7)
    found, wanted = set(P.tag_windows(tagger.tags(codes))), set(P.tag_windows(tags))
    assert len(found & wanted) > 0.7 * max(len(wanted), len(found))
    text = "é" * 300 + " the order of bcd12 [@] mail3.example.com was sent " + "by them " * 40 + made_up(rng)[3]
    (own, spans), = P.find_all([text], tagger)
    assert set(own) < set(spans) and any(k == 0 and "[@]" in text[s:e] for s, k, e in spans)


def test_windows_leave_no_seed_at_an_edge():
    rng = random.Random(1)
    for _ in range(200):
        text = "".join(rng.choices("a1@", weights=[rng.choice([1, 50]), 1, 1], k=rng.randint(0, 900)))
        starts = list(P.windows(text))
        for seed in P.SEED.finditer(text):
            assert any(max(seed.start() - P.WIDTH // 2, 0) <= s <= seed.start() for s in starts)


def test_every_row_is_answered(odd_docs, no_docs, landed):
    for docs in (odd_docs, landed):
        rows = P.personal_data(docs, learn=lambda _: None).select("doc_id", "n_phone", "base_sha256", "spans").collect()
        want = [(r.doc_id, brute(r.text or "")) for r in docs.select("doc_id", "text").collect()]
        assert sorted(map(str, rows)) == sorted(
            f"Row(doc_id={i}, n_phone={sum(k == 3 for _, k, _ in s)}, base_sha256='{sha(P.render(s))}', spans='{P.render(s)}')"
            for i, s in want)
    assert P.personal_data(no_docs).count() == 0 and P.train([(-1, "", "1", "")]) is None


def test_gradient_matches_differences():
    tagger = P.Tagger(size=3, embedding=2)
    codes, tags = (np.random.default_rng(0).integers(0, n, (2, 7)) for n in (131, 9))
    before = {k: w.copy() for k, w in tagger.weights.items()}

    def loss(name, at, step):
        other = P.Tagger(size=3, embedding=2)
        other.weights = {k: w.astype(float) for k, w in before.items()}
        other.weights[name][at] += step
        return other.learn(codes, tags, 0)
    tagger.learn(codes, tags, 0)
    for name, at in (("next", (1, 2)), ("out", (1, 3)), ("forward", (0, 4)), ("backward", (2, 5)), ("embedding", (codes[0, 3], 1))):
        slope = (loss(name, at, 1e-4) - loss(name, at, -1e-4)) / 2e-4
        assert abs(slope - tagger.mean[name][at] / 0.1) < 2e-3 * max(1, abs(slope)), name
