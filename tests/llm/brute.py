"""Plain single-process versions of the corpus operators, to compare results with."""

import hashlib
import re
import string
from collections import defaultdict

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def drop_lines(docs, min_docs):
    """{doc_id: (n_lines, n_dropped, kept text)} for ``docs`` of unique (doc_id, text)."""
    found = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            found[line.strip(SPACE).translate(LOWER)].add(doc_id)
    out = {}
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (k := x.strip(SPACE).translate(LOWER)) or len(found[k]) < min_docs]
        out[doc_id] = len(lines), len(lines) - len(kept), "\n".join(kept)
    return out


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """{source: target} by sharing out again and again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, rest = {}, share * sum(sizes.values())
    while True:
        level = rest / sum(weight[s] for s in order if s not in out) if len(out) < len(order) else 0
        above = [s for s in order if s not in out and level * weight[s] > most * sizes[s]]
        for s in above:
            out[s] = float(most * sizes[s])
            rest -= out[s]
        if not above:
            return out | {s: level * weight[s] for s in order if s not in out}
