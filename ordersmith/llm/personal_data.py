"""Finding personal data in texts: fixed patterns, and a tagger that finds the forms they miss.

The patterns give e-mail and IP addresses, payment cards and phone numbers in their usual form.  A character-level
bidirectional LSTM with CRF transitions is trained on a bounded number of these spans, part of them rewritten the way
people write around filters (``a [@] b.com``, ``10[.]1[.]2[.]3``, a phone number without its plus sign).  All kinds hold
a digit or an ``@``, so the tagger reads overlapping windows around those and no other text.  What the windows
find is settled over the whole text: pattern spans stay, longer spans go before shorter ones, and none overlap.

Texts are read whole; positions count code points.  A null text is an empty one.  Repeated rows and ids give one
row each, and extra columns are ignored.  Without any pattern span to learn from there are only the patterns.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Spans of each kind, and numbers that are none, that the tagger learns from.
EXAMPLES = 300
#: Characters in a window; the next one starts half a window later.
WIDTH = 128
MARGIN = 32
EPOCHS = 12

SEED = re.compile(r"[0-9@]")
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
MAILBOX = re.compile(r"[A-Za-z0-9._%+-]*")
#: Patterns that start anew only where a run starts, so that long runs take linear time.
PATTERNS = {"ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
            "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether the numbers in a span can be of its kind."""
    if kind == "email":
        return True
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and kind."""
    found, end, backwards = [], 0, None
    for host in HOST.finditer(text):
        backwards = backwards or text[::-1]
        start = max(end, host.start() - len(MAILBOX.match(backwards, len(text) - host.start()).group()))
        if start < host.start():
            end = host.end()
            found.append((start, 0, end))
    for kind, pattern in PATTERNS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found)


def render(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


# ---------------------------------------------------------------------------
# The tagger


def encode(text: str) -> np.ndarray:
    """Character classes of a window: ASCII as it is, then other letters, other characters and the filling."""
    codes = np.full(WIDTH, 130)
    codes[:len(text)] = [c if (c := ord(x)) < 128 else 128 + (not x.isalpha()) for x in text]
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    """Bidirectional LSTM over characters with a CRF on top; tag 0 is no span, then begin and inside of each kind."""

    def __init__(self, size: int = 20, embedding: int = 10, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.size, tags = size, 1 + 2 * len(KINDS)
        shapes = {"embedding": (131, embedding), "forward": (embedding + size + 1, 4 * size),
                  "backward": (embedding + size + 1, 4 * size), "out": (2 * size + 1, tags), "next": (tags, tags)}
        self.weights = {k: (rng.normal(0, 0.25, s) * (k != "next")).astype(np.float32) for k, s in shapes.items()}
        self.mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        self.steps = 0

    def _lstm(self, x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
        n, batch, _ = x.shape
        h, c, ones = np.zeros((batch, self.size), np.float32), np.zeros((batch, self.size), np.float32), np.ones((batch, 1), np.float32)
        states, trace = np.empty((n, batch, self.size), np.float32), []
        for t in range(n):
            seen = np.concatenate([x[t], h, ones], axis=1)
            i, f, o, g = np.split(seen @ weights, 4, axis=1)
            i, f, o, g = _sigmoid(i), _sigmoid(f + 1), _sigmoid(o), np.tanh(g)
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            trace.append((seen, i, f, o, g, before, squashed))
        return states, trace

    def _lstm_gradient(self, weights: np.ndarray, trace: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        total, inputs = np.zeros_like(weights), np.empty((*wanted.shape[:2], len(weights) - self.size - 1), np.float32)
        dh, dc = np.zeros_like(wanted[0]), np.zeros_like(wanted[0])
        for t in range(len(trace) - 1, -1, -1):
            seen, i, f, o, g, before, squashed = trace[t]
            dh = dh + wanted[t]
            dc = dc + dh * o * (1 - squashed ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o),
                                    dc * i * (1 - g ** 2)], axis=1)
            total += seen.T @ gates
            back = gates @ weights.T
            inputs[t], dh, dc = back[:, :inputs.shape[2]], back[:, inputs.shape[2]:-1], dc * f
        return total, inputs

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        x = self.weights["embedding"][codes.T]
        ahead, trace = self._lstm(x, self.weights["forward"])
        back, back_trace = self._lstm(x[::-1], self.weights["backward"])
        states = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return states @ self.weights["out"], states, trace, back_trace

    def learn(self, codes: np.ndarray, tags: np.ndarray, rate: float = 0.01) -> float:
        """One step of Adam on a batch of windows; returns the mean negative log-likelihood."""
        scores, states, trace, back_trace = self._scores(codes)
        n, batch, kinds = scores.shape
        links, tags, rows = self.weights["next"], tags.T, np.arange(batch)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, n):
            ahead[t] = scores[t] + np.logaddexp.reduce(ahead[t - 1][:, :, None] + links, axis=1)
        for t in range(n - 2, -1, -1):
            behind[t] = np.logaddexp.reduce(links + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        wanted = np.exp(ahead + behind - total[None, :, None])
        pairs = np.exp(ahead[:-1, :, :, None] + links + (scores[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        moves = pairs.sum(axis=(0, 1))
        np.subtract.at(moves, (tags[:-1], tags[1:]), 1)
        right = scores[np.arange(n)[:, None], rows, tags].sum() + links[tags[:-1], tags[1:]].sum()
        wanted[np.arange(n)[:, None], rows, tags] -= 1
        grown = {"next": moves, "out": np.einsum("tbi,tbj->ij", states, wanted, optimize=True)}
        to_states = wanted @ self.weights["out"].T
        grown["forward"], x = self._lstm_gradient(self.weights["forward"], trace, to_states[:, :, :self.size])
        grown["backward"], y = self._lstm_gradient(self.weights["backward"], back_trace, to_states[::-1, :, self.size:-1])
        grown["embedding"] = np.zeros_like(self.weights["embedding"])
        np.add.at(grown["embedding"], codes.T, x + y[::-1])
        self.steps += 1
        for name, gradient in grown.items():
            gradient = np.clip(gradient / batch, -1, 1)
            self.mean[name] = 0.9 * self.mean[name] + 0.1 * gradient
            self.square[name] = 0.99 * self.square[name] + 0.01 * gradient ** 2
            mean, square = self.mean[name] / (1 - 0.9 ** self.steps), self.square[name] / (1 - 0.99 ** self.steps)
            self.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-6)).astype(np.float32)
        return float(total.sum() - right) / batch

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window."""
        scores = self._scores(codes)[0]
        best, choices = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.weights["next"]
            choices.append(ways.argmax(axis=1))
            best = scores[t] + ways.max(axis=1)
        path = [best.argmax(axis=1)]
        for choice in reversed(choices):
            path.append(choice[np.arange(len(codes)), path[-1]])
        return np.array(path[::-1]).T


def tag_windows(tags: np.ndarray) -> list[tuple[int, Span]]:
    """``(window, span)`` for every begin tag and the inside tags of its kind that follow."""
    found = []
    for row, at in zip(*np.nonzero(tags % 2), strict=True):
        end = at + 1
        while end < tags.shape[1] and tags[row, end] == tags[row, at] + 1:
            end += 1
        found.append((int(row), (int(at), int(tags[row, at]) // 2, int(end))))
    return found


def windows(text: str) -> Iterator[int]:
    """Starts of overlapping windows, so that every digit and ``@`` has half a window of text after it in one."""
    covered = 0
    for seed in SEED.finditer(text):
        if not covered or seed.start() + WIDTH // 2 > covered:
            start = max(seed.start() - MARGIN, covered - WIDTH // 2, 0)
            yield start
            covered = start + WIDTH


def settle(text: str, fixed: list[Span], found: list[Span]) -> list[Span]:
    """``fixed`` spans and the ``found`` ones that fit between them, longer ones first."""
    out = list(fixed)
    taken = np.zeros(len(text) if found else 0, dtype=bool)
    for start, _, end in fixed if found else []:
        taken[start:end] = True
    for start, kind, end in sorted(set(found), key=lambda s: (s[0] - s[2], s)):
        if not taken[start:end].any() and valid(KINDS[kind], text[start:end]) and SEED.search(text, start, end):
            taken[start:end] = True
            out.append((start, kind, end))
    return sorted(out)


# ---------------------------------------------------------------------------
# Training examples


def rewrite(kind: int, span: str, rng: random.Random) -> str:
    """The span in a form that the patterns don't know."""
    if kind == 0:
        return span.replace("@", rng.choice([" @ ", " [@] ", "(@)", "[@]"]))
    if kind == 1:
        return span.replace(".", rng.choice(["[.]", " . ", "(.)"]))
    if kind == 2:
        digits = re.sub("[^0-9]", "", span)
        return rng.choice([".", "  ", "/"]).join(digits[i:i + 4] for i in range(0, len(digits), 4))
    return rng.choice(["00", "tel:", ""]) + span[1:]


def examples(docs: DataFrame, most: int = EXAMPLES) -> list[tuple]:
    """Up to ``most`` spans of each kind, and as many other numbers, with the text around them."""
    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = pattern_spans(text)
                inside = {i for start, _, end in spans for i in range(start, end)}
                others = [(m.start(), -1, m.end()) for m in re.finditer("[0-9]+", text) if m.start() not in inside]
                rows += [(kind, text[max(0, start - WIDTH):start], text[start:end][:WIDTH], text[end:end + WIDTH])
                         for start, kind, end in spans + others]
            yield pd.DataFrame(rows, columns=["kind", "before", "span", "after"])
    seeded = docs.where(F.col("text").rlike("[0-9@]")).select("text")
    found = seeded.mapInPandas(surroundings, "kind int, before string, span string, after string")
    order = Window.partitionBy("kind").orderBy(F.xxhash64("before", "span", "after"), "before", "span", "after")
    return [tuple(r)[:4] for r in found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= most)
            .orderBy("kind", "n").collect()]


def labelled_windows(rows: list[tuple], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of one window around each example; half of the spans are rewritten."""
    rng, codes, labels = random.Random(seed), [], []
    for kind, before, span, after in rows:
        changed = kind >= 0 and rng.random() < 0.5
        if changed:
            span = rewrite(kind, span, rng)
        before = before[len(before) - rng.randint(0, min(len(before), WIDTH - MARGIN)):]
        text = (before + span + after)[:WIDTH]
        tags = np.zeros(WIDTH, dtype=int)
        own = (len(before), kind, min(len(before) + len(span), WIDTH))
        spans = pattern_spans(text)
        for start, k, end in [s for s in spans if not changed or s[2] <= own[0] or s[0] >= own[2]] + [own] * changed:
            tags[start:end] = 2 * k + 2
            tags[start] = 2 * k + 1
        codes.append(encode(text))
        labels.append(tags)
    return np.array(codes), np.array(labels)


def train(rows: list[tuple], epochs: int = EPOCHS, batch: int = 32) -> Tagger | None:
    """A tagger for the examples' kinds; None without a span among them."""
    if not any(kind >= 0 for kind, *_ in rows):
        return None
    tagger, rng = Tagger(), np.random.default_rng(0)
    for epoch in range(epochs):
        codes, tags = labelled_windows(rows, epoch)
        order = rng.permutation(len(codes))
        for at in range(0, len(order), batch):
            tagger.learn(codes[order[at:at + batch]], tags[order[at:at + batch]], 0.02 * (1 - epoch / epochs) + 0.001)
    return tagger


# ---------------------------------------------------------------------------


def find_all(texts: list[str], tagger: Tagger | None, chunk: int = 256) -> Iterator[tuple[list[Span], list[Span]]]:
    """The pattern spans and all spans of each text."""
    fixed, found = [pattern_spans(t) for t in texts], [[] for _ in texts]

    def read(waiting: list[tuple[int, int]]) -> None:
        tags = tagger.tags(np.array([encode(texts[i][at:at + WIDTH]) for i, at in waiting]))
        for row, (start, kind, end) in tag_windows(tags):
            i, at = waiting[row]
            cut_off = (start == 0 and at > 0) or (end == WIDTH and at + WIDTH < len(texts[i]))
            if not cut_off and at + start < len(texts[i]):
                found[i].append((at + start, kind, min(at + end, len(texts[i]))))
    waiting = []
    for i, text in enumerate(texts if tagger else []):
        for at in windows(text):
            waiting.append((i, at))
            if len(waiting) == chunk:
                read(waiting)
                waiting = []
    if waiting:
        read(waiting)
    for text, own, more in zip(texts, fixed, found, strict=True):
        yield own, settle(text, own, more)


def personal_data(docs: DataFrame, most: int = EXAMPLES, learn: Callable = train) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` of every row of ``docs``.

    The counts and the hash tell of the pattern spans; ``spans`` lists these and the tagger's.
    """
    tagger = learn(examples(docs, most))
    fields = [f"n_{kind}" for kind in KINDS]

    @F.pandas_udf(", ".join(f"{f} long" for f in fields) + ", base string, spans string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [([sum(k == i for _, k, _ in own) for i in range(len(KINDS))], render(own), render(spans))
                    for own, spans in find_all(texts.tolist(), tagger)]
            yield pd.DataFrame([(*n, own, spans) for n, own, spans in rows], columns=[*fields, "base", "spans"])
    seeded = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).otherwise("")  # no span without one of these
    return docs.select("doc_id", search(F.coalesce(seeded, F.lit(""))).alias("found")).select(
        "doc_id", *[f"found.{f}" for f in fields], F.sha2("found.base", 256).alias("base_sha256"), "found.spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the landed documents."""
    return personal_data(read_table(spark, data_dir, "documents"))
