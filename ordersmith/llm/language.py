"""Language identification by unigram pieces with every segmentation summed.

The pieces are those of a fixed public tokenizer vocabulary.  Each language gets
one probability per piece, fitted by expectation maximisation.  A word's
probability in a language is the sum over all ways to cut it into pieces, which a
forward pass over its characters gives in one sweep; a text's is the product
over its words.  Words are runs of letters in lower case, of any length: the forward
pass goes on from strip to strip of a long run, as in scripts without spaces.

Fitting uses a bounded hash sample of texts per language, whatever their length, whose
words are counted where they lie, long runs strip by strip; every text is scored whole.
A null text, or one without a letter, is ``und`` with score 0, as is every text
when nothing can be learned.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: Characters of a run that one forward pass takes before its sums are scaled up again.
STRIP = 32
#: Texts per language the probabilities are fitted on.
SAMPLE_TEXTS = 800
EM_ROUNDS = 4
SMOOTHING = 0.05
#: Probability of a letter the vocabulary lacks.
UNKNOWN = 1e-7
UNDETERMINED = "und"
START = "▁"
_RUN = re.compile(r"[^\W\d_]+")
_BLOCK = 20_000
#: Characters of the words whose scores a task keeps at hand.
_REMEMBERED = 4_000_000


def load_pieces(path: str) -> list[str]:
    """The vocabulary's distinct pieces in lower case that a word can contain."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    return sorted(p for p in pieces if p.count(START) <= 1 and (p.lstrip(START).isalpha() or p == START))


class Lattice:
    """Finds the vocabulary's pieces at every place of many words at once."""

    def __init__(self, pieces: list[str]):
        keys = np.array([self._keys(self._codes([p], len(p)), len(p))[0, 0] for p in pieces], dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.longest = max(map(len, pieces))

    @staticmethod
    def _codes(words: list[str], width: int) -> np.ndarray:
        flat = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), dtype=np.uint32)
        return flat.reshape(len(words), width).astype(np.uint64)

    @staticmethod
    def _keys(codes: np.ndarray, length: int) -> np.ndarray:
        """A 64-bit key for each substring of ``length`` characters."""
        n = codes.shape[1] - length + 1
        key = np.full((codes.shape[0], n), length, dtype=np.uint64)
        for i in range(length):
            key = (key ^ codes[:, i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        return key

    def match(self, words: list[str]) -> np.ndarray:
        """``[length - 1, word, place]``: 1 + the piece's number, or 0 where no piece fits."""
        width = max(map(len, words))
        codes = self._codes(words, width)
        found = np.zeros((min(self.longest, width), len(words), width), dtype=np.int32)
        for length in range(1, len(found) + 1):
            key = self._keys(codes, length)
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found[length - 1, :, :key.shape[1]] = np.where(self.keys[at] == key, self.order[at] + 1, 0)
        unknown = (found[0] == 0) & (codes != 0)
        found[0][unknown] = len(self.keys) + 1
        return found


def forward(found: np.ndarray, probs: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """``[place, word, language]``: the summed probability of all segmentations up to each place.

    ``before`` gives the sums of the first places, where a run goes on from its last strip.
    """
    longest, n, width = found.shape
    alpha = np.zeros((width + 1, n, probs.shape[1]))
    if before is None:
        before = np.ones((1, n, probs.shape[1]))
    alpha[:len(before)] = before
    for end in range(len(before), width + 1):
        for length in range(1, min(longest, end) + 1):
            alpha[end] += alpha[end - length] * probs[found[length - 1, :, end - length]]
    return alpha


def log_sums(lattice: Lattice, words: list[str], probs: np.ndarray) -> np.ndarray:
    """``[word, language]``: the log of each word's summed probability, whatever its length."""
    lengths = np.array([len(w) for w in words])
    logs, going, before = np.zeros((len(words), probs.shape[1])), np.arange(len(words)), None
    for start in range(0, int(lengths.max()), STRIP):
        kept = 0 if before is None else len(before) - 1
        alpha = forward(lattice.match([words[i][start - kept:start + STRIP] for i in going]), probs, before)
        ends = np.minimum(lengths[going] - start, STRIP) + kept
        last = np.maximum(alpha[ends, np.arange(len(going))], 1e-300)
        logs[going] += np.log(last)
        more = lengths[going] > start + STRIP
        if not more.any():
            break
        going = going[more]
        before = alpha[-min(lattice.longest, len(alpha)):, more] / last[more]
    return logs


def _backward(found: np.ndarray, probs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    longest, n, width = found.shape
    beta = np.zeros((width + 1, n))
    beta[lengths, np.arange(n)] = 1
    for at in range(width - 1, -1, -1):
        for length in range(1, min(longest, width - at) + 1):
            beta[at] += beta[at + length] * probs[found[length - 1, :, at]]
    return beta


def _blocks(words: list[str]) -> Iterator[list[int]]:
    """Word numbers in blocks of similar length."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for i in range(0, len(order), _BLOCK):
        yield order[i:i + _BLOCK]


def runs(text: str | None) -> list[str]:
    """The letter runs of a text."""
    return [run for run in _RUN.findall(text.lower()) if any(map(str.isalpha, run))] if text else []


def _strips(run: str) -> list[str]:
    """A run as fitting takes it: marked at its start and cut into strips."""
    marked = START + run
    return [marked[i:i + STRIP] for i in range(0, len(marked), STRIP)]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(lang, word, n)`` of each batch of ``(lang, text)``."""
    for rows in batches:
        for lang, texts in rows.groupby("lang").text:
            if found := Counter(strip for text in texts for run in runs(text) for strip in _strips(run)):
                yield pd.DataFrame({"lang": lang, "word": list(found), "n": list(found.values())})


def fit_language(lattice: Lattice, counts: Counter) -> np.ndarray:
    """Piece probabilities (entry 0: no piece, last: unknown letter) from the counts of marked words."""
    size = len(lattice.keys)
    words = list(counts)
    blocks = []
    for block in _blocks(words):
        own = [words[i] for i in block]
        blocks.append((lattice.match(own), np.array([len(w) for w in own]),
                       np.array([counts[words[i]] for i in block], dtype=float)))
    probs = np.full(size + 2, 1.0 / max(size, 1))
    probs[0], probs[-1] = 0, UNKNOWN
    for _ in range(EM_ROUNDS):
        expected = np.zeros(size + 2)
        for found, lengths, times in blocks:
            alpha, beta = forward(found, probs[:, None])[:, :, 0], _backward(found, probs, lengths)
            total = np.maximum(alpha[lengths, np.arange(len(lengths))], 1e-300)
            for length in range(1, len(found) + 1):
                ids = found[length - 1][:, :found.shape[2] - length + 1].T
                share = alpha[:len(ids)] * probs[ids] * beta[length:length + len(ids)] * (times / total)
                expected += np.bincount(ids.ravel(), share.ravel(), size + 2)
        expected = expected[1:-1] + SMOOTHING
        probs[1:-1] = expected / expected.sum()
    return probs


class Identifier:
    """Scores texts against every learned language, remembering the words it has seen."""

    def __init__(self, pieces: list[str], languages: list[str], probs: np.ndarray, priors: np.ndarray):
        self.lattice, self.languages, self.probs, self.priors = Lattice(pieces), languages, probs, priors
        self.seen: dict[str, int] = {}
        self.remembered = 0
        self.logs = np.zeros((0, len(languages)))

    def _learn(self, words: list[str]) -> None:
        logs = np.empty((len(words), len(self.languages)))
        for block in _blocks(words):
            logs[block] = log_sums(self.lattice, [START + words[i] for i in block], self.probs)
        self.seen |= {w: len(self.logs) + i for i, w in enumerate(words)}
        self.logs = np.vstack([self.logs, logs])
        self.remembered += sum(map(len, words))

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        if self.remembered > _REMEMBERED:
            self.seen, self.logs, self.remembered = {}, self.logs[:0], 0
        split = [runs(t) for t in texts]
        if new := list({w for words in split for w in words} - self.seen.keys()):
            self._learn(new)
        langs, scores = [], []
        for words in split:
            if not words or not self.languages:
                langs.append(UNDETERMINED)
                scores.append(0.0)
                continue
            total = self.logs[[self.seen[w] for w in words]].sum(0) + self.priors
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            langs.append(self.languages[best])
            scores.append(float(odds[best] / odds.sum()))
        return pd.DataFrame({"lang_pred": langs, "score": scores})


def fit(docs: DataFrame, vocabulary: str) -> Identifier:
    """Learn from ``docs(doc_id, text, lang)``; rows without a language are passed over."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    pieces = load_pieces(vocabulary)
    languages = sorted(counts)
    if not languages:
        return Identifier(pieces, [], np.zeros((len(pieces) + 2, 0)), np.zeros(0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, SAMPLE_TEXTS / counts[k])]),
                         F.col("lang"))
    draw = F.pmod(F.xxhash64(F.lit(6), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    counted = known.where(draw < share).select("lang", "text") \
        .mapInPandas(_count_words, "lang string, word string, n long") \
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "word"])
    words = {k: Counter(dict(zip(rows.word, rows.n, strict=True))) for k, rows in counted.groupby("lang")}
    languages = [k for k in languages if k in words]
    if not languages:
        return Identifier(pieces, [], np.zeros((len(pieces) + 2, 0)), np.zeros(0))
    lattice = Lattice(pieces)
    probs = np.stack([fit_language(lattice, words[k]) for k in languages], axis=1)
    priors = np.log(np.array([counts[k] for k in languages]) / sum(counts.values()))
    return Identifier(pieces, languages, probs, priors)


def held_out() -> Column:
    """True for the documents whose language is kept for checking."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, model: Identifier) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield model.predict(texts)
    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("p")) \
        .select("doc_id", "held_out", "p.lang_pred", "p.score")


def document_languages(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every landed document; the vocabulary lies in ``tokenizer_dir``."""
    docs = read_table(spark, data_dir, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return identify(docs, fit(docs.where(~held_out()).select("doc_id", "text", "lang"), path))
