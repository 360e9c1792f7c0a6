"""Mining of collocations: word phrases that occur together more often than their parts suggest.

Phrases are counted in HAT-tries.  Every task reads its texts into a shallow trie over word ids whose leaves are
hash containers; a container that grows too large bursts into one for each next word.  A window of four words
is stored once and counts for all phrases it starts with.  After ``FILL`` words the subtrees are spilled as sorted
runs, cut by a hash of their first words, and the runs of each part are merged.  Word ids are only known within a
run, which carries its own words, so no dictionary of the corpus exists anywhere.

Only phrases of at least ``MIN_COUNT`` occurrences leave the merge.  They are a small table, on which cuts,
scores and ranks are plain joins, windows and decimal arithmetic.

Languages are counted apart; a null language is ``und``.  Null and empty texts hold no words.  Repeated rows count
as often as they occur, and columns besides ``lang`` and ``text`` are ignored.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
#: A candidate goes if a longer one around it has this share of its occurrences, in percent.
ABSORBED = 80

#: Windows a task counts before it spills its subtrees; bounds the memory of a trie.
FILL = 500_000
#: Word ids that wait to be inserted together.
WAITING = 100_000
#: Entries at which a container bursts.
BURST = 4096
#: Bits of a word id within one fill.
BITS = 21
#: Bytes of text for each part the runs are merged in.
PART_BYTES = 8_000_000

#: Characters that end a piece of text, across which no phrase reaches.
ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECES = bytes.maketrans(ENDS, b"\n" * len(ENDS))


class HatTrie:
    """Counts windows of four word ids; id 0 stands for no word.

    A container is known by its path, one word id or two packed into a number, and counts what follows that path.
    """

    def __init__(self, burst: int = BURST):
        self.limit, self.burst = burst, set()
        self.containers: dict[int, Counter] = defaultdict(Counter)

    def add(self, grams: np.ndarray) -> None:
        """Count windows, given as four rows of ids; they go to each container together."""
        a, b, c, d = grams
        deep = np.isin(a, list(self.burst))
        path = np.where(deep, a << BITS | b, a)
        order = np.argsort(path, kind="stable")
        path, rest = path[order], np.where(deep, c << BITS | d, (b << BITS | c) << BITS | d)[order].tolist()
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        for at, lo, hi in zip(path[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(rest)], strict=True):
            container = self.containers[at]
            container.update(rest[lo:hi])
            if len(container) > self.limit and not at >> BITS:
                self._split(at)

    def _split(self, first: int) -> None:
        """Give a container that grew too large one container for each second word."""
        self.burst.add(first)
        for key, n in self.containers.pop(first).items():
            self.containers[first << BITS | key >> 2 * BITS][key & (1 << 2 * BITS) - 1] = n

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """All windows as four rows of word ids, and how often each occurs."""
        containers, mask = list(self.containers.values()), (1 << BITS) - 1
        sizes = [len(c) for c in containers]
        path = np.repeat(np.array(list(self.containers), dtype=np.int64), sizes)
        keys = np.fromiter(chain.from_iterable(containers), np.int64, sum(sizes))
        deep = path >> BITS  # the first word, where the path holds two
        grams = np.stack([np.where(deep, deep, path), np.where(deep, path & mask, keys >> 2 * BITS), keys >> BITS & mask,
                          keys & mask])
        return grams, np.fromiter(chain.from_iterable(c.values() for c in containers), np.int64, sum(sizes))


def _sum_equal(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first of equal ``keys``, and the summed counts of each."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return order[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]


class _Fill:
    """Tries by language over one dictionary of word ids."""

    def __init__(self):
        self.size, self.tries = 0, defaultdict(HatTrie)
        self.ids: dict[bytes, int] = defaultdict(count().__next__)
        self.waiting: dict[str, array] = defaultdict(lambda: array("i"))
        self.number = self.ids.__getitem__
        self.number(b"")

    def add(self, lang: str, words: list[bytes], context: list[bytes]) -> None:
        """Take in words that follow each other; windows reach into the ``context`` but don't start there."""
        waiting = self.waiting[lang]
        waiting.extend(map(self.number, words))
        waiting.extend([*(-self.number(w) for w in context), 0, 0, 0])
        self.size += len(words)
        if len(waiting) > WAITING:
            self._insert(lang)

    def _insert(self, lang: str) -> None:
        ids = np.array(self.waiting.pop(lang, []), dtype=np.int64)
        starts = np.flatnonzero(ids > 0)
        self.tries[lang].add(np.abs(np.stack([ids[starts + i] for i in range(MAX_WORDS)])))

    def spill(self, parts: int) -> Iterator[tuple]:
        """Sorted runs ``(lang, part, words, grams, counts)`` of all subtrees."""
        for lang in list(self.waiting):
            self._insert(lang)
        words = np.array(list(self.ids), dtype=object)
        hashes = np.array([0, *(zlib.crc32(w) + 1 for w in words[1:])], dtype=np.uint64)
        pack = zstandard.ZstdCompressor(level=1).compress
        for lang, trie in self.tries.items():
            grams, counts = trie.windows()
            trie.containers.clear()
            a, b, c, _ = grams
            order = np.argsort((a << BITS | b) << BITS | c, kind="stable")
            grams, counts = grams[:, order], counts[order]
            a, b, c, _ = grams
            ones = np.flatnonzero(np.diff(a, prepend=-1))
            twos = np.flatnonzero(np.diff(a << BITS | b, prepend=-1))
            single, pairs = np.zeros((4, len(ones)), np.int64), np.zeros((4, len(twos)), np.int64)
            single[0], pairs[:2] = a[ones], grams[:2, twos]
            held, more = pairs[1] > 0, c > 0
            grams, counts = (np.concatenate([single, pairs[:, held], grams[:, more]], axis=1), np.concatenate(
                [np.add.reduceat(counts, ones), np.add.reduceat(counts, twos)[held], counts[more]]))
            factor = np.uint64(0x9E3779B97F4A7C15)
            mixed = ((hashes[grams[0]] * factor + hashes[grams[1]]) * factor + hashes[grams[2]]) * factor
            part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.min_scalar_type(parts))
            order = np.argsort(part, kind="stable")
            for run in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                used, at = np.unique(grams[:, run], return_inverse=True)
                at = at.reshape(4, -1) + (used[0] != 0)  # 0 stays no word
                yield (lang, int(part[run[0]]), pack(b" ".join(words[used[used != 0]])), pack(at.astype("<i4").tobytes()),
                       pack(counts[run].astype("<i8").tobytes()))


def phrase_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Spilled runs of the phrases in ``docs``, dealt to ``parts``."""
    columns = ["lang", "part", "words", "grams", "counts"]

    def spilled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fill = _Fill()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for piece in text.lower().translate(_PIECES).split(b"\n"):
                    words = piece.split()
                    for at in range(0, len(words), FILL):
                        fill.add(lang, words[at:at + FILL], words[at + FILL:at + FILL + MAX_WORDS - 1])
                        if fill.size >= FILL:
                            yield pd.DataFrame(fill.spill(parts), columns=columns)
                            fill = _Fill()
        if fill.size:
            yield pd.DataFrame(fill.spill(parts), columns=columns)

    # lower() and split() of bytes know ASCII only, as wanted here
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(spilled, "lang string, part long, words binary, grams binary, counts binary")


def _merge_runs(least: int):
    """Merges one part's runs; phrases below ``least`` go, and a null phrase gives the number of words."""
    def merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        ids: dict[bytes, int] = {b"": 0}
        blocks = []
        for words, grams in zip(runs["words"], runs["grams"], strict=True):
            own = np.array([0, *(ids.setdefault(w, len(ids)) for w in unpack(words).split(b" "))])
            blocks.append(own[np.frombuffer(unpack(grams), "<i4").reshape(4, -1)])
        a, b, c, d = np.concatenate(blocks, axis=1)
        counts = np.concatenate([np.frombuffer(unpack(n), "<i8") for n in runs["counts"]])
        names, size = list(ids), len(ids)
        phrases, totals = [None], [int(counts[b == 0].sum())]

        def keep(rows: np.ndarray, keys: np.ndarray, columns: list[np.ndarray]) -> None:
            first, sums = _sum_equal(keys, counts[rows])
            often = sums >= least
            for i, n in zip(rows[first[often]], sums[often], strict=True):
                phrases.append(b" ".join(names[column[i]] for column in columns if column[i]).decode())
                totals.append(int(n))

        short, long = np.flatnonzero(c == 0), np.flatnonzero(c)
        keep(short, a[short] * size + b[short], [a, b])
        pairs = np.unique(a[long] * size + b[long], return_inverse=True)[1]
        threes = np.unique(pairs * size + c[long], return_inverse=True)[1]
        keep(long, threes, [a, b, c])
        full = np.flatnonzero(d[long])
        keep(long[full], threes[full] * size + d[long[full]], [a, b, c, d])
        return pd.DataFrame({"lang": key[0], "phrase": phrases, "n": totals})
    return merge


def count_phrases(docs: DataFrame, least: int = MIN_COUNT, part_bytes: int = PART_BYTES) -> DataFrame:
    """``(lang, phrase, n)``: phrases of one to four words found ``least`` times; null phrases hold counts of all words."""
    parts = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    return phrase_runs(docs, parts).groupBy("lang", "part").applyInPandas(
        _merge_runs(least), "lang string, phrase string, n long")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP, absorbed: int = ABSORBED) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best phrases of two to four words in each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two sides do where it holds together least,
    and the score relates ``a`` to both.  Phrases that mostly occur inside one longer phrase are left out.
    """
    counted = materialize(count_phrases(docs, least), "phrases")
    all_words = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    found = counted.where("phrase IS NOT NULL").withColumn("words", F.split("phrase", " "))
    candidates = found.where(F.size("words") > 1).select("lang", "phrase", F.col("n").alias("a"), "words")

    def side(first, length):
        return F.array_join(F.slice("words", first, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.withColumns({"left": side(F.lit(1), F.col("k")), "right": side(F.col("k") + 1, F.size("words") - F.col("k"))})
    for name, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    cuts = cuts.withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 DIV (l + r)"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.expr("""flatten(transform(sequence(2, size(words) - 1), k ->
        transform(sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))""")
    inside = (candidates.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    free = scored.join(inside, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20, 0)) * 100 < CAST(a AS DECIMAL(20, 0)) * {absorbed}"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(all_words, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the landed documents."""
    return collocations(read_table(spark, data_dir, "documents"))
