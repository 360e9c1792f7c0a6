"""Packing documents into token sequences by linear grouping.

Documents are tokenized once and cut where they exceed a sequence.  From then on
only lengths matter, and there are at most ``CAPACITY`` different ones, so the
whole packing is planned on a histogram of bounded size:

* pieces above a small length are sorted into groups of equal cardinality and rounded
  up to the longest of their group, which leaves few sizes;
* configurations of these sizes are chosen, each around the largest size left with
  the fullest company for it, and used as often as the groups allow;
* the actual lengths take the places of the rounded ones, which frees some room;
* small pieces, longest first, go where they leave the least room.

The plan is a short list of runs: pieces ``first`` to ``first + count`` of one
length go to as many consecutive sequences at one offset.  Spark numbers the
pieces of each length and looks their places up.

A null text is an empty document, which is the end token alone.  Repeated rows
and ids are packed like any other.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from bisect import insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize, number_within

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 1024
END_TOKEN = 2
GROUPS = 1024
#: Lengths up to which pieces count as small; the plan with the fewest sequences is taken.
SMALL = (128, 256, 384, 512)
#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoder(path: str):
    """An encoder with the ids of the byte-level BPE tokenizer file at ``path``.

    tiktoken gives the same ids as the file's own library in a fifth of the time.
    """
    import tiktoken
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(base64.b16encode(os.path.basename(path).encode()).decode(), pat_str=SPLIT,
                             mergeable_ranks=ranks, special_tokens=special)


#: White space as the split pattern knows it, in runs too long for the encoder's pattern matcher.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def encode(encoder, text: str) -> np.ndarray:
    """Token ids of a text of any shape.

    A run of white space is one piece up to its last character, which belongs to the text after it; long ones
    are encoded as that piece.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.append(encoder.encode_to_numpy(text[done:run.start()], allowed_special="all"))
        ids.append(np.array(encoder._encode_single_piece(text[run.start():end]), dtype=np.uint32))
        done = end
    return np.concatenate([*ids, encoder.encode_to_numpy(text[done:], allowed_special="all")])


def cut(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: all full but perhaps the first."""
    first = length % capacity or capacity
    return [(0, min(first, length))] + [(s, capacity) for s in range(first, length, capacity)]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every row of ``docs``."""
    kind = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"

    @F.pandas_udf(kind)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(tokenizer_path)
        for texts in batches:
            out = []
            for text in texts:
                ids = np.append(encode(encoder, text or ""), END_TOKEN).astype("<u4")
                out.append([{"piece": i, "start": s, "length": n, "ids_crc32": zlib.crc32(ids[s:s + n].tobytes())}
                            for i, (s, n) in enumerate(cut(len(ids), capacity))])
            yield pd.Series(out)
    return docs.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


class Plan:
    """Runs ``(length, first, count, sequence, offset)`` that place every piece of a length histogram."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS, small: int = SMALL[0]):
        self.capacity, self.runs, self.sequences = capacity, [], 0
        self.used: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._place_large({n: c for n, c in counts.items() if n > small}, groups)
        self._fit_small({n: c for n, c in counts.items() if n <= small})

    def _put(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count

    def _place_large(self, counts: dict[int, int], groups: int) -> None:
        share = max(1, -(-sum(counts.values()) // groups))
        members: dict[int, list[list[int]]] = {}
        group, held = [], 0
        for length in sorted(counts, reverse=True):  # a length stays in one group, so groups are equal up to that
            group.append([length, counts[length]])
            held += counts[length]
            if held >= share:
                members[group[0][0]], group, held = group, [], 0
        if group:
            members[group[0][0]] = group
        left = {size: sum(c for _, c in group) for size, group in members.items()}
        while left:
            config = self._configuration(left)
            times = min(left[size] // config.count(size) for size in set(config))
            for size in set(config):
                left[size] -= times * config.count(size)
                if not left[size]:
                    del left[size]
            self._substitute(config, times, members)

    def _configuration(self, left: dict[int, int]) -> list[int]:
        """The largest size left, with the company that fills its sequence best."""
        largest = max(left)
        free = self.capacity - largest
        reach, steps = 1, []
        within = (1 << (free + 1)) - 1
        for size in sorted(s for s in left if s <= free):
            for _ in range(min(left[size] - (size == largest), free // size)):
                steps.append((size, reach))
                grown = (reach | reach << size) & within
                if grown == reach:
                    steps.pop()
                    break
                reach = grown
        config, total = [largest], reach.bit_length() - 1
        for size, before in reversed(steps):
            if total >= size and before >> (total - size) & 1:
                config.append(size)
                total -= size
        return config

    def _substitute(self, config: list[int], times: int, members: dict[int, list[list[int]]]) -> None:
        """Give ``times`` sequences of a configuration actual lengths, in stretches where these stay the same."""
        slots = []
        for size in config:
            taken, need = [], times
            while need:
                length, count = members[size][0]
                n = min(count, need)
                taken.append([length, n])
                need -= n
                members[size][0][1] -= n
                if n == count:
                    members[size].pop(0)
            slots.append(taken)
        while slots[0]:
            n = min(taken[0][1] for taken in slots)
            offset = 0
            for taken in slots:
                self._put(taken[0][0], n, self.sequences, offset)
                offset += taken[0][0]
                taken[0][1] -= n
                if not taken[0][1]:
                    taken.pop(0)
            self.room[self.capacity - offset].append((self.sequences, n))
            self.sequences += n

    def _fit_small(self, counts: dict[int, int]) -> None:
        rooms = sorted(r for r in self.room if r)
        for length in sorted(counts, reverse=True):
            left = counts[length]
            while left:
                tightest = next((r for r in rooms if r >= length), None)
                if tightest is None:
                    each = self.capacity // length
                    tightest, n = self.capacity, -(-left // each)
                    self.room[tightest].append((self.sequences, n))
                    insort(rooms, tightest)
                    self.sequences += n
                sequence, n = self.room[tightest].pop()
                each = min(tightest // length, left)
                full = min(n, left // each)
                for k in range(each):
                    self._put(length, full, sequence, self.capacity - tightest + k * length)
                left -= full * each
                if full < n:
                    self.room[tightest].append((sequence + full, n - full))
                if not self.room[tightest]:
                    rooms.remove(tightest)
                rest = tightest - each * length
                if rest:
                    if not self.room[rest]:
                        insort(rooms, rest)
                    self.room[rest].append((sequence, full))


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces``, a written table with a ``length``, plus ``sequence_id`` and ``offset``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = min((Plan(counts, capacity, small=s) for s in SMALL), key=lambda p: p.sequences)
    runs = np.array(sorted(plan.runs) or [(0, 0, 0, 0, 0)], dtype=np.int64)
    stride = np.int64(1) << 48
    begins = runs[:, 0] * stride + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(length: pd.Series, index: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(begins, length.to_numpy() * stride + index.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": runs[run, 3] + index.to_numpy() - runs[run, 1], "offset": runs[run, 4]})
    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32", "start"], "__index", spread=256)
    return numbered.withColumn("__at", look_up("length", "__index")) \
        .select(*pieces.columns, "__at.sequence_id", "__at.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``: every piece of ``docs`` and its place."""
    return place(materialize(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all landed documents; the vocabulary lies in ``tokenizer_dir``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack_documents(read_table(spark, data_dir, "documents"), path)
