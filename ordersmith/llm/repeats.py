"""Removal of byte strings that repeat across documents, by column-wise suffix sorting.

Every string of ``SPAN`` bytes is assigned to its anchor, the ``ANCHOR`` bytes in it that
hash lowest; equal strings have equal anchors.  Neighbouring strings with one
anchor form a stretch of at most ``SPAN + WINDOWS - 1`` bytes.  This splits all strings
of the corpus into independent parts that Spark can shuffle:

1. Anchors and their stretches are compared by hash.  An anchor in one document
   only is done; of equal stretches the smallest document keeps its own.
2. Where an anchor has different stretches, one of each is sent on.  For these a
   collection Burrows-Wheeler transform and its common prefixes are built column
   by column: each round inserts one symbol of every stretch, from the right.
   Runs with common prefixes of ``SPAN`` bytes or more are equal strings.
3. The covered ranges go back to the documents and are cut out.

Stretches are short, so the rounds are few whatever the texts' lengths, and parts
are small enough to be held as arrays where a single machine would use files.

A byte goes if a string of ``SPAN`` bytes over it also starts in a document with a
smaller id.  A null text is empty.  Rows repeated under one id are one document.  A
null id counts as smaller than all others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize, with_key

SPAN = 50
ANCHOR = 24
WINDOWS = SPAN - ANCHOR + 1
#: Text bytes behind one part of the anchor comparison, and of the suffix sorting.
PART_BYTES = 24_000_000
#: Stretches sorted at a time; those of one anchor stay together.
SORT_ROWS = 1000
#: Strings of a text hashed at a time, so that a long text needs little more memory than itself.
HASH_ROWS = 1 << 17
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def stretches(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor hash, begin, end)`` of a text's stretches, in order; ends include the last string's bytes."""
    if len(raw) < SPAN:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    whole = np.frombuffer(raw, np.uint8)
    places, keys = [], []
    for start in range(0, len(raw) - SPAN + 1, HASH_ROWS):
        joined = whole[start:start + HASH_ROWS + SPAN - 1].astype(np.uint64)
        for width in (1, 2, 4):
            joined = joined[:-width] | joined[width:] << np.uint64(8 * width)
        key = np.zeros(len(joined) + 8 - ANCHOR, np.uint64)
        for at in range(0, ANCHOR, 8):
            key = (key ^ joined[at:at + len(key)]) * _MIX
            key ^= key >> np.uint64(32)
        low = (key & ~_PLACE) | np.arange(len(key), dtype=np.uint64)
        width = 1
        while width < WINDOWS:
            step = min(width, WINDOWS - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        place = (low & _PLACE).astype(np.int64)
        places.append(place + start)
        keys.append(key[place])
    at = np.concatenate(places)
    begin = np.r_[0, np.flatnonzero(np.diff(at)) + 1]
    return np.concatenate(keys)[begin], begin, np.r_[begin[1:], len(at)] + SPAN - 1


def sort_columns(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of all strings in order: ``(string, length, common prefix with the one before, up to SPAN)``.

    Round ``j`` inserts the suffix of length ``j`` of every string.  Its place follows from the
    symbols inserted so far, sorted stably, and its common prefixes from the
    smallest prefix between equal symbols one round earlier.
    """
    n, longest = len(strings), max(map(len, strings))
    sizes = np.array([len(s) for s in strings])
    columns = np.frombuffer(b"".join(s.rjust(longest, b"\0") for s in strings), np.uint8).reshape(n, longest)
    symbol = np.uint8 if columns.max() < 255 else np.uint16
    columns = np.where(np.arange(longest) >= (longest - sizes)[:, None], columns.astype(symbol) + symbol(1), symbol(0))
    columns = np.vstack([columns[:, ::-1].T, np.zeros((1, n), symbol)])
    symbols, prefix = columns[0].copy(), np.zeros(n, np.uint8)
    who = np.flatnonzero(symbols)
    at = who
    for j in range(1, longest + 1):
        if not len(at):
            break
        order = np.argsort(symbols, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        table = np.empty((len(prefix).bit_length(), len(prefix)), np.uint8)  # smallest of 1, 2, 4, ... prefixes
        table[0] = prefix
        for level in range(1, len(table)):
            half = 1 << (level - 1)
            np.minimum(table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half])
            table[level, -half:] = table[level - 1, -half:]

        def shared(left: np.ndarray, right: np.ndarray, table: np.ndarray = table) -> np.ndarray:
            """One more than the smallest common prefix after ``left`` up to ``right``."""
            level = np.frexp((right - left).astype(np.float64))[1] - 1
            low = np.minimum(table[level, left + 1], table[level, right - (1 << level) + 1])
            return np.minimum(low + 1, SPAN).astype(np.uint8)

        place = n + rank[at] - np.count_nonzero(symbols == 0)
        own = np.zeros(len(at), np.uint8)
        before = order[np.maximum(rank[at] - 1, 0)]
        same = (symbols[before] == symbols[at]) & (rank[at] > 0)
        own[same] = shared(before[same], at[same])
        after = order[np.minimum(rank[at] + 1, len(order) - 1)]
        follows = (symbols[after] == symbols[at]) & (rank[at] + 1 < len(order))
        next_prefix = shared(at[follows], after[follows])

        old = np.ones(len(symbols) + len(at), bool)
        old[place] = False
        symbols, earlier = np.empty(len(old), symbols.dtype), symbols
        symbols[old], symbols[place] = earlier, columns[j][who]
        prefix, earlier = np.empty(len(old), np.uint8), prefix
        prefix[old], prefix[place] = earlier, own
        prefix[place[follows] + 1] = next_prefix
        more = symbols[place] > 0
        at, who = place[more], who[more]

    # The finished transform tells whose suffix stands where: symbols lead from each suffix to the next longer one.
    rank = np.empty(len(symbols), np.int64)
    rank[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    owner, length = np.zeros(len(symbols), np.int32), np.zeros(len(symbols), np.uint8)
    at = who = np.arange(n)
    for j in range(longest + 1):
        owner[at], length[at] = who, j
        more = symbols[at] > 0
        at, who = rank[at[more]], who[more]
    return owner, length, prefix


def smallest_owner(strings: list[bytes], owners: np.ndarray) -> list[np.ndarray]:
    """For each string the smallest owner of every ``SPAN`` bytes in it, by where they begin."""
    string, length, prefix = sort_columns(strings)
    starts = np.flatnonzero(prefix < SPAN)
    low = np.repeat(np.minimum.reduceat(owners[string], starts), np.diff(np.r_[starts, len(string)]))
    out = [np.empty(len(s) - SPAN + 1, np.int64) for s in strings]
    whole = np.flatnonzero(length >= SPAN)
    flat = np.cumsum([0] + [len(o) for o in out])
    joined = np.empty(flat[-1], np.int64)
    sizes = np.array([len(s) for s in strings])
    joined[flat[string[whole]] + sizes[string[whole]] - length[whole]] = low[whole]
    return np.split(joined, flat[1:-1])


def _checks(raw: bytes, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit name for the content of each stretch, and so for its anchor too."""
    return np.fromiter((xxhash.xxh3_64_intdigest(raw[b:e]) for b, e in zip(begin.tolist(), end.tolist(), strict=True)),
                       np.uint64, len(begin))


def _short(anchors: np.ndarray) -> np.ndarray:
    """Anchors in 32 bits; where two clash, their stretches are sorted together, which changes no result."""
    return (anchors * _MIX >> np.uint64(32)).astype(np.uint32)


def _first_owners(ids: np.ndarray, anchors: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by anchor, content and document, and the smallest document with each row's anchor and content."""
    order = np.lexsort((ids, checks, anchors))
    anchors, checks = anchors[order], checks[order]
    starts = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (checks[1:] != checks[:-1])][:len(order)])
    return order, np.repeat(ids[order][starts], np.diff(np.r_[starts, len(order)]))


def _anchor_parts(keyed: DataFrame, parts: int) -> DataFrame:
    """``(part, settled, ids, anchors, checks)``: packed anchors of many documents at a time.

    Of equal stretches in one batch only the smallest document's is compared with other
    batches, so a passage in most documents costs its part one row a batch.  The others
    are ``settled`` as copies, and spread over the parts by document.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, anchors, checks = [], [], []
            for doc, text in zip(rows["__id"], rows.text, strict=True):
                raw = (text or "").encode()
                key, begin, end = stretches(raw)
                ids.append(np.full(len(key), doc, np.int64))
                anchors.append(key)
                checks.append(_checks(raw, begin, end))
            ids, anchors, checks = map(np.concatenate, (ids, anchors, checks))
            order, first = _first_owners(ids, anchors, checks)
            ids, anchors, checks = ids[order], anchors[order], checks[order]
            settled = ids > first
            part = (np.where(settled, ids.view(np.uint64), anchors) % np.uint64(parts)).astype(np.int64) * 2 + settled
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
            for own in np.split(order, cuts[1:]) if len(order) else []:
                yield pd.DataFrame({"part": [part[own[0]] // 2], "settled": [settled[own[0]]],
                                    "ids": [ids[own].tobytes()], "anchors": [_short(anchors[own]).tobytes()],
                                    "checks": [checks[own].tobytes()]})
    return keyed.select("__id", "text").mapInPandas(
        run, "part long, settled boolean, ids binary, anchors binary, checks binary")


def _compare_anchors(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches that are ``copied``, as a smaller document has them too, and others to look into.

    Of equal stretches only the smallest document's can be open, so copies are never sorted.
    """
    def unpack(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(rows.ids), np.int64), np.frombuffer(b"".join(rows.anchors), np.uint32),
                np.frombuffer(b"".join(rows.checks), np.uint64))

    copies, _, copy_checks = unpack(rows[rows.settled])
    ids, anchors, checks = unpack(rows[~rows.settled])
    order, first = _first_owners(ids, anchors, checks)
    ids, anchors, checks = ids[order], anchors[order], checks[order]
    copied = ids > first
    mixed = np.zeros(len(ids), bool)
    if len(ids):
        new_anchor = np.r_[True, anchors[1:] != anchors[:-1]]
        starts = np.flatnonzero(new_anchor)
        differs = new_anchor | np.r_[True, checks[1:] != checks[:-1]]
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        mixed = np.repeat(several & (np.add.reduceat(differs, starts, dtype=np.int64) > 1),
                          np.diff(np.r_[starts, len(ids)]))
    told = np.flatnonzero(copied | mixed)
    labels = np.r_[copy_checks, checks[told]].view(np.int64)
    return pd.DataFrame({"__id": np.r_[copies, ids[told]], "label": labels,
                         "copied": np.r_[np.ones(len(copies), bool), copied[told]]})


def _ranges(begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int]]:
    """Overlapping or touching ranges as one; ``begin`` ascends."""
    if len(begin):
        reach = np.maximum.accumulate(end)
        first = np.r_[True, begin[1:] > reach[:-1]]
        yield from zip(begin[first].tolist(), reach[np.r_[first[1:], True]].tolist(), strict=True)


def _look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copied ranges of each document, and its open stretches with their bytes."""
    for rows in batches:
        out = []
        for r in rows.to_dict("records"):
            raw = (r["text"] or "").encode()
            key, begin, end = stretches(raw)
            label = _checks(raw, begin, end).view(np.int64)
            copied = np.isin(label, np.asarray(r["copied"], np.int64))
            out += [(r["__id"], r["__hash"], b, e, None, None) for b, e in _ranges(begin[copied], end[copied])]
            for i in np.flatnonzero(np.isin(label, np.asarray(r["open"], np.int64))):
                out.append((r["__id"], r["__hash"], begin[i], end[i], raw[begin[i]:end[i]], key[i].view(np.int64)))
        yield pd.DataFrame(out, columns=["__id", "__hash", "begin", "end", "bytes", "anchor"]).astype({"anchor": "Int64"})


_PIECES = "__id long, __hash long, begin long, end long, bytes binary, anchor long"


def _sort_part(rows: pd.DataFrame) -> pd.DataFrame:
    """Covered ranges of the part's open stretches, a block of anchors at a time."""
    rows = rows.sort_values("anchor", ignore_index=True)
    first = np.searchsorted(rows.anchor.to_numpy(np.int64), rows.anchor.to_numpy(np.int64))
    out = []
    for _, block in rows.groupby(first // SORT_ROWS):
        code, strings = pd.factorize(block.bytes)
        ids = block["__id"].to_numpy()
        owners = np.full(len(strings), np.iinfo(np.int64).max)
        np.minimum.at(owners, code, ids)
        low = smallest_owner(list(strings), owners)
        loses = np.array([part.min() for part in low])[code] < ids
        block = block[loses]
        for k, doc, text, begin in zip(code[loses], ids[loses], block["__hash"], block.begin, strict=True):
            taken = np.flatnonzero(low[k] < doc) + begin
            out += [(doc, text, b, e) for b, e in _ranges(taken, taken + SPAN)]
    return pd.DataFrame(out, columns=["__id", "__hash", "begin", "end"], dtype="int64")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``(__id, __hash, ranges)``: the bytes each document loses, as unsorted ``(begin, end)`` pairs."""
    keyed = with_key(docs.select("doc_id", "text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    shared = _anchor_parts(keyed, parts).groupBy("part").applyInPandas(
        _compare_anchors, "__id long, label long, copied boolean")
    by_doc = materialize(shared, "anchors").groupBy("__id").agg(
        F.collect_list(F.when(F.col("copied"), F.col("label"))).alias("copied"),
        F.collect_list(F.when(~F.col("copied"), F.col("label"))).alias("open"))
    pieces = materialize(keyed.select("__id", "__hash", "text").join(by_doc, "__id").mapInPandas(_look_up, _PIECES),
                         "stretches")
    part = F.pmod(F.col("anchor"), F.lit(4 * parts))
    sorted_out = pieces.where("anchor is not null").withColumn("part", part).groupBy("part").applyInPandas(
        _sort_part, "__id long, __hash long, begin long, end long")
    ranges = pieces.where("anchor is null").select("__id", "__hash", "begin", "end").unionByName(sorted_out)
    return ranges.groupBy("__id", "__hash").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))


def remove_ranges(text: str | None, ranges: list | None) -> tuple[int, int, int, bytes]:
    """``(bytes, bytes removed, runs removed, what is left)``."""
    raw = (text or "").encode()
    pairs = np.array(sorted((r["begin"], r["end"]) for r in ranges) if ranges is not None else [], np.int64).reshape(-1, 2)
    kept, at, spans = [], 0, 0
    for begin, end in _ranges(pairs[:, 0], pairs[:, 1]):
        kept.append(raw[at:begin])
        at, spans = end, spans + 1
    left = b"".join([*kept, raw[at:]])
    return len(raw), len(raw) - len(left), spans, left


def repeats_digest(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` of every row of ``docs``."""
    def digest(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = [remove_ranges(t, r) for t, r in zip(text, ranges, strict=True)]
        return pd.DataFrame([(*r[:3], hashlib.sha256(r[3]).hexdigest()) for r in rows],
                            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])
    done = F.pandas_udf(digest, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    keyed = with_key(docs.select("doc_id", "text")).join(repeated_ranges(docs), ["__id", "__hash"], "left")
    return keyed.select("doc_id", done("text", "ranges").alias("d")).select("doc_id", "d.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every fifty bytes that an earlier landed document has too."""
    return repeats_digest(read_table(spark, data_dir, "documents"))
