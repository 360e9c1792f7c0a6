"""Near-duplicate documents by HyperMinHash.

A document is the set of its word shingles.  Each of ``REGISTERS`` hash functions
keeps the set's smallest value in compressed form: the number of leading zeros
and the ``MANTISSA_BITS`` bits after them.  Documents that agree on all registers of
a band are candidates.  Candidates form groups; inside a group the registers give
an estimate of the Jaccard similarity, corrected for registers that agree by
chance, and pairs that may reach the threshold are verified on their full sets.

Equal sets are one node, whatever the number of copies.  A group is searched from
its best connected node outwards, and nodes reached need no further links, so a
group of thousands of near copies takes about as many comparisons as it has
nodes.  Groups above ``SLICE_SHINGLES`` are cut into slices that share the
best connected node.  What this leaves apart is compared by registers inside single
bands, in pairs of blocks of bounded size, and only nodes that may have a similar
one in another slice are verified with that slice.  One node of each component
goes first, so families that were cut apart are joined before all others meet.

A document of fewer words than a shingle is one shingle.  Documents without a word
(null, empty, blank) are linked with nothing.  Repeated ids are legal; a null id
belongs to a component but never names it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.tables import read_table
from .common import ASCII_SPACE, materialize, with_key

WORDS, SIMILARITY = 5, 80
#: Bands times registers per band: a pair at similarity 0.8 is missed once in 2,700, at 0.85 once in 200,000.
BANDS, BAND_REGISTERS = 26, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: How far the estimate may fall short of the threshold before a pair is left unverified (about five deviations).
MARGIN = 0.17
SLICE_SHINGLES = 1_000_000
#: What a node counts for at least when slices are cut, so that short texts do not crowd one.
LEAST_SHINGLES = 100
#: Nodes of one band whose registers are compared with those of another block in one task.
BLOCK_NODES = 8000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(1, 2 ** 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fold(columns: Iterator[np.ndarray], start: int) -> np.ndarray:
    key = np.uint64(start)
    for column in columns:
        key = (key ^ column) * _MIX
        key = key ^ (key >> np.uint64(29))
    return key


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles, A-Z in lower case."""
    parts = (text or "").encode().lower().split()  # bytes know only ASCII case and white space
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    return np.unique(_fold((hashes[i:len(parts) - size + 1 + i] for i in range(size)), size))


def registers(shingle_set: np.ndarray) -> np.ndarray:
    """The compressed minimum of the set under each hash function."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingle_set), 2048):
        np.minimum(least, (shingle_set[i:i + 2048, None] * _FACTORS).min(0), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64))
    bits = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    return ((64 - exponent).astype(np.int64) << MANTISSA_BITS | bits).astype(np.uint16)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates from registers, less the share that agrees by chance.

    Two unrelated minima have the same number of leading zeros about a third of
    the time, and then the same mantissa once in ``2 ** MANTISSA_BITS``.
    """
    chance = 1 / 3 / (1 << MANTISSA_BITS)
    return ((many == one).mean(1) - chance) / (1 - chance)


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, __id, __hash, n_shingles, node, bands)``; equal sets have the same ``node``."""
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            own = shingles(text, words)
            bands = np.zeros(0, np.int64)
            if len(own):
                split = registers(own).astype(np.uint64).reshape(BANDS, BAND_REGISTERS)
                bands = (_fold(iter(split.T), words) * _MIX ^ np.arange(BANDS, dtype=np.uint64) * _MIX).view(np.int64)
            node = xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63)
            rows.append((len(own), node, bands))
        return pd.DataFrame(rows, columns=["n_shingles", "node", "bands"])

    taken = F.pandas_udf(sketch, "n_shingles long, node long, bands array<long>")
    return with_key(docs.select("doc_id", "text")).select("doc_id", "__id", "__hash", taken("text").alias("s")) \
        .select("doc_id", "__id", "__hash", "s.*")


def linked(sets: list[np.ndarray], regs: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Enough links between similar sets to connect all that are connected; ``sets`` in order of preference."""
    links, apart = [], np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])

    def similar(to: int, among: np.ndarray) -> np.ndarray:
        near = among[(estimate(regs[to], regs[among]) >= similarity / 100 - MARGIN)
                     & (100 * np.minimum(sizes[among], sizes[to]) >= similarity * np.maximum(sizes[among], sizes[to]))]
        if not len(near):
            return near
        joined = np.concatenate([sets[i] for i in near])
        at = np.minimum(np.searchsorted(sets[to], joined), sizes[to] - 1)
        common = np.add.reduceat(sets[to][at] == joined, np.r_[0, sizes[near].cumsum()[:-1]], dtype=np.int64)
        return near[100 * common >= similarity * (sizes[near] + sizes[to] - common)]

    while len(apart):
        reached, apart = [int(apart[0])], apart[1:]
        while reached and len(apart):
            if len(apart) < len(reached):  # the few that are apart look for the many reached
                waiting = np.array(reached)
                found = [(int(i), similar(int(i), waiting)) for i in apart]
                new = [i for i, near in found if len(near)]
                links += [(i, int(near[0])) for i, near in found if len(near)]
                reached = new
            else:
                node = reached.pop(0)
                new = similar(node, apart).tolist()
                links += [(node, i) for i in new]
                reached += new
            apart = apart[~np.isin(apart, new)]
    return links


def _verified(texts: DataFrame, words: int, similarity: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of ``texts(part, node, degree, text)`` inside each part."""
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values(["degree", "node"], ascending=[False, True])
        sets = [shingles(t, words) for t in rows.text]
        nodes = rows.node.to_numpy()
        found = linked(sets, np.stack([registers(s) for s in sets]), similarity)
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype="int64")
    return texts.select("group", "slice", "node", "degree", "text").groupBy("group", "slice") \
        .applyInPandas(verify, "a long, b long")


def candidates(sketched: DataFrame) -> DataFrame:
    """``(node, group, degree, slices)`` of the sets that share a band with another."""
    sets = sketched.where(F.col("n_shingles") > 0).groupBy("node").agg(F.first("bands").alias("bands"),
                                                                     F.first("n_shingles").alias("size"))
    bands = materialize(sets.select("node", "size", F.explode("bands").alias("band")), "bands")
    buckets = bands.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("low")).where(F.col("n") > 1)
    shared = materialize(bands.join(buckets, "band").groupBy("node", "low")
                         .agg(F.sum("n").alias("n"), F.first("size").alias("size")), "shared")
    groups = connected_components(shared.select(F.col("node").alias("a"), F.col("low").alias("b")))
    degrees = shared.groupBy("node").agg(F.sum("n").alias("degree"), F.first("size").alias("size"))
    members = degrees.join(groups.withColumnRenamed("component", "group"), "node")
    counted = F.greatest("size", F.lit(LEAST_SHINGLES))
    weight = members.groupBy("group").agg(F.ceil(F.sum(counted) / SLICE_SHINGLES).cast("int").alias("slices"),
                                          F.max_by("node", "degree").alias("hub"))
    return members.join(weight, "group").select("node", "group", "degree", "slices", "hub")


def _own_slice() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("slices")).cast("int")


def _sliced(texts: DataFrame) -> DataFrame:
    """One row per slice a node belongs to: its own, or all for the hub."""
    return texts.withColumn("slice", F.explode(F.when(F.expr("node = hub"), F.sequence(F.lit(0), F.col("slices") - 1))
                                               .otherwise(F.array(_own_slice()))))


def _blocks(members: DataFrame) -> DataFrame:
    """``(band, low, high, block, node)``: the pairs of blocks in which a band's nodes meet.

    ``members(node, bands, component, main)``.  Nodes of the ``main`` component are linked
    already, so their blocks meet only those of the others.
    """
    banded = members.select("node", "component", F.expr("component != main").alias("loose"),
                            F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(
        F.ceil(F.count_if("loose") / BLOCK_NODES).cast("int").alias("loose_blocks"),
        F.ceil(F.count_if(~F.col("loose")) / BLOCK_NODES).cast("int").alias("main_blocks"),
        F.min("component").alias("first"), F.max("component").alias("last")).where("first != last")
    place = F.xxhash64(F.lit(1), "node")
    block = F.when(F.col("loose"), F.pmod(place, F.col("loose_blocks"))) \
        .otherwise(F.col("loose_blocks") + F.pmod(place, F.greatest("main_blocks", F.lit(1)))).cast("int")
    last = F.when(F.col("loose"), F.col("loose_blocks") + F.col("main_blocks")).otherwise(F.col("loose_blocks")) - 1
    return banded.join(sizes, "band").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), last))) \
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
                "node")


def _meetings(members: DataFrame, similarity: int) -> DataFrame:
    """``(node, slice)``: pairs of slices, as one number, where a node may be similar to one not linked with it.

    ``members(node, size, registers, bands, slices, component, main)``.
    """
    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        regs = np.frombuffer(b"".join(rows.registers), np.uint16).reshape(-1, REGISTERS)
        sizes, component, own = (rows[c].to_numpy() for c in ("size", "component", "slice"))
        here = (rows.block == rows.low).to_numpy()
        others = np.flatnonzero((rows.block == rows.high).to_numpy())
        slices = int(rows.slices.iloc[0])
        met = np.zeros((len(rows), slices), bool)
        for i in np.flatnonzero(here):
            low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            among = others[(component[others] != component[i]) & (100 * low >= similarity * high)]
            near = among[estimate(regs[i], regs[among]) >= similarity / 100 - MARGIN]
            met[i, own[near]] = True
            met[near, own[i]] = True
        i, other = np.nonzero(met)
        pair = np.minimum(own[i], other).astype(np.int64) * slices + np.maximum(own[i], other)
        return pd.DataFrame({"node": rows.node.to_numpy()[i], "slice": pair})

    kept = members.select("node", "size", "registers", "slices", "component", _own_slice().alias("slice"))
    return _blocks(members).join(kept, "node").groupBy("band", "low", "high") \
        .applyInPandas(meet, "node long, slice long").distinct()


def _across_slices(texts: DataFrame, sketched: DataFrame, links: DataFrame, words: int, similarity: int) -> DataFrame:
    """``links`` and those between nodes in different slices of a group."""
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([registers(shingles(t, words)).tobytes() for t in texts])

    bands = sketched.groupBy("node").agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    cut = materialize(texts.select("node", "degree", "slices", "hub", packed("text").alias("registers"))
                      .join(bands, "node"), "cut")
    for heads_only in (True, False):
        roots = connected_components(links)
        hubs = roots.select(F.col("node").alias("hub"), F.col("component").alias("main"))
        members = cut.join(roots, "node", "left").join(hubs, "hub", "left") \
            .withColumn("component", F.coalesce("component", "node")).withColumn("main", F.coalesce("main", "hub"))
        if heads_only:
            members = members.join(members.groupBy("component").agg(F.max_by("node", "degree").alias("node")),
                                   ["component", "node"])
        met = materialize(_meetings(materialize(members, "members"), similarity), "meetings")
        more = _verified(texts.join(met, "node"), words, similarity)
        links = links.unionByName(materialize(more, "links"))
    return links


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` and internal keys: the smallest id links lead to, for every row.

    Documents are linked from ``similarity`` percent of common shingles on.
    """
    sketched = materialize(sketches(docs, words), "sketches")
    found = materialize(candidates(sketched), "candidates")
    # one text of each candidate set is read again
    chosen = sketched.groupBy("node").agg(F.min(F.struct("__id", "__hash")).alias("d")).join(found, "node") \
        .select("d.*", "node", "group", "degree", "slices", "hub")
    texts = with_key(docs.select("doc_id", "text")).join(chosen, ["__id", "__hash"])
    links = materialize(_verified(_sliced(texts), words, similarity), "links")
    if not found.where("slices > 1").isEmpty():
        links = _across_slices(texts.where("slices > 1"), sketched, links, words, similarity)
    roots = connected_components(links)
    named = sketched.drop("bands").join(roots, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with its columns and one row of each component; documents without a word all stay."""
    rows = materialize(near_duplicates(docs, words, similarity).select("__id", "__hash", "n_shingles", "component"),
                       "components")
    stay = rows.where("n_shingles > 0").groupBy("component").agg(F.min(F.struct("__id", "__hash")).alias("d"))
    keyed = with_key(docs)
    blank = F.coalesce(F.trim(F.col("text"), F.lit(ASCII_SPACE)), F.lit("")) == ""
    kept = keyed.where(~blank).join(stay.select("d.*"), ["__id", "__hash"]).dropDuplicates(["__id", "__hash"])
    return kept.unionByName(keyed.where(blank)).drop("__id", "__hash").select(docs.columns)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: landed documents linked by 85 % of common three-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 3, 85).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
