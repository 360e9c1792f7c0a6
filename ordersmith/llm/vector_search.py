"""Exact top-k search by inner product over norm buckets.

Vectors are bucketed by length, longest first, and each bucket is cut into
packed blocks of bounded size.  A first pass over one block of the longest
vectors gives every query k scores and so a lower bound for its answer.  In each
further block the bound divided by both lengths is the cosine a vector must
reach there:

* above 1, no vector of the block can qualify and the query skips it (length);
* close to 1, the vector's share in the query's largest coordinate must lie in a
  narrow range, so only the slice of the block within it is verified (coordinate);
* otherwise the whole block is verified.

Verifying computes the full integer products, so results are exact.

Vectors that are null or hold a null, NaN or infinite component take no part, nor do
rows without an id.  Vectors of different dimension are compared over the
components both have.  A query meets every row but those of its own id; ties
go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .common import materialize

SCALE = 256
TOP = 5
LENGTH_BUCKETS = 8
#: Each block of vectors meets each block of queries once, so blocks of equal size move the fewest bytes.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 8192
#: Queries whose products with a whole block are held at a time.
PRODUCT_QUERIES = 512
#: Cosine from which a slice by one coordinate is worth more than one product of the whole block.
COORDINATE_FROM = 0.97
_PACKED = "part long, ids binary, vectors binary, width int"


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector, norm)`` of the usable rows, components turned into floor(scale * x)."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
    whole = F.transform(x, lambda v: F.floor(v * scale).cast("double"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound) \
        .select("vec_id", whole.alias("vector")) \
        .withColumn("norm", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))


def _pack(rows: DataFrame) -> DataFrame:
    """One row per ``part``: its ids and vectors as two byte strings."""
    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, group.vector))
        block = np.zeros((len(group), width))
        for i, v in enumerate(group.vector):
            block[i, :len(v)] = v
        return pd.DataFrame({"part": [key[0]], "ids": [group.vec_id.to_numpy(np.int64).tobytes()],
                             "vectors": [block.tobytes()], "width": [width]})
    return rows.select("part", "vec_id", "vector").groupBy("part").applyInPandas(pack, _PACKED)


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores, ties by smaller id."""
    if len(scores) > top:
        at = np.flatnonzero(scores >= np.partition(scores, len(scores) - top)[len(scores) - top])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:top]


def search_block(q_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 top: int) -> list[tuple[int, int, int]]:
    """``(query id, vector id, score)``: the block's best for each query that reach the query's bound."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    q_norm, norm = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    longest = norm.max(initial=0.0)
    reach = q_norm * longest
    cosine = np.where(reach > 0, bounds / np.maximum(reach, 1e-300), np.where(bounds > 0, np.inf, -np.inf))
    hits = []

    def take(q: int, scores: np.ndarray, among: np.ndarray) -> None:
        fits = (scores >= bounds[q]) & (among != q_ids[q])
        scores, among = scores[fits], among[fits]
        hits.extend((int(q_ids[q]), int(among[i]), int(scores[i])) for i in _best(scores, among, top))

    narrow = np.flatnonzero((cosine >= COORDINATE_FROM) & (cosine <= 1 + 1e-9))
    focus = np.abs(queries).argmax(1) if width else np.zeros(len(queries), int)
    for f in np.unique(focus[narrow]):
        share = vectors[:, f] / np.maximum(norm, 1e-300)
        order = np.argsort(share)
        for q in narrow[focus[narrow] == f]:
            c, own = min(cosine[q], 1.0), queries[q, f] / q_norm[q]
            spread = np.sqrt((1 - c * c) * max(0.0, 1 - own * own)) + 1e-9
            low = -1.1 if own <= -c else own * c - spread
            high = 1.1 if own >= c else own * c + spread
            lo, hi = np.searchsorted(share[order], [low, high])
            at = order[lo:hi]
            take(q, vectors[at] @ queries[q], ids[at])
    whole = np.flatnonzero(cosine < COORDINATE_FROM)
    for start in range(0, len(whole), PRODUCT_QUERIES):
        some = whole[start:start + PRODUCT_QUERIES]
        for q, products in zip(some, queries[some] @ vectors.T, strict=True):
            take(q, products, ids)
    return hits


def _search(queries: DataFrame, blocks: DataFrame, q_parts: int, top: int) -> DataFrame:
    """``(query_id, vec_id, score)`` of packed ``queries`` (with ``bounds``) against the packed block of each pair.

    The two blocks of a pair meet by a shuffle of both sides: a join could broadcast one of them, and with it all vectors.
    """
    def run(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        hits = []
        for q, b in zip(asked.itertuples(index=False), block.itertuples(index=False)):
            q_ids, ids = np.frombuffer(q.q_ids, np.int64), np.frombuffer(b.ids, np.int64)
            hits = search_block(q_ids, np.frombuffer(q.q_vectors).reshape(len(q_ids), q.q_width),
                                np.frombuffer(q.bounds), ids, np.frombuffer(b.vectors).reshape(len(ids), b.width), top)
        return pd.DataFrame(hits, columns=["query_id", "vec_id", "score"], dtype="int64")
    everywhere = blocks.withColumn("q_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(q_parts - 1).cast("long"))))
    return queries.groupBy("part", "q_part").cogroup(everywhere.groupBy("part", "q_part")) \
        .applyInPandas(run, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``top`` best rows of ``vectors``.

    Both hold ``(vec_id, vector, norm)`` and should be written tables.
    """
    spark = vectors.sparkSession
    edges = vectors.select(F.percentile_approx("norm", [i / LENGTH_BUCKETS for i in range(1, LENGTH_BUCKETS)], 1000)) \
        .first()[0] or []
    bucket = sum([(F.col("norm") < e).cast("int") for e in edges], F.lit(0))
    sized = vectors.withColumn("bucket", bucket)
    parts = {r["bucket"]: -(-r["count"] // BLOCK_ROWS) for r in sized.groupBy("bucket").count().collect()}
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    starts, n_parts = {}, 0
    for b in sorted(parts):
        starts[b], n_parts = n_parts, n_parts + parts[b]
    look = {name: F.element_at(F.create_map(*[F.lit(x) for kv in found.items() for x in kv]), F.col("bucket"))
            for name, found in (("start", starts), ("parts", parts))}
    part = look["start"] + F.pmod(F.xxhash64("vec_id", "vector"), look["parts"])
    blocks = materialize(_pack(sized.withColumn("part", part.cast("long"))), "blocks")

    asked = queries.dropDuplicates(["vec_id"])
    q_parts = -(-asked.count() // BLOCK_QUERIES) or 1
    packed = materialize(_pack(asked.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(q_parts)).cast("long")))
                         .select(F.col("part").alias("q_part"), F.col("ids").alias("q_ids"),
                                 F.col("vectors").alias("q_vectors"), F.col("width").alias("q_width")), "queries")

    @F.pandas_udf("binary")
    def no_bounds(ids: pd.Series) -> pd.Series:
        return ids.map(lambda b: np.full(len(b) // 8, -np.inf).tobytes())

    opening = packed.withColumn("bounds", no_bounds("q_ids")).withColumn("part", F.lit(0).cast("long"))
    first = materialize(_search(opening, blocks.where("part = 0"), q_parts, top), "first")
    floors = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("low")) \
        .where(F.col("n") >= top).select("query_id", F.col("low").cast("double"),
                                         F.pmod(F.xxhash64("query_id"), F.lit(q_parts)).cast("long").alias("q_part"))
    floors = floors.groupBy("q_part").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "low"))).alias("low"))

    @F.pandas_udf("binary")
    def bound(ids: pd.Series, low: pd.Series) -> pd.Series:
        known = [dict(f) if f is not None else {} for f in low]
        return pd.Series([np.array([f.get(i, -np.inf) for i in np.frombuffer(b, np.int64).tolist()]).tobytes()
                          for b, f in zip(ids, known, strict=True)])

    rest = first
    if n_parts > 1:
        bounded = packed.join(floors, "q_part", "left").withColumn("bounds", bound("q_ids", "low")).drop("low") \
            .withColumn("part", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(n_parts - 1).cast("long"))))
        rest = first.unionByName(_search(bounded, blocks.where("part > 0"), q_parts, top))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth landed embedding, the five others with the highest integer inner product."""
    vectors = materialize(integer_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
