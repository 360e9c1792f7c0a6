"""Operators checked against brute-force Python on small generated inputs."""

import math
import random
import statistics

from pyspark.sql import functions as F

from ordersmith.operators.components import connected_components
from ordersmith.operators.containment import contains_join, contains_pairs, search_texts
from ordersmith.operators.merge import merge_by_key, read_merged, refresh_copy
from ordersmith.operators.ordering import global_row_number
from ordersmith.operators.quantiles import exact_median
from ordersmith.operators.sampling import sample_keys
from ordersmith.session import work_path


def union_find(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = list(range(60))
    # a long chain plus random edges: labels must travel the whole chain
    edges = [(i, i + 1) for i in range(0, 20)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(25)]
    df = spark.createDataFrame(edges, "a int, b int")
    isolated = spark.createDataFrame([(n,) for n in nodes], "node int")
    got = {r.node: r.component for r in connected_components(df, isolated).collect()}
    assert got == union_find(edges, nodes)


def test_exact_median_matches_statistics(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.choice([1, 2, 2, 3, 5, 8, 13]))) for g in range(12) for _ in range(rng.randrange(1, 15))]
    rows += [(99, 4.0)] * 50 + [(99, 6.0)] * 50  # a heavy group with an even count
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    for g in {g for g, _ in rows}:
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == (len(vals), statistics.median(vals))
    few = {r.g for r in exact_median(df, ["g"], "v", min_count=5).collect()}
    assert few == {g for g in got if got[g][0] >= 5}


def test_global_row_number_is_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(5), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(7)
    got = [(r.a, r.b, r.seq) for r in global_row_number(df, ["a", "b"]).collect()]
    expected = [(a, b, i + 1) for i, (a, b) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda t: t[2]) == expected


def test_sample_keys_exact_size_and_reproducible(spark):
    rows = [("big", f"p{i}") for i in range(2000)] + [("small", f"q{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "s string, k string")
    one = sample_keys(df, "s", "k", 0.01, 11).collect()
    two = sample_keys(df, "s", "k", 0.01, 11).collect()
    counts = {}
    for r in one:
        counts[r.s] = counts.get(r.s, 0) + 1
    assert counts == {"big": math.ceil(0.01 * 2000), "small": 1}
    assert sorted(one) == sorted(two)
    assert sorted(sample_keys(df, "s", "k", 0.01, 12).collect()) != sorted(one)


def test_contains_join_takes_needles_literally(spark):
    texts = spark.createDataFrame([(1, "PO 2101-F rev"), (2, "101-F / cafe"), (3, "none here"), (4, "a%b_c")],
                                  "id int, txt string")
    needles = spark.createDataFrame([("101-F",), ("2101-F",), ("%b_",), ("zzz",)], "n string")
    brute = {(i, n) for i, t in [(1, "PO 2101-F rev"), (2, "101-F / cafe"), (3, "none here"), (4, "a%b_c")]
             for n in ["101-F", "2101-F", "%b_", "zzz"] if n in t}
    got = [(r.id, r.n) for r in contains_join(texts.unionAll(texts), "txt", needles, "n").collect()]
    assert sorted(got) == sorted([*brute, *brute])
    assert contains_join(texts, "txt", needles.where("n = ''"), "n").count() == 0


def test_merge_by_key_upserts_and_is_idempotent(spark):
    path = work_path(spark, "test-merge")
    first = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    merge_by_key(spark, first, path, ["k"])
    second = spark.createDataFrame([("a", 5), ("b", 3), (None, 9)], "k string, v int")
    for _ in range(2):
        out = merge_by_key(spark, second, path, ["k"])
        assert sorted(out.collect(), key=str) == sorted([("a", 5), ("b", 3), (None, 9)], key=str)
    assert merge_by_key(spark, second.limit(0), path, ["k"]).count() == 3


def test_merge_by_key_rewrites_only_touched_buckets(spark):
    path = work_path(spark, "test-merge-buckets")
    rows = spark.range(1000).selectExpr("id AS k", "0 AS v")

    def files():
        return {r[0] for r in spark.read.parquet(path).select(F.input_file_name()).distinct().collect()}
    merge_by_key(spark, rows, path, ["k"], buckets=8)
    before = files()
    merge_by_key(spark, rows.where("k = 5").selectExpr("k", "7 AS v"), path, ["k"], buckets=8)
    assert len(before) >= 8 and len({f.rsplit("/", 1)[0] for f in before ^ files()}) == 1
    assert read_merged(spark, path).agg(F.sum("v"), F.count("*")).first() == (7, 1000)


def test_refreshed_copy_sees_moved_nulls(spark):
    path = work_path(spark, "test-refresh")
    kind = "k int, a string, b string, c array<string>"
    old = spark.createDataFrame([(1, None, "x", ["p", None]), (2, "y", None, None), (3, "z", "z", [])], kind)
    new = spark.createDataFrame([(1, None, "x", [None, "p"]), (2, None, "y", None), (3, "z", "z", [])], kind)
    key = F.col("k").cast("string")
    assert refresh_copy(spark, old, path, key).count() == 3
    assert sorted(map(tuple, refresh_copy(spark, new, path, key).collect())) == [("1", "changed"), ("2", "changed")]
    assert sorted(map(tuple, refresh_copy(spark, new.limit(0), path, key).collect())) == [(str(i), "gone") for i in (1, 2, 3)]
    assert read_merged(spark, path).count() == 0


def test_sample_keys_takes_the_smallest_ranks(spark):
    rows = [("s", f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "s string, k string")
    ranks = {r.k: r.h for r in df.select("k", F.xxhash64(F.lit(3), F.col("k")).alias("h")).collect()}
    want = sorted(ranks, key=lambda k: (ranks[k], k))[:math.ceil(0.05 * 3000)]
    got = [r.k for r in sample_keys(df, "s", "k", 0.05, 3).collect()]
    assert sorted(got) == sorted(want)
    # with no slack the sketch's bracket can miss k; the fallback ranks the whole stratum
    got_tight = [r.k for r in sample_keys(df, "s", "k", 0.05, 3, slack=0.0).collect()]
    assert sorted(got_tight) == sorted(want)


def test_contains_pairs_match_brute_force(spark):
    rng = random.Random(9)
    alphabet = "ab-12F"
    texts = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 60)))) for i in range(80)]
    texts += [(80, "x" * 998 + "ab-1" + "y" * 2500 + "2F"), (81, None)]
    needles = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(120)})
    tdf = spark.createDataFrame(texts, "id int, txt string")
    ndf = spark.createDataFrame([(n,) for n in needles], "n string")
    brute = {(i, n) for i, t in texts for n in needles if t and n in t}
    got = {(r.id, r.n) for r in contains_pairs(tdf, "txt", ["id"], ndf, "n").collect()}
    assert got == brute
    for block in (10, 1_000_000):
        found = [(r.id, r.n) for r in search_texts(tdf, "txt", ["id"], ndf, "n", block_chars=block).collect()]
        assert sorted(found) == sorted(brute)
    assert search_texts(tdf, "txt", ["id"], ndf.limit(0), "n").count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    shuffled = chain.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"))
    assert [r.component for r in connected_components(chain).select("component").distinct().collect()] == [0]
    assert connected_components(shuffled).select("component").distinct().count() == 1
