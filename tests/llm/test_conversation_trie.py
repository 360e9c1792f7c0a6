"""The prefix trie against a plain dictionary of all prefixes."""

import random
import zlib
from collections import defaultdict

import pytest

from ordersmith.llm import conversation_trie as T
from tests.llm.brute import sha

SCHEMA = "conv_id long, turn int, role string, text string, depth int, path string"


def brute(rows, share):
    """{(smallest member, depth, end hash, ...)} over ``rows`` of (conv_id, turn, role, text)."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    built = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6 if share else 0
        built[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members = defaultdict(list)
    for c, turns in built.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    return sorted((min(m), len(node), min(members[node[:-1]]) if node else -1, len(m), len(children[node]), leaves[node],
                   saved[node], sha(",".join(map(str, sorted(c for c in m if built[c] == node))))) for node, m in members.items())


def rows(df):
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in df.collect())


@pytest.mark.parametrize("shard_turns", [1, 15, 10_000])
def test_same_as_brute_force_in_any_number_of_shards(spark, shard_turns):
    rng = random.Random(shard_turns)
    # made-up chat turns: few texts, so that conversations share openings and some are equal
    made_up = [(c, t, rng.choice(["user", None]), rng.choice(["a", "bcd", "é\U0001f600", None]), 0, "x")
               for c in range(-3, 230) if c % 7 for t in range(rng.choice([1, 2, 3, 9]))]
    made_up += [(c, t, "user", "same", 0, "x") for c in range(1000, 1060) for t in range(3)]
    made_up += [(5, None, "user", "turn without a number", 0, "x"), (5, 1, "user", "z", 0, "x"), (None, 1, "user", "z", 0, "x")]
    turns = spark.createDataFrame(made_up, SCHEMA).repartition(3)
    got = T.prefix_trie(T.conversation_turns(turns), shard_turns)
    assert rows(got) == brute([r[:4] for r in made_up], share=False)


def test_openings_taken_over(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        turns = spark.read.parquet(f"{data_dir}/conversations.parquet").select("conv_id", "turn", "role", "text")
        assert rows(T.conversation_prefixes(spark, data_dir)) == brute([tuple(r) for r in turns.collect()], share=True)


def test_no_conversations(spark):
    assert T.prefix_trie(T.conversation_turns(spark.createDataFrame([], SCHEMA))).count() == 0
