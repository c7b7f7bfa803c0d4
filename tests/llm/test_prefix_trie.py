import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tabsight.llm import prefix_trie as trie

TURNS = "conv_id bigint, turn bigint, role string, text string"


def by_brute_force(conversations):
    """``conversations``: id to a tuple of (role, text)."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == node)
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[o] for o in below),
                 sum((len(members[o]) - 1) * len(o[-1][1]) for o in below if o), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def found(spark, conversations, **tables):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    out = {tuple(r) for r in nodes}
    assert len(out) == len(nodes)
    return out


def invented(seed, n, turns=3, depth=5):
    """Made-up conversations of few different turns, so that they share many starts; some are equal, some have no turns."""
    rng = random.Random(seed)
    said = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "hello there", "x" * 30]) + str(i % 3)) for i in range(turns)]
    return {rng.randrange(10**6) - 1000: tuple(rng.choice(said) for _ in range(rng.randrange(depth))) for _ in range(n)}


@pytest.mark.parametrize("shard", [1, 7, 60, 10_000])
def test_nodes_equal_a_plain_count(spark, monkeypatch, shard):
    """Whatever the size of a shard, down to one conversation each."""
    monkeypatch.setattr(trie, "SHARD_TURNS", shard)
    conversations = invented(shard, 40 if shard == 1 else 300)
    assert found(spark, conversations) == by_brute_force(conversations)


def test_one_conversation_had_by_most(spark, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_TURNS", 40)
    hot = (("user", "hello"), ("assistant", "hi"))
    conversations = {i: hot for i in range(150)} | {1000 + i: hot + (("user", str(i % 4)),) for i in range(30)} | {2000: hot[:1], 2001: (), 2002: ()}
    assert found(spark, conversations) == by_brute_force(conversations)


def test_one_long_conversation(spark):
    conversations = {5: tuple(("user", str(i)) for i in range(300)), 3: tuple(("user", str(i)) for i in range(200)) + (("user", "other"),)}
    assert found(spark, conversations) == by_brute_force(conversations)


def test_odd_rows(spark):
    """Nulls, repeated rows, equal turn numbers, and a column whose name the operator uses itself."""
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (2, 0, "user", "first"), (2, 1, "", ""), (None, 0, "user", "nobody")]
    nodes = trie.prefix_trie(spark.createDataFrame([(*r, "s", b"p") for r in rows], TURNS + ", shard string, path binary")).collect()
    assert {tuple(r) for r in nodes} == by_brute_force({1: (("user", "first"), ("", ""), ("", "")), 2: (("user", "first"), ("", ""))})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(empty).collect() == []
    only = trie.prefix_trie(empty, spark.createDataFrame([(4,)], "conv_id bigint")).collect()
    assert {tuple(r) for r in only} == by_brute_force({4: ()})


def test_closing_parentheses():
    rng = random.Random(3)
    opens, depth = [True], 1
    while depth and len(opens) < 4000:
        opens.append(rng.random() < 0.52 or depth == 1)
        depth += 1 if opens[-1] else -1
    opens += [False] * depth
    stack, closes = [], {}
    for i, opened in enumerate(opens):
        if opened:
            stack.append(i)
        else:
            closes[stack.pop()] = i
    at = np.flatnonzero(opens)
    assert trie.Parentheses(np.array(opens)).find_close(at).tolist() == [closes[i] for i in at.tolist()]
