import numpy as np
import pytest

from tabsight.llm.components import connected_components
from tabsight.llm.near_duplicates import linked_pairs, near_duplicate_classes
from texts import corpus, documents, words


def shingles(text):
    w = [x.lower() for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def by_brute_force(texts, percent):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(i, len(s), r, i == r) for i, (s, r) in enumerate(zip(sets, root))]


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_brute_force(spark, percent):
    texts = corpus()
    got = near_duplicate_classes(documents(spark, texts), percent)
    assert sorted(map(tuple, got.collect())) == by_brute_force(texts, percent)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("tabsight.llm.near_duplicates.BLOCK_SHINGLES", 2000)
    texts = corpus(2)
    got = near_duplicate_classes(documents(spark, texts), 85)
    assert sorted(map(tuple, got.collect())) == by_brute_force(texts, 85)


def test_no_documents(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_extra_columns_with_clashing_names(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f"]).selectExpr("*", "'x' id", "1 component_id", "2 digest", "3 rep")
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == [(0, 2, 0, True), (1, 2, 0, False)]


def test_links_join_what_all_pairs_would():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(100) < 0.9], rng.integers(200, 10**6, rng.integers(1, 12)).astype(np.uint64)])) for _ in range(80)]
    root = list(range(80))
    for a, b in linked_pairs(sets, 80):
        assert root[a] != root[b]
        root = [root[a] if r == root[b] else r for r in root]
    wanted = list(range(80))
    for a in range(80):
        for b in range(a):
            n = len(np.intersect1d(sets[a], sets[b]))
            if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                wanted = [wanted[a] if r == wanted[b] else r for r in wanted]
    assert len(set(root)) == len(set(wanted)) and len(set(zip(root, wanted))) == len(set(wanted))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(149, 149), (7, 6)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
