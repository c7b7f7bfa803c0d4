import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tabsight.llm.suffix_tree_model import END, _words, joined, learn_tree, scored_texts
from texts import corpus, documents, words


def tokens(text):
    return [w.lower() for w in words(text)] + [None]


def chained(rng, n):
    """Words that mostly follow from the one before, so that contexts matter."""
    out = [rng.randrange(60)]
    for _ in range(n):
        out.append((out[-1] * 7 + 3) % 60 if rng.random() < 0.8 else rng.randrange(60))
    return " ".join(f"Word{w}" for w in out)


def test_counts_and_word_frequencies(spark):
    texts = corpus()
    got = {r.doc_id: r for r in scored_texts(documents(spark, texts).selectExpr("*", "1 word", "2 key"), F.col("doc_id") % 3 != 0).collect()}
    seen = Counter(t for i, text in enumerate(texts) if i % 3 for t in tokens(text))
    below = sum(seen.values()) + 0.1 * (len(seen) + 1)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, r = tokens(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(seen[t] > 0 for t in own), sum(seen.values()))
        assert math.isclose(r.base_score, sum(math.log10((seen[t] + 0.1) / below) for t in own), rel_tol=1e-9)


def test_contexts_help_on_unseen_texts(spark):
    rng = random.Random(2)
    texts = [chained(rng, 300) for _ in range(60)]
    base, own = scored_texts(documents(spark, texts), F.col("doc_id") >= 20).where("doc_id < 20").agg(F.sum("base_score"), F.sum("score")).first()
    assert own > 0.6 * base


def tree_of(spark, texts):
    docs = documents(spark, texts)
    seen = docs.mapInArrow(_words, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
    distinct, total = seen.agg(F.count("*"), F.sum("n")).first()
    return {r.key: r for r in learn_tree(docs.select("text"), seen, distinct, total, 2).collect()}


def test_probabilities_of_every_state_add_up_to_one(spark):
    rng = random.Random(3)
    pairs = " Word5 Word9 Word11 Word6 Word9 Word12" * 5
    tree = tree_of(spark, [chained(rng, 300) + f" rare{i}" + pairs for i in range(40)])
    words = np.array([k for k, r in tree.items() if r.base is not None])
    base = np.array([tree[k].base for k in words.tolist()])
    rest = 1 - (10 ** base).sum()

    def part(keys, name):
        return np.array([getattr(tree[k], name) if k in tree else 0.0 for k in keys.tolist()])

    states = 0
    for last in words[words != END]:
        pairs = joined(np.full(len(words), last), words)
        passed_on = tree[int(last)].passed_on
        logs = base + passed_on + part(pairs, "own")
        assert math.isclose((10 ** logs).sum() + rest * 10 ** passed_on, 1, rel_tol=1e-6)
        states += passed_on != 0
        for context in joined(words[words != END], np.full((words != END).sum(), last)):
            more = tree[int(context)].passed_on if int(context) in tree else 0.0
            if more:
                longer = logs + more + part(joined(np.full(len(words), context), pairs), "own")
                assert math.isclose((10 ** longer).sum() + rest * 10 ** (passed_on + more), 1, rel_tol=1e-6)
                states += 1
    assert states > 60


def test_contexts_stay_when_the_corpus_grows(spark):
    rng = random.Random(4)
    pairs = [f"left{i} right{i}" for i in range(50)] * 8
    few = tree_of(spark, pairs)
    many = tree_of(spark, pairs + [" ".join(f"other{rng.randrange(500)}" for _ in range(1000)) for _ in range(600)])
    lefts = [k for k, r in few.items() if r.base is not None and r.n == 8 and r.passed_on]
    assert len(lefts) >= 50
    assert all(many[k].passed_on for k in lefts)


def test_nothing_to_learn_from(spark):
    assert scored_texts(documents(spark, []), F.lit(True)).collect() == []
    (row,) = scored_texts(documents(spark, ["a b"]), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
