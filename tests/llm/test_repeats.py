import random
from collections import Counter

import pytest

from tabsight.llm import windows
from tabsight.llm.byte_repeats import without_repeated_bytes
from tabsight.llm.word_repeats import without_repeated_passages
from texts import corpus, documents, edited, sentence, words


def by_brute_force(sequences, window):
    seen = Counter(tuple(s[i:i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        gone = set()
        for i in range(len(s) - window + 1):
            if seen[tuple(s[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((gone, [x for i, x in enumerate(s) if i not in gone]))
    return out


def repeats(seed):
    """Texts that share parts of each other, at lengths around the limits, beside the usual corpus."""
    rng = random.Random(seed)
    source = sentence(rng, 400).split(" ")
    texts = corpus(seed)[:110]
    for n in (33, 34, 35, 36, 50, 120):
        at = rng.randrange(250)
        texts.append(" ".join([sentence(rng, 9), *source[at:at + n], sentence(rng, 3)]))
        texts.append("\t".join([*source[at:at + n], edited(rng, " ".join(source[:60]), 1)]))
    return texts + ["y" * 199, "z" * 200, "v" * 201, "abcdefg " * 90]


def test_words_equal_brute_force(spark):
    texts = repeats(5)
    got = {r.doc_id: r for r in without_repeated_passages(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, (gone, kept) in enumerate(by_brute_force([words(t) for t in texts], 35)):
        assert (got[i].n_words, got[i].n_removed, got[i].kept_text) == (len(words(texts[i])), len(gone), b" ".join(kept).decode()), i


def test_bytes_equal_brute_force(spark):
    texts = repeats(6)
    got = {r.doc_id: r for r in without_repeated_bytes(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, (gone, kept) in enumerate(by_brute_force([(t or "").encode() for t in texts], 200)):
        runs = sum(x - 1 not in gone for x in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept) == (len((texts[i] or "").encode()), len(gone), runs, bytes(kept)), i


@pytest.mark.parametrize("operator", [without_repeated_bytes, without_repeated_passages])
def test_odd_tables(spark, operator):
    assert operator(documents(spark, [])).collect() == []
    docs = documents(spark, [None, "w " * 300, ""]).selectExpr("*", "1 id", "2 spans", "3 kept", "4 bucket")
    assert sorted((r[0], r[1], r[2]) for r in operator(docs).collect())[::2] == [(0, 0, 0), (2, 0, 0)]


def test_buckets_follow_the_size_of_the_texts(spark, monkeypatch):
    texts = repeats(7)
    docs = documents(spark, texts)
    few = sorted(without_repeated_passages(docs).collect())
    monkeypatch.setattr(windows, "BUCKET_BYTES", 500)
    size = sum(len((t or "").encode()) for t in texts)
    assert windows.bucket_count(docs) == -(-size // 500) > 100
    assert sorted(without_repeated_passages(docs).collect()) == few
