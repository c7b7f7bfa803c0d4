import random

from pyspark.sql import functions as F

from tabsight.llm.benchmark_leaks import benchmark_leaks
from tabsight.llm.quality_classifier import scored_documents
from tabsight.llm.source_mix import SLICE_ROWS, mixed_documents, slice_of
from texts import corpus, documents, edited, odd_texts, sentence, words


def shingles(text):
    w = [x.lower() for x in words(text)]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_leaks_equal_brute_force(spark):
    rng = random.Random(8)
    items = [sentence(rng, n) for n in (1, 4, 5, 12, 15, 30, 59, 200)] + [None, "", "one two"]
    texts = corpus(8)
    for item in items[:8]:
        for edits in (0, 1, 2, 5):
            texts.append(f"{sentence(rng, 3000)} {edited(rng, item, edits)}\n{sentence(rng, rng.randrange(1, 900))}")
        texts += [item.upper().replace("É", "é"), " ".join([item[:len(item) // 2], sentence(rng, 500), item[len(item) // 2:]])]
    benchmark = spark.createDataFrame(list(enumerate([*items, items[5]])), "item_id bigint, text string")
    wanted = []
    for i, text in enumerate(texts):
        own = shingles(text)
        for k, item in enumerate([*items, items[5]]):
            sought = shingles(item)
            if sought and 100 * len(sought & own) >= 80 * len(sought):
                wanted.append((i, k, len(sought & own), len(sought)))
    assert len(wanted) > 30
    assert sorted(map(tuple, benchmark_leaks(documents(spark, texts), benchmark).collect())) == sorted(wanted)
    assert benchmark_leaks(documents(spark, texts), benchmark.limit(0)).collect() == []
    assert benchmark_leaks(documents(spark, []), benchmark).collect() == []


def test_short_items_in_long_documents(spark):
    rng = random.Random(10)
    items = [sentence(rng, 5 + i % 5) for i in range(300)]
    docs = documents(spark, [f"{sentence(rng, 300)} {item} {sentence(rng, 300)}" for item in items])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, benchmark).collect()) == [(i, i) for i in range(300)]


def targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what is above a source's limit is shared anew."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        level = rest / max(1, sum(w for s, w in weight.items() if s not in capped))
        above = {s for s in sizes if s not in capped and level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * n if s in capped else level * weight[s] for s, n in sizes.items()}
        capped |= above


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr("tabsight.llm.source_mix.SLICE_ROWS", 20)
    sources = ["big", "small", "tiny", None, "Z", "é", "big"]
    docs = documents(spark, corpus(3) + ["few words"] * 40, sources).where("source is null or source <> 'tiny' or doc_id < 20")
    rows = mixed_documents(docs).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    sizes = {}
    for r in rows:
        assert r.size == len(words(r.text)) and 0 <= r.taken <= 3 * r.size and r.taken == r.epochs * r.size + r.part
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    for source, target in targets(sizes).items():
        own = [r for r in rows if r.source == source]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(sizes[source], round(target, 6))}
        assert abs(sum(r.taken for r in own) - target) <= 1
        assert sum(0 < r.part < r.size for r in own) <= 1
    again = {r.doc_id: r.taken for r in mixed_documents(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_better_documents_come_first(spark):
    docs = documents(spark, ["word " * 10] * 600, ["a"])
    weight = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.1)
    shares = mixed_documents(docs.union(documents(spark, ["word " * 10] * 600, ["b"]).selectExpr("doc_id + 600", "text", "lang", "source", "n_chars")), (1, 3), quality=weight)
    taken = shares.where("doc_id < 600").groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).orderBy(F.asc_nulls_first("(doc_id % 2)")).collect()
    assert taken[0][1] > 3 * taken[1][1]


def test_slices_are_bounded_for_every_quality(spark):
    rows = 100 * SLICE_ROWS
    for weight in (1.0, 0.1, 0.01):
        key = -F.log((F.col("id") + 0.5) / rows) / weight
        largest = spark.range(rows).groupBy(slice_of(key, rows).alias("slice")).count().agg(F.max("count")).first()[0]
        assert largest <= 1.01 * SLICE_ROWS


def test_mix_of_nothing(spark):
    assert mixed_documents(documents(spark, [])).collect() == []
    assert [r.taken for r in mixed_documents(documents(spark, [None, "", " "])).collect()] == [0, 0, 0]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(9)
    texts, labels = [], []
    for i in range(300):
        good = rng.random() < 0.7
        text = sentence(rng, rng.randrange(30, 300))
        texts.append(text if good else rng.choice([" ".join(w + "$$$" for w in text.split()), text.upper(), " ".join(w + " " + w for w in text.split())]))
        labels.append((i, int(good)))
    texts += odd_texts()
    known = spark.createDataFrame(labels + [(5, None), (10**6, 1), (301, 7)], "doc_id bigint, quality int")
    docs = documents(spark, texts).selectExpr("*", "1 label", "2 statistics", "0 quality")
    got = {r.doc_id: r.score for r in scored_documents(docs, known, F.col("doc_id") % 3 != 1).collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    held_out = [(got[i] >= 0.5) == q for i, q in labels if i % 3 == 1]
    assert sum(held_out) >= 0.97 * len(held_out)
    assert {r.score for r in scored_documents(docs, known.limit(0), F.lit(True)).collect()} == {0.5}
    assert {r.score for r in scored_documents(docs, known.where("quality = 1"), F.lit(True)).collect()} == {1.0}
    assert scored_documents(docs.limit(0), known, F.lit(True)).collect() == []
