import random

from corpus_pipeline import STAGES, mixed_sources, run
from texts import documents, edited, sentence


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    texts = [sentence(rng, rng.randrange(60, 300)) for _ in range(120)]
    item, passage = sentence(rng, 40), sentence(rng, 60)
    texts[100:110] = [" ".join(w + "###" for w in t.split()) for t in texts[100:110]]
    texts += [texts[0], edited(rng, texts[1] + " " + texts[2], 1), edited(rng, texts[1] + " " + texts[2], 1)]
    texts += [f"{sentence(rng, 80)}\n{item} {sentence(rng, 80)}", f"{sentence(rng, 90)}\n\n{passage} end {sentence(rng, 9)}", f"{passage} {sentence(rng, 90)}"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 100 <= i < 110)) for i in range(120)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = []
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, distinct, cut, clean = kept
    assert set(range(len(texts))) - set(good) == set(range(100, 110))
    assert set(good) - set(distinct) == {120, 122}
    assert passage not in cut[124] and passage not in cut[125] and "\n\nend " in cut[124] and cut[3] == texts[3]
    assert set(cut) == set(distinct) and set(cut) - set(clean) == {123}
    mixed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(clean) and all(r.taken > 0 for r in mixed)


def test_mix_keeps_documents_without_an_id_of_their_own(spark, tmp_path):
    rng = random.Random(13)
    docs = documents(spark, [sentence(rng, 50) for _ in range(60)], ["a"])
    docs = docs.selectExpr("case when doc_id < 20 then null when doc_id < 40 then 7 else doc_id end doc_id", "text", "lang", "source", "n_chars")
    mixed = mixed_sources(spark, docs, str(tmp_path)).select("doc_id", "text", "taken").collect()
    assert sorted(map(str, mixed)) == sorted(str(r) for r in docs.selectExpr("doc_id", "text", "50L taken").collect())
