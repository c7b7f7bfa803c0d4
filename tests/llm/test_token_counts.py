import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from tabsight.llm.token_counts import PieceCounter, ranked_vocabulary, token_counts
from texts import corpus, documents


def tokenizer(vocabulary):
    model = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], unk_id=0, byte_fallback=False))
    model.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return model


def test_counts_equal_the_tokenizer(spark):
    vocabulary = ranked_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = corpus() + ["  two  spaces ", " ", "▁marks▁ in▁text", "line\nbreaks\n\n", "😀😁 中文  ", "internationalisation of tokenisation"]
    whole = tokenizer(vocabulary)
    got = {r.doc_id: (r.n_chars, r.n_tokens) for r in token_counts(documents(spark, texts), vocabulary).collect()}
    assert got == {i: (len(t or ""), len(whole.encode(t or "").ids)) for i, t in enumerate(texts)}


def test_ties_and_unknown_characters():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {"".join(rng.choices("▁abc", k=rng.randrange(1, 5))) for _ in range(rng.randrange(1, 14))}
        vocabulary = [(p, -float(rng.randrange(1, 4))) for p in sorted(pieces)]
        counter, whole = PieceCounter(vocabulary), tokenizer(vocabulary)
        for _ in range(60):
            text = "".join(rng.choices("abcx ", k=rng.randrange(0, 14)))
            assert counter.text(text) == len(whole.encode(text).ids), (vocabulary, text)


def test_no_documents(spark):
    assert token_counts(documents(spark, []), [("a", -1.0)]).collect() == []
