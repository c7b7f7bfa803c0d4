"""Small invented texts for the tests of corpus operators."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(text):
    """Words as runs of bytes other than ASCII white space."""
    return (text or "").encode().split()


def sentence(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}é" if rng.random() < 0.2 else f"term{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng, text, edits):
    out = text.split(" ")
    for _ in range(edits):
        out[rng.randrange(len(out))] = f"edit{rng.randrange(10**9)}"
    return " ".join(out)


def odd_texts():
    """Null, empty, blank and very short texts, a text without blanks, and one very long word."""
    return [None, "", " \n\t ", "one", "one two", "One  TWO", "a" * 5000, "\x0b\x0cform\x0bfeeds", "nul\x00byte nul\x00byte", "non breaking spaces are words"]


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def corpus(seed=1):
    """Single texts, exact copies, a family of copies with ever more edits, shared passages and odd texts."""
    rng = random.Random(seed)
    out = odd_texts() * 2
    out += [sentence(rng, rng.randrange(1, 400)) for _ in range(60)]
    out += [out[-1]] * 5 + [out[-2].upper().replace("É", "é")] * 2
    original = sentence(rng, 200)
    out += [edited(rng, original, rng.randrange(0, 14)) for _ in range(60)]
    passage = sentence(rng, 70)
    out += [f"{sentence(rng, 30)} {passage}\n{sentence(rng, 20)}" for _ in range(8)]
    out += ["again and again " * 60, "x" * 700]
    return out
