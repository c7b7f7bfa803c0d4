import random
import re
from collections import Counter

import pytest

from tabsight.llm.spelling_forms import near_words, roots_of, spelling_forms
from texts import corpus, documents

LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def by_brute_force(texts, least_letters=7, least_count=2, ratio=10):
    counts = Counter(w.translate(LOWER) for t in texts for w in LETTERS.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    out, forms = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        out[w] = [n, len(others), forms[w], counts.get(forms[w])]
    for w in out:
        root = w
        while forms[root]:
            root = forms[root]
        out[w].append(root)
    return {w: tuple(row) for w, row in out.items()}


def found(spark, texts, **options):
    rows = spelling_forms(documents(spark, texts), **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def invented_words(rng, alphabet, n):
    """Words from few syllables with repeated letters, each with a few slips, at very uneven counts."""
    out = []
    for _ in range(n):
        word = "".join(rng.choice(alphabet) for _ in range(rng.randrange(3, 7)))
        for _ in range(4):
            out += [word] * rng.choice([1, 2, 3, 20, 200])
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", rng.choice("abéz")]) + word[at + rng.randrange(2):]
    return out


@pytest.mark.parametrize("alphabet", [["an", "na", "aa", "é"], ["tion", "ble", "ç", "ßer", "x"], ["ab"]])
def test_forms_equal_a_comparison_of_all_words(spark, alphabet):
    rng = random.Random(7)
    words = invented_words(rng, alphabet, 150)
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    expected = by_brute_force(texts)
    assert found(spark, texts) == expected
    assert len(expected) > 20
    assert found(spark, texts, least_letters=4, least_count=1, ratio=2) == by_brute_force(texts, 4, 1, 2)


def test_odd_texts(spark):
    texts = corpus() + ["ÀÉÎÕÜàé ÀÉÎÕÜàé×÷ letters-LETTERS_letters9lettersł", "ſettings ſettings", "b" * 3000, "b" * 3001, "b" * 3000, "b" * 3001]
    assert found(spark, texts) == by_brute_force(texts)


def test_chains_end_at_their_last_form(spark):
    names = [f"w{i}" for i in range(12)]
    forms = spark.createDataFrame(list(zip(names, names[1:])) + [("x", "w9")], "word string, form string")
    assert {(r.word, r.root) for r in roots_of(forms).collect()} == {(w, "w11") for w in names[:-1]} | {("x", "w11")}


def test_no_words(spark):
    assert found(spark, [None, "", "short words only"]) == {}
    with pytest.raises(ValueError):
        spelling_forms(documents(spark, []), least_letters=3)
    assert near_words(spark.createDataFrame([], "word string, n bigint")).count() == 0
