import re
from collections import Counter

from tabsight.llm import quality_rules
from tabsight.llm.quality_rules import RULES, ablations, fails, quality_rules_job, rule_ledger

from texts import corpus, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured_plainly(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


TEXTS = corpus() + ["same line\nsame line\n\n \n \nother\nsame line", "a b c d e f\na b c d e", "a b c d e a b c d e", "line one\nline one ", "\n", "x\n", "é# *ü$ %&|<>\n" * 9,
                    "LOUD WORDS " * 3 + " ".join(f"WORD{chr(65 + i)}" for i in range(20)), " ".join(f"calm{i} w" for i in range(30)), "long" * 2_000_000 + " text " + "w1 w2 w3 w4 w5 w6 " * 3]


def test_measures_equal_a_plain_count(spark):
    """Also for a text longer than the pieces that texts are read in."""
    rows = {r.doc_id: r for r in rule_ledger(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured_plainly(text), (i, (text or "")[:50])


def test_verdicts_and_stored_bits_agree(spark, tmp_path):
    texts = ["too short", "w1 w2 w3 w4 w5 " * 4, " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}***" for i in range(40)), None, " ".join(f"LOUD{i}X" for i in range(40))]
    documents(spark, texts).withColumnRenamed("n_chars", "failed").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in quality_rules_job(spark, str(tmp_path)).collect()}
    assert [rows[i].base_failed for i in range(6)] == [True, True, False, False, True, False]
    assert [rows[i].kept for i in range(6)] == [False, False, True, False, False, False]


def test_ablations_tell_what_each_rule_costs(spark, monkeypatch):
    monkeypatch.setitem(quality_rules.POLICIES, "two", ("few_words", "symbols"))
    texts = ["short"] * 3 + ["short ###"] * 2 + [" ".join(f"w{i}***" for i in range(40))] + [" ".join(f"word{i}" for i in range(40))] * 4
    ledger = rule_ledger(documents(spark, texts))
    found = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in ablations(ledger, "two").collect()}
    assert found == {"few_words": (5, 3, 7), "symbols": (3, 1, 5)}
    assert ledger.where(fails("two")).count() == 6
    assert len({name for name, _ in RULES}) == len(RULES) < 63


def test_empty_table(spark):
    assert rule_ledger(documents(spark, ["x"]).where("false")).count() == 0
    assert ablations(rule_ledger(documents(spark, ["x"]).where("false"))).count() == 0
