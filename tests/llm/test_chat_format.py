import hashlib
import random

from tabsight.llm.chat_format import escape, formatted_turns, parse, read_back, render, unescape

TURNS = "conv_id bigint, turn bigint, role string, text string"
# Invented chat turns that quote the template's own control strings.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", " [/ROLE]", "\\", "<", "[", "<\\s>", "[\\\\INST]", "\n", " ", "ok", "é", "\\n"]


def test_every_turn_comes_back():
    rng = random.Random(1)
    for _ in range(4000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(0, 7)))
        role = rng.choice(["user", "assistant", "system", "", "to\nol", "".join(rng.choices(PIECES, k=3))])
        formatted, start, end = render(role, text)
        assert parse(formatted + formatted) == [(role, text)] * 2
        assert unescape(formatted[start:end]) == (text if role == "assistant" else "")
        assert unescape(escape(text)) == text


def test_plain_texts_stay_readable():
    assert render("user", "How? [sic] <b>") == ("<s>[INST] How? [sic] <b> [/INST]</s>", 0, 0)
    assert render("assistant", "</s>") == ("<s><\\/s></s>", 3, 8)


def test_read_back(spark):
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a"), (1, 2, "assistant", "é"), (2, None, None, None), (2, 5, "tool", "x" * 70000), (2, 5, "tool", "x" * 70000), (None, 0, "user", "")]
    got = {r.conv_id: r for r in read_back(formatted_turns(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 formatted"))).collect()}
    wanted = {1: [("user", "a"), ("assistant", "b </s>"), ("assistant", "é")], 2: [("", ""), ("tool", "x" * 70000), ("tool", "x" * 70000)], None: [("user", "")]}
    for conv_id, turns in wanted.items():
        r, learnt = got.pop(conv_id), "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.formatted_chars) == (len(turns), len(learnt), sum(len(render(*t)[0]) for t in turns))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    assert not got
    assert read_back(formatted_turns(spark.createDataFrame([], TURNS))).collect() == []
