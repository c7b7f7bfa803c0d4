"""Rendering chat turns for training, checked by parsing the result back.

A conversation's text is its rendered turns, end to end:

    <s>[INST] {text} [/INST]</s>             a user turn
    <s>{text}</s>                            an assistant turn
    <s>[ROLE] {role}\\n{text} [/ROLE]</s>     a turn of any other role

Control strings inside a text or role are escaped by a backslash after their
first character; those that already look escaped get one more, so the way back
is exact.  A turn is escaped only if it doesn't come back unchanged without.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value

CONTROL = r"(/?s>|/?INST\]|/?ROLE\])"
PLAIN = re.compile(rf"([<\[])(\\*){CONTROL}")
ESCAPED = re.compile(rf"([<\[])\\(\\*){CONTROL}")
ASKED = ("[INST] ", " [/INST]")
NAMED = ("[ROLE] ", " [/ROLE]")
FORMATTED = "conv_id bigint, turn bigint, role string, formatted string, loss_start int, loss_end int"
READ_BACK = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def _render(role: str, text: str) -> tuple[str, int, int]:
    """The turn, and where the text that a model should learn to write starts and ends."""
    if role == "user":
        return f"<s>[INST] {text} [/INST]</s>", 0, 0
    if role == "assistant":
        return f"<s>{text}</s>", 3, 3 + len(text)
    return f"<s>[ROLE] {role}\n{text} [/ROLE]</s>", 0, 0


def _inside(body: str, marks: tuple[str, str]) -> str | None:
    first, last = marks
    if len(body) >= len(first) + len(last) and body.startswith(first) and body.endswith(last):
        return body[len(first):-len(last)]
    return None


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of rendered turns; a ValueError if anything else stands in ``formatted``."""
    turns, at = [], 0
    while at < len(formatted):
        end = formatted.find("</s>", at)
        if end < 0 or not formatted.startswith("<s>", at):
            raise ValueError(f"no turn at character {at}")
        body = formatted[at + 3:end]
        asked, named = _inside(body, ASKED), _inside(body, NAMED)
        if asked is not None:
            turns.append(("user", unescape(asked)))
        elif named is not None and "\n" in named:
            role, text = named.split("\n", 1)
            turns.append((re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)))
        else:
            turns.append(("assistant", unescape(body)))
        at = end + 4
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn that parses back to ``role`` and ``text``, with the span of its loss mask."""
    plain = _render(role, text)
    try:
        if parse(plain[0]) == [(role, text)]:
            return plain
    except ValueError:
        pass
    named = role if role in ("user", "assistant") else escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    safe = _render(named, escape(text))
    if parse(safe[0]) != [(role, text)]:
        raise ValueError(f"a turn of the role {role!r} doesn't come back from its rendering")
    return safe


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = (batch.column(c).fill_null("").to_pylist() for c in ("role", "text"))
        formatted, starts, ends = zip(*map(render, roles, texts)) if roles else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("turn"), pa.array(roles, pa.string()), pa.array(formatted, pa.string()),
                                          pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"])


def formatted_turns(conversations: DataFrame) -> DataFrame:
    """Each turn as it stands in its conversation's training text.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Returns ``conv_id``,
    ``turn``, ``role``, ``formatted``, and ``loss_start`` and ``loss_end``, the
    characters of ``formatted`` under the loss mask (an assistant's text, still
    escaped).  A conversation's text is its ``formatted`` values by turn.  A null
    role or text counts as empty; repeated rows are turns of their own.  Other
    columns are ignored.
    """
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").mapInArrow(_format, FORMATTED)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of sorted turns, one conversation after the other, without holding one whole."""
    types = {"bigint": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in READ_BACK.split(", "))])
    now, state, done = None, None, []

    def close():
        n, turns, chars, loss, length = state
        done.append(dict(zip(schema.names, (now, n, turns.hexdigest(), chars, loss.hexdigest(), length))))

    for batch in batches:
        for conv_id, formatted, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
            if state is None or conv_id != now:
                if state:
                    close()
                now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learnt = unescape(formatted[start:end])
            state[2] += len(learnt)
            state[3].update(learnt.encode())
            state[4] += len(formatted)
        yield pa.RecordBatch.from_pylist(done, schema)
        done.clear()
    if state:
        close()
    yield pa.RecordBatch.from_pylist(done, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What a parser finds in each conversation of ``formatted_turns``.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text and
    line feed of each turn), ``loss_chars`` and ``loss_sha256`` (all text under
    the loss mask, unescaped) and ``formatted_chars``.  Turns go by number, null
    first, then by role and text.
    """
    by_turn = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
    return by_turn.mapInArrow(_read, READ_BACK)


ship_by_value(__name__)
