"""A ledger of quality rules: what each document measures, and which rules it fails.

Every rule is evaluated once.  A document's ledger row holds its measures and one
bit for each failed rule.  A policy is a set of rules under a version, so a
change of policy reads the ledger, not the texts, and what a rule costs can be
told from counts of the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table, text_buffer
from tabsight.llm.words import BASE, BLANK, hash_words, mix, rolling, word_bounds

MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_letters bigint, n_digits bigint"
WINDOW = 5

#: Name and condition of each rule; its place is its bit.  Append new rules, so that stored ledgers keep their meaning.
RULES = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 3 and 10 * n_dup_lines > 3 * n_lines"),
    ("capitals", "n_letters >= 20 and 2 * n_capitals > n_letters"),
    ("digits", "2 * n_digits > word_chars"),
    ("long_words", "word_chars > 40 * n_words"),
)

#: Rules of each version of a policy.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "prose-1": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals"),
    "prose-2": ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "digits", "long_words"),
}
CURRENT = "prose-2"

SYMBOLS, CAPITALS, LETTERS, DIGITS = (np.isin(np.arange(256), list(chars)) for chars in (
    b"#*$%&|<>", range(65, 91), [*range(65, 91), *range(97, 123)], range(48, 58)))


def repeated(keys: np.ndarray, owners: np.ndarray, later: bool = False) -> np.ndarray:
    """Which keys their owner has more than once; if ``later``, all but the first of each."""
    own = mix(keys + owners.astype(np.uint64) * BASE)
    _, first, same, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    return first[same] != np.arange(len(own)) if later else counts[same] > 1


def measured(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for texts that lie end to end in ``data``."""
    def per_text(hits: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])[bounds])

    texts = np.arange(len(offsets) - 1)
    starts, ends, firsts = word_bounds(data, offsets)
    n_words = np.diff(firsts)

    covered = np.zeros(len(starts) + 1, np.int64)
    if len(starts) >= WINDOW:
        owner = np.repeat(texts, n_words)
        at = np.flatnonzero(owner[WINDOW - 1:] == owner[:len(owner) - WINDOW + 1])
        at = at[repeated(rolling(hash_words(data, starts, ends), WINDOW)[at], owner[at])]
        covered = np.cumsum(np.bincount(at, minlength=len(covered)) - np.bincount(at + WINDOW, minlength=len(covered))[:len(covered)])

    breaks = np.flatnonzero(data == 10)
    in_text = np.diff(np.searchsorted(breaks, offsets))
    line_starts, line_ends = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    owner = np.repeat(texts, in_text + 1)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    owner = owner[worded]
    again = repeated(hash_words(data, line_starts[worded], line_ends[worded]), owner, later=True)

    return [n_words, per_text(~BLANK[data] & (data & 0xC0 != 0x80)), per_text(SYMBOLS[data]), np.bincount(owner[again], minlength=len(texts)),
            per_text(covered[:len(starts)] > 0, firsts), np.bincount(owner, minlength=len(texts)), *(per_text(kind[data]) for kind in (CAPITALS, LETTERS, DIGITS))]


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its measures, and ``failed``, a bit for each failed rule.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier one, ``n_repeat_words`` words
    inside any five-word window that the text has twice or more, ``n_lines``
    lines with a word, and ``n_capitals`` and ``n_letters`` ASCII letters.  Null
    and empty texts measure 0 throughout.  Repeated rows are judged one by one.
    Other columns are ignored.  Windows and lines are compared by 64-bit hashes.
    """
    names = [m.split()[0] for m in MEASURES.split(", ")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            columns = measured(*text_buffer(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, {MEASURES}")
    bits = " | ".join(f"if({condition}, {1 << bit}L, 0L)" for bit, (_, condition) in enumerate(RULES))
    return rows.withColumn("failed", F.expr(bits))


def policy_bits(policy: str) -> int:
    """The bits of the rules that a policy asks for."""
    places = {name: bit for bit, (name, _) in enumerate(RULES)}
    return sum(1 << places[name] for name in POLICIES[policy])


def fails(policy: str):
    """Whether a row of the ledger fails any rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy))) != 0


def ablations(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """What each rule of a policy costs: ``rule``, documents that ``failed`` it, that ``failed_alone`` (no other rule), and ``kept_without`` it.

    The ledger is first counted by its failure bits, of which there are few.
    """
    bits = F.col("failed").bitwiseAND(F.lit(policy_bits(policy)))
    patterns = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    places = [(name, bit) for bit, (name, _) in enumerate(RULES) if name in POLICIES[policy]]
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit")) for name, bit in places]))
    each = patterns.select("bits", "n", rules.alias("r")).select("bits", "n", "r.*")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return each.groupBy("rule").agg(total(hit).alias("failed"), total(F.col("bits") == F.col("bit")).alias("failed_alone"),
                                    total(F.col("bits").isin(0) | (F.col("bits") == F.col("bit"))).alias("kept_without"))


def quality_rules_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and rule verdicts of every document: ``base_failed`` by the base policy, ``kept`` by the current one."""
    ledger = rule_ledger(read_table(spark, base_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails("base").alias("base_failed"),
                         (~fails("base") & ~fails(CURRENT)).alias("kept"), "failed")


ship_by_value(__name__)
