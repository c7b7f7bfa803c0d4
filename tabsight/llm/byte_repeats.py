"""Removing strings of bytes that stand in a corpus more than once.

The suffixes of all texts are ordered by a radix sort that goes from the most
significant digit on and stops at the threshold length: suffixes that are still
together then are exactly the repeated strings.  The first digit is the
minimiser of a suffix's leading bytes with its place, as neighbouring suffixes
share it and so travel to its bucket in one piece.  The following digits are
the leading bytes themselves, ``DIGIT`` at a time, from left to right; a suffix
that is alone in its group leaves the sort.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table, text_buffer
from tabsight.llm.windows import Strings, bucket_count, deal, mask_of, repeated_spans
from tabsight.llm.words import mix, rolling

GRAM = 20
DIGIT = 40
CHUNK = 2 << 20


def _units(data, offsets):
    at = np.arange(len(data) + 1)
    return data.astype(np.uint64), offsets, at[:-1], at[1:]


def same_prefix(data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Indices of the suffixes whose first ``length`` bytes are those of another one, or of one that counts twice.

    ``groups`` numbers the digit that is known already.
    """
    left, done = np.arange(len(suffixes)), []
    for depth in range(0, length + DIGIT, DIGIT):
        # A suffix alone in its group is settled: it repeats if it stands at several places.
        order = left[np.argsort(groups, kind="stable")]
        alone = np.bincount(groups, minlength=1)[np.sort(groups)] == 1
        done.append(order[alone & (weights[order] > 1)])
        left, groups = order[~alone], np.sort(groups)[~alone]
        if depth >= length or not len(left):
            break
        digits = rolling(data, min(DIGIT, length - depth))[suffixes[left] + depth]
        order = np.lexsort((digits, groups))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(groups[order]) != 0) | (np.diff(digits[order]) != 0)
        left, groups = left[order], np.cumsum(new) - 1
    return np.sort(np.concatenate([left, *done]))


def _sort(length: int):
    def sort(found: Strings) -> tuple[np.ndarray, np.ndarray]:
        weights = np.bincount(found.strings, minlength=len(found.anchors))
        n = np.maximum(np.diff(found.offsets) - length + 1, 0)
        owners = np.repeat(np.arange(len(n)), n)
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        suffixes = found.offsets[:-1][owners] + places
        # The minimiser's distance from the start of the suffix is known up to the string's own last byte.
        grams = mix(rolling(found.data.astype(np.uint64), GRAM)) >> np.uint64(28) if len(suffixes) else np.zeros(0, np.uint64)
        whole = np.repeat(found.anchors, np.diff(found.offsets))[:len(grams)]
        hits = np.flatnonzero(grams == whole)
        ahead = hits[np.searchsorted(hits, suffixes)] - suffixes if len(suffixes) else suffixes
        _, anchors = np.unique(found.anchors, return_inverse=True)
        left = same_prefix(found.data.astype(np.uint64), suffixes, np.unique(anchors[owners] * length + ahead, return_inverse=True)[1], weights[owners], length)
        return owners[left], places[left]
    return sort


def repeated_byte_spans(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None) -> DataFrame:
    """Per text with repeated strings: ``id`` and ``spans``, runs of bytes (first, one past the last) under such strings, packed for ``mask_of``.

    Spans of a text may touch or overlap.  Ids must be integers and unique.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    buckets = buckets or bucket_count(texts)
    return repeated_spans(deal(texts, length, GRAM, buckets, _units, CHUNK), _sort(length), length, buckets)


def _kept_bytes(batches):
    for part in chunks(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        spans, rows = part.column("spans"), []
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            mask = mask_of(spans[i], b - a)
            left = data[a:b] if mask is None else data[a:b][~mask]
            runs = 0 if mask is None else int(mask[0]) + int(np.count_nonzero(mask[1:] & ~mask[:-1]))
            rows.append((b - a, b - a - len(left), runs, left.tobytes()))
        n, removed, runs, kept = zip(*rows)
        yield pa.RecordBatch.from_arrays([part.column("id"), *(pa.array(c, pa.int64()) for c in (n, removed, runs)), pa.array(kept, pa.binary())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the UTF-8 bytes left once repeated strings are gone.

    A byte goes if any ``length`` consecutive bytes around it also start
    elsewhere, in the same document or another, overlaps included; all places
    lose them, and strings are judged on the texts as given.  Returns
    ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the bytes left, end to end: a cut may fall inside a character.
    Null and empty texts have no bytes.  Other columns are ignored.
    """
    spans = repeated_byte_spans(docs, length, id_column, text_column)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    kept = texts.join(spans, "id", "left").mapInArrow(_kept_bytes, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return kept.withColumnRenamed("id", id_column)


def repeated_strings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that stand in the corpus twice."""
    kept = without_repeated_bytes(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


ship_by_value(__name__)
