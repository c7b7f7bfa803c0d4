"""Removing passages of words that stand in a corpus more than once.

Every window of consecutive words travels, packed in a super k-mer, to the
bucket of its minimiser.  There the windows are sorted, and runs of equal ones
are counted exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table, text_buffer
from tabsight.llm.windows import Strings, bucket_count, deal, mask_of, repeated_spans
from tabsight.llm.words import hash_words, rolling, word_bounds, words_of

GRAM = 5


def _units(data, offsets):
    starts, ends, firsts = word_bounds(data, offsets)
    return hash_words(data, starts, ends), firsts, starts, ends


def _count(window: int):
    def count(found: Strings) -> tuple[np.ndarray, np.ndarray]:
        words, firsts = words_of(found.data, found.offsets)
        weights = np.bincount(found.strings, minlength=len(found.offsets) - 1)
        n = np.maximum(np.diff(firsts) - window + 1, 0)
        owners = np.repeat(np.arange(len(n)), n)
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        windows = rolling(words, window)[firsts[:-1][owners] + places] if len(owners) else np.zeros(0, np.uint64)
        order = np.argsort(windows)
        runs = np.flatnonzero(np.diff(windows[order], prepend=~windows[order[:1]]))
        times = np.add.reduceat(weights[owners[order]], runs) if len(runs) else runs
        repeated = np.zeros(len(windows), bool)
        repeated[order] = np.repeat(times > 1, np.diff(runs, append=len(windows)))
        return owners[repeated], places[repeated]
    return count


def repeated_word_spans(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text", buckets: int | None = None) -> DataFrame:
    """Per text with repeated windows: ``id`` and ``spans``, runs of words (first, one past the last) under such windows, packed for ``mask_of``.

    Spans of a text may touch or overlap.  Ids must be integers and unique.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    buckets = buckets or bucket_count(texts)
    dealt = deal(texts, window, min(GRAM, window), buckets, _units)
    return repeated_spans(dealt, _count(window), window, buckets)


def _kept_words(batches):
    for part in chunks(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        starts, ends, firsts = word_bounds(data, offsets)
        raw, spans = data.tobytes(), part.column("spans")
        n, removed, kept = [], [], []
        for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            mask = mask_of(spans[i], b - a)
            left = np.arange(a, b) if mask is None else np.flatnonzero(~mask) + a
            n.append(b - a)
            removed.append(b - a - len(left))
            kept.append(b" ".join([raw[x:y] for x, y in zip(starts[left].tolist(), ends[left].tolist())]))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                         ["id", "n_words", "n_removed", "kept_text"])


def without_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document the words left once repeated passages are gone.

    A word goes if any ``window`` consecutive words around it also stand
    elsewhere, in the same document or another; all places lose them, and
    windows are judged on the texts as given.  Returns ``id_column``,
    ``n_words``, ``n_removed`` and ``kept_text``, the kept words joined by
    single spaces.  Null and empty texts have no words and an empty result.
    Other columns are ignored.
    """
    spans = repeated_word_spans(docs, window, id_column, text_column)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return texts.join(spans, "id", "left").mapInArrow(_kept_words, "id bigint, n_words bigint, n_removed bigint, kept_text string").withColumnRenamed("id", id_column)


def _cut(batches):
    for part in chunks(batches, "text"):
        data, offsets = text_buffer(part.column("text"))
        starts, _, firsts = word_bounds(data, offsets)
        raw, spans, rest = data.tobytes(), part.column("spans"), part.column("document")
        texts = []
        for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            mask = mask_of(spans[i], b - a)
            if mask is None:
                texts.append(part.column("text")[i].as_py())
            else:
                # A word goes with the white space after it.
                begins = np.append(starts[a:b], offsets[i + 1])
                kept = np.flatnonzero(~mask)
                texts.append(b"".join([raw[x:y] for x, y in zip(begins[kept].tolist(), begins[kept + 1].tolist())]).decode())
        yield pa.RecordBatch.from_arrays([rest, pa.array(texts, pa.string())], ["document", "text"])


def cut_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` with passages of ``window`` or more words that stand in it twice cut out of ``text``.

    As ``without_repeated_passages``, but white space between the words left
    stays as it is, and so do all other columns and all rows, even if nothing is
    left of a text.
    """
    spans = repeated_word_spans(docs, window)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    rows = docs.select(F.col("doc_id").alias("id"), "text", others.alias("document")).join(spans, "id", "left").select("text", "spans", "document")
    cut = rows.mapInArrow(_cut, T.StructType([T.StructField("document", rows.schema["document"].dataType), T.StructField("text", T.StringType())]))
    return cut.select(*[F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that stand in the corpus twice."""
    kept = without_repeated_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


ship_by_value(__name__)
