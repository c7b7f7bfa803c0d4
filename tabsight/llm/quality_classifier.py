"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each text is reduced to a few transformed statistics.  Both classes get a
normal density with a covariance shrunk towards its diagonal; a text's score is
the posterior probability of the good class, from the difference of the two log
densities.  The sums behind means and covariances cover every labelled training
row and are added up on the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import chunks, read_table, stored, text_buffer
from tabsight.llm.words import LOWER, hash_words, word_bounds

UPPER, DIGIT, LETTER, LINE = (np.zeros(256, bool) for _ in range(4))
UPPER[65:91] = DIGIT[48:58] = LETTER[65:91] = LETTER[97:123] = LETTER[128:] = LINE[10] = True
SIGN = ~(LETTER | DIGIT)
SIGN[[32, 9, 10, 11, 12, 13]] = False
SHRINKAGE = 0.05
FEW_WORDS = 10


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: its size, and transformed shares of characters and words; an empty text has zeros."""
    starts, ends, firsts = word_bounds(data, offsets)
    words = hash_words(LOWER[data], starts, ends)

    def total(values, cuts):
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[cuts])

    n_bytes, n = np.diff(offsets).astype(float), np.diff(firsts).astype(float)
    text = np.repeat(np.arange(len(n)), np.diff(firsts))
    order = np.lexsort((words, text))
    new = np.ones(len(words), bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(text[order]) != 0)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    sizes = (ends - starts).astype(float)
    per_byte = [total(kind[data], offsets) / np.maximum(n_bytes, 1) for kind in (UPPER, DIGIT, SIGN, LINE)]
    last_sign, bare = SIGN[data[ends - 1]], SIGN[data[starts]]
    per_word = [total(v, firsts) / np.maximum(n, 1) for v in (same, last_sign, bare, sizes > 12)]
    mean = total(sizes, firsts) / np.maximum(n, 1)
    spread = np.sqrt(np.maximum(total(sizes ** 2, firsts) / np.maximum(n, 1) - mean ** 2, 0))
    distinct = total(new, firsts) / np.maximum(n, 1) ** 0.85
    return np.column_stack([np.log1p(n), np.log1p(mean), np.log1p(spread), distinct, *(np.sqrt(v) for v in per_byte + per_word)])


N_STATISTICS = text_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1]


def _statistics(batches):
    for part in chunks(batches, "text"):
        rows = text_statistics(*text_buffer(part.column("text")))
        ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))], ["doc_id", "statistics"])


def _moments(batches):
    """Sums of the values, of their products and of ones, per label and batch."""
    for batch in batches:
        x = np.stack(batch.column("statistics").to_numpy(zero_copy_only=False)) if batch.num_rows else np.zeros((0, N_STATISTICS))
        x = np.column_stack([np.ones(len(x)), x])
        label = batch.column("label").to_numpy()
        for k in np.unique(label):
            own = x[label == k]
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([(own.T @ own).ravel().tolist()], pa.list_(pa.float64()))], ["label", "sums"])


@dataclass
class QualityModel:
    """Log prior, mean and inverted Cholesky factor of each class that has training rows."""
    classes: dict[int, tuple[float, np.ndarray, np.ndarray]]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1; that of the only class if one is missing, 0.5 if both are."""
        if len(self.classes) < 2:
            return np.full(len(x), float(next(iter(self.classes), 0.5)))
        # A few words say little: their statistics are drawn towards those of good text.
        n, typical = np.expm1(x[:, :1]), self.classes[1][1]
        x = typical + (x - typical) * n / (n + FEW_WORDS)
        density = []
        for k in (0, 1):
            prior, mean, factor = self.classes[k]
            density.append(prior + np.log(np.diag(factor)).sum() - ((x - mean) @ factor.T) ** 2 @ np.ones(len(mean)) / 2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_quality(statistics: DataFrame, labels: DataFrame, train: Column) -> QualityModel:
    """Fit the densities to all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1) for which ``train`` holds."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label"))
    rows = statistics.join(known, "doc_id").where(train).select("label", "statistics")
    sums = rows.mapInArrow(_moments, "label int, sums array<double>").select("label", F.posexplode("sums").alias("at", "value"))
    found = sums.groupBy("label", "at").agg(F.sum("value").alias("value")).orderBy("label", "at").toPandas()
    moments = {int(k): g["value"].to_numpy().reshape(N_STATISTICS + 1, -1) for k, g in found.groupby("label")}
    total, classes = sum(m[0, 0] for m in moments.values()), {}
    for k, m in moments.items():
        n, mean = m[0, 0], m[0, 1:] / m[0, 0]
        own = m[1:, 1:] / n - np.outer(mean, mean)
        shrunk = (1 - SHRINKAGE) * own + SHRINKAGE * np.diag(np.diag(own)) + 1e-4 * np.eye(len(mean))
        classes[k] = (np.log(n / total), mean, np.linalg.inv(np.linalg.cholesky(shrunk)))
    return QualityModel(classes)


def scored_documents(docs: DataFrame, labels: DataFrame, train: Column) -> DataFrame:
    """Quality of each document: ``doc_id`` and ``score``, from 0 to 1, higher for texts that look like label 1.

    Only the text counts.  ``train`` is a condition on ``doc_id`` that says
    which labelled documents may be learnt from.  Null and empty texts are
    scored as texts without words.  Labels other than 0 and 1 are ignored, and
    so are other columns.
    """
    statistics = stored(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id bigint, statistics array<double>"), "statistics")
    model = fit_quality(statistics, labels, train)

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(np.stack(batch.column("statistics").to_numpy(zero_copy_only=False))))], ["doc_id", "score"])
    return statistics.mapInArrow(score, "doc_id bigint, score double")


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids, by checksum, is held out of the training rows."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = scored_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


ship_by_value(__name__)
