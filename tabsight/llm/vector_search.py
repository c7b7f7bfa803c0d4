"""Exact search for the highest inner products, with a KD-tree over each batch of vectors.

Median splits cut a batch into leaves with tight bounding boxes.  A query visits
leaves in the order of the best score that their boxes allow, and stops at the
first box that can't reach its k-th best score so far.  That score goes on from
batch to batch of a task, so later trees are cut short sooner.  Queries come in
blocks of bounded size, and each block is held against all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import read_table

LEAF = 256
TREE = 8192
QUERY_BLOCK = 16384
NONE = np.iinfo(np.int64).min
FOUND = "query_id bigint, vec_id bigint, score bigint"


def quantised(batch: pa.RecordBatch, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids, and vectors of whole numbers with shorter ones filled up by zeros; unusable rows are left out."""
    ids, rows = batch.column(0), batch.column(1)
    usable = np.array([v.is_valid for v in ids], bool) & np.array([v.is_valid for v in rows], bool)
    lengths = np.where(usable, rows.value_lengths().fill_null(0).to_numpy(), 0)
    flat = rows.filter(pa.array(usable)).flatten().cast(pa.float64()).fill_null(np.nan).to_numpy()
    out = np.zeros((len(usable), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(flat * scale)
    usable &= np.isfinite(out).all(axis=1)
    return ids.filter(pa.array(usable)).cast(pa.int64()).to_numpy(), out[usable]


def leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers by leaf: halves at the median of the widest dimension until a leaf is small enough."""
    done, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        own = vectors[rows]
        rows = rows[np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], len(rows) // 2)]
        open_nodes += [rows[:len(rows) // 2], rows[len(rows) // 2:]]
    return done


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; those that don't fit 64 bits are held at the limits."""
    if np.abs(queries).max(initial=1) * np.abs(vectors).max(initial=1) * queries.shape[1] < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -2**63 + 1, 2**63 - 1).astype(np.int64)


class BestSoFar:
    """The ``k`` highest scores of each query of a block; equal scores go by the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), NONE)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        width = max(vectors.shape[1], self.queries.shape[1])
        vectors, queries = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, self.queries))
        parts = leaves(vectors)
        low, high = (np.stack([f(vectors[p], axis=0) for p in parts]) for f in (np.min, np.max))
        limits = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
        if np.abs(limits).max(initial=0) >= 2**52:
            limits[:] = np.inf
        order = np.argsort(-limits, axis=1)
        for turn in range(len(parts)):
            leaf = order[:, turn]
            open_queries = np.flatnonzero(limits[np.arange(len(leaf)), leaf] >= self.scores[:, -1])
            if not len(open_queries):
                break
            by_leaf = open_queries[np.argsort(leaf[open_queries], kind="stable")]
            for rows in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
                part = parts[leaf[rows[0]]]
                self._take(rows, ids[part], products(queries[rows], vectors[part]))

    def _take(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores[self.ids[rows, None] == ids] = NONE
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        best = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.scores[rows], self.found[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def rows(self) -> pa.RecordBatch:
        has = self.scores > NONE
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, has.sum(axis=1))), pa.array(self.found[has]), pa.array(self.scores[has])], ["query_id", "vec_id", "score"])


def _search(block, k: int, scale: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestSoFar(*block.value, k)
        for batch in batches:
            for first in range(0, batch.num_rows, TREE):
                ids, vectors = quantised(batch.slice(first, TREE), scale)
                if len(ids):
                    best.search(ids, vectors)
        yield best.rows()
    return search


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, among all others.

    Reads ``vec_id`` and ``embedding``.  Components count as floor(``scale`` *
    component).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    equal scores are ranked by ``vec_id``, and a query gets fewer rows only if
    there are fewer others.  Vectors that are null or hold a null or non-finite
    component take no part; missing components at the end count as zero.  Ids
    are integers and unique.  Other columns are ignored.
    """
    rows = vectors.select("vec_id", "embedding")
    queries = rows.where(is_query).mapInArrow(_packed(scale), "ids binary, vectors binary, width int")
    found = None
    for ids, block in _query_blocks(queries):
        shared = rows.sparkSession.sparkContext.broadcast((ids, block))
        part = rows.mapInArrow(_search(shared, k, scale), FOUND)
        found = part if found is None else found.union(part)
    if found is None:
        found = rows.sparkSession.createDataFrame([], FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _packed(scale: float):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, QUERY_BLOCK // 8):
                ids, vectors = quantised(batch.slice(first, QUERY_BLOCK // 8), scale)
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([vectors.tobytes()]), pa.array([vectors.shape[1]], pa.int32())], ["ids", "vectors", "width"])
    return pack


def _query_blocks(packed: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Queries brought to the driver one block at a time."""
    ids, vectors, held = [], [], 0

    def joined():
        width = max(v.shape[1] for v in vectors)
        return np.concatenate(ids), np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in vectors])

    for row in packed.toLocalIterator():
        ids.append(np.frombuffer(row.ids, np.int64))
        vectors.append(np.frombuffer(row.vectors).reshape(len(ids[-1]), row.width))
        held += len(ids[-1])
        if held >= QUERY_BLOCK:
            yield joined()
            ids, vectors, held = [], [], 0
    if held:
        yield joined()


def vector_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector."""
    return nearest_by_product(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


ship_by_value(__name__)
