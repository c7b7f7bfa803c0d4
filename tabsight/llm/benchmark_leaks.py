"""Finding test items inside documents, by size-partitioned MinHash containment search.

A short item and a long document have little in common as whole sets, so their
signatures would never agree.  Items are therefore partitioned by size, and for
each size class a document is seen as overlapping windows of a few times that
size.  A window holding most of an item agrees with it in some MinHash
coordinate, almost surely.  Candidates are then settled by exact containment of
the item's shingles in the whole document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tabsight._shipping import ship_by_value
from tabsight.llm.near_duplicates import signature
from tabsight.llm.tables import chunks, read_table, shared, text_buffer
from tabsight.llm.words import mix, rolling, shingle_sets, words_of

COORDINATES = 64
BLOCK_SHINGLES = 1_000_000
LEAKS = "doc_id bigint, item_id bigint, n_shared bigint, n_shingles bigint"


class ItemIndex:
    """Signatures of a block of items, by size class and coordinate."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        entries = defaultdict(list)
        for i, (_, shingles) in enumerate(items):
            size = 1 << (len(shingles) - 1).bit_length()
            for k, value in enumerate(signature(shingles, COORDINATES).tolist()):
                entries[size, k].append((value, i))
        self.entries, self.maybe = {}, {}
        for key, found in entries.items():
            found.sort()
            values, owners = map(np.array, zip(*found))
            self.entries[key] = values, owners
            self.maybe[key] = np.zeros(1 << 16, bool)
            self.maybe[key][values & 0xFFFF] = True
        self.sizes = sorted({size for size, _ in entries})

    def candidates(self, shingles: np.ndarray, firsts: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of a text and an item that agree in a coordinate; ``shingles`` of all texts stand end to end."""
        out = set()
        ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
        counts = np.diff(firsts)
        cuts = {}
        for size in self.sizes:
            n = -(-counts // size)
            text = np.repeat(np.arange(len(n)), n)
            cuts[size] = firsts[text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * size, text
        for k in range(COORDINATES):
            x = ring + np.uint32(k)
            x ^= x >> 16
            x *= np.uint32(0x85EBCA6B)
            x ^= x >> 13
            x *= np.uint32(0xC2B2AE35)
            x ^= x >> 16
            for size in self.sizes:
                if (size, k) not in self.entries:
                    continue
                begins, text = cuts[size]
                least = np.minimum.reduceat(x, begins)
                # A window is a block and the next one of the same text.
                least[:-1] = np.where(text[1:] == text[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                near = np.flatnonzero(self.maybe[size, k][least & 0xFFFF])
                values, owners = self.entries[size, k]
                a, b = np.searchsorted(values, least[near]), np.searchsorted(values, least[near], side="right")
                for at, i, j in zip(near[b > a].tolist(), a[b > a].tolist(), b[b > a].tolist()):
                    out.update((int(text[at]), int(owner)) for owner in owners[i:j])
        return out


def _item_blocks(benchmark: DataFrame, width: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Items with their shingle sets, a bounded number of shingles at a time."""
    block, held = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        data = np.frombuffer(row.text.encode(), np.uint8)
        shingles = shingle_sets(*words_of(data, np.array([0, len(data)]), lower=True), width)[0]
        if len(shingles):
            block.append((row.item_id, shingles))
            held += len(shingles)
        if held >= BLOCK_SHINGLES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search(index, percent: int, width: int):
    def search(batches):
        known = index()
        for part in chunks(batches, "text"):
            words, firsts = words_of(*text_buffer(part.column("text")), lower=True)
            if not len(words):
                continue
            sets = [rolling(words[a:b], min(width, b - a)) + np.uint64(min(width, b - a)) if b > a else words[:0] for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist())]
            ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            shingles = mix(np.concatenate(sets))
            ids, rows = part.column("doc_id"), []
            for text, item in sorted(known.candidates(shingles, ends)):
                item_id, own = known.items[item]
                common = int(np.isin(own, shingles[ends[text]:ends[text + 1]]).sum())
                if 100 * common >= percent * len(own):
                    rows.append((ids[text].as_py(), item_id, common, len(own)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "item_id", "n_shared", "n_shingles"])
    return search


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Documents that hold a test item, with the item.

    A document holds an item if ``percent`` or more of the item's distinct
    ``width``-word shingles are in it, anywhere; case doesn't matter for A to Z.
    Reads ``doc_id`` and ``text``, ``item_id`` and ``text``; returns one row per
    pair: ``doc_id``, ``item_id``, ``n_shared`` and ``n_shingles`` (of the item).
    Null, empty and blank texts hold nothing and are held by nothing; a shorter
    text than ``width`` words counts as one shingle.  Equal items are all
    reported.  Items are indexed in blocks of bounded size, and each block is
    held against all documents.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], LEAKS)
    for block in _item_blocks(benchmark, width):
        index = shared(spark, ItemIndex(block))
        found = found.union(docs.select("doc_id", "text").mapInArrow(_search(index, percent, width), LEAKS))
    return found


def benchmark_leaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item."""
    return benchmark_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


ship_by_value(__name__)
