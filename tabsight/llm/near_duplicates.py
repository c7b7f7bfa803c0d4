"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity of word shingles.

Documents with equal shingle sets are first taken together.  One
representative of each set gets a MinHash signature: a first permutation
scatters its shingles over a ring of 2^32 places, a second permutation, shifted
round the ring by one more place for each coordinate, ranks them.  Equal bands
of a signature make two documents candidates.  Chains of candidates form
groups, and inside a group every pair that could lie in different components is
settled on the full sets.  A group is cut into blocks of bounded size, and each
pair of blocks is a task of its own, so no task grows with its group.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.components import connected_components
from tabsight.llm.tables import chunks, read_table, stored, text_buffer
from tabsight.llm.words import mix, shingle_sets, words_of

ROWS = 4
MISSED = 1e-5
BLOCK_SHINGLES = 2_000_000


def band_count(percent: int) -> int:
    """Bands of ``ROWS`` coordinates that miss a pair at the limit with probability ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** ROWS))


def signature(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates from two permutations of the ring of 32-bit numbers."""
    ring = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)
    least = np.full(size, 0xFFFFFFFF, np.uint32)
    for first in range(0, len(ring), 1024):
        x = ring[first:first + 1024, None] + shifts
        t = x >> 16
        x ^= t
        x *= np.uint32(0x85EBCA6B)
        np.right_shift(x, 13, out=t)
        x ^= t
        x *= np.uint32(0xC2B2AE35)
        np.right_shift(x, 16, out=t)
        x ^= t
        np.minimum(least, x.min(axis=0), out=least)
    return least


def _sets(batches: Iterator[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in chunks(batches, column):
        yield part, shingle_sets(*words_of(*text_buffer(part.column(column)), lower=True), width)


def _profiles(percent: int, width: int):
    bands = band_count(percent)

    def profile(batches):
        for part, sets in _sets(batches, "text", width):
            digests, keys = [], []
            for s in sets:
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                if len(s):
                    rows = signature(s, bands * ROWS).reshape(bands, ROWS).astype(np.uint64)
                    key = np.arange(1, bands + 1, dtype=np.uint64)
                    for k in range(ROWS):
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
                    keys.append(key.view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], ["id", "n_shingles", "digest", "bands"])
    return profile


def _set_rows(width: int):
    def rows(batches):
        for part, sets in _sets(batches, "text", width):
            yield pa.RecordBatch.from_arrays([part.column("group"), part.column("id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["group", "id", "shingles"])
    return rows


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the same sets as all pairs with 100 * intersection >= percent * union would.

    Sets are taken by size.  Two similar sets share one of the rarest shingles
    of either, so each set meets only those found by its rarest shingles and
    not yet in its component; all of these are counted at once.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    _, ids, counts = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True, return_counts=True)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    marked = np.zeros(len(counts), bool)
    held: dict[int, list[int]] = {}
    root = np.arange(len(sets))
    links = []
    for x in range(len(sets)):
        own = ids[begins[x]:ends[x]]
        frequent = counts[own]
        n = len(own)
        rare = n - -(-percent * n // 100) + 1
        firsts = own[np.lexsort((own, frequent))[:rare]]
        firsts = firsts[counts[firsts] > 1].tolist()
        near = [held[s] for s in firsts if s in held]
        if near:
            found = np.unique(np.concatenate([np.array(v) for v in near]))
            found = found[(root[found] != root[x]) & (100 * sizes[found] >= percent * n)]
            if len(found):
                marked[own] = True
                lengths = sizes[found]
                at = np.repeat(begins[found] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                shared = np.add.reduceat(marked[ids[at]].astype(np.int64), np.cumsum(lengths) - lengths)
                marked[own] = False
                for y in found[100 * shared >= percent * (n + lengths - shared)].tolist():
                    if root[y] != root[x]:
                        links.append((order[x], order[y]))
                        root[root == root[y]] = root[x]
        for s in firsts:
            held.setdefault(s, []).append(x)
    return links


def _verify(percent: int):
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        links = linked_pairs([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[[a for a, _ in links]], "b": ids[[b for _, b in links]]}, dtype="int64")
    return verify


def near_duplicate_classes(docs: DataFrame, percent: int = 80, width: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its near-duplicate class.

    Returns ``id_column``, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest id it is linked with, directly or through others, itself
    included) and ``kept`` (whether it is that one).  Two documents are linked
    if they share ``percent`` or more of their joint shingles.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Ids must be
    integers and unique; a null id is an error of the data and is left out.
    Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    profiles = stored(texts.mapInArrow(_profiles(percent, width), "id bigint, n_shingles bigint, digest binary, bands array<bigint>"), "signatures")
    classes = profiles.where("digest is not null").groupBy("digest").agg(F.min("id").alias("rep"))
    reps = profiles.join(classes.select(F.col("rep").alias("id")), "id", "left_semi")
    bands = reps.select("id", "n_shingles", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    chained = connected_components(bands.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    # Groups of candidates, cut into blocks; a row goes to each pair of blocks that its own block is in.
    sized = chained.join(profiles.select("id", "n_shingles"), "id")
    blocks = sized.groupBy("component_id").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = stored(sized.join(blocks, "component_id").select("id", "component_id", "blocks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block")), "candidates")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda other: F.xxhash64("component_id", F.least("block", other), F.greatest("block", other)))
    sets = texts.join(dealt.select("id", F.explode(pairs).alias("group")), "id")
    sets = sets.mapInArrow(_set_rows(width), "group bigint, id bigint, shingles binary")
    links = sets.groupBy("group").applyInPandas(_verify(percent), "a bigint, b bigint")
    linked = connected_components(links)
    same = profiles.join(classes, "digest", "left").join(linked.withColumnRenamed("id", "rep"), "rep", "left")
    component = F.coalesce("component_id", "rep", "id")
    return same.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"), percent=85)


ship_by_value(__name__)
