"""Dealing every fixed-size window of a corpus to buckets, so that equal windows meet.

A window's minimiser is the smallest hashed gram inside it.  Neighbouring
windows mostly share one, so they travel together as one packed string, a super
k-mer.  Equal windows have equal minimisers at equal places, wherever they
stand, and so reach the same bucket.  A string that occurs several times in a
chunk of texts is sent once, with its places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight._shipping import ship_by_value
from tabsight.llm.tables import CHUNK_BYTES, chunks, text_buffer
from tabsight.llm.words import mix, rolling

PLACES = np.uint64((1 << 28) - 1)
PACKED = "bucket int, n_places bigint, n_strings bigint, n_bytes bigint, packed binary"
CODEC = "zstd"
COMPRESSION = 5
PART_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20


NO_SPANS = pd.DataFrame({"id": [], "first": [], "last": []}).astype("int64")


@dataclass
class Strings:
    """Packed strings of one bucket: their bytes end to end, offsets, minimisers, and every place where they stand."""
    data: np.ndarray
    offsets: np.ndarray
    anchors: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray
    strings: np.ndarray


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(out[:n], out[width - size:width - size + n])


def super_kmers(units: np.ndarray, firsts: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same minimiser: first window, number of windows, hashed minimiser.

    ``firsts`` has the index of each text's first unit, and the number of units; no window leaves its text.
    """
    if len(units) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = mix(rolling(units, gram)) & ~PLACES | np.arange(len(units) - gram + 1, dtype=np.uint64)
    least = sliding_min(grams, window - gram + 1)
    lengths = np.diff(firsts)
    whole = np.repeat(firsts[1:], lengths)[:len(least)] - np.arange(len(least)) >= window
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~whole[:-1]
    begins = np.flatnonzero(new & whole)
    ends = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    return begins, ends - begins, least[begins] >> np.uint64(28)


def bucket_count(texts: DataFrame) -> int:
    """Buckets for all of ``texts``: about ``BUCKET_BYTES`` of text each, so that one fits a task however large the corpus is.

    There are at least two for each shuffle partition, which keeps small inputs spread out.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def deal(texts: DataFrame, window: int, gram: int, buckets: int, units_of: Callable, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per bucket and chunk of ``texts`` (columns ``id`` and ``text``), holding the strings of that bucket.

    ``units_of(data, offsets)`` returns units, per text the index of its first
    unit, and each unit's first and end byte.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec(CODEC, compression_level=COMPRESSION)
        for part in chunks(batches, "text", chunk_bytes):
            data, offsets = text_buffer(part.column("text"))
            units, firsts, starts, ends = units_of(data, offsets)
            begins, counts, anchors = super_kmers(units, firsts, window, gram)
            if not len(begins):
                continue
            # Equal minimisers at equal places of equal length: one string if the first and last windows agree.
            prints = rolling(units, window)
            keys = mix(mix(prints[begins]) + prints[begins + counts - 1]) + counts.astype(np.uint64)
            _, kept, strings = np.unique(keys, return_index=True, return_inverse=True)
            places = np.searchsorted(firsts, begins, side="right") - 1
            ids = part.column("id").to_numpy(zero_copy_only=False)[places]
            firsts_in = begins - firsts[places]
            raw, rows = data.tobytes(), []
            to = (mix(anchors[kept]) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(to, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order))
            by = np.argsort(rank[strings], kind="stable")
            placed = rank[strings][by]
            a, b = starts[begins[kept]][order], ends[(begins + counts + window - 2)[kept]][order]
            cuts = np.flatnonzero(np.diff(to[order], prepend=-1, append=buckets))
            for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                at = by[slice(*np.searchsorted(placed, [i, j]))]
                parts = [ids[at].astype(np.int64), firsts_in[at].astype(np.int32), (rank[strings[at]] - i).astype(np.int32), anchors[kept][order[i:j]], (b[i:j] - a[i:j]).astype(np.int32)]
                joined = b"".join([*(p.tobytes() for p in parts), *(raw[x:y] for x, y in zip(a[i:j].tolist(), b[i:j].tolist()))])
                rows.append((int(to[order[i]]), len(at), j - i, len(joined), codec.compress(joined, asbytes=True)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                             ["bucket", "n_places", "n_strings", "n_bytes", "packed"])
    return texts.mapInArrow(pack, PACKED)


def unpack(rows: pd.DataFrame) -> Iterator[Strings]:
    """The strings of a bucket, in parts of about ``PART_BYTES``; those with the same minimiser stay together.

    Strings whose minimiser stands at one place only are left out: no window of theirs can repeat.
    """
    columns, texts, n = [], [], 0
    for r in rows.itertuples():
        raw, at, own = pa.decompress(r.packed, r.n_bytes, CODEC), 0, []
        for kind, size in ((np.int64, r.n_places), (np.int32, r.n_places), (np.int32, r.n_places), (np.uint64, r.n_strings), (np.int32, r.n_strings)):
            own.append(np.frombuffer(raw, kind, size, at))
            at += own[-1].nbytes
        own[2] = own[2].astype(np.int64) + n
        columns.append(own)
        texts.append(np.frombuffer(raw, np.uint8, offset=at))
        n += r.n_strings
    ids, firsts, strings, anchors, sizes = map(np.concatenate, zip(*columns))
    _, same = np.unique(anchors, return_inverse=True)
    live = np.bincount(same[strings])[same] > 1
    part = np.cumsum(np.bincount(same[live], sizes[live], minlength=len(same) and same.max() + 1)) // PART_BYTES
    part = np.where(live, part[same], -1)
    for p in np.unique(part[live]):
        own, data, n = part == p, [], 0
        for column, text in zip(columns, texts):
            data.append(text[np.repeat(own[n:n + len(column[4])], column[4])])
            n += len(column[4])
        # Equal strings are one string that stands at all their places.
        raw, ends, seen = np.concatenate(data).tobytes(), np.cumsum(sizes[own], dtype=np.int64), {}
        first = np.array([seen.setdefault(raw[x:y], len(seen)) for x, y in zip((ends - sizes[own]).tolist(), ends.tolist())])
        new, at = np.cumsum(own) - 1, own[strings]
        yield Strings(np.frombuffer(b"".join(seen), np.uint8), np.concatenate([[0], np.cumsum([len(s) for s in seen])]), anchors[own][np.unique(first, return_index=True)[1]],
                      ids[at], firsts[at].astype(np.int64), first[new[strings[at]]])


def spans_of(found: Strings, owners: np.ndarray, places: np.ndarray, window: int) -> pd.DataFrame:
    """Runs of units under repeated windows, at every place of their strings.

    ``owners`` and ``places`` name each repeated window by its string and its place there, in order.
    """
    if not len(owners):
        return NO_SPANS
    breaks = np.flatnonzero(np.concatenate([[True], (np.diff(owners) != 0) | (np.diff(places) != 1), [True]]))
    string, first, last = owners[breaks[:-1]], places[breaks[:-1]], places[breaks[1:] - 1] + window
    begins, ends = np.searchsorted(string, found.strings), np.searchsorted(string, found.strings, side="right")
    n = ends - begins
    runs = np.repeat(begins - np.cumsum(n) + n, n) + np.arange(n.sum())
    base = np.repeat(found.firsts, n)
    return pd.DataFrame({"id": np.repeat(found.ids, n), "first": base + first[runs], "last": base + last[runs]})


def repeated_spans(dealt: DataFrame, repeated: Callable[[Strings], tuple[np.ndarray, np.ndarray]], window: int, slots: int) -> DataFrame:
    """Runs under repeated windows of each text, as one row of ``id`` and packed ``spans``.

    ``repeated`` finds the windows that stand at more than one place, by their
    string and their place in it, in order.  What a bucket finds travels packed
    by ``slots``, groups of texts, instead of as a row for each run.
    """
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        spans = pd.concat([NO_SPANS, *(spans_of(found, *repeated(found), window) for found in unpack(rows))]).to_numpy(np.int64)
        slot = (mix(spans[:, 0].astype(np.uint64)) % np.uint64(slots)).astype(np.int32)
        spans = spans[np.argsort(slot, kind="stable")]
        kept, sizes = np.unique(slot, return_counts=True)
        return pd.DataFrame({"slot": kept, "packed": [part.tobytes() for part in np.split(spans, np.cumsum(sizes))[:-1]]})

    def by_text(rows: pd.DataFrame) -> pd.DataFrame:
        spans = np.concatenate([np.frombuffer(p, np.int64).reshape(-1, 3) for p in rows["packed"]])
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        ids, sizes = np.unique(spans[:, 0], return_counts=True)
        return pd.DataFrame({"id": ids, "spans": [part.tobytes() for part in np.split(spans[:, 1:], np.cumsum(sizes))[:-1]]})

    # Tasks grow in number with the buckets, not with a setting made for other jobs.
    tasks = -(-slots // 2)
    found = dealt.repartition(tasks, "bucket").groupBy("bucket").applyInPandas(search, "slot int, packed binary")
    return found.repartition(tasks, "slot").groupBy("slot").applyInPandas(by_text, "id bigint, spans binary")


def mask_of(spans: pa.Scalar, size: int) -> np.ndarray | None:
    """Which of ``size`` units lie under any span; None if the text has no spans."""
    if not spans.is_valid:
        return None
    first, last = np.frombuffer(spans.as_py(), np.int64).reshape(-1, 2).T
    return np.cumsum(np.bincount(first, minlength=size + 1) - np.bincount(last, minlength=size + 1))[:size] > 0


ship_by_value(__name__)
